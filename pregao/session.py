"""Session helpers: table loading and scratch locations for sinks."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_recorded(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows that a job has recorded at ``path``; none when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the whole cluster, taken from ``spark.checkpoint.dir``.

    Jobs write their intermediate tables and stream checkpoints below it. When
    the session names none (a local test session), a private folder is created
    and registered as the checkpoint directory so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        root = tempfile.mkdtemp(prefix="pregao-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the shared root for one job run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def settled(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once and stored as compressed Parquet in a new scratch folder, read back."""
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Shuffle files go as soon as the job that wrote them ends, not when the driver collects its garbage."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Tasks get rows in batches of about 4 MB, of which both Spark and Python hold several copies."""
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")
