"""The raw zone: snapshot rows as Snappy Parquet folders by filing day.

Writes use dynamic partition overwrite, so a batch replaces exactly the day
folders it carries and an empty batch changes nothing. Reads always return
the filing day as ``yyyy-MM-dd`` text, never as a date.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

DAY_COLUMN = "data_particao"
DAY_IN_PATH = r"/data_particao=([^/]+)/"


def write_raw(df: DataFrame, path: str, day_col: str = DAY_COLUMN) -> None:
    """Write ``df`` as Snappy Parquet under ``<path>/<day_col>=<day>/``, replacing only those days.

    Rows are brought together by day first, so that a small day is one file
    and adaptive execution splits a large one.
    """
    (
        df.hint("rebalance", day_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(day_col)
        .parquet(path)
    )


def append_raw(df: DataFrame, path: str, day_col: str = DAY_COLUMN) -> None:
    """Add ``df`` to the day folders without replacing rows already there."""
    df.hint("rebalance", day_col).write.mode("append").option("compression", "snappy").partitionBy(day_col).parquet(path)


def with_text_day(schema: StructType, day_col: str) -> StructType:
    fields = [f for f in schema.fields if f.name != day_col]
    return StructType(fields + [StructField(day_col, StringType(), True)])


def raw_schema(spark: SparkSession, path: str, recursive: bool = False, day_col: str = DAY_COLUMN) -> StructType:
    """Schema of the raw zone as :func:`read_raw` returns it: the columns of all files, filing day last, as text."""
    reader = spark.read.option("pathGlobFilter", "*.parquet").option("mergeSchema", "true")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return with_text_day(reader.parquet(path).schema, day_col)


def read_raw(
    spark: SparkSession,
    path: str,
    recursive: bool = False,
    schema: StructType | None = None,
    day_col: str = DAY_COLUMN,
) -> DataFrame:
    """Every raw Parquet file below ``path``, with the filing day as text.

    In the default mode Spark's partition discovery reads ``day_col=<day>``
    folders, and a declared string type keeps the day as text. With
    ``recursive`` the files may sit at any depth; partition discovery is off,
    so the day is recovered from each file's own path and no other folder
    name becomes a column. Only ``*.parquet`` files are read.
    """
    spark.catalog.refreshByPath(path)
    schema = schema or raw_schema(spark, path, recursive, day_col)
    if not recursive:
        return spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(path)
    data_schema = StructType([f for f in schema.fields if f.name != day_col])
    df = (
        spark.read.schema(data_schema)
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )
    day = F.regexp_extract(F.col("_metadata.file_path"), DAY_IN_PATH, 1)
    return df.withColumn(day_col, F.when(day != "", day))


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The schema of each file, as text, read from its footer."""
    for batch in batches:
        schemas = []
        for name in batch.column("file").to_pylist():
            system, path = FileSystem.from_uri(name)
            with system.open_input_file(unquote(path)) as f:
                schemas.append(str(pq.read_schema(f).remove_metadata()))
        yield pa.RecordBatch.from_arrays([batch.column("file"), pa.array(schemas, pa.string())], ["file", "footer"])


def read_raw_widened(
    spark: SparkSession,
    path: str,
    types: dict[str, str],
    day_col: str = DAY_COLUMN,
) -> DataFrame:
    """Read a raw zone whose files disagree on column types, casting to ``types``.

    Parquet readers refuse to read an INT64 column as DOUBLE and schema
    merging refuses the pair, so the files are grouped by schema, each group
    is scanned with its own schema and cast, and the groups are unioned by
    name. Tasks read the footer of every file.
    """
    files = spark.read.option("pathGlobFilter", "*.parquet").parquet(path).inputFiles()
    by_footer: dict[str, list[str]] = defaultdict(list)
    listed = spark.createDataFrame([(f,) for f in files], "file string").mapInArrow(_footers, "file string, footer string")
    for row in listed.collect() if files else []:
        by_footer[row["footer"]].append(row["file"])
    groups: dict[str, tuple[StructType, list[str]]] = {}
    for members in by_footer.values():
        file_schema = spark.read.parquet(members[0]).schema
        groups.setdefault(file_schema.json(), (file_schema, []))[1].extend(members)
    out: DataFrame | None = None
    for file_schema, members in groups.values():
        part = (
            spark.read.schema(with_text_day(file_schema, day_col))
            .option("basePath", path)
            .parquet(*members)
        )
        part = part.select(
            *[F.col(f"`{c}`").cast(types[c]).alias(c) if c in types else F.col(f"`{c}`") for c in part.columns]
        )
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        raise ValueError(f"no Parquet files below {path}")
    return out
