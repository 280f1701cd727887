"""Which raw files can hold which values, so that a search opens only those.

The index lists the distinct values of a column for every file. Each entry also
names the file's size and time of writing: entries of replaced or removed files
no longer match and are passed over, and files without an entry are read once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.session import read_recorded
from pregao.sources.raw import DAY_COLUMN, DAY_IN_PATH, read_raw, with_text_day

_FILE = ("file", "length", "written")


@dataclass(frozen=True)
class Search:
    """Rows found, and how many files were opened for them."""

    rows: DataFrame
    files_opened: int
    files_in_total: int


def _files(spark: SparkSession, path: str) -> DataFrame:
    """All Parquet files of the zone as they are now; none is opened."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    return reader.load(path).select(F.col("path").alias("file"), "length", F.col("modificationTime").alias("written"))


def _index(spark: SparkSession, index_path: str, column: str) -> DataFrame:
    return read_recorded(spark, index_path, f"file string, length long, written timestamp, day string, `{column}` string")


def _open(spark: SparkSession, path: str, files: list[str]) -> DataFrame:
    """These files only, with their own columns and the filing day as text."""
    found = spark.read.option("basePath", path).option("mergeSchema", "true").parquet(*files).schema
    return spark.read.schema(with_text_day(found, DAY_COLUMN)).option("basePath", path).parquet(*files)


def renew_index(spark: SparkSession, path: str, index_path: str, column: str) -> int:
    """Read files that were added or replaced since the last time, and add their values. Returns their number."""
    known = _index(spark, index_path, column).select(*_FILE).distinct()
    new = [r["file"] for r in _files(spark, path).join(known, list(_FILE), "left_anti").select("file").collect()]
    if new:
        source = F.struct(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("length"),
            F.col("_metadata.file_modification_time").alias("written"),
        )
        values = _open(spark, path, new).select(source.alias("f"), F.col(column).cast("string").alias(column)).distinct()
        values.select("f.*", F.regexp_extract("f.file", DAY_IN_PATH, 1).alias("day"), column).write.mode("append").parquet(index_path)
    return len(new)


def indexed_values(spark: SparkSession, path: str, index_path: str, column: str) -> DataFrame:
    """``file``, ``day`` and value of ``column`` for the files that the zone holds now."""
    return _index(spark, index_path, column).join(_files(spark, path), list(_FILE), "left_semi")


def rows_with(spark: SparkSession, path: str, index_path: str, column: str, wanted: DataFrame) -> Search:
    """Every row whose ``column`` is among the values of ``wanted``, from the files that can hold one.

    Renews the index first, so no file is passed over for want of an entry.
    NULL is never found.
    """
    renew_index(spark, path, index_path, column)
    values = wanted.select(column).distinct()
    files = [r["file"] for r in indexed_values(spark, path, index_path, column).join(values, column, "left_semi").select("file").distinct().collect()]
    rows = _open(spark, path, files) if files else read_raw(spark, path).limit(0)
    return Search(rows.join(values, column, "left_semi").select(*rows.columns), len(files), _files(spark, path).count())


def one_day_values(spark: SparkSession, path: str, index_path: str, column: str) -> DataFrame:
    """Values that occur under one filing day only, told from the index alone."""
    renew_index(spark, path, index_path, column)
    by_value = indexed_values(spark, path, index_path, column).where(F.col(column).isNotNull()).groupBy(column)
    return by_value.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first = last").select(column)
