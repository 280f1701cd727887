"""Merges the many small files that repeated ingest runs leave in the raw zone.

Replacing a folder is not one step for every file system, so a day's rows are
first written to a journal, then the folder is replaced from there. The journal
names the files that went into the copy. If a run stops half-way, the next one
sees from those names which days were being replaced and completes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pregao.session import read_recorded
from pregao.sources.raw import DAY_COLUMN, DAY_IN_PATH, raw_schema, read_raw

#: A day with no more bytes than this becomes one file.
MOST_BYTES = 128 << 20
#: Days replaced together: what the journal's copy holds at a time.
DAYS_AT_ONCE = 256
_PLANNED = "run string, day string, file string"


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """``day``, ``file`` name and ``length`` of every Parquet file in the day folders; no file is opened."""
    found = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path)
        .select(F.regexp_extract("path", DAY_IN_PATH, 1).alias("day"), F.element_at(F.split("path", "/"), -1).alias("file"), "length")
    )
    return found.where("day <> ''")


def _write_days(rows: DataFrame, path: str, parts: dict[str, int], name: str, replaced: str = "dynamic") -> None:
    """Write one file a day, or as many as ``parts`` says, named after ``name``.

    They replace what their own days hold or, with ``static``, all of ``path``.
    """
    large = {day: n for day, n in parts.items() if n > 1}
    part = F.lit(0)
    for day, n in large.items():
        part = F.when(F.col(DAY_COLUMN) == day, F.pmod(F.xxhash64(*rows.columns), F.lit(n)).cast("int")).otherwise(part)
    tasks = min(sum(parts.values()), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    (
        rows.repartition(tasks, F.col(DAY_COLUMN), part)
        .write.mode("overwrite").option("partitionOverwriteMode", replaced).option("mapreduce.output.basename", name)
        .partitionBy(DAY_COLUMN).parquet(path)
    )


def _finish(spark: SparkSession, journal: str, run: str) -> None:
    spark.range(0, 1, 1, 1).select(F.lit(run).alias("run")).write.mode("append").parquet(f"{journal}/finished")


def complete_unfinished(spark: SparkSession, path: str, journal: str) -> list[str]:
    """Complete the days that a stopped run was replacing; returns those that had to be restored.

    A day that still has all its files, or has its merged ones, needs nothing.
    One that lost files is written again from the copy. If another job has
    written such a day in the meantime, neither version can be told to be
    right, and an error names the day.
    """
    finished = read_recorded(spark, f"{journal}/finished", "run string")
    planned = read_recorded(spark, f"{journal}/planned", _PLANNED).join(finished, "run", "left_anti")
    runs = [r["run"] for r in planned.select("run").distinct().collect()]
    restored: list[str] = []
    for run in runs:
        mine = planned.where(F.col("run") == run)
        here = data_files(spark, path).select("day", "file", F.lit(True).alias("here"))
        merged = F.startswith("file", F.lit(f"merged-{run}"))
        state = (
            mine.select("day", "file", F.lit(True).alias("source")).join(here, ["day", "file"], "full")
            .groupBy("day").agg(
                F.count("source").alias("sources"), F.count_if(F.col("source") & F.col("here")).alias("left"),
                F.count_if(merged).alias("merged"), F.count_if(F.col("source").isNull() & ~merged).alias("others"),
            )
            .where("sources > 0 AND left < sources AND merged = 0")
        ).collect()
        if written := sorted(r["day"] for r in state if r["others"]):
            raise ValueError(f"written by another job while their files were being merged: {', '.join(written)}")
        if days := sorted(r["day"] for r in state):
            rows = read_raw(spark, f"{journal}/copy").where(F.col(DAY_COLUMN).isin(days))
            _write_days(rows, path, dict.fromkeys(days, 1), f"merged-{run}")
            restored += days
        _finish(spark, journal, run)
    return restored


def _merge(spark: SparkSession, path: str, journal: str, parts: dict[str, int], schema: StructType) -> None:
    """Merge the files of some days. The journal's copy is free again once its run is finished."""
    run, chosen = uuid.uuid4().hex, sorted(parts)
    rows = read_raw(spark, path, schema=schema).where(F.col(DAY_COLUMN).isin(chosen))
    _write_days(rows, f"{journal}/copy", parts, "copy", "static")
    files = data_files(spark, path).where(F.col("day").isin(chosen))
    files.select(F.lit(run).alias("run"), "day", "file").write.mode("append").parquet(f"{journal}/planned")
    _write_days(read_raw(spark, f"{journal}/copy", schema=schema), path, parts, f"merged-{run}")
    _finish(spark, journal, run)


def compact_raw(spark: SparkSession, path: str, journal: str, most_bytes: int = MOST_BYTES) -> list[str]:
    """Give every day folder one file; a day of more than ``most_bytes`` may keep more. Returns the days written.

    Days that are compact already are not touched, so a second run changes
    nothing. No other job may write the same days meanwhile. ``journal`` is a
    folder outside the zone, the same for each run; a stopped run is completed
    first.
    """
    done = set(complete_unfinished(spark, path, journal))
    while True:
        size = F.ceil(F.sum("length") / most_bytes).cast("int")
        # Merged files are often smaller, so a large day is left alone until it has twice the files it needs.
        crowded = data_files(spark, path).groupBy("day").agg(F.count("*").alias("files"), size.alias("parts"))
        crowded = crowded.where("files > IF(parts = 1, 1, 2 * parts)").orderBy("day").limit(DAYS_AT_ONCE).collect()
        if not crowded:
            spark.catalog.refreshByPath(path)
            return sorted(done)
        _merge(spark, path, journal, {r["day"]: r["parts"] for r in crowded}, raw_schema(spark, path))
        done |= {r["day"] for r in crowded}
