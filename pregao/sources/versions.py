"""Refined runs published as table versions, so that readers never meet a gap or half a run.

Every run writes its files into a folder of its own. Readers query a view that
names the runs it shows. A run becomes visible when the view is replaced, which
is one change of the catalog: the table never disappears, the rows of a failed
run are never shown, and a query that has begun keeps the files it began with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.sources.refined import TABLE_DESCRIPTION, declared_columns, sql_text

RUN = "run_id"
_RUNS = "published_runs"


def write_run(refined: DataFrame, root: str, run: str) -> None:
    """Write the rows of one run below ``root``, where no reader sees them yet.

    Rows are ordered by ticker within files, so queries for a ticker skip most
    of them without a folder for each ticker.
    """
    (
        refined.withColumn(RUN, F.lit(run)).repartitionByRange("partition_date", "partition_acao")
        .sortWithinPartitions("partition_date", "partition_acao")
        .write.mode("append").partitionBy(RUN, "partition_date").parquet(root)
    )


def published_runs(spark: SparkSession, table: str) -> list[str]:
    """The runs that readers of ``table`` see, oldest first; none if it was never published."""
    if not spark.catalog.tableExists(table):
        return []
    known = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return [run for run in known[_RUNS].split(",") if run]


def show_runs(spark: SparkSession, table: str, root: str, columns: list[tuple[str, str, str]], runs: list[str]) -> DataFrame:
    """Make ``runs`` what readers of ``table`` see, all at once. Catalog errors propagate."""
    files = f"{table}_files"
    declared = ", ".join(f"`{name}` {kind} COMMENT {sql_text(about)}" for name, kind, about in columns)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {files} ({declared}, {RUN} STRING) USING parquet "
        f"PARTITIONED BY ({RUN}, partition_date) LOCATION {sql_text(root)}"
    )
    for run in set(runs) - set(published_runs(spark, table)):
        # Registers the new run's folders only; those of earlier runs are known.
        for r in spark.read.parquet(f"{root}/{RUN}={run}").select("partition_date").distinct().collect():
            spark.sql(f"ALTER TABLE {files} ADD IF NOT EXISTS PARTITION ({RUN} = '{run}', partition_date = DATE '{r[0]}')")
    names = ", ".join(f"`{name}`" for name, _, _ in columns)
    shown = ", ".join(map(sql_text, runs)) or "NULL"
    spark.sql(
        f"CREATE OR REPLACE VIEW {table} COMMENT {sql_text(TABLE_DESCRIPTION)} TBLPROPERTIES ('{_RUNS}' = '{','.join(runs)}') "
        f"AS SELECT {names} FROM {files} WHERE {RUN} IN ({shown})"
    )
    return spark.table(table)


def publish_run(spark: SparkSession, refined: DataFrame, root: str, table: str) -> DataFrame:
    """Add one refined run to ``table``; readers see all of its rows or none.

    One publisher at a time. After a failure, publish again: the new attempt
    is a run of its own, and what the failed one wrote stays unseen.
    """
    run = uuid.uuid4().hex
    write_run(refined, root, run)
    return show_runs(spark, table, root, list(declared_columns(refined.schema)), [*published_runs(spark, table), run])
