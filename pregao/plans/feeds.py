"""Jobs over stored API responses and storage notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pregao.operators import events, payloads
from pregao.session import load_table


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "portfolio_payloads")


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "landing_events")


def explode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per constituent record of every stored response, with id and position."""
    return payloads.explode_payloads(_payloads(spark, tables_dir))


def invalid_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored responses that are not valid JSON."""
    return payloads.invalid_payloads(_payloads(spark, tables_dir))


def payload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.payload_validation(_payloads(spark, tables_dir))


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.ingest_counts(_payloads(spark, tables_dir))


def late_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.late_payloads(_payloads(spark, tables_dir))


def index_payload_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.index_payload_coverage(_payloads(spark, tables_dir))


def filter_landed_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.filter_landed_objects(_events(spark, tables_dir))


def trigger_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.trigger_decisions(_events(spark, tables_dir))


def landed_objects_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.landed_objects_by_day(events.filter_landed_objects(_events(spark, tables_dir)))


def landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that notifications announce against days that the snapshot rows hold."""
    matched = events.filter_landed_objects(_events(spark, tables_dir))
    return events.landing_reconciliation(matched, load_table(spark, tables_dir, "snapshot_rows"))


def landing_replay_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.landing_replay_dedupe(_events(spark, tables_dir))
