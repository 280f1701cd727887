"""Each job against its DuckDB statement over the same small tables."""

import glob
import os

import duckdb
import pytest

from pregao.plans import periods, refinement, reports, zones
from tests.compare import diff_rows

PAIRS = [
    (refinement.refine_holdings, refinement.HOLDINGS_SUMMARY_SQL),
    (refinement.refine_by_ticker, refinement.TICKER_SUMMARY_SQL),
    (refinement.refine_per_day, refinement.DAILY_HOLDINGS_SUMMARY_SQL),
    (refinement.refine_prices, refinement.PRICE_SUMMARY_SQL),
    (refinement.refine_legacy_feed, refinement.LEGACY_SUMMARY_SQL),
    (refinement.class_distribution, refinement.CLASS_DISTRIBUTION_SQL),
    (refinement.refine_latest_runs, refinement.LATEST_RUNS_SUMMARY_SQL),
    (reports.parse_weight_values, reports.WEIGHT_VALUES_SQL),
    (reports.parse_quantity_values, reports.QUANTITY_VALUES_SQL),
    (reports.run_calendar, reports.RUN_CALENDAR_SQL),
    (reports.coerce_prices, reports.COERCED_PRICES_SQL),
    (reports.snapshot_totals, reports.SNAPSHOT_TOTALS_SQL),
    (reports.segment_weight_totals, reports.SEGMENT_WEIGHT_TOTALS_SQL),
    (reports.daily_completeness, reports.DAILY_COMPLETENESS_SQL),
    (reports.number_parse_audit, reports.NUMBER_PARSE_AUDIT_SQL),
    (reports.dedupe_snapshot_rows, reports.DEDUPE_ROWS_SQL),
    (reports.latest_run_per_day, reports.LATEST_RUN_ROWS_SQL),
    (reports.late_rows_report, reports.LATE_ROWS_SQL),
    (reports.ticker_variant_audit, reports.TICKER_VARIANTS_SQL),
    (reports.company_name_variants, reports.COMPANY_NAME_VARIANTS_SQL),
    (reports.ticker_history, reports.TICKER_HISTORY_SQL),
    (reports.membership_changes, reports.MEMBERSHIP_CHANGES_SQL),
    (reports.weight_day_over_day, reports.WEIGHT_DAY_OVER_DAY_SQL),
    (reports.top_weighted_holdings, reports.TOP_WEIGHTED_SQL),
    (reports.class_transitions, reports.CLASS_TRANSITIONS_SQL),
    (reports.price_daily_summary, reports.PRICE_DAILY_SUMMARY_SQL),
    (reports.price_quality_audit, reports.PRICE_QUALITY_SQL),
    (reports.holding_market_value, reports.MARKET_VALUE_SQL),
    (reports.daily_price_returns, reports.DAILY_RETURNS_SQL),
    (reports.portfolio_daily_return, reports.PORTFOLIO_RETURN_SQL),
    (reports.map_legacy_tickers, reports.LEGACY_TICKERS_SQL),
    (reports.approx_heavy_tickers, reports.HEAVY_TICKERS_SQL),
    (periods.refine_periods, periods.PERIODS_SQL),
    (zones.stamp_ingest, zones.STAMPED_ROWS_SQL),
    (zones.ingest_prices, reports.COERCED_PRICES_SQL),
    (zones.write_refined_twice, zones.REFINED_TWICE_SQL),
    (zones.register_refined_twice, zones.REFINED_TWICE_SQL),
    (zones.refine_publish, zones.PUBLISHED_TWICE_SQL),
    (zones.query_refined, zones.SECOND_RUN_CLASSES_SQL),
    (zones.refined_latest_run, zones.LATEST_REFINED_SQL),
    (zones.refined_partition_inventory, zones.PUBLISHED_INVENTORY_SQL),
    (zones.crawl_raw_zone, zones.RAW_OF_BOTH_FEEDS_SQL),
    (zones.backfill_refine_days, zones.BACKFILLED_DAYS_SQL),
]


def _duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.fixture(scope="module")
def duck(small_dir):
    return _duck(small_dir)


@pytest.mark.parametrize("job, sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, small_dir, duck, job, sql):
    got = job(spark, small_dir).toPandas()
    expected = duck.sql(sql).to_arrow_table().to_pandas(date_as_object=True)
    assert diff_rows(got, expected) is None, diff_rows(got, expected)


@pytest.mark.parametrize(
    "job, sql",
    [(refinement.refine_holdings, refinement.HOLDINGS_SUMMARY_SQL), (reports.daily_completeness, reports.DAILY_COMPLETENESS_SQL)],
    ids=["refine_holdings", "daily_completeness"],
)
def test_dirty_tables(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    got = job(spark, odd).toPandas()
    expected = _duck(odd).sql(sql).to_arrow_table().to_pandas(date_as_object=True)
    assert diff_rows(got, expected) is None, diff_rows(got, expected)
