"""Payload and notification jobs against plain-Python statements of them."""

import os

import pytest

from pregao.operators import events
from pregao.plans import feeds
from tests import feeds_bruteforce as brute


def _rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_explode_payloads(spark, tables):
    pl = spark.read.parquet(f"{tables}/portfolio_payloads.parquet").toPandas()
    keys, rows = brute.explode(zip(pl.payload_id, pl.payload))
    got = feeds.explode_payloads(spark, tables)
    assert got.columns == ["payload_id", "position", *keys]
    assert _rows(got) == sorted(map(repr, rows))


def test_payload_validation(spark, tables):
    pl = spark.read.parquet(f"{tables}/portfolio_payloads.parquet").toPandas()
    assert _rows(feeds.payload_validation(spark, tables)) == sorted(
        map(repr, brute.validation(list(zip(pl.payload_id, pl.payload))))
    )


def test_late_payloads(spark, tables):
    pl = spark.read.parquet(f"{tables}/portfolio_payloads.parquet").toPandas()
    expected = brute.late(zip(pl.payload_id, pl.payload, pl.fetched_at))
    assert _rows(feeds.late_payloads(spark, tables)) == sorted(map(repr, expected))


def test_landing_events(spark, tables):
    ev = spark.read.parquet(f"{tables}/landing_events.parquet").toPandas()
    landed = brute.landed(zip(ev.event_id, ev.body))
    assert _rows(feeds.filter_landed_objects(spark, tables)) == sorted(map(repr, landed))
    assert _rows(feeds.trigger_decisions(spark, tables)) == sorted(map(repr, brute.decisions(zip(ev.event_id, ev.body))))
    assert _rows(feeds.landed_objects_by_day(spark, tables)) == sorted(map(repr, brute.by_day(landed)))


def test_ingest_counts_add_up(spark, tables):
    counts = feeds.ingest_counts(spark, tables).first()
    validation = feeds.payload_validation(spark, tables)
    assert counts["payloads"] == validation.count()
    assert counts["records"] == feeds.explode_payloads(spark, tables).count()
    assert counts["invalid_payloads"] == validation.where("status = 'invalid_json'").count()


def test_small_events(spark):
    # Made-up notification bodies: matches, near misses and malformed records.
    def body(*keys):
        recs = ",".join('{"s3": {"bucket": {"name": "b"}, "object": {"key": "%s"}}}' % k for k in keys)
        return '{"Records": [%s]}' % recs

    rows = [
        (1, body("data/x.parquet")),
        (2, body("data/x.csv", "data/d=1/x.parquet")),
        (3, body("Data/x.parquet", "data/x.PARQUET", "data/x.parquet.tmp", "scripts/x.parquet", "data/")),
        (4, '{"Records": []}'),
        (5, '{"test": true}'),
        (6, '{"Records": [{"s3": {"object": {"key": "a.csv"}}}, ' + body("data/y.parquet")[13:]),
        (7, body("data/z.parquet")[:-2] + ', {"s3": {}}]}'),
        (8, "{not json"),
    ]
    df = spark.createDataFrame(rows, "event_id bigint, body string")
    kept = {(r["event_id"], r["position"]) for r in events.filter_landed_objects(df).collect()}
    assert kept == {(1, 0), (2, 1), (6, 1), (7, 0)}
    got = {r["event_id"]: (r["status"], r["launched"], r["object_key"], r["records"])
           for r in events.trigger_decisions(df).collect()}
    assert got == {
        1: (200, True, "data/x.parquet", 1), 2: (200, True, "data/d=1/x.parquet", 2), 3: (200, False, None, 5),
        4: (200, False, None, 0), 5: (500, False, None, None), 6: (500, False, None, None),
        7: (200, True, "data/z.parquet", 2), 8: (500, False, None, None),
    }


def test_odd_records_spare_the_others(spark):
    # Made-up notifications that mix a matching record with odd ones.
    good = '{"s3": {"bucket": {"name": "b"}, "object": {"key": "data/x.parquet"}}}'
    rows = [(1, '{"Records": [%s, 5]}' % good), (2, '{"Records": ["x", %s]}' % good), (3, '{"Records": "[]"}'), (4, '{"Records": [{"s3": 1}, null]}')]
    df = spark.createDataFrame(rows, "event_id bigint, body string")
    got = {r["event_id"]: (r["status"], r["launched"], r["records"]) for r in events.trigger_decisions(df).collect()}
    assert got == {1: (200, True, 2), 2: (500, False, None), 3: (500, False, None), 4: (500, False, None)}
    assert sorted((r["event_id"], r["position"]) for r in events.filter_landed_objects(df).collect()) == [(1, 0), (2, 1)]
