"""Feeds of other shapes: published under their own keys, ingested with prices, reconciled with notifications."""

import json

from pregao.operators.events import landing_reconciliation
from pregao.plans import refinement, zones


def test_legacy_feed_keeps_its_columns_and_groups(spark, small_dir):
    table, expected = zones.publish_legacy_feed(spark, small_dir), refinement.refine_legacy_feed(spark, small_dir)
    assert table.columns == expected.columns and "cod" not in table.columns
    a, b = table.drop("partition_acao"), expected.drop("partition_acao")
    keys = ["nome_empresa", "tipo_acao_original", "segmento", "quantidade_registros"]
    assert a.count() == b.count() and a.select(keys).exceptAll(b.select(keys)).count() == 0
    changed = table.where("octet_length(nome_empresa) < 70 AND NOT partition_acao <=> nullif(nome_empresa, '')")
    assert changed.count() == 0


def test_quotes_keep_text_and_turn_prices_into_numbers(spark, small_dir):
    def refuse(constant):
        raise ValueError(constant)

    expected = []
    for row in spark.read.parquet(f"{small_dir}/quote_payloads.parquet").collect():
        try:
            body = json.loads(row["payload"], parse_float=str, parse_int=str, parse_constant=refuse)
        except (TypeError, ValueError):
            continue
        records = (body.get("results") if isinstance(body, dict) else None) or []
        expected += [tuple(r.get(k) for k in ("cod", "asset", "part", "theoricalQty")) for r in records]
    got = zones.ingest_quote_payloads(spark, small_dir)
    assert {t for c, t in got.dtypes if c.startswith("prc") or c == "voltot"} == {"double"}
    rows = [tuple(r) for r in got.select("cod", "asset", "part", "theoricalQty").collect()]
    assert sorted(map(repr, rows)) == sorted(map(repr, expected)) and rows


def test_reconciliation_names_each_gap(spark):
    key = "data/data_particao={}/a.parquet"
    matched = spark.createDataFrame(
        [("b", key.format("2025-01-02")), ("b", key.format("2025-01-02")), ("c", key.format("2025-01-02")), ("b", key.format("2025-01-03")), ("b", "data/a.parquet")],
        "bucket string, object_key string",
    )
    rows = spark.createDataFrame([("2025-01-02",), ("2025-01-02",), ("2025-01-06",), (None,)], "data_particao string")
    got = {tuple(r) for r in landing_reconciliation(matched, rows).collect()}
    assert got == {("2025-01-02", 2, 2, "complete"), ("2025-01-03", 1, 0, "no_rows"), ("2025-01-06", 0, 1, "not_notified"), (None, 0, 1, "not_notified")}
