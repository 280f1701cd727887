"""Half-written days, files of unlike shape, and bodies that are not quite JSON."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pregao.functions import json_text
from pregao.functions.json_text import parse_strict
from pregao.sources.raw import read_raw, read_raw_widened, write_raw


@pytest.fixture()
def two_tickers(spark):
    rows = [("S", t, "N", "ON", "1,5", "1,5", "600.000", d) for d in ("2025-01-02", "2025-01-03") for t in ("AAAA3", "BBBB3")]
    return spark.createDataFrame(rows, "segment string, cod string, asset string, type string, part string, partAcum string, theoricalQty string, data_particao string")


def test_column_of_some_days_is_kept(spark, two_tickers, tmp_path):
    write_raw(two_tickers.filter("data_particao = '2025-01-02'"), str(tmp_path))
    write_raw(two_tickers.filter("data_particao = '2025-01-03'").withColumn("reductor", F.lit("9")), str(tmp_path))
    assert sorted(r["reductor"] or "" for r in read_raw(spark, str(tmp_path)).collect()) == ["", "", "9", "9"]


def test_day_of_deeper_files(spark, two_tickers, tmp_path):
    two_tickers.withColumn("ingest_batch", F.lit(1)).write.partitionBy("data_particao", "ingest_batch").parquet(str(tmp_path / "deep"))
    back = read_raw(spark, str(tmp_path / "deep"), recursive=True)
    assert back.groupBy("data_particao").count().filter("data_particao is not null").count() == 2


def test_two_types_in_one_day(spark, tmp_path):
    for kind in ("bigint", "double"):
        spark.sql(f"SELECT CAST(5 AS {kind}) q, '2025-01-02' data_particao").write.mode("append").partitionBy("data_particao").parquet(str(tmp_path / "mixed"))
    assert [r["q"] for r in read_raw_widened(spark, str(tmp_path / "mixed"), {"q": "double"}).collect()] == [5.0, 5.0]


def test_small_days_are_one_file(spark, two_tickers, tmp_path):
    write_raw(two_tickers.repartition(8), str(tmp_path))
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


@pytest.mark.parametrize("body", ['{"a": 1} junk', "{'a': 1}", '{"a": NaN}', '{"a"', "", None])
def test_bodies_that_are_not_json(body):
    assert parse_strict(body) == (False, None)


def test_numbers_keep_their_text():
    assert parse_strict('{"a": [0.0005, 12345678.5, 1.50, 1e3, 7], "b": null}')[1] == {"a": ["0.0005", "12345678.5", "1.50", "1e3", "7"], "b": None}
    assert parse_strict("[]") == (True, [])


def test_bodies_are_parsed_in_pieces(spark):
    # Made-up responses of 10,000 characters and more.
    body = '{"header": {"date": "%s"}, "results": [{"cod": "AAAA3"}, null]}'
    bodies = [body % (str(k) + "x" * 10_000) for k in range(300)] + [None, "{"]
    pieces = list(json_text._response.func(iter([pa.array(bodies)])))
    assert len(pieces) > 2 and max(map(len, pieces)) <= 100
    assert [x for p in pieces for x in p.to_pylist()] == pa.array(map(json_text.parse_response, bodies), json_text._RESPONSE).to_pylist()
    rows = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "id int, body string").coalesce(1)
    got = rows.select("id", json_text.response("body").getField("header").getItem("date").alias("date")).collect()
    assert all((r["date"] or "").rstrip("x") == (str(r["id"]) if r["id"] < 300 else "") for r in got) and len(got) == 302
