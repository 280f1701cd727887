"""Spans of days answered from stored sketches, within their stated errors."""

import bisect
import datetime as dt
import math

from pyspark.sql import functions as F

from pregao.functions.numbers import parse_weight
from pregao.plans import profiles


def test_trailing_profile(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/snapshot_rows.parquet").select("data_particao", "cod", parse_weight("part").alias("w")).collect()
    found = profiles.approx_trailing_profile(spark, small_dir).collect()
    assert len(found) == len({r["data_particao"] for r in rows})
    for r in found:
        last = dt.date.fromisoformat(r["data_particao"])
        span = [x for x in rows if 0 <= (last - dt.date.fromisoformat(x["data_particao"])).days < 30]
        weights, tickers = sorted(x["w"] for x in span if x["w"] is not None), {x["cod"] for x in span} - {None}
        assert r["n"] == len(weights) and abs(r["tickers"] - len(tickers)) <= 0.05 * len(tickers)
        for p, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            low, high = bisect.bisect_left(weights, value) + 1, bisect.bisect_right(weights, value)
            assert low <= high and low - 0.01 * len(weights) <= math.ceil(p * len(weights)) <= high + 0.01 * len(weights)


def test_a_day_without_weights(spark, tmp_path):
    rows = spark.createDataFrame([("A3", "n/d", "2025-01-02"), ("A3", "2,0", "2025-02-20")], "cod string, part string, data_particao string")
    rows.write.partitionBy("data_particao").parquet(f"{tmp_path}/raw")
    profiles.store_daily_profiles(spark, f"{tmp_path}/raw", f"{tmp_path}/p")
    profiles.store_daily_profiles(spark, f"{tmp_path}/raw", f"{tmp_path}/p", ["2025-02-20"])
    got = profiles.trailing_profile(spark, f"{tmp_path}/p").orderBy("data_particao").collect()
    assert [tuple(r) for r in got] == [("2025-01-02", 0, 1.0, None, None), ("2025-02-20", 1, 1.0, 2.0, 2.0)]
