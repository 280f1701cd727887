"""Raw and refined zones, the catalog table and restartable streams."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pregao.sources.raw import raw_schema, read_raw, read_raw_widened, write_raw
from pregao.streaming import events as event_streams

AS_OF = "2025-03-16 12:00:00"


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="zone-")


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/snapshot_rows.parquet")


def test_rerun_replaces_only_its_days(spark, rows, root):
    write_raw(rows, root)
    last = rows.agg(F.max("data_particao")).first()[0]
    rerun = rows.where((F.col("data_particao") == last) & F.col("cod").isNotNull())
    write_raw(rerun, root)
    write_raw(rows.where(F.lit(False)), root)
    back = read_raw(spark, root)
    assert dict(back.dtypes)["data_particao"] == "string"
    expected = rows.where(F.col("data_particao") != last).unionByName(rerun)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_recursive_read_keeps_day_text(spark, rows, root):
    write_raw(rows, f"{root}/batch=1/extra")
    with open(f"{root}/batch=1/readme.txt", "w") as fh:
        fh.write("ignored\n")
    back = read_raw(spark, root, recursive=True, schema=raw_schema(spark, f"{root}/batch=1/extra"))
    assert back.columns == rows.columns
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_mixed_writers_read_as_double(spark, root):
    a = spark.createDataFrame([("A3", 10, "2025-01-02")], "cod string, voltot bigint, data_particao string")
    b = spark.createDataFrame([("A3", 2.5, "2024-01-02")], "cod string, voltot double, data_particao string")
    write_raw(a, root)
    write_raw(b, root)
    back = read_raw_widened(spark, root, {"voltot": "double"})
    assert dict(back.dtypes)["voltot"] == "double"
    assert sorted(tuple(r) for r in back.collect()) == [("A3", 2.5, "2024-01-02"), ("A3", 10.0, "2025-01-02")]


def test_event_stream_replay_emits_once(spark, small_dir, root):
    events = spark.read.parquet(f"{small_dir}/landing_events.parquet")
    source, sink, ckpt = f"{root}/src", f"{root}/sink", f"{root}/ckpt"
    events.where(F.year("received_at") <= 2024).write.parquet(source, mode="append")
    event_streams.start_landing_filter(spark, source, sink, ckpt).awaitTermination()
    events.where(F.year("received_at") > 2024).write.parquet(source, mode="append")
    event_streams.start_landing_filter(spark, source, sink, ckpt).awaitTermination()
    event_streams.start_landing_filter(spark, source, sink, ckpt).awaitTermination()
    from pregao.operators.events import filter_landed_objects

    got = spark.read.parquet(sink)
    expected = filter_landed_objects(events)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
