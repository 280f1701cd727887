"""Response files, the quarantine of rejected responses, and landed files passed on once."""

import datetime as dt
import random
from pregao.sources.responses import read_response_files
from pregao.streaming import landings


def test_bad_files_are_reported_and_spare_the_others(spark, tmp_path):
    # Made-up response files, some of them damaged.
    files = {
        "1": b'{"results": [{"cod": "A3", "part": 1.50}, {"part": null, "cod": "B3", "other": 1}]}', "2": b"{", "3": b"\xff\xfe",
        "4": b'{"results": []}', "5": b"",
    }
    for name, body in files.items():
        (tmp_path / name).write_bytes(body)
    got = sorted((r["file"][-1], r["status"], r["position"], r["cod"], r["part"]) for r in read_response_files(spark, str(tmp_path)).collect())
    assert got == [
        ("1", "ok", 0, "A3", "1.50"), ("1", "ok", 1, "B3", None), ("2", "invalid_json", None, None, None),
        ("3", "invalid_json", None, None, None), ("4", "empty_results", None, None, None), ("5", "invalid_json", None, None, None),
    ]


def test_landed_files_pass_once_in_any_order(spark, tmp_path):
    # Made-up notifications: every file is announced up to four times, some of them too late.
    random.seed(15)
    start, rows, expected = dt.datetime(2025, 1, 1), [], set()
    for k in range(60):
        event = start + dt.timedelta(hours=7 * k)
        body = '{"Records": [{"eventTime": "%sZ", "s3": {"bucket": {"name": "b"}, "object": {"key": "data/%d.parquet"%s}}}, 5]}'
        for _ in range(random.randint(1, 4)):
            days = random.choice([0, 3, 7, 8])
            rows.append((len(rows), event + dt.timedelta(days=days), body % (event.isoformat(), k, ', "sequencer": "S"' if k % 2 else "")))
            if days <= 7:
                expected.add((f"data/{k}.parquet", "S" if k % 2 else None, event))
    rows.append((999, start, '{"Records": [{"eventTime": "soon", "s3": {"object": {"key": "data/x.parquet"}}}]}'))
    random.shuffle(rows)
    paths = [str(tmp_path / x) for x in ("source", "passed", "late", "checkpoint")]
    for part in (rows[:40], rows[40:], rows[:10]):
        spark.createDataFrame(part, "event_id long, received_at timestamp, body string").coalesce(1).write.mode("append").parquet(paths[0])
        landings.start_new_objects(spark, *paths).awaitTermination()
    got = [(r["object_key"], r["sequencer"], r["event_time"]) for r in landings.read_new_objects(spark, paths[1]).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert 999 in {r["event_id"] for r in spark.read.parquet(paths[2]).collect()}
    # A batch that runs again leaves what it left before.
    source = spark.read.parquet(paths[0])
    landings._pass_on(paths[1], paths[2], 7)(source, 1)
    assert {(r["object_key"], r["sequencer"], r["event_time"]) for r in landings.read_new_objects(spark, paths[1]).collect()} == expected
