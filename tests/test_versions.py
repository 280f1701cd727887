"""Readers of a published table see whole runs only, at any moment."""

import uuid

import pytest

from pregao.sources import versions


def _run(spark, day, *tickers):
    return spark.createDataFrame([(t, 1) for t in tickers], "cod string, n int").selectExpr("cod", "n", f"DATE '{day}' AS partition_date", "cod AS partition_acao")


def test_failed_runs_never_show(spark, tmp_path, monkeypatch):
    root, table = str(tmp_path), f"t_{uuid.uuid4().hex}"
    seen = lambda: sorted((str(r["partition_date"]), r["cod"]) for r in spark.table(table).collect())
    first = [("2025-03-16", "A3"), ("2025-03-16", "B3")]
    versions.publish_run(spark, _run(spark, "2025-03-16", "A3", "B3"), root, table)
    assert seen() == first
    running = spark.table(table)
    write = versions.write_run

    def half(refined, root, run):
        write(refined.limit(1), root, run)
        assert seen() == first
        raise RuntimeError("stopped")

    monkeypatch.setattr(versions, "write_run", half)
    with pytest.raises(RuntimeError):
        versions.publish_run(spark, _run(spark, "2025-03-17", "A3", "C3"), root, table)
    assert seen() == first
    monkeypatch.setattr(versions, "write_run", write)
    versions.publish_run(spark, _run(spark, "2025-03-17", "A3", "C3"), root, table)
    assert seen() == [*first, ("2025-03-17", "A3"), ("2025-03-17", "C3")]
    assert running.count() == 2 and len(versions.published_runs(spark, table)) == 2
    assert spark.table(table).columns == ["cod", "n", "partition_date", "partition_acao"]


def test_catalog_errors_are_raised(spark, tmp_path):
    with pytest.raises(Exception):
        versions.publish_run(spark, _run(spark, "2025-03-16", "A3"), str(tmp_path), "no_such_database.t")
