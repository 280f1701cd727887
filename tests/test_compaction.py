"""Merging day folders keeps every row, also when a run stops half-way."""

import glob
import os
import shutil

import pytest

from pregao.sources import compaction
from pregao.sources.raw import append_raw, read_raw

DAYS = ("2025-01-02", "2025-01-03", "2025-01-06")


@pytest.fixture
def zone(spark, tmp_path):
    """Three days; all but the last have three files, with repeated rows."""
    path = str(tmp_path / "raw")
    for batch in range(3):
        rows = [(f"T{n % 4}", d) for n in range(20) for d in (DAYS if batch == 0 else DAYS[:2])]
        append_raw(spark.createDataFrame(rows, "cod string, data_particao string").coalesce(1), path)
    return path, str(tmp_path / "journal")


def _rows(spark, path):
    return sorted(tuple(r) for r in read_raw(spark, path).collect())


def _files(path):
    return sorted(glob.glob(f"{path}/*/*.parquet"))


def test_one_file_a_day_and_nothing_to_do_again(spark, zone):
    path, journal = zone
    rows, untouched = _rows(spark, path), glob.glob(f"{path}/data_particao={DAYS[2]}/*.parquet")
    assert len(_files(path)) == 7
    assert compaction.compact_raw(spark, path, journal) == list(DAYS[:2])
    files = _files(path)
    assert len(files) == 3 and set(untouched) < set(files) and _rows(spark, path) == rows
    assert compaction.compact_raw(spark, path, journal) == [] and _files(path) == files


def test_large_days_keep_several_files(spark, zone):
    path, journal = zone
    rows = _rows(spark, path)
    compaction.compact_raw(spark, path, journal, most_bytes=400)
    assert _rows(spark, path) == rows


@pytest.mark.parametrize("lost", ["nothing", "one file", "a folder", "one folder is done"])
def test_a_stopped_run_is_completed(spark, zone, monkeypatch, lost):
    path, journal = zone
    rows, write, calls = _rows(spark, path), compaction._write_days, []

    def stop_while_replacing(frame, target, parts, name, *more):
        calls.append(name)
        if not name.startswith("merged"):
            return write(frame, target, parts, name, *more)
        if lost == "one folder is done":
            write(frame.where(f"data_particao = '{DAYS[0]}'"), target, parts, name, *more)
        if lost in ("a folder", "one folder is done"):
            shutil.rmtree(f"{path}/data_particao={DAYS[1]}")
        if lost == "one file":
            os.remove(glob.glob(f"{path}/data_particao={DAYS[1]}/*.parquet")[0])
        raise RuntimeError("stopped")

    monkeypatch.setattr(compaction, "_write_days", stop_while_replacing)
    with pytest.raises(RuntimeError):
        compaction.compact_raw(spark, path, journal)
    monkeypatch.setattr(compaction, "_write_days", write)
    compaction.compact_raw(spark, path, journal)
    assert len(calls) == 2 and _rows(spark, path) == rows and len(_files(path)) == 3
    assert compaction.complete_unfinished(spark, path, journal) == []


def test_days_written_meanwhile_are_named(spark, zone, monkeypatch):
    path, journal = zone
    write = compaction._write_days

    def lose_a_day(frame, target, parts, name, *more):
        if name.startswith("merged"):
            shutil.rmtree(f"{path}/data_particao={DAYS[1]}")
            raise RuntimeError("stopped")
        write(frame, target, parts, name, *more)

    monkeypatch.setattr(compaction, "_write_days", lose_a_day)
    with pytest.raises(RuntimeError):
        compaction.compact_raw(spark, path, journal)
    append_raw(spark.createDataFrame([("NEW", DAYS[1])], "cod string, data_particao string"), path)
    with pytest.raises(ValueError, match=DAYS[1]):
        compaction.compact_raw(spark, path, journal)
