"""Late batches: each counts once, and earlier figures stay as they were."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pregao.operators.roles import Roles, detect_roles
from pregao.operators.summary import summarize_holdings
from pregao.plans import ledger

COLUMNS = "segment string, cod string, asset string, type string, part string, theoricalQty string, data_processamento timestamp_ntz, data_particao string"


def _rows(spark, *rows):
    """(ticker, weight, filing day, day of arrival)"""
    return spark.createDataFrame([("S", c, "N", None, w, "600.000", dt.datetime.fromisoformat(f"{a} 20:00:00"), d) for c, w, d, a in rows], COLUMNS)


def _known(spark, path, **more):
    rows = ledger.read_known(spark, path, **more).collect()
    return sorted((r["data_particao"], r["cod"], str(r["known_from"]), str(r["known_until"]), r["quantidade_registros"], r["peso_total_carteira"]) for r in rows)


FIRST = [("A3", "1,0", "2025-01-02", "2025-01-02"), ("A3", "1,0", "2025-01-02", "2025-01-02"), ("B3", "2,0", "2025-01-03", "2025-01-03")]
LATE = [("A3", "0,5", "2025-01-02", "2025-01-05")]
LATER = [("A3", "0,25", "2025-01-02", "2025-01-07"), ("C3", "1,0", "2025-01-02", "2025-01-07")]
EXPECTED = [
    ("2025-01-02", "A3", "2025-01-02", "2025-01-05", 2, 2.0), ("2025-01-02", "A3", "2025-01-05", "2025-01-07", 3, 2.5),
    ("2025-01-02", "A3", "2025-01-07", "None", 4, 2.75), ("2025-01-02", "C3", "2025-01-07", "None", 1, 1.0),
    ("2025-01-03", "B3", "2025-01-03", "None", 1, 2.0),
]


def test_every_late_batch_counts_once(spark, tmp_path):
    path = str(tmp_path)
    assert len(ledger.file_batches(spark, _rows(spark, *FIRST), path)) == 2
    assert ledger.file_batches(spark, _rows(spark, *LATE), path) == [dt.date(2025, 1, 5)]
    assert ledger.file_batches(spark, _rows(spark, *LATE), path) == []
    assert ledger.file_batches(spark, _rows(spark, *LATE, *LATER), path) == [dt.date(2025, 1, 7)]
    assert _known(spark, path) == EXPECTED
    assert [r[:2] + r[4:] for r in _known(spark, path, as_of="2025-01-06")] == [("2025-01-02", "A3", 3, 2.5), ("2025-01-03", "B3", 1, 2.0)]


@pytest.mark.parametrize("step", ["totals", "known", "batches"])
def test_a_failed_batch_is_delivered_again(spark, tmp_path, monkeypatch, step):
    path, replace = str(tmp_path), ledger._replace
    ledger.file_batches(spark, _rows(spark, *FIRST), path)

    def fail_after(df, target, *keys):
        replace(df, target, *keys)
        if target.endswith(step) and step != "batches" or target.endswith("known") and step == "batches":
            raise RuntimeError("stopped")

    monkeypatch.setattr(ledger, "_replace", fail_after)
    with pytest.raises(RuntimeError):
        ledger.file_batches(spark, _rows(spark, *LATE), path)
    monkeypatch.setattr(ledger, "_replace", replace)
    ledger.file_batches(spark, _rows(spark, *LATE), path)
    ledger.file_batches(spark, _rows(spark, *LATER), path)
    assert _known(spark, path) == EXPECTED


def test_latest_figures_equal_a_refinement_of_all_rows(spark, tmp_path, small_dir):
    rows = spark.read.parquet(f"{small_dir}/snapshot_rows.parquet")
    early = ledger.arrival_date() <= F.lit("2024-01-20").cast("date")
    for part in (early, ~early):
        ledger.file_batches(spark, rows.where(part), str(tmp_path))
    latest = ledger.read_known(spark, str(tmp_path)).where("known_until IS NULL")
    roles = detect_roles(rows.schema)
    whole = summarize_holdings(rows, "2025-01-01 00:00:00", Roles(roles.weight, roles.quantity, ("data_particao", *roles.keys)))
    view = lambda df: sorted(
        (str(r["data_particao"]), str(r["cod"]), str(r["nome_empresa"]), str(r["tipo_acao"]), r["quantidade_registros"], r["segmento"], round(r["peso_total_carteira"] or 0, 6))
        for r in df.collect()
    )
    assert view(latest) == view(whole)
