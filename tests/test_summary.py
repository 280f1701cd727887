import datetime as dt

import pytest

from pregao.functions.calendar import run_calendar_columns
from pregao.operators.roles import Roles
from pregao.operators.summary import placeholder_summary, summarize_holdings

AS_OF = "2025-03-16 12:00:00"
# Invented holdings with the dirty number texts the feed carries.
GOLDEN_ROWS = [
    ("AAAA3", "ALFA", "ON", "1,500", "600.000.000"),
    ("AAAA3", "ALFA", "ON", "0,750", "500.000.000"),
    ("BBBB4", "BETA", "PN", "2,000", "1.000.000.000"),
    ("CCCC3", "GAMA", "ON", "1,000", "1.000.000"),
    ("DDDD11", "DELTA", "UNT", None, None),
    ("EEEE3", "EPSILON", "ON", "n/d", "n/d"),
    ("FFFF3", "ZETA", "ON", "1,250", "2.000,5"),
    ("FFFF3", "ZETA", "ON", "1.234,56", ""),
    (None, "ETA", "ON", "0,125", "1.000.001"),
]
EXPECTED = {
    "AAAA3": (2, 2.25, 1.125, 1.5, 0.75, 1.1e9, 5.5e8, "Alto", "Bilhões"),
    "BBBB4": (1, 2.0, 2.0, 2.0, 2.0, 1e9, 1e9, "Médio", "Milhões"),
    "CCCC3": (1, 1.0, 1.0, 1.0, 1.0, 1e6, 1e6, "Baixo", "Milhares"),
    "DDDD11": (1, 1.0, 1.0, 1.0, 1.0, 1000.0, 1000.0, "Baixo", "Milhares"),
    "EEEE3": (1, None, None, None, None, None, None, "Baixo", "Milhares"),
    "FFFF3": (2, 1.25, 1.25, 1.25, 1.25, 2000.5, 2000.5, "Médio", "Milhares"),
    None: (1, 0.125, 0.125, 0.125, 0.125, 1000001.0, 1000001.0, "Baixo", "Milhões"),
}


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN_ROWS, "cod string, asset string, type string, part string, theoricalQty string")


def test_golden_refinement(golden):
    out = summarize_holdings(golden, as_of=AS_OF)
    assert out.columns[:3] == ["cod", "nome_empresa", "tipo_acao"]
    assert len(out.columns) == 24
    got = {
        r["cod"]: (
            r["quantidade_registros"], r["peso_total_carteira"], r["peso_medio_carteira"], r["participacao_maxima"],
            r["participacao_minima"], r["quantidade_teorica_total"], r["quantidade_teorica_media"],
            r["classificacao_peso"], r["categoria_quantidade"],
        )
        for r in out.collect()
    }
    assert set(got) == set(EXPECTED)
    for cod, row in EXPECTED.items():
        assert got[cod] == pytest.approx(row), cod
    assert {r["segmento"] for r in out.collect()} == {"N/A"}
    assert {r["partition_acao"] for r in out.collect()} == set(EXPECTED)


def test_group_counts_sum_to_input(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/snapshot_rows.parquet")
    out = summarize_holdings(rows, as_of=AS_OF)
    assert out.agg({"quantidade_registros": "sum"}).first()[0] == rows.count()


def test_result_does_not_depend_on_partitioning(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/snapshot_rows.parquet")
    a = summarize_holdings(rows, as_of=AS_OF).drop("peso_medio_carteira", "quantidade_teorica_media")
    b = summarize_holdings(rows.repartition(5), as_of=AS_OF).drop("peso_medio_carteira", "quantidade_teorica_media")
    assert a.select("cod", "quantidade_registros", "participacao_maxima").exceptAll(
        b.select("cod", "quantidade_registros", "participacao_maxima")
    ).count() == 0


def test_legacy_renames(spark):
    df = spark.createDataFrame(
        [("ALFA", "ON", "Energia", 1.5, 10), ("ALFA", "ON", "Energia", float("nan"), None)],
        "acao string, tipo string, segmento string, peso double, qtd bigint",
    )
    out = summarize_holdings(df, as_of=AS_OF)
    assert out.columns[:3] == ["nome_empresa", "tipo_acao_original", "segmento"]
    assert "tipo_acao" not in out.columns and "cod" not in out.columns
    r = out.first()
    assert (r["peso_total_carteira"], r["quantidade_teorica_total"], r["partition_acao"]) == (1.5, 1010.0, "ALFA")


def test_given_roles_and_defaults(spark, golden):
    out = summarize_holdings(golden, as_of=AS_OF, roles=Roles("part", "theoricalQty", ("cod",)))
    assert out.columns[:3] == ["cod", "nome_empresa", "tipo_acao"]
    assert {(r["nome_empresa"], r["tipo_acao"]) for r in out.collect()} == {("EMPRESA_PADRAO", "TIPO_PADRAO")}


def test_no_columns_groups_everything(spark):
    df = spark.range(3).select()
    out = summarize_holdings(df, as_of=AS_OF)
    r = out.first()
    assert out.count() == 1 and r["quantidade_registros"] == 3 and r["partition_acao"] == "DEFAULT"


def test_errors_raise_unless_placeholder(spark, golden):
    bad = Roles("missing", None, ("cod",))
    with pytest.raises(Exception):
        summarize_holdings(golden, as_of=AS_OF, roles=bad)
    out = summarize_holdings(golden, as_of=AS_OF, roles=bad, on_error="placeholder")
    assert out.count() == len(GOLDEN_ROWS)


def test_placeholder(golden):
    out = placeholder_summary(golden, as_of=AS_OF)
    rows = out.collect()
    assert len(rows) == len(GOLDEN_ROWS)
    assert {(r["peso_total_carteira"], r["quantidade_registros"], r["quantidade_teorica_total"], r["segmento"],
             r["classificacao_peso"], r["categoria_quantidade"]) for r in rows} == {
        (1.0, 1, 1000.0, "N/A", "Baixo", "Milhares")}


@pytest.mark.parametrize(
    "as_of, weekday, epoch, expiry, offset",
    [
        ("2025-03-16 12:00:00", 1, 1742126400, dt.date(2025, 4, 15), 74),
        ("2024-12-31 23:59:59.9", 3, 1735689599, dt.date(2025, 1, 30), -1),
        ("2026-01-01 00:00:00", 5, 1767225600, dt.date(2026, 1, 31), 365),
    ],
)
def test_run_calendar(spark, as_of, weekday, epoch, expiry, offset):
    cols = run_calendar_columns(as_of)
    r = spark.range(1).select(*[c.alias(n) for n, c in cols.items()]).first()
    assert (r["dia_semana_processamento"], r["timestamp_unix"], r["data_vencimento_estimada"],
            r["dias_desde_inicio_ano"], r["diferenca_dias_processamento"]) == (weekday, epoch, expiry, offset, 0)
