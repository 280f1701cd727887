import pytest

from pregao.operators.roles import Roles, detect_roles

SNAPSHOT = ["segment", "cod", "asset", "type", "part", "partAcum", "theoricalQty", "data_processamento", "data_particao"]


@pytest.mark.parametrize(
    "columns, expected",
    [
        (SNAPSHOT, Roles("part", "theoricalQty", ("cod", "asset", "type"))),
        (["cod", "partAcum", "part", "qty"], Roles("partAcum", "qty", ("cod",))),
        (["cod", "prcAbert", "voltot"], Roles("prcAbert", "voltot", ("cod",))),
        (["cod", "prcAbert", "voltot", "data_processamento", "data_particao"], Roles("prcAbert", "voltot", ("cod",))),
        (["acao", "tipo", "peso", "qtd"], Roles("peso", "qtd", ("acao", "tipo"))),
        (["cod", "asset", "acao", "type", "part", "qty"], Roles("part", "qty", ("cod", "asset", "acao"))),
        (["cod", "segmento", "part", "qty"], Roles("part", "qty", ("cod", "segmento"))),
        (["COD", "Part", "QTY"], Roles("Part", "QTY", ("COD", "Part"))),
        (["cod", "part_qty"], Roles("part_qty", None, ("cod",))),
        (["a", "b", "c"], Roles("a", "b", ("a", "b"))),
        (["x"], Roles("x", None, ("x",))),
        ([], Roles(None, None, ())),
        (
            ["acao", "tipo", "segmento", "peso", "qtd", "data_particao"],
            Roles("peso", "qtd", ("acao", "tipo", "segmento")),
        ),
    ],
)
def test_detect_roles(columns, expected):
    assert detect_roles(columns) == expected


def test_feed_tables(spark, small_dir):
    from pregao.plans.refinement import detect_table_roles

    got = {r["table_name"]: (r["weight_column"], r["quantity_column"], r["group_keys"])
           for r in detect_table_roles(spark, small_dir).collect()}
    assert got["snapshot_rows"] == ("part", "theoricalQty", ["cod", "asset", "type"])
    assert got["price_rows"] == ("prcAbert", "voltot", ["cod"])
    assert got["legacy_snapshot_rows"] == ("peso", "qtd", ["acao", "tipo", "segmento"])
