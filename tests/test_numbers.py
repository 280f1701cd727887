import pytest
from pyspark.sql import functions as F

from pregao.functions.numbers import coerce_number, parse_quantity, parse_weight

# Hand-written number texts in the feeds' formats, with the value each parser gives.
CASES = [
    # text, weight, quantity, plain coercion
    (None, 1.0, 1000.0, None),
    ("2,500", 2.5, 2.5, None),
    ("3.5", 3.5, 35.0, 3.5),
    ("1.234,56", None, 1234.56, None),
    ("4.394.835.131", None, 4394835131.0, None),
    (" 12,5 %", 12.5, None, None),
    ("R$ -1,5", -1.5, None, None),
    (" 12 ", 12.0, 12.0, 12.0),
    ("1e3", 13.0, 1000.0, 1000.0),
    ("", None, None, None),
    ("abc", None, None, None),
    ("1,2,3", None, None, None),
    ("2025-01-15", None, None, None),
    ("NaN", None, None, None),
    ("n/d", None, None, None),
    ("-", None, None, None),
    ("0,000", 0.0, 0.0, None),
    ("-0,010", -0.01, -0.01, None),
    ("600.000.000", None, 6e8, None),
    ("1500.0", 1500.0, 15000.0, 1500.0),
    ("12345678.0", 12345678.0, 123456780.0, 12345678.0),
    ("1d", 1.0, None, None),
    ("Infinity", None, None, None),
    ("1e999", 1999.0, None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, t string")
    rows = df.select(
        "i", parse_weight("t").alias("w"), parse_quantity("t").alias("q"), coerce_number("t").alias("p")
    ).collect()
    return {r["i"]: (r["w"], r["q"], r["p"]) for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_number_rules(parsed, i):
    text, weight, quantity, plain = CASES[i]
    assert parsed[i] == pytest.approx((weight, quantity, plain), nan_ok=False), text


def test_defaults_are_configurable(spark):
    row = spark.range(1).select(
        parse_weight(F.lit(None).cast("string"), default=None).alias("w"),
        parse_quantity(F.lit(None).cast("string"), default=5.0).alias("q"),
    ).first()
    assert row["w"] is None and row["q"] == 5.0


def test_brazilian_formatting_round_trips(spark):
    # Values formatted with ',' decimals and '.' thousands read back exactly.
    values = [0, 1, 999, 1000, 123456789, 4394835131]
    texts = [f"{v:,}".replace(",", ".") for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_quantity("t")).collect()]
    assert got == [float(v) for v in values]
    weights = [f"{v / 1000:.3f}".replace(".", ",") for v in values[:4]]
    df = spark.createDataFrame([(t,) for t in weights], "t string")
    got = [r[0] for r in df.select(parse_weight("t")).collect()]
    assert got == pytest.approx([v / 1000 for v in values[:4]])
