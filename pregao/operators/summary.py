"""Per-holding summary: the refinement job's one aggregation.

The plan is a projection (parse weight and quantity), a hash aggregation by key
and segment with map-side partial aggregation, a small one that merges its
totals by key, then a projection that renames, adds the run calendar and
classes. Only the key, weight, quantity and segment columns reach the scan. A
hot key costs nothing extra: partial aggregation collapses it to one row per
map task and segment before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pregao.functions.calendar import run_calendar_columns
from pregao.functions.classes import classify_quantity, classify_weight
from pregao.functions.numbers import (
    DEFAULT_QUANTITY,
    DEFAULT_WEIGHT,
    quantity_value,
    weight_value,
)
from pregao.operators.roles import DEFAULT_GROUP, Roles, detect_roles

DEFAULT_COMPANY = "EMPRESA_PADRAO"
DEFAULT_SHARE_TYPE = "TIPO_PADRAO"
NO_SEGMENT = "N/A"

MEASURES = (
    "peso_total_carteira",
    "peso_medio_carteira",
    "quantidade_registros",
    "participacao_maxima",
    "participacao_minima",
    "quantidade_teorica_total",
    "quantidade_teorica_media",
)


SEGMENT = "__segment"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def key_renames(keys: tuple[str, ...]) -> tuple[dict[str, str], dict[str, Column]]:
    """Renames of the key columns and the default columns added after them.

    ``asset`` (else ``acao``) becomes ``nome_empresa``; ``type`` becomes
    ``tipo_acao``, else ``tipo`` becomes ``tipo_acao_original``. Without a
    company or share-type key, constant columns stand in.
    """
    renames: dict[str, str] = {}
    added: dict[str, Column] = {}
    if "asset" in keys:
        renames["asset"] = "nome_empresa"
    elif "acao" in keys:
        renames["acao"] = "nome_empresa"
    else:
        added["nome_empresa"] = F.lit(DEFAULT_COMPANY)
    if "type" in keys:
        renames["type"] = "tipo_acao"
    elif "tipo" in keys:
        renames["tipo"] = "tipo_acao_original"
    else:
        added["tipo_acao"] = F.lit(DEFAULT_SHARE_TYPE)
    return renames, added


def _partition_source(keys: tuple[str, ...], renames: dict[str, str]) -> str:
    """The ticker partition follows ``cod``, else the first key after renames."""
    source = "cod" if "cod" in keys else keys[0]
    return renames.get(source, source)


def _finish(
    grouped: DataFrame,
    keys: tuple[str, ...],
    measure_cols: list[str],
    as_of: str | dt.datetime | Column | None,
) -> DataFrame:
    """Rename keys, add defaults, calendar, classes and partition columns, in order."""
    renames, added = key_renames(keys)
    out_keys = [_q(k).alias(renames.get(k, k)) for k in keys]
    calendar = run_calendar_columns(as_of)
    part_src = _partition_source(keys, renames)
    projected = grouped.select(
        *out_keys,
        *[c.alias(n) for n, c in added.items()],
        *[_q(m) for m in measure_cols],
        *[c.alias(n) for n, c in calendar.items()],
        classify_weight("peso_total_carteira").alias("classificacao_peso"),
        classify_quantity("quantidade_teorica_total").alias("categoria_quantidade"),
        F.to_date(calendar["data_processamento"]).alias("partition_date"),
        _q(part_src).cast("string").alias("partition_acao"),
    )
    return projected


def _prepare(df: DataFrame, roles: Roles | None) -> tuple[DataFrame, tuple[str, ...], bool]:
    roles = roles or detect_roles(df.schema)
    types = {f.name: f.dataType for f in df.schema.fields}
    keys = roles.keys
    if not keys:
        df = df.withColumn(DEFAULT_GROUP, F.lit("DEFAULT"))
        keys = (DEFAULT_GROUP,)
    w = weight_value(roles.weight, types[roles.weight]) if roles.weight else F.lit(DEFAULT_WEIGHT)
    q = quantity_value(roles.quantity, types[roles.quantity]) if roles.quantity else F.lit(DEFAULT_QUANTITY)
    has_segment = "segment" in types and "segmento" not in keys
    cols = [_q(k) for k in keys] + [w.alias("__w"), q.alias("__q")]
    if has_segment:
        cols.append(F.col("segment").cast("string").alias("__segment"))
    return df.select(*cols), keys, has_segment


def _totals(prepared: DataFrame, keys: tuple[str, ...], has_segment: bool) -> DataFrame:
    by = [*keys, SEGMENT] if has_segment else list(keys)
    return prepared.groupBy(*map(_q, by)).agg(
        F.sum("__w").alias("__w_sum"), F.count("__w").alias("__w_n"), F.max("__w").alias("__w_max"), F.min("__w").alias("__w_min"),
        F.sum("__q").alias("__q_sum"), F.count("__q").alias("__q_n"), F.count(F.lit(1)).alias("__n"),
    )


def holding_totals(df: DataFrame, by: tuple[str, ...] = (), roles: Roles | None = None) -> DataFrame:
    """Totals that :func:`merge_totals` can add up later, per ``by``, group key and segment.

    Rows collapse in a hash aggregation over fixed-width values, so no input
    row is sorted, and the totals of any number of parts can be merged.
    """
    roles = roles or detect_roles(df.schema)
    prepared, keys, has_segment = _prepare(df, Roles(roles.weight, roles.quantity, (*by, *roles.keys)))
    return _totals(prepared, keys, has_segment)


def merge_totals(totals: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The measures of each group from stored totals; also its smallest segment where totals have one.

    Means are over all rows that had a value, not means of means.
    """
    mean = lambda total, n: F.sum(total) / F.nullif(F.sum(n), F.lit(0))
    measures = (
        F.sum("__w_sum"), mean("__w_sum", "__w_n"), F.sum("__n"), F.max("__w_max"), F.min("__w_min"),
        F.sum("__q_sum"), mean("__q_sum", "__q_n"),
    )
    segment = [F.min(SEGMENT).alias(SEGMENT)] if SEGMENT in totals.columns else []
    return totals.groupBy(*map(_q, keys)).agg(*(m.alias(name) for name, m in zip(MEASURES, measures)), *segment)


def summarize_holdings(
    df: DataFrame,
    as_of: str | dt.datetime | Column | None = None,
    roles: Roles | None = None,
    on_error: str = "raise",
) -> DataFrame:
    """Refine snapshot rows into the refined 24-column schema, one row per group.

    ``roles`` overrides detection (weight, quantity, keys). NULL keys form
    groups; every row counts. Weight and quantity measures skip NULLs, so an
    all-NULL group gives NULL. ``segmento`` is the smallest segment of the
    group (``'N/A'`` when the input has no ``segment`` column; omitted when
    ``segmento`` is itself a key). With ``on_error='placeholder'`` a failure
    while building the plan falls back to :func:`placeholder_summary`.
    """
    if on_error not in ("raise", "placeholder"):
        raise ValueError("on_error must be 'raise' or 'placeholder'")
    try:
        prepared, keys, has_segment = _prepare(df, roles)
        grouped = merge_totals(_totals(prepared, keys, has_segment), keys)
        if "segmento" in keys:
            return _finish(grouped, keys, list(MEASURES), as_of)
        segment = F.col(SEGMENT) if has_segment else F.lit(NO_SEGMENT)
        return _finish(grouped.withColumn("segmento", segment), keys, [*MEASURES, "segmento"], as_of)
    except (AnalysisException, KeyError, TypeError):
        if on_error == "raise":
            raise
        return placeholder_summary(df, as_of=as_of, roles=roles)


def placeholder_summary(
    df: DataFrame,
    as_of: str | dt.datetime | Column | None = None,
    roles: Roles | None = None,
) -> DataFrame:
    """Opt-in fallback: the refined columns with constant measures, one row per input row.

    Weight measures are 1.0, the count 1, quantity measures 1000.0 and the
    segment ``'N/A'``; no shuffle happens.
    """
    roles = roles or detect_roles(df.schema)
    keys = roles.keys
    if not keys:
        df = df.withColumn(DEFAULT_GROUP, F.lit("DEFAULT"))
        keys = (DEFAULT_GROUP,)
    constants = df.select(
        *[_q(k) for k in keys],
        F.lit(DEFAULT_WEIGHT).alias("peso_total_carteira"),
        F.lit(DEFAULT_WEIGHT).alias("peso_medio_carteira"),
        F.lit(1).cast("bigint").alias("quantidade_registros"),
        F.lit(DEFAULT_WEIGHT).alias("participacao_maxima"),
        F.lit(DEFAULT_WEIGHT).alias("participacao_minima"),
        F.lit(DEFAULT_QUANTITY).alias("quantidade_teorica_total"),
        F.lit(DEFAULT_QUANTITY).alias("quantidade_teorica_media"),
        F.lit(NO_SEGMENT).alias("segmento"),
    )
    return _finish(constants, keys, list(MEASURES) + ["segmento"], as_of)
