"""DuckDB renderings of the number rules, used to state what queries return.

These build the DuckDB statements that tests run over the same tables,
as an independent statement of each query's result.
"""

from __future__ import annotations

_WEIGHT_TEXT = r"-?([0-9]+\.?[0-9]*|\.[0-9]+)"
_PLAIN_NUMBER = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"


def weight_sql(col: str, default: str = "1.0") -> str:
    """Brazilian weight text to DOUBLE, NULL giving ``default``."""
    cleaned = f"regexp_replace(replace({col}, ',', '.'), '[^0-9.\\-]', '', 'g')"
    return (
        f"(CASE WHEN {col} IS NULL THEN {default}::DOUBLE "
        f"WHEN regexp_full_match({cleaned}, '{_WEIGHT_TEXT}') THEN TRY_CAST({cleaned} AS DOUBLE) END)"
    )


def plain_number_sql(text: str) -> str:
    """Dot-decimal text to DOUBLE; anything else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({text}, '{_PLAIN_NUMBER}') "
        f"AND isfinite(TRY_CAST(trim({text}, ' \t') AS DOUBLE)) "
        f"THEN TRY_CAST(trim({text}, ' \t') AS DOUBLE) END)"
    )


def quantity_sql(col: str, default: str = "1000.0") -> str:
    """Brazilian quantity text to DOUBLE, NULL giving ``default``."""
    cleaned = f"replace(replace({col}, '.', ''), ',', '.')"
    return f"(CASE WHEN {col} IS NULL THEN {default}::DOUBLE ELSE {plain_number_sql(cleaned)} END)"


def weight_class_sql(col: str) -> str:
    return f"(CASE WHEN {col} > 2.0 THEN 'Alto' WHEN {col} > 1.0 THEN 'Médio' ELSE 'Baixo' END)"


def quantity_class_sql(col: str) -> str:
    return f"(CASE WHEN {col} > 1e9 THEN 'Bilhões' WHEN {col} > 1e6 THEN 'Milhões' ELSE 'Milhares' END)"


def calendar_sql(ts: str) -> str:
    """The nine run-calendar columns for a UTC wall-clock timestamp literal or column."""
    return f"""
    {ts}::TIMESTAMP AS data_processamento,
    CAST({ts} AS DATE) AS data_extracao,
    CAST(year({ts}) AS INTEGER) AS ano_processamento,
    CAST(month({ts}) AS INTEGER) AS mes_processamento,
    CAST(dayofweek({ts}) + 1 AS INTEGER) AS dia_semana_processamento,
    CAST(floor(epoch({ts}::TIMESTAMP)) AS BIGINT) AS timestamp_unix,
    CAST(CAST({ts} AS DATE) + INTERVAL 30 DAY AS DATE) AS data_vencimento_estimada,
    CAST(date_diff('day', DATE '2025-01-01', CAST({ts} AS DATE)) AS INTEGER) AS dias_desde_inicio_ano,
    CAST(0 AS INTEGER) AS diferenca_dias_processamento"""


def holdings_summary_sql(
    source: str,
    keys: list[tuple[str, str]],
    weight: str,
    quantity: str,
    segment: str | None,
    as_of: str,
    partition_col: str,
    extra_cols: str = "",
) -> str:
    """Refined summary of ``source`` grouped by ``keys`` ((input, output) names)."""
    key_in = ", ".join(k for k, _ in keys)
    key_out = ", ".join(f"{k} AS {o}" for k, o in keys)
    seg = f", min({segment}) AS segmento" if segment else ""
    ts = f"TIMESTAMP '{as_of}'"
    return f"""
WITH g AS (
  SELECT {key_out}{extra_cols},
    sum(w) AS peso_total_carteira, avg(w) AS peso_medio_carteira,
    count(*) AS quantidade_registros, max(w) AS participacao_maxima,
    min(w) AS participacao_minima, sum(q) AS quantidade_teorica_total,
    avg(q) AS quantidade_teorica_media{seg}
  FROM (SELECT *, {weight} AS w, {quantity} AS q FROM {source})
  GROUP BY {key_in}
)
SELECT g.*, {calendar_sql(ts)},
  {weight_class_sql('peso_total_carteira')} AS classificacao_peso,
  {quantity_class_sql('quantidade_teorica_total')} AS categoria_quantidade,
  CAST({ts} AS DATE) AS partition_date,
  CAST({partition_col} AS VARCHAR) AS partition_acao
FROM g"""
