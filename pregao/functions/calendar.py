"""Run calendar columns of the refined schema.

Every date column derives from one run timestamp ``as_of``; with a literal it
folds to constants at planning time, so the projection costs nothing per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EXPIRY_DAYS = 30
DAY_ANCHOR = "2025-01-01"

CALENDAR_COLUMNS = (
    "data_processamento",
    "data_extracao",
    "ano_processamento",
    "mes_processamento",
    "dia_semana_processamento",
    "timestamp_unix",
    "data_vencimento_estimada",
    "dias_desde_inicio_ano",
    "diferenca_dias_processamento",
)


def as_of_column(as_of: str | dt.datetime | Column | None) -> Column:
    """The run time as a session-time-zone timestamp; ``None`` is the query start."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    if isinstance(as_of, dt.datetime):
        as_of = as_of.isoformat(sep=" ")
    return F.lit(str(as_of)).cast("timestamp")


def run_calendar_columns(
    as_of: str | dt.datetime | Column | None,
    horizon: int = EXPIRY_DAYS,
    anchor: str = DAY_ANCHOR,
) -> dict[str, Column]:
    """Columns 12-20 of the refined schema for run time ``as_of``, in order.

    Weekday counts Sunday as 1; epoch seconds round down; the day offset is
    signed from a fixed anchor and never resets by year.
    """
    ts = as_of_column(as_of)
    day = F.to_date(ts)
    return {
        "data_processamento": ts,
        "data_extracao": day,
        "ano_processamento": F.year(ts),
        "mes_processamento": F.month(ts),
        "dia_semana_processamento": F.dayofweek(ts),
        "timestamp_unix": F.unix_seconds(ts),
        "data_vencimento_estimada": F.date_add(day, horizon),
        "dias_desde_inicio_ano": F.datediff(day, F.lit(anchor).cast("date")),
        "diferenca_dias_processamento": F.lit(0).cast("int"),
    }
