"""Column expressions: number parsing, run calendar, classes, text keys."""

from pregao.functions.calendar import as_of_column, run_calendar_columns
from pregao.functions.classes import classify_quantity, classify_weight
from pregao.functions.numbers import (
    coerce_number,
    parse_quantity,
    parse_weight,
    quantity_value,
    weight_value,
)

__all__ = [
    "as_of_column",
    "run_calendar_columns",
    "classify_quantity",
    "classify_weight",
    "coerce_number",
    "parse_quantity",
    "parse_weight",
    "quantity_value",
    "weight_value",
]
