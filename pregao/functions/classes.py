"""Weight and quantity classes of a refined holding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the refined schema: weight classes, then quantity categories.
WEIGHT_CLASSES = ("Alto", "Médio", "Baixo")
QUANTITY_CLASSES = ("Bilhões", "Milhões", "Milhares")


def _three_way(c: Column, bounds: tuple[float, float], labels: tuple[str, str, str]) -> Column:
    low, high = bounds
    return F.when(c > high, labels[0]).when(c > low, labels[1]).otherwise(labels[2])


def classify_weight(c: Column | str, bounds: tuple[float, float] = (1.0, 2.0)) -> Column:
    """Total weight above 2 is 'Alto', above 1 'Médio', anything else (NULL too) 'Baixo'."""
    return _three_way(F.col(c) if isinstance(c, str) else c, bounds, WEIGHT_CLASSES)


def classify_quantity(c: Column | str, bounds: tuple[float, float] = (1e6, 1e9)) -> Column:
    """Total quantity above 1e9 is 'Bilhões', above 1e6 'Milhões', else 'Milhares'."""
    return _three_way(F.col(c) if isinstance(c, str) else c, bounds, QUANTITY_CLASSES)
