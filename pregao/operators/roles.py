"""Which columns hold the weight, the quantity and the group keys.

Roles are resolved once, on the driver, from the input schema alone: column
names and their stored order decide, never the data. The ingest stamps are
ignored so a filing day such as ``data_particao`` (which contains ``part``)
never becomes a weight.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

INGEST_STAMPS = ("data_processamento", "data_particao")
# Substrings, tried on lower-cased names in this order of preference.
WEIGHT_WORDS = ("part", "participacao", "peso")
WEIGHT_FALLBACK_WORDS = ("prc", "vol", "valor", "preco")
QUANTITY_WORDS = ("qty", "qtd", "quantidade", "theorical")
QUANTITY_FALLBACK_WORDS = ("vol",)
# Exact, case-sensitive key names, in order of preference; at most three are used.
KEY_CANDIDATES = ("cod", "asset", "acao", "type", "tipo", "segment", "segmento")
MAX_KEYS = 3
DEFAULT_GROUP = "default_group"


@dataclass(frozen=True)
class Roles:
    """Detected or caller-given roles. ``None`` means a constant stands in."""

    weight: str | None
    quantity: str | None
    keys: tuple[str, ...]


def _first_containing(names: list[str], words: tuple[str, ...], skip: str | None = None) -> str | None:
    for name in names:
        if name == skip:
            continue
        low = name.lower()
        if any(w in low for w in words):
            return name
    return None


def detect_roles(columns: StructType | list[str]) -> Roles:
    """Resolve roles from column names in stored order.

    Weight: the first name containing a weight word, else a price/volume word,
    else the first column. Quantity: the first name containing a quantity word,
    else the first non-weight name containing ``vol``, else the second column;
    ``None`` when that is the weight column or missing. Keys: the first three
    candidate names present, else the first two columns.
    """
    names = list(columns.fieldNames() if isinstance(columns, StructType) else columns)
    names = [n for n in names if n not in INGEST_STAMPS]

    weight = _first_containing(names, WEIGHT_WORDS)
    if weight is None:
        weight = _first_containing(names, WEIGHT_FALLBACK_WORDS)
    if weight is None and names:
        weight = names[0]

    quantity = _first_containing(names, QUANTITY_WORDS)
    if quantity is None:
        quantity = _first_containing(names, QUANTITY_FALLBACK_WORDS, skip=weight)
    if quantity is None and len(names) > 1:
        quantity = names[1]
    if quantity == weight:
        quantity = None

    present = set(names)
    keys = tuple(k for k in KEY_CANDIDATES if k in present)[:MAX_KEYS]
    if not keys:
        keys = tuple(names[:2])
    return Roles(weight=weight, quantity=quantity, keys=keys)
