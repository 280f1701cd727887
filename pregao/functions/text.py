"""Canonical forms of tickers and company names, for variant audits."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Blanks trimmed around tickers: ASCII space, tab and the no-break space U+00A0.
_TICKER_EDGE_BLANKS = "^[ \\t\\u00A0]+|[ \\t\\u00A0]+$"
_SPACES = re.compile(r"\s+")


def canonical_ticker(c: Column | str) -> Column:
    """Ticker without surrounding blanks, upper-cased; other characters are kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(c, _TICKER_EDGE_BLANKS, ""))


def canonical_name_text(name: str | None) -> str | None:
    """One company name in NFC form, upper-cased, with white space runs made one blank."""
    if name is None:
        return None
    text = unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).upper())
    return _SPACES.sub(" ", text).strip()


def _canonical_company_udf():
    # Built inside a function so the executors receive the code itself and need
    # no copy of this package on their Python path.
    def canonical(names: pd.Series) -> pd.Series:
        import re as _re
        import unicodedata as _ud

        spaces = _re.compile(r"\s+")

        def one(name):
            if name is None:
                return None
            text = _ud.normalize("NFC", _ud.normalize("NFC", name).upper())
            return spaces.sub(" ", text).strip()

        return names.map(one)

    return F.pandas_udf(canonical, "string")


def canonical_company(c: Column | str) -> Column:
    """Vectorised :func:`canonical_name_text`; Spark has no Unicode normalisation built in.

    Callers apply it to distinct names only, so Python sees one value per
    spelling rather than one per row.
    """
    return _canonical_company_udf()(F.col(c) if isinstance(c, str) else c)
