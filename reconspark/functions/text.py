"""Text normalization of free-typed names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _accent_stripper():
    """A pandas UDF that drops combining marks after Unicode decomposition ('Ñandú' -> 'Nandu').

    Built inside a function so it is shipped to Python workers by value and
    needs nothing but the standard library there.
    """
    def strip(names: pd.Series) -> pd.Series:
        import unicodedata

        def fold(s):
            decomposed = unicodedata.normalize("NFD", s)
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

        return names.map(fold, na_action="ignore")

    return F.pandas_udf(strip, T.StringType())


strip_accents = _accent_stripper()


def normalize_name(c) -> Column:
    """Trimmed, inner white space collapsed to one space, lower-cased, accents removed."""
    c = F.col(c) if isinstance(c, str) else c
    spaced = F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")
    return strip_accents(F.lower(spaced))
