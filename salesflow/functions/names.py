"""Product name normalization, to find spellings the reports count apart.

Spark has no built-in Unicode normalization, so NFC is an Arrow-batched
pandas UDF.  Callers apply it to distinct names after a partial aggregate,
so it runs once per spelling, not once per row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _nfc_batch(names: pd.Series) -> pd.Series:
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def nfc(name: Column) -> Column:
    """Unicode NFC form of each string; nulls stay null."""
    return F.pandas_udf(_nfc_batch, "string")(name)


def normalized_name(name: Column) -> Column:
    """NFC, every run of white space as one space, trimmed, lower-cased."""
    collapsed = F.regexp_replace(nfc(name), r"(?U)\s+", " ")
    return F.lower(F.trim(collapsed))
