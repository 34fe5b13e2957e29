"""Unicode text helpers that Spark has no built-in for (Arrow-batched pandas UDFs)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def nfc(c: Column) -> Column:
    """Text in Unicode NFC form (composed umlauts), null stays null."""
    return _nfc(c)


def words(text: Column, min_letters: int = 1) -> Column:
    """Maximal runs of Unicode letters of a text with at least ``min_letters`` letters."""
    found = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
    return F.filter(found, lambda w: F.length(w) >= min_letters)


def name_key(c: Column) -> Column:
    """Comparison key of a name: NFC, lower case, inner blanks collapsed, trimmed."""
    return F.trim(F.regexp_replace(F.lower(nfc(c)), r"\s+", " "))
