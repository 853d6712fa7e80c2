"""Unicode normalisation of text values.

Spark has no built-in Unicode normalisation, so these run as Arrow-batched
pandas UDFs. Jobs apply them to distinct values after aggregation, so the
Python work grows with the number of distinct spellings, not with the rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def nfc(values: Column) -> Column:
    """NFC normal form of each text (null stays null)."""

    @F.pandas_udf("string")
    def to_nfc(s: pd.Series) -> pd.Series:
        import unicodedata
        return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))

    return to_nfc(values)


def fold_name(values: Column) -> Column:
    """Surrounding white space removed, NFC normal form, full lower-case mapping."""

    @F.pandas_udf("string")
    def fold(s: pd.Series) -> pd.Series:
        import unicodedata
        return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()).lower())

    return fold(values)
