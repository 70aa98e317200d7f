"""Unicode normalization in Arrow batches, which Spark has no function for.

Use it on distinct keys, and on those texts only that aren't plain ASCII.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _folded_key(keys: pd.Series) -> pd.Series:
    def fold(k):
        if k is None:
            return None
        return unicodedata.normalize("NFC", k).strip().lower()

    return keys.map(fold)


def folded_key(key: Column | str) -> Column:
    """NFC form of ``key``, trimmed of white space, lower-cased by Unicode
    default rules: keys that look the same to a person map to one value."""
    return _folded_key(F.col(key) if isinstance(key, str) else key)


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """NFC form of texts: one character where a letter and its mark have one."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))
