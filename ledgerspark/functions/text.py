"""Key and label normalization used to suggest matches for near-miss text."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's Python functions to executors by value, so the package
# need not be installed on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_key(c: Column | str) -> Column:
    """Trim leading and trailing white space (Unicode-aware) and upper-case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def _fold(value: str | None) -> str | None:
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value)
    return " ".join(text.split()).casefold()


@F.pandas_udf(T.StringType())
def label_normal_form(values: pd.Series) -> pd.Series:
    """NFC form, white space trimmed and collapsed, full Unicode case folding.

    Spark has no built-in NFC or case folding; callers apply this to distinct
    labels only, so it runs on a handful of values, batched through Arrow.
    """
    return values.map(_fold)
