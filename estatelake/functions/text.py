"""Unicode normalisation, the one string operation Spark has no built-in for."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _nfkc_series(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else v)


@lru_cache(maxsize=1)
def _nfkc_udf():
    # Built on first use: creating a UDF needs an active session, and this
    # module is also imported on executors, where there is none.
    return F.pandas_udf(_nfkc_series, "string")


def nfkc(c: Column | str) -> Column:
    """NFKC normal form (full-width digits and letters become ASCII, etc.),
    applied in Arrow batches on executors."""
    return _nfkc_udf()(F.col(c) if isinstance(c, str) else c)
