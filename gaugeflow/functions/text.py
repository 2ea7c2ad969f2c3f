"""Comparing names that people type: case, outer spaces and Unicode composition do not count."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in Unicode's composed form (NFC), which Spark has no function for."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def name_key(text: str | Column) -> Column:
    """Equal for two names that differ only in case, outer spaces or Unicode composition.

    Runs Python on each row: apply it to distinct names, not to readings.
    """
    return F.lower(F.trim(composed(text)))
