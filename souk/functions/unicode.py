"""Unicode normalisation as a vectorised Spark function; Spark has none of its own."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized(text: Column, form: str) -> Column:
    """`text` in the Unicode normal form NFC (composed) or NFD (decomposed)."""

    @F.arrow_udf("string")  # made per call: workers import this module without a session
    def normalize(texts: pa.Array) -> pa.Array:
        return pa.array([t and unicodedata.normalize(form, t) for t in texts.to_pylist()], pa.string())

    return normalize(text)
