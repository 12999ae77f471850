"""Normalization of manually entered names for matching."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and strip its accents and trailing spaces.

    Spark's accent-insensitive collations also equate distinct letters, such as d and đ, and
    Spark has no built-in Unicode decomposition, so that step runs in an Arrow UDF.
    """

    @F.arrow_udf("string")
    def normalize_nfd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFD")

    return F.rtrim(F.lower(F.regexp_replace(normalize_nfd(name), r"\p{M}", "")))
