"""Flatten ad network report rows, whose nested struct fields are addressed by dotted paths."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import code_to_label, quoted
from tallyhouse.operators.frames import extend, project


def flatten(
    df: DataFrame,
    paths: Mapping[str, str] | Sequence[str],
    booleans_as_ints: bool = False,
    enum_codes: Mapping[str, Mapping[str, int]] | None = None,
) -> DataFrame:
    """Select one column per path; a null parent struct yields null.

    `paths` maps column names to paths, or is a list in which `a.b` becomes `a_b`. Booleans can be
    cast to 1 and 0, and `enum_codes` maps each listed column's enum names to numeric codes.
    """
    if not isinstance(paths, Mapping):
        paths = {path.replace(".", "_"): path for path in paths}
    flat_df = project(df, **paths)
    conversions = {
        name: code_to_label(quoted(name), codes)
        for name, codes in (enum_codes or {}).items()
    }
    if booleans_as_ints:
        conversions |= {
            name: f"int({quoted(name)})"
            for name, dtype in flat_df.dtypes
            if dtype == "boolean"
        }
    return extend(flat_df, **conversions) if conversions else flat_df
