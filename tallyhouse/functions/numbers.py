"""Lenient numeric parsing and ratios that are safe from division by zero."""

from tallyhouse.functions.sql import literal

# Stricter than a cast, which also accepts "NaN", "1d" and hexadecimal floats.
NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,3})? *\z"


def number(text: str) -> str:
    """Parse a string as a double, or return null if it is invalid."""
    return (
        f"if({text} RLIKE {literal(NUMBER_PATTERN)}, try_cast({text} AS double), NULL)"
    )


def whole_number(text: str) -> str:
    """Parse a bigint, rounding half away from zero. Casting via decimal keeps long IDs exact."""
    rounded = f"try_cast(try_cast({text} AS decimal(38, 0)) AS bigint)"
    return f"if({text} RLIKE {literal(NUMBER_PATTERN)}, {rounded}, NULL)"


def from_millionths(amount: str) -> str:
    return f"({amount} / 1e6)"


def cost_ratio(cost: str, sales: str) -> str:
    """Return the ratio of ad spend to sales, or 1 if there are no sales."""
    return f"coalesce(try_divide({cost}, {sales}), 1d)"
