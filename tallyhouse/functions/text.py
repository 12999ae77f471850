"""String cleaning for IDs, names and phone numbers."""

from tallyhouse.functions.sql import literal


def null_if(text: str, placeholder: str) -> str:
    """Replace an upstream system's missing-value placeholder with null."""
    return f"nullif({text}, {literal(placeholder)})"


def ensure_prefix(text: str, prefix: str, separator: str = "") -> str:
    """Prepend `prefix` and `separator` unless the string starts with `prefix` or is null."""
    prefixed = f"concat({literal(prefix + separator)}, {text})"
    return f"if(startswith({text}, {literal(prefix)}), {text}, {prefixed})"


def stripped(text: str) -> str:
    """Strip all leading and trailing Unicode whitespace; `trim` only removes spaces."""
    pattern = literal(r"(?U)^\s+|(?<!\s)\s++\z")
    return f"regexp_replace({text}, {pattern}, '')"


def without_fraction(text: str) -> str:
    """Strip the decimal suffix from an ID that was cast to a float: `123.0` becomes `123`."""
    return f"substring_index({text}, '.', 1)"


def split_part(text: str, separator: str, index: int) -> str:
    """Split on `separator` and return the part at zero-based `index`, or null if out of range."""
    pattern = literal(rf"\Q{separator}\E")
    return f"get(split({text}, {pattern}), {index})"


def phone_digits(text: str) -> str:
    """Return a phone number's ASCII digits, or null for placeholders with no non-zero digit."""
    return f"if({text} RLIKE '[1-9]', regexp_replace({text}, '[^0-9]+', ''), NULL)"
