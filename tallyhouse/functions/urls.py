"""Extract landing page URLs and their tracking parameters."""

from tallyhouse.functions.sql import literal

UTM_NAMES = ("utm_source", "utm_medium", "utm_campaign", "utm_term")
URL_PATTERN = r"(?U)https?://\S+"
QUERY_PATTERN = r"^[^?#]*\?([^#]*)"
UNESCAPED_PERCENT_PATTERN = r"%(?![0-9A-Fa-f]{2})"


def extract_query_param(url: str, name: str) -> str:
    """Return the first non-empty value of a query parameter, URL-decoded, or null if there is none.

    Ad URLs can contain spaces, `{{macros}}` and unescaped `%`, all of which `parse_url` rejects.
    """
    query = f"regexp_extract({url}, {literal(QUERY_PATTERN)}, 1)"
    param_pattern = literal(rf"(?:^|&)\Q{name}\E=([^&]+)")
    value = f"nullif(regexp_extract({query}, {param_pattern}, 1), '')"
    return f"try_url_decode(regexp_replace({value}, {literal(UNESCAPED_PERCENT_PATTERN)}, '%25'))"


def extract_utm_params(url: str) -> dict[str, str]:
    return {name: extract_query_param(url, name) for name in UTM_NAMES}


def extract_last_url(text: str) -> str:
    """Return the last URL in free text, up to the next whitespace, or null if there is none."""
    return f"try_element_at(regexp_extract_all({text}, {literal(URL_PATTERN)}, 0), -1)"
