"""Extract records from the JSON bodies of API responses.

The readers take rows with `seq` and `body`, pass other columns through, and return one row per record
with `record` (its JSON string), `members` (a string map) and `SEQ` (`seq`, then the position in the
body). A body that is not a valid JSON object yields no records.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tallyhouse.functions.nested import member_objects, json_to_map, objects_at, text_at
from tallyhouse.functions.numbers import whole_number
from tallyhouse.functions.sql import literal
from tallyhouse.operators.frames import project, with_json_object
from tallyhouse.operators.merge import SEQ

# Expressions that locate the records in each body layout, applied to the output of `with_envelope`.
IS_ERROR = "map_contains_key(envelope, 'error')"
RECORDS_KEYED_BY_ID = f"if({IS_ERROR}, NULL, {member_objects('body', 'envelope')})"
DATA_LIST = objects_at("body", "data")
DATA_LIST_OR_SINGLE_RECORD = f"if(envelope['data'] IS NULL, array(body), {DATA_LIST})"
HAS_ID = f"{text_at('record', 'id')} IS NOT NULL"
FAILURE_REASON = (
    f"CASE WHEN envelope IS NULL THEN 'unreadable' WHEN {IS_ERROR} THEN 'error' END"
)
ERROR_CODE = whole_number(text_at("envelope['error']", "code"))


def with_envelope(responses: DataFrame) -> DataFrame:
    return with_json_object(responses, "body", "envelope")


def extract_records(
    responses: DataFrame, records_expr: str, need_id: bool = True
) -> DataFrame:
    """Explode the JSON objects selected by `records_expr`, by default only those with an id."""
    exploded_df = with_envelope(responses).selectExpr(
        "* EXCEPT (body, envelope)",
        f"posexplode_outer({records_expr}) AS (position, record)",
    )
    return project(
        exploded_df.filter(HAS_ID if need_id else "record IS NOT NULL"),
        "* EXCEPT (seq, position)",
        members=json_to_map("record"),
        **{SEQ: "struct(seq, position)"},
    )


def failed_responses(responses: DataFrame) -> DataFrame:
    """Return the responses to retry, dropping their bodies, which may contain access tokens."""
    parsed_df = with_envelope(project(responses, "*", body_length="length(body)"))
    return project(
        parsed_df.filter(f"{FAILURE_REASON} IS NOT NULL"),
        "* EXCEPT (body, envelope)",
        verdict=FAILURE_REASON,
        error_code=ERROR_CODE,
    )


def record_text_columns(names: Iterable[str]) -> dict[str, str]:
    """Build column expressions that select the named record fields as strings."""
    return {name: f"members[{literal(name)}]" for name in names}
