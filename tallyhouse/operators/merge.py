"""The final upsert of every load: keep the latest non-null value per key and column.

`SEQ` holds each record's landing sequence number. A merged row keeps the sequence number of its
latest record, and `SET_AT` tracks that of each value taken from an older record. This makes merges
idempotent and independent of arrival order: a late record sets a column only if no newer one has.
`SET_AT` is a map keyed by column name and is empty for most rows, so its storage cost is low.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal, quoted
from tallyhouse.operators.frames import aggregate, get_column_types, extend, project
from tallyhouse.operators.key_lists import collect_lists_by_key

SEQ = "_seq"
SET_AT = "_set_at"
KEY_HASH = "_key_hash"
CHANGED_AT = "etl_timestamp"
WAS_STORED = "_was_stored"
IS_TAKEN = "_is_taken"
BEFORE = "_before"


def fold(
    records: DataFrame, key: Sequence[str], greatest: Sequence[str] = ()
) -> DataFrame:
    """Merge records into one row per key, comparing keys null-safely.

    Columns in `greatest` keep their maximum value instead of their latest. This is a single plain
    aggregation, so skewed keys are partially aggregated before the shuffle and it can be used in
    stateful streaming. Input that is already merged to one row per key is returned unchanged.
    """
    if SET_AT in records.columns:
        return records
    value_cols = _value_columns(records, *key, *greatest)
    column_seqs = {
        name: f"if({quoted(name)} IS NULL, NULL, {SEQ})" for name in value_cols
    }
    max_seqs_sql = ", ".join(f"max({seq})" for seq in [*column_seqs.values(), SEQ])
    merged = aggregate(
        records,
        list(map(quoted, key)),
        **{name: f"max_by({quoted(name)}, {seq})" for name, seq in column_seqs.items()},
        **{SEQ: f"max({SEQ})", SET_AT: f"array({max_seqs_sql})"},
        **{name: f"max({quoted(name)})" for name in greatest},
    )
    return extend(merged, **{SET_AT: _set_at(value_cols, SET_AT, SEQ)})


def fold_few(
    records: DataFrame, key: Sequence[str], greatest: Sequence[str] = ()
) -> DataFrame:
    """Merge records like `fold`, assuming each key's records fit in a single array.

    Selecting from the array copies each value once, whereas an aggregate copies it per record.
    """
    if SET_AT in records.columns:
        return records
    value_cols = _value_columns(records, *key, *greatest)
    key_cols = list(map(quoted, key))
    # A generator passes each record to collect_list as one binary row instead of field by field.
    record_sql = f"explode(array({_record(value_cols)}))"
    grouped = aggregate(
        project(records, *key_cols, *map(quoted, greatest), _record=record_sql),
        key_cols,
        _records="sort_array(collect_list(_record), false)",
        **{name: f"max({quoted(name)})" for name in greatest},
    )
    return _select_latest_values(grouped, key_cols, value_cols, greatest)


def fold_columnar(
    records: DataFrame, key: Sequence[str], greatest: Sequence[str], num_partitions: int
) -> DataFrame:
    """Merge like `fold_few` using a columnar shuffle, adding and partitioning by `KEY_HASH`."""
    value_cols = _value_columns(records, *key, *greatest)
    key_cols = [KEY_HASH, *map(quoted, key)]
    hashed = with_key_hash(records, key)
    packed = project(
        hashed, *key_cols, *map(quoted, greatest), _record=_record(value_cols)
    )
    grouped = project(
        collect_lists_by_key(packed, [KEY_HASH, *key], num_partitions),
        *key_cols,
        _records="sort_array(_record, false)",
        **{name: f"array_max({quoted(name)})" for name in greatest},
    )
    return _select_latest_values(grouped, key_cols, value_cols, greatest)


def _record(value_cols: Sequence[str]) -> str:
    fields = ", ".join(
        [SEQ, f"{_not_null_flags_sql(value_cols)} AS _filled", *map(quoted, value_cols)]
    )
    return f"struct({fields})"


def _select_latest_values(
    grouped: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    greatest: Sequence[str],
) -> DataFrame:
    """Select each column's first non-null value from `_records`, which is sorted latest first."""
    first_non_null_sql = (
        "int(array_position(transform(_records._filled, own -> own[i]), true)) - 1"
    )
    indices_sql = f"transform(_records[0]._filled, (_is_set, i) -> if(_is_set, 0, {first_non_null_sql}))"
    seq = f"_records[0].{SEQ}"
    set_at_sql = _set_at(
        value_cols, f"transform(_picks, n -> get(_records, n).{SEQ})", seq
    )
    return project(
        project(grouped, "*", _picks=indices_sql),
        *key_cols,
        **{
            name: f"get(_records, _picks[{i}]).{quoted(name)}"
            for i, name in enumerate(value_cols)
        },
        **{SEQ: seq, SET_AT: f"if(array_max(_picks) > 0, {set_at_sql}, map())"},
        **{name: quoted(name) for name in greatest},
    )


def fold_single(
    records: DataFrame, key: Sequence[str], greatest: Sequence[str] = ()
) -> DataFrame:
    """Return the result of `fold` without grouping or sorting, assuming keys are unique."""
    if SET_AT in records.columns:
        return records
    return project(
        records,
        *map(quoted, [*key, *_value_columns(records, *key, *greatest), SEQ]),
        **{SET_AT: _set_at([], f"array({SEQ})", SEQ)},
        **{name: quoted(name) for name in greatest},
    )


def with_key_hash(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add `KEY_HASH`. Bucketed joins require plain equality, which would not match null keys."""
    if KEY_HASH in df.columns:
        return df
    return project(df, "*", **{KEY_HASH: f"xxhash64({', '.join(map(quoted, key))})"})


def merge_into(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    greatest: Sequence[str] = (),
    preserved_cols: Sequence[str] = (),
    compared_cols: Sequence[str] = (),
) -> DataFrame:
    """Upsert one `fold` result into another.

    Uses a full outer join on `KEY_HASH` to avoid shuffling bucketed rows. A column present on only
    one side keeps that side's values, and `source` takes precedence on sequence number ties.
    `preserved_cols` keep their `target` values. `WAS_STORED` and `IS_TAKEN` flag rows present in
    `target` and `source` respectively, and `BEFORE` holds the pre-merge values of `compared_cols`.
    """
    target_cols, source_cols = (
        _value_columns(df, *key, *greatest, *preserved_cols) for df in (target, source)
    )
    value_cols = list(dict.fromkeys([*target_cols, *source_cols]))
    key_cols = list(map(quoted, key))
    target, source = _add_missing_columns(
        target, source, source_cols
    ), _add_missing_columns(source, target, target_cols)
    key_structs = (
        f"struct({', '.join(prefix + name for name in key_cols)})"
        for prefix in ("", "_new.")
    )
    # An equality predicate would make the key columns join keys too, forcing a shuffle.
    join_condition = (
        f"{KEY_HASH} = _new_hash AND "
        + "array_contains(array({}), {})".format(*key_structs)
    )
    packed_source = project(
        with_key_hash(source, key),
        _new_hash=KEY_HASH,
        _new="struct(*)",
        _new_orders=_column_seqs_sql(value_cols),
    )
    joined = with_key_hash(target, key).join(
        packed_source, F.expr(join_condition), "full"
    )

    compare_sql = "(old, new) -> struct(old IS NULL OR new >= old AS is_new, greatest(old, new) AS at)"
    precedence_sql = f"if(_new_hash IS NULL, NULL, zip_with({_column_seqs_sql(value_cols)}, _new_orders, {compare_sql}))"
    columns = {name: f"coalesce({quoted(name)}, _new.{quoted(name)})" for name in key}
    for i, name in enumerate(value_cols):
        columns[name] = f"if(_winners[{i}].is_new, _new.{quoted(name)}, {quoted(name)})"
    columns[SEQ] = seq = f"greatest({SEQ}, _new.{SEQ})"
    columns[SET_AT] = (
        f"if(_new_hash IS NULL, {SET_AT}, {_set_at(value_cols, '_winners.at', seq)})"
    )
    for name in greatest:
        greatest_sql = f"greatest({quoted(name)}, _new.{quoted(name)})"
        columns[name] = greatest_sql if name in source.columns else quoted(name)
    return project(
        project(joined, "*", _winners=precedence_sql),
        **columns,
        **{name: quoted(name) for name in preserved_cols},
        **{KEY_HASH: f"coalesce({KEY_HASH}, _new_hash)"},
        **{BEFORE: f"struct({', '.join(map(quoted, compared_cols))})"},
        **{WAS_STORED: f"{KEY_HASH} IS NOT NULL", IS_TAKEN: "_new_hash IS NOT NULL"},
    )


def _value_columns(df: DataFrame, *excluded: str) -> list[str]:
    return [
        name for name in df.columns if name not in (SEQ, SET_AT, KEY_HASH, *excluded)
    ]


def _add_missing_columns(
    df: DataFrame, reference: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    types = get_column_types(reference, without=df.columns)
    null_cols = {
        name: f"cast(NULL AS {types[name]})" for name in value_cols if name in types
    }
    return extend(df, **null_cols) if null_cols else df


# These arrays have one element per value column, plus one for `SEQ` so they are never empty.
def _column_names_sql(value_cols: Sequence[str]) -> str:
    return f"array({', '.join(map(literal, [*value_cols, SEQ]))})"


def _not_null_flags_sql(value_cols: Sequence[str]) -> str:
    return f"array({', '.join(f'{quoted(name)} IS NOT NULL' for name in [*value_cols, SEQ])})"


def _column_seqs_sql(value_cols: Sequence[str]) -> str:
    seq_lambda = (
        f"(_name, _is_set) -> if(_is_set, coalesce({SET_AT}[_name], {SEQ}), NULL)"
    )
    return f"zip_with({_column_names_sql(value_cols)}, {_not_null_flags_sql(value_cols)}, {seq_lambda})"


def _set_at(value_cols: Sequence[str], column_seqs: str, seq: str) -> str:
    return f"map_filter(map_from_arrays({_column_names_sql(value_cols)}, {column_seqs}), (_, _at) -> _at < {seq})"


def first_rows(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the lowest `order` value for each key."""
    return _select_row_per_key(df, key, "min_by", order)


def get_latest_rows(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest `order` value for each key."""
    return _select_row_per_key(df, key, "max_by", order)


def _select_row_per_key(
    df: DataFrame, key: Sequence[str], agg_func: str, order: str
) -> DataFrame:
    fields = ", ".join(quoted(name) for name in df.columns if name not in key)
    deduplicated = aggregate(df, key, _row=f"{agg_func}(struct({fields}), {order})")
    return deduplicated.selectExpr(*key, "_row.*")
