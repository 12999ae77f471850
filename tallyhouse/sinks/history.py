"""Record history for order-dependent aggregates, such as how often a value has changed.

One stored row per key holds the aggregate state, which in-order batches update incrementally.
A late-arriving record falls between two already aggregated ones, so all records are retained too.
The history is append-only, and is read only for keys that have late records in a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.batch_keys import BatchKeys
from tallyhouse.operators.frames import aggregate
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merge import SEQ, SET_AT
from tallyhouse.session import materialize
from tallyhouse.sinks.keyed import KeyedTable
from tallyhouse.sinks.placement import matches_by_part
from tallyhouse.sinks.tables import Table


def update_history_and_add_previous(
    batch_df: DataFrame, latest: KeyedTable, history: Table
) -> DataFrame:
    """Append `batch_df` to `history` and return it unioned with the prior state of its keys.

    The prior state is the key's row in `latest`, or its full history if any record is not newer.
    The result may contain duplicates, and records have nulls in columns that only `latest` has.
    """
    key = latest.key
    history.append(batch_df, order=key)
    if latest.is_blank:
        return history.read()
    keys = BatchKeys(batch_df, key)
    stored_df = keys.touched(
        latest.read(matches_by_part(latest, keys, latest.parts))
    ).drop(SET_AT)
    min_seq_df = aggregate(batch_df, key, _first=f"min({SEQ})")
    matched_df = materialize(
        lookup(stored_df, min_seq_df, key, "inner", nulls_match=True)
    )
    state_df = matched_df.filter(f"{SEQ} < _first").drop("_first")
    late_keys = BatchKeys(matched_df.filter(f"{SEQ} >= _first"), key)
    records_df = (
        batch_df.unionByName(late_keys.touched(history.read()))
        if late_keys.count
        else batch_df
    )
    return records_df.unionByName(state_df, allowMissingColumns=True)
