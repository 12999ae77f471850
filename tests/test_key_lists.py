"""Tests for shuffling wide rows in a compressed columnar format. All records are synthetic."""

import pytest

from tallyhouse.operators.key_lists import collect_lists_by_key
from tallyhouse.operators.merge import KEY_HASH, fold, fold_columnar
from tests.support import rows


@pytest.mark.parametrize("held_bytes", [2_000, 2**20])
def test_each_key_yields_one_row_in_its_hash_partition(spark, held_bytes):
    source_df = spark.range(0, 900, 1, 3).selectExpr(
        "nullif(id % 200, 0) k", "nullif(id, 5) v"
    )
    # Force hash collisions: several keys share each hash.
    hashed_df = source_df.selectExpr("xxhash64(k % 50) h", "k", "v")
    partition_and_keys = ("spark_partition_id()", "h", "k")
    result = collect_lists_by_key(hashed_df, ["h", "k"], 3, held_bytes)
    expected = rows(hashed_df.repartition(3, "h"), *partition_and_keys, "v")
    assert rows(result, *partition_and_keys, "explode(v)") == expected
    assert result.count() == 200
    assert collect_lists_by_key(
        hashed_df.filter("v < 0"), ["h", "k"], 3, held_bytes
    ).isEmpty()


@pytest.mark.parametrize("seq", ["id", "struct(id div 2 AS seq, id % 2 AS place)"])
def test_columnar_fold_matches_aggregate_fold(spark, seq):
    values = ["'đơn\\n' || id", "array(id, NULL)", "struct(id)", "double(id)", "''"]
    values += [
        "timestamp_ntz'2025-03-09 02:30:00'",
        "id % 2 = 0",
        "date'0001-01-01' + int(id)",
    ]
    sparse = (
        f"if(pmod(hash(id, {n}), 3) = 0, {v}, NULL) `v.{n}`"
        for n, v in enumerate(values)
    )
    key = "nullif(string(id % 90), '0') k"
    df = spark.range(0, 300, 1, 2).selectExpr(
        f"{seq} _seq", key, "nullif(-id, -1) top", *sparse
    )
    records = df.union(df)
    columnar = fold_columnar(records, ["k"], ["top"], 4)
    aggregated = fold(records, ["k"], ["top"])
    assert columnar.drop(KEY_HASH).dtypes == aggregated.dtypes
    assert rows(columnar.drop(KEY_HASH)) == rows(aggregated)
