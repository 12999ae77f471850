"""Test helpers for building small synthetic corpora and checking results."""

import random

import duckdb

from tests.support import assert_same_records

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "removed",
        "row",
        "start",
        "block",
        "node",
        "digest",
        "score",
        "statistics",
        "ids",
        "rest",
    ),
    *(
        "labels",
        "found",
        "word",
        "shard",
        "lang_pred",
        "fingerprint",
        "probabilities",
        "a.b",
    ),
    *(
        "key",
        "size",
        "copies",
        "weight",
        "target",
        "part",
        "rows",
        "count",
        "query",
        "term",
    ),
)


def make_documents(spark, rows, schema=DOCUMENT_SCHEMA):
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def generate_text(
    seed,
    num_words,
    syllables=("ka", "to", "mi", "ra", "sen", "lo", "pu", "ne", "vé", "di"),
):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


def assert_matches_sql(df, sql, dataset_dir):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "benchmark"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{dataset_dir}/{table}.parquet'")
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    expected_records = [dict(zip(expected.columns, row)) for row in expected.fetchall()]
    assert_same_records(df.toArrow().to_pylist(), expected_records)
