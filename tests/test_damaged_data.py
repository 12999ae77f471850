"""Compare every golden table with its reference SQL on randomly corrupted sample records.

The corruption is synthetic: placeholders, unusual formats, cells of the wrong type, swapped
keys, duplicates and trailing characters after JSON.
"""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.loads import expected_sql as loads_sql
from tallyhouse.plans.loads.lookups import CREATIVES
from tallyhouse.plans.workspace import Workspace
from tests.support import FEEDS, assert_matches_sql
from tests.test_against_sql import STORED_TABLES

TABLES = {**STORED_TABLES, CREATIVES: loads_sql.CREATIVES}
CORRUPTION_RATE = 0.06
EDGE_CASE_STRINGS = [
    *(
        "None",
        "",
        " ",
        "nan",
        " 5 ",
        "1e3",
        "-2.5",
        "1,5",
        "\t1.0 ",
        "a/None/c",
        "Team",
        "act_",
    ),
    *(
        "2025-03-18T23:30:00+0700",
        "2025-03-17T14:55:00.5Z",
        " 2025-03-18 ",
        "2025-02-30",
    ),
    *(
        'đ"\\\n',
        '{"id":7}',
        "[]",
        "https://a.test/?utm_source=None&utm_term=%zz+%41#utm_medium=x",
    ),
]


def corrupt_json(value, draw):
    if draw.random() < CORRUPTION_RATE / 2:
        return draw.choice(
            [None, draw.choice(EDGE_CASE_STRINGS), 7, True, [], {}, [None], [value]]
        )
    if isinstance(value, dict):
        return {name: corrupt_json(member, draw) for name, member in value.items()}
    return (
        [corrupt_json(item, draw) for item in value]
        if isinstance(value, list)
        else value
    )


def damaged_body(text, draw):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return text
    suffix = (
        draw.choice([" x", "}", ",{}", " \n"])
        if draw.random() < CORRUPTION_RATE / 2
        else ""
    )
    return json.dumps(corrupt_json(value, draw)) + suffix


def damaged_value(value, draw):
    if draw.random() < CORRUPTION_RATE:
        return (
            draw.choice([None, *EDGE_CASE_STRINGS]) if isinstance(value, str) else None
        )
    if isinstance(value, dict):
        return {name: damaged_value(member, draw) for name, member in value.items()}
    return (
        [damaged_value(item, draw) for item in value]
        if isinstance(value, list)
        else value
    )


def corrupt_record(record, other, draw):
    mixed = {
        k: other[k] if draw.random() < CORRUPTION_RATE else v for k, v in record.items()
    }
    return {
        name: (damaged_body if name in ("body", "fields") else damaged_value)(
            value, draw
        )
        for name, value in mixed.items()
    } | {"seq": record["seq"], "fetched_at": mixed["fetched_at"]}


@pytest.fixture(scope="module")
def damaged(sample, tmp_path_factory):
    rng = random.Random(5)
    output_dir = str(tmp_path_factory.mktemp("damaged"))
    for feed in FEEDS:
        table = pq.read_table(feed.path(sample))
        originals = list(
            {record["seq"]: record for record in table.to_pylist()}.values()
        )
        records = [
            corrupt_record(record, rng.choice(originals), rng) for record in originals
        ]
        records += rng.choices(records, k=len(records) // 20)
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), feed.path(output_dir)
        )
    return output_dir


@pytest.mark.parametrize("load", TABLES, ids=lambda load: load.name)
def test_golden_table_matches_sql_on_corrupted_data(spark, damaged, load):
    golden_df = Workspace(spark, damaged).golden(load)
    assert_matches_sql(load.visible(golden_df), TABLES[load], damaged)
