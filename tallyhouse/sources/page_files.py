"""Read API response pages from landed JSON files.

Files are partitioned by tenant, such as `shop_id=7/`, and contain one page per line or, with
`multiline`, one page per file. Blank lines are skipped. A file with no pages, or with a page that
is not a valid JSON object, is reported and contributes no rows, so that it can be fetched again.
A value that does not match its declared type becomes null without dropping its record or the other
elements of its array.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tallyhouse.functions.nested import (
    STRICT_JSON_OPTIONS,
    has_escaped_floats,
    json_at,
    needs_float_escaping,
    escape_floats,
    unescape_value,
    unescape_json_floats,
)
from tallyhouse.functions.sql import literal
from tallyhouse.functions.times import iso_time
from tallyhouse.operators.frames import aggregate, extend, project, with_json_object
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialize
from tallyhouse.sinks.folders import Folder
from tallyhouse.sources import feeds
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.sheets import with_cells

# Expressions that extract records as JSON strings from a page's raw `value` or parsed `page` map.
_ESCAPED_DATA = escape_floats("page['data']")
_PAGE_AS_RECORD = f"array({escape_floats('value')})"
_DATA_RECORDS = f"from_json({_ESCAPED_DATA}, 'array<string>')"
_DATA_OR_SINGLE_RECORD = f"if(page['data'] IS NULL AND page['error'] IS NULL, {_PAGE_AS_RECORD}, {_DATA_RECORDS})"
_SHEET_ITEMS = f"from_json({_ESCAPED_DATA}, 'items array<string>').items"
_EMPTY_PAGE = '{"data":[]}'

# Expressions for a page's pagination metadata. The fetcher adds the request token to the page.
_NO_PAGINATION = {
    **dict.fromkeys(("page_number", "total_pages"), "int(NULL)"),
    **dict.fromkeys(("token", "next_token"), "string(NULL)"),
}
_PAGE_NUMBER_PAGINATION = _NO_PAGINATION | {
    n: f"try_cast(page['{n}'] AS int)" for n in ("page_number", "total_pages")
}
_CURSOR_PAGINATION = _NO_PAGINATION | {
    "token": "page['request_token']",
    "next_token": """if(get_json_object(page['paging'], '$.next') IS NULL, NULL,
        coalesce(get_json_object(page['paging'], '$.cursors.after'), ''))""",
}
_SHEET_TOKEN_PAGINATION = _CURSOR_PAGINATION | {
    "next_token": """if(get_json_object(page['data'], '$.has_more') = 'true',
        coalesce(get_json_object(page['data'], '$.page_token'), ''), NULL)""",
}


class PageFormat(NamedTuple):
    records: str
    tenant: str | None
    """The tenant partition column. A record's own value takes precedence over the folder name."""
    paging: Mapping[str, str] | None = None
    unnamed: str | None = ""
    """The tenant value to use for Spark's default (null) partition."""


PAGE_FORMATS = {
    feeds.ORDER_RECORDS: PageFormat(_DATA_RECORDS, "shop_id", _PAGE_NUMBER_PAGINATION),
    feeds.SOURCE_RECORDS: PageFormat(_DATA_RECORDS, "shop_id", _PAGE_NUMBER_PAGINATION),
    feeds.TAG_RESPONSES: PageFormat(_PAGE_AS_RECORD, "shop_id"),
    feeds.SOCIAL_INSIGHT_RECORDS: PageFormat(_DATA_OR_SINGLE_RECORD, "team"),
    feeds.SOCIAL_ACCOUNT_RECORDS: PageFormat(_DATA_RECORDS, "team", _CURSOR_PAGINATION),
    feeds.LOOKUP_RESPONSES: PageFormat(_PAGE_AS_RECORD, "team"),
    feeds.PAGE_RESPONSES: PageFormat(_PAGE_AS_RECORD, "team"),
    feeds.POST_RECORDS: PageFormat(_DATA_RECORDS, None),
    feeds.SEARCH_ACCOUNT_RECORDS: PageFormat(_DATA_RECORDS, "team", unnamed=None),
    feeds.SEARCH_INSIGHT_RECORDS: PageFormat(_DATA_RECORDS, None),
    feeds.SETUP_SHEETS: PageFormat(_SHEET_ITEMS, "sheet", _SHEET_TOKEN_PAGINATION),
    feeds.WORK_SHEETS: PageFormat(_SHEET_ITEMS, "sheet", _SHEET_TOKEN_PAGINATION),
}
"""Records arrive as `{data: [record]}` pages, and sheet rows as `{data: {items: [row]}}`. An insight
may also be a top-level object. A stored response is a single object with a string `body`."""


@dataclass(frozen=True)
class PageScan:
    records: DataFrame
    """Rows in the feed's schema, ready to load."""
    broken_files: DataFrame
    """The `file` path of each rejected file, with its tenant if the feed has one."""
    pages: DataFrame | None = None
    """Optional metadata for each page with data: `tenant`, `fetched_at`, `record_count`, and either
    `page_number` and `total_pages` or `token` and `next_token`."""


def read_pages(
    spark: SparkSession, feed: Feed, folder: str, multiline: bool = False, **parsing
) -> PageScan:
    """Parse all page files of a feed once and materialize the result; see `parse_pages`."""
    lines = read_page_text(spark.read, feed, folder, multiline)
    # With no partition folders, Spark would treat the tenant as a data column and reject it.
    scan = parse_pages(
        lines.filter(literal(any(Folder(spark, folder).entries()))), feed, **parsing
    )
    broken_files = scan.broken_files.unionByName(find_empty_files(spark, feed, folder))
    return replace(scan, broken_files=materialize(broken_files))


def read_page_text(
    reader: DataFrameReader | DataStreamReader,
    feed: Feed,
    folder: str,
    multiline: bool = False,
) -> DataFrame:
    """Read each page's text as `value`, with its `file` and tenant, in batch or streaming mode."""
    columns = filter(None, ["value", PAGE_FORMATS[feed].tenant])
    text_reader = reader.schema(", ".join(f"{name} string" for name in columns))
    file_expr = _normalize_url("_metadata.file_path")
    return project(text_reader.text(folder, wholetext=multiline), "*", file=file_expr)


def find_empty_files(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Return zero-byte files in the `broken_files` schema. Spark lists them, but scans skip them."""
    binary_files = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True
    )
    all_files = spark.createDataFrame(
        pa.table({"file": pa.array(binary_files.inputFiles(), pa.string())})
    )
    non_empty_files = project(binary_files, file=_normalize_url("_metadata.file_path"))
    empty_files = lookup(
        project(all_files, file=_normalize_url("file")), non_empty_files, "file", "anti"
    )
    if not (tenant_col := PAGE_FORMATS[feed].tenant):
        return empty_files
    # The partition value is encoded twice: once in the folder name and again in the URL.
    tenant_expr = f"regexp_extract(file, '.*/{tenant_col}=([^/]*)/', 1)"
    for _ in range(2):
        tenant_expr = f"try_url_decode(replace({tenant_expr}, '+', '%2B'))"
    return extend(empty_files, **{tenant_col: tenant_expr})


def _normalize_url(url: str) -> str:
    return f"replace({url}, ':///', ':/')"


def parse_pages(
    lines: DataFrame,
    feed: Feed,
    columns: Sequence[str] | None = None,
    required: Sequence[str] = (),
    with_pages: bool = False,
) -> PageScan:
    """Parse the output of `read_page_text` once and materialize the result.

    `columns` limits the parsed fields. A file is also rejected if a record lacks a `required` value.
    """
    records_expr, tenant_col, pagination, default_tenant = PAGE_FORMATS[feed]
    source_cols = [tenant_col, "file"] if tenant_col else ["file"]
    fields = [
        f
        for f in StructType.fromDDL(feed.schema)
        if columns is None or f.name in columns
    ]
    array_type = ArrayType(StructType(fields)).simpleString()
    use_fast_path = (
        records_expr in (_DATA_RECORDS, _DATA_OR_SINGLE_RECORD) and not with_pages
    )
    typed_expr = (
        _typed_records(array_type) if use_fast_path else f"cast(NULL AS {array_type})"
    )
    # Spark does not inline a generator into each use of its result, so nothing is parsed twice.
    fast_path_df = project(lines, "*", typed=f"explode(array({typed_expr}))")
    # Fall back to per-record parsing for pages that could not be parsed in a single pass.
    fallback_df = extend(
        fast_path_df, value=f"if(typed IS NULL, value, {literal(_EMPTY_PAGE)})"
    )
    pages = with_json_object(
        extend(fallback_df, is_page=r"value RLIKE r'\S'"), "value", "page"
    )
    # A page with no records can be matched to its snapshot only by its page-level timestamp.
    page_exprs = {
        "has_data": "page['data'] IS NOT NULL",
        "page_time": iso_time("page['fetched_at']"),
    }
    metadata_exprs = {**pagination, **page_exprs} if with_pages else {}
    objects_expr = (
        f"explode(array(filter({records_expr}, text -> text RLIKE r'^\\s*\\{{')))"
    )
    extracted_df = project(
        pages,
        *source_cols,
        "is_page",
        "typed",
        is_whole="page IS NOT NULL",
        **metadata_exprs,
        texts=objects_expr,
    )
    arrays_df = extend(
        extracted_df, typed="coalesce(typed, array())", texts="coalesce(texts, array())"
    )
    exploded_df = extend(
        arrays_df, record_count="array_size(typed) + array_size(texts)"
    ).selectExpr(
        "* EXCEPT (typed, texts)",
        "posexplode_outer(arrays_zip(typed, texts)) AS (position, item)",
    )
    records = project(
        exploded_df, "* EXCEPT (item)", typed="item.typed", text="item.texts"
    )

    schema = literal(
        ", ".join(f"{field.name} {_get_lenient_type(field)}" for field in fields)
    )
    exact_values = f"if({has_escaped_floats('text')}, from_json(text, 'map<string, string>'), NULL)"
    unescaped_json = (
        f"if({has_escaped_floats('text')}, {unescape_json_floats('text')}, text)"
    )
    parsed_struct = f"""struct(from_json({unescaped_json}, {schema}) AS record,
        transform_values({exact_values}, (_, member) -> {unescape_value("member")}) AS exact)"""
    column_exprs = {
        f.name: f"if(text IS NULL, typed.{f.name}, {_field_value_expr(f)})"
        for f in fields
    }
    if tenant_col:
        column_exprs[tenant_col] = (
            f"coalesce({column_exprs.get(tenant_col, 'NULL')}, {tenant_col}, {literal(default_tenant)})"
        )
    null_checks = (
        f"coalesce(typed.{name}, record.{name}) IS NULL" for name in required
    )
    is_missing_required = " OR ".join(["false", *null_checks])
    parsed_df = materialize(
        project(
            records.selectExpr("*", f"inline(array({parsed_struct}))"),
            *("file", "is_page", "position", "record_count", *metadata_exprs),
            is_broken=f"is_page AND NOT is_whole OR position IS NOT NULL AND ({is_missing_required})",
            **column_exprs,
        )
    )

    # `min` over strings forces a sort-based aggregation, so pre-aggregate the records without it.
    file_flags = aggregate(
        parsed_df,
        source_cols,
        is_broken="bool_or(is_broken)",
        is_page="bool_or(is_page)",
    )
    file_statuses = aggregate(
        file_flags,
        ["file"],
        is_broken="bool_or(is_broken) OR NOT bool_or(is_page)",
        **{name: f"min({name})" for name in source_cols[:-1]},
    )
    broken_files = materialize(
        file_statuses.filter("is_broken").selectExpr(*source_cols)
    )
    valid_df = lookup(parsed_df, broken_files.select("file"), "file", "anti")
    scan = PageScan(
        valid_df.filter("position IS NOT NULL").selectExpr(*column_exprs), broken_files
    )
    if not with_pages:
        return scan
    first_rows = valid_df.filter("has_data AND coalesce(position, 0) = 0")
    fetched_at = "coalesce(fetched_at, page_time)"
    page_metadata = project(
        first_rows,
        "record_count",
        *pagination,
        tenant=tenant_col,
        fetched_at=fetched_at,
    )
    return replace(scan, pages=page_metadata)


def _typed_records(kind: str) -> str:
    """Build SQL that parses the `data` of the page in `value` as array type `kind` in one pass.

    The result is null whenever it could differ from per-record parsing: the page is not a single
    valid object, `data` is missing or duplicated, a type mismatches, or a number would lose precision.
    """
    # Spark stops reading after the first JSON value; append a sentinel to detect trailing content.
    wrapped = """concat('{"pages":[', value, ',{"is_end_of_text":true}]}')"""
    schema = literal(
        f"pages array<struct<data: {kind}, is_end_of_text: boolean>>, fault string"
    )
    is_complete = "size(_read.pages) = 2 AND _read.pages[1].is_end_of_text"
    records = f"if(_read.fault IS NULL AND {is_complete}, array_compact(_read.pages[0].data), NULL)"
    parsed = f"transform(array(from_json({wrapped}, {schema}, {STRICT_JSON_OPTIONS})), _read -> {records})"
    has_single_data_key = r"""regexp_count(value, r'"data"\s*:') = 1"""
    is_lossless = (
        f"NOT {needs_float_escaping('value')} AND NOT {has_escaped_floats('value')}"
    )
    return f"if({has_single_data_key} AND {is_lossless}, {parsed}[0], NULL)"


def _get_element_type(field: StructField) -> str | None:
    """Return the element type of an array of structs (each parsed separately), otherwise None."""
    data_type = field.dataType
    is_struct_array = isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    )
    return data_type.elementType.simpleString() if is_struct_array else None


def _get_lenient_type(field: StructField) -> str:
    return (
        "array<string>" if _get_element_type(field) else field.dataType.simpleString()
    )


def _field_value_expr(field: StructField) -> str:
    if element_type := _get_element_type(field):
        element_expr = f"if(startswith(entry, '{{'), from_json(entry, {literal(element_type)}), NULL)"
        return f"transform(record.{field.name}, entry -> {element_expr})"
    if isinstance(field.dataType, StringType):
        return f"coalesce(exact['{field.name}'], record.{field.name})"
    return f"record.{field.name}"


def read_sheet_pages(
    spark: SparkSession,
    folder: str,
    multiline: bool = False,
    where: str | None = None,
    field_names: Sequence[str] | None = None,
    ids_only: bool = False,
) -> PageScan:
    """Read sheet pages from `sheet=<sheet>` partitions, optionally selecting rows or cells.

    `where` filters on cells, as in `f"{Cell('Team').value} = 'North'"`. `field_names` keeps only
    the named cells, and `ids_only` returns only `sheet` and `record_id`.
    """
    scan = read_pages(spark, feeds.WORK_SHEETS, folder, multiline)
    records = scan.records
    if where is not None or field_names is not None:
        records = with_cells(records).filter(where or "true")
    if field_names is not None:
        json_keys = {
            name: literal(f"{json.dumps(name, ensure_ascii=False)}:")
            for name in field_names
        }
        members = (
            f"{key} || {json_at('fields', name)}" for name, key in json_keys.items()
        )
        joined_members = f"array_join(array({', '.join(members)}), ',')"
        records = extend(records, fields=f"'{{' || {joined_members} || '}}'")
    columns = ["sheet", "record_id"] if ids_only else scan.records.columns
    return replace(scan, records=records.selectExpr(*columns))
