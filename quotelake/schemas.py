"""Table keys and schemas. A schema is an ordered mapping of column names to Spark SQL types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotelake.errors import DataQualityError

Schema = Mapping[str, str]

FEED_DAY_KEY = ["feed_id", "base_date"]
REQUESTED_DAY_KEY = ["feed_id", "requested_base_date"]
RUN_KEY = [*REQUESTED_DAY_KEY, "run_id"]
PAGE_KEY = [*RUN_KEY, "page_no"]
ITEM_KEY = ["source_response_id", "item_pos"]
INSTRUMENT_KEY = ["feed_id", "isin_code"]
QUOTE_KEY = ["feed_id", "base_date", "isin_code"]


class QuoteField(NamedTuple):
    """Mapping from a source item field to its target column and type."""

    source: str
    column: str
    type: str


# Source-to-target mapping for the quote fields.
QUOTE_FIELDS = [
    QuoteField("basDt", "base_date", "date"),
    QuoteField("srtnCd", "short_code", "string"),
    QuoteField("isinCd", "isin_code", "string"),
    QuoteField("itmsNm", "item_name", "string"),
    QuoteField("mrktCtg", "market_category", "string"),
    QuoteField("clpr", "close_price", "bigint"),
    QuoteField("vs", "price_change", "bigint"),
    QuoteField("fltRt", "change_rate", "decimal(38,18)"),
    QuoteField("mkp", "open_price", "bigint"),
    QuoteField("hipr", "high_price", "bigint"),
    QuoteField("lopr", "low_price", "bigint"),
    QuoteField("trqu", "trading_volume", "bigint"),
    QuoteField("trPrc", "trading_value", "bigint"),
    QuoteField("lstgStCnt", "listed_share_count", "bigint"),
    QuoteField("mrktTotAmt", "market_cap", "bigint"),
]

QUOTE = {field.column: field.type for field in QUOTE_FIELDS}

_RUN_FIELDS = {"run_id": "string", "feed_id": "bigint", "requested_base_date": "date"}

RESPONSE = {
    "fetch_id": "bigint",
    **_RUN_FIELDS,
    "page_no": "int",
    "requested_num_of_rows": "int",
    "fetched_at": "timestamp",
    "http_status": "smallint",
    "content_type": "string",
    "body": "string",
}

PAGE_METADATA = {
    "response_id": "bigint",
    **_RUN_FIELDS,
    "page_no": "int",
    "requested_num_of_rows": "int",
    "response_total_count": "int",
    "returned_item_count": "int",
    "http_status": "smallint",
    "result_code": "string",
    "result_message": "string",
    "collected_at": "timestamp",
}

RAW = {**PAGE_METADATA, "payload": "string"}

# Pages collected by this library also record the originating request's ID; imported pages do not.
COLLECTED_RAW = {**RAW, "fetch_id": "bigint"}

QUOTE_BATCH = {
    **_RUN_FIELDS,
    **QUOTE,
    "source_response_id": "bigint",
    "transformed_at": "timestamp",
}

SOURCED_QUOTE = {"feed_id": "bigint", **QUOTE, "source_response_id": "bigint"}

STAGING = {**SOURCED_QUOTE, "processed_at": "timestamp"}

RANKING = {
    "feed_id": "bigint",
    "base_date": "date",
    "isin_code": "string",
    "short_code": "string",
    "item_name": "string",
    "market_category": "string",
    "open_price": "bigint",
    "close_price": "bigint",
    "intraday_price_change": "bigint",
    "intraday_change_rate": "decimal(18,6)",
    "movement_direction": "string",
    "movement_rank": "bigint",
    "trading_volume": "bigint",
    "trading_value": "bigint",
    "trading_volume_rank": "bigint",
    "trading_value_rank": "bigint",
}

MART = {**RANKING, "calculated_at": "timestamp"}

COPIED_TO_MART = {name: dtype for name, dtype in RANKING.items() if name in STAGING}

MART_ENTRY = {**COPIED_TO_MART, "calculated_at": "timestamp"}

PUBLISH_LOG = {
    "publish_id": "bigint",
    "run_id": "string",
    "feed_id": "bigint",
    "base_date": "date",
    "expected_page_count": "int",
    "expected_row_count": "int",
    "published_at": "timestamp",
}

# Entries logged by this library also record the run timestamp; imported entries do not.
STORED_PUBLISH_LOG = {**PUBLISH_LOG, "run_at": "timestamp"}

RUN_SUMMARY = {
    **_RUN_FIELDS,
    "run_at": "timestamp",
    "raw_page_count": "bigint",
    "raw_item_count": "bigint",
}

RUN_FAILURE = {
    **{name: _RUN_FIELDS[name] for name in RUN_KEY},
    "status": "string",
    "cause": "string",
    "error_class": "string",
    "page_no": "int",
    "item_pos": "int",
    "http_status": "smallint",
    "detail": "string",
}

VERIFICATION = {
    "feed_id": "bigint",
    "base_date": "date",
    "run_id": "string",
    "expected_row_count": "bigint",
    "staging_row_count": "bigint",
    "mart_row_count": "bigint",
    "key_mismatch_count": "bigint",
    "verification_status": "string",
}

REFRESH_TRIGGER = {
    "trigger_id": "bigint",
    "feed_id": "bigint",
    "logical_at": "timestamp",
    "base_date_arg": "string",
    "num_of_rows": "int",
}

BACKFILL_REQUEST = {
    "request_id": "bigint",
    "feed_id": "bigint",
    "requested_at": "timestamp",
    "base_date_arg": "string",
    "end_date_arg": "string",
    "num_of_rows": "int",
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``DataQualityError`` if ``df`` is missing a required column. Does not read any rows."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise DataQualityError(
            f"{table_name} lacks the columns {', '.join(missing_columns)}"
        )


def require_schema(df: DataFrame, schema: Schema, table_name: str) -> None:
    """Raise ``DataQualityError`` on a missing column or a type mismatch. Does not read any rows."""
    require_columns(df, schema, table_name)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types[name]}, not {dtype}"
        for name, dtype in schema.items()
        if actual_types[name] != dtype
    ]
    if mismatches:
        raise DataQualityError(
            f"{table_name} has wrong column types: {'; '.join(mismatches)}"
        )
