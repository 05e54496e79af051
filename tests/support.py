"""Test data builders and result comparison helpers. All instruments and runs are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import count

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.schemas import to_ddl
from quotelake.storage.datasets import DATASETS

DAY = date(2024, 3, 4)

_ids = count(1)


def day(offset):
    return DAY + timedelta(days=offset)


def minute(offset):
    return datetime(2024, 6, 1, tzinfo=timezone.utc) + timedelta(minutes=offset)


def isin(number):
    return f"XZ{number:09d}0"


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts, or from tuples in schema order."""
    struct = StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def values(df, *columns):
    """Collect sorted values for a single column, or sorted tuples otherwise, with nulls last."""
    rows = [tuple(row) for row in df.selectExpr(*columns or "*").collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def make_item(number, on=DAY, **overrides):
    """Build a valid item in the source API format."""
    return {
        "basDt": f"{on:%Y%m%d}",
        "srtnCd": f"{number:05d}K",
        "isinCd": isin(number),
        "itmsNm": f"Instrument {number}",
        "mrktCtg": "PRIME",
        "clpr": str(1000 + number),
        "vs": "-5",
        "fltRt": "-0.5",
        "mkp": "1000",
        "hipr": "1100",
        "lopr": "900",
        "trqu": str(10 * number),
        "trPrc": str(10_000 * number),
        "lstgStCnt": "5000",
        "mrktTotAmt": "5000000",
    } | overrides


def make_page(items, page_no=1, total=None, code="00", **body):
    """Build the JSON payload for one page. ``items`` is embedded as is, regardless of its structure."""
    pagination = {
        "numOfRows": 2,
        "pageNo": page_no,
        "totalCount": len(items) if total is None else total,
    }
    header = {"resultCode": code, "resultMsg": "DONE" if code == "00" else "REFUSED"}
    return json.dumps(
        {
            "response": {
                "header": header,
                "body": pagination | {"items": {"item": items}} | body,
            }
        }
    )


def _paginate(items):
    chunks = [items[start : start + 2] for start in range(0, len(items), 2)] or [[]]
    return [
        (page_no, chunk, make_page(chunk, page_no, len(items)))
        for page_no, chunk in enumerate(chunks, 1)
    ]


def make_raw_run(run_id, items, on=DAY, at=0, feed_id=1):
    """Build the Raw rows for a complete run with two items per page."""
    return [
        {
            "response_id": next(_ids),
            "run_id": run_id,
            "feed_id": feed_id,
            "requested_base_date": on,
            "page_no": page_no,
            "requested_num_of_rows": 2,
            "response_total_count": len(items),
            "returned_item_count": len(chunk),
            "http_status": 200,
            "result_code": "00",
            "result_message": "DONE",
            "collected_at": minute(at),
            "payload": payload,
        }
        for page_no, chunk, payload in _paginate(items)
    ]


def make_response(run_id, page_no, body, on=DAY, at=0, feed_id=1, **overrides):
    return {
        "fetch_id": next(_ids),
        "run_id": run_id,
        "feed_id": feed_id,
        "requested_base_date": on,
        "page_no": page_no,
        "requested_num_of_rows": 2,
        "fetched_at": minute(at),
        "http_status": 200,
        "content_type": "application/json",
        "body": body,
    } | overrides


def make_run_responses(run_id, items, **where):
    """Build the responses for a complete run with two items per page."""
    return [
        make_response(run_id, page_no, payload, **where)
        for page_no, _, payload in _paginate(items)
    ]


def make_quote(number, on=DAY, **overrides):
    """Build a valid typed quote with both the Staging and batch columns."""
    return {
        "feed_id": 1,
        "run_id": "run",
        "requested_base_date": on,
        "base_date": on,
        "short_code": f"{number:05d}K",
        "isin_code": isin(number),
        "item_name": f"Instrument {number}",
        "market_category": "PRIME",
        "close_price": 1000 + number,
        "price_change": -5,
        "change_rate": Decimal("-0.5"),
        "open_price": 1000,
        "high_price": 1100,
        "low_price": 900,
        "trading_volume": 10 * number,
        "trading_value": 10_000 * number,
        "listed_share_count": 5000,
        "market_cap": 5_000_000,
        "source_response_id": 0,
        "processed_at": minute(0),
        "transformed_at": minute(0),
        "calculated_at": minute(0),
    } | overrides


def make_synthetic_market():
    """Generate quotes with sector-correlated, mean-reverting daily returns and stationary volumes.

    Includes missing dates, trading halts, zero close prices, one-day listings, and ISINs shared by two feeds.
    """
    rng = random.Random(9)
    sector_shocks = [[rng.gauss(0, 0.02) for _ in range(50)] for _ in range(30)]
    rows = [
        make_quote(
            1000 + offset,
            day(offset),
            open_price=1,
            close_price=10**6,
            trading_volume=2**62,
        )
        for offset in range(50)
    ]
    for number in range(120):
        intraday_return = 0
        base_volume = 10 ** (2 + number % 5)
        for offset in range(50):
            intraday_return = (
                -0.5 * intraday_return
                + sector_shocks[number % 30][offset]
                + rng.gauss(0, 0.008)
            )
            volume = int(base_volume * rng.lognormvariate(0, 0.5))
            overrides = {
                "close_price": round(1000 + 1000 * intraday_return),
                "trading_volume": volume,
                "trading_value": 99 * volume,
            }
            if number % 17 == 0 and 30 <= offset < 43:
                overrides |= {"open_price": 0, "trading_volume": 0, "trading_value": 0}
            if number % 41 == offset == 3:
                overrides["close_price"] = 0
            if rng.random() > 0.03:
                rows.append(
                    make_quote(
                        number // 2,
                        day(offset),
                        feed_id=4 + number % 2,
                        market_cap=base_volume**2,
                        **overrides,
                    )
                )
    return rows


def build_intraday_return_matrix(quotes):
    """Pivot intraday returns to a pandas instrument-by-date matrix, keeping rows with at least 20 nonzero returns."""
    quotes_pdf = quotes.toPandas()
    quotes_pdf["move"] = (
        (quotes_pdf.close_price - quotes_pdf.open_price) / quotes_pdf.open_price
    ).where(quotes_pdf.open_price > 0)
    returns = quotes_pdf.pivot(
        index=["feed_id", "isin_code"], columns="base_date", values="move"
    ).fillna(0)
    return returns[(returns != 0).sum(axis=1) >= 20]


def list_data_files(directory):
    """List the Parquet files under a directory. Spark generates new file names on every write."""
    return sorted(str(path) for path in directory.rglob("*.parquet"))


def corrupt_data_files(directory):
    """Overwrite the Parquet files under a directory with invalid bytes so that any job reading them fails."""
    for path in directory.rglob("*.parquet"):
        path.write_bytes(b"not a table")


def assert_matches_sql(df, sql, data_dir, tables=DATASETS):
    """Assert that the schema and rows match the DuckDB result, within floating-point tolerance."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in tables:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = pa.table(conn.sql(sql))
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), (actual_row, expected_row)
    return actual.num_rows


def _to_sorted_rows(table):
    sort_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()


def _is_close(actual, wanted):
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return actual == wanted
