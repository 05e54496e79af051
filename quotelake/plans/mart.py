"""Build, upsert, repair and read the Mart of daily rankings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from quotelake.errors import DataQualityError
from quotelake.functions import named_columns
from quotelake.functions.dates import is_in_dates
from quotelake.operators.daily_rankings import build_mart_rows, with_rankings
from quotelake.operators.gate import raise_on_findings
from quotelake.operators.ordering import with_row_number
from quotelake.quality.snapshots import find_inconsistent_dates
from quotelake.schemas import QUOTE_KEY
from quotelake.storage.scratch import materialize
from quotelake.storage.tables import Table


def build_mart(mart: Table, staging: DataFrame) -> DataFrame:
    """Rank the given Staging dates, overwrite their Mart partitions and return the rows read back."""
    write_result = mart.replace(build_mart_rows(staging), clustered=True)
    _require_dates(write_result.partitions)
    stored_df = mart.read(write_result.partitions)
    actual_count = stored_df.count()
    if actual_count != write_result.row_count:
        raise DataQualityError(
            f"{write_result.row_count} Mart rows were written, but {actual_count} were read back"
        )
    return stored_df


def upsert_rankings(mart: Table, staging: DataFrame) -> DataFrame:
    """Upsert new rankings into the Mart and return their keys with ``action`` (inserted or updated).

    Unlike a publish, this deletes nothing: unmatched Mart rows keep their ranks and ``calculated_at``.
    """
    dates = mart.partitions_of(staging)
    _require_dates(dates)
    existing_keys = mart.read_for_update(dates).selectExpr(
        *QUOTE_KEY, "true AS existed"
    )
    new_rankings = with_rankings(staging).join(existing_keys, QUOTE_KEY, "left")
    timestamped = new_rankings.select(
        "*",
        *named_columns(
            calculated_at="current_timestamp()",
            action="IF(existed, 'updated', 'inserted')",
        ),
    )
    changes = materialize(timestamped.selectExpr(*mart.schema, "action"), "upsert")
    mart.upsert(changes, QUOTE_KEY)
    return changes.select(*QUOTE_KEY, "action")


def repair_mart(mart: Table, staging: DataFrame) -> DataFrame:
    """Rebuild only the dates on which the Mart is inconsistent with Staging.

    Returns each such date's inconsistencies and its row counts before and after the repair.
    """
    inconsistencies = materialize(
        find_inconsistent_dates(staging, mart.read_for_update()), "torn"
    )
    dates = mart.partitions_of(inconsistencies)
    source_df = staging.filter(is_in_dates("base_date", dates))
    if dates:
        mart.replace(build_mart_rows(source_df), dates, clustered=True)
    repaired_df = mart.read(dates)
    raise_on_findings(
        find_inconsistent_dates(source_df, repaired_df),
        "Mart dates are still torn after their repair",
    )
    row_counts = repaired_df.groupBy("base_date").agg(
        *named_columns(rows_after="count(*)")
    )
    return inconsistencies.join(row_counts, "base_date", "left").fillna(
        0, ["rows_after"]
    )


def read_date(mart: Table, day: date) -> DataFrame:
    """Read one Mart date, sorted by ISIN and feed and numbered by ``row_no``."""
    numbered = with_row_number(
        mart.read([day]), ["base_date"], ["isin_code", "feed_id"], "row_no"
    )
    return numbered.selectExpr("row_no", *mart.schema).orderBy("row_no")


def _require_dates(dates: list[date]) -> None:
    if not dates:
        raise DataQualityError("there are no Staging rows to rank")
