"""Streaming tests covering late, duplicate and out-of-order rows, and recovery after restarts."""

import pytest

from quotelake import schemas
from quotelake.streaming import monitors
from quotelake.streaming.ingest import ingest_responses
from quotelake.streaming.runner import (
    run_available_now,
    split_into_batches,
    read_landing,
)
from tests.support import (
    DAY,
    make_run_responses,
    day,
    make_df,
    isin,
    make_item,
    minute,
    make_page,
    make_quote,
    make_raw_run,
    make_response,
    list_data_files,
    values,
)

THREE_ITEMS = [make_item(1), make_item(2), make_item(3)]


class LandingFolder:
    def __init__(self, spark, path, schema):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        path.mkdir()

    def deliver(self, rows):
        make_df(self.spark, self.schema, rows).write.mode("append").parquet(self.path)

    @property
    def stream(self):
        return read_landing(self.spark, self.path, self.schema)


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure("spark.sql.shuffle.partitions", "2")


def delete_last_commit(checkpoint_dir):
    """Delete the latest commit log entry to simulate a crash after a batch's writes but before its commit."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.fixture
def run_with_stops(tmp_path, killed_during_swap):
    """Return a runner for available data that crashes during a partition swap, restarts, then replays the last batch."""

    def run(monitor, table_name="table"):
        with killed_during_swap(table_name):
            run_available_now(monitor.writer)
        run_available_now(monitor.writer)
        delete_last_commit(tmp_path / "checkpoint")
        run_available_now(monitor.writer)
        return monitor.read()

    return run


def test_split_into_batches_includes_each_row_exactly_once(spark):
    history_df = make_df(
        spark, "id int, note string", [(number % 40, None) for number in range(100)]
    )
    ids_by_batch = [
        values(batch_df, "id") for batch_df in split_into_batches(history_df)
    ]
    assert all(ids_by_batch) and sorted(sum(ids_by_batch, [])) == values(
        history_df, "id"
    )


def test_ingest_stores_complete_runs_and_applies_late_arriving_earlier_responses(
    spark, lake, tmp_path, run_with_stops
):
    landing = LandingFolder(spark, tmp_path / "landing", schemas.RESPONSE)
    monitor = monitors.Monitor(
        ingest_responses(landing.stream, lake.raw, str(tmp_path)), lake.raw.read
    )
    slow_run = make_run_responses("slow", THREE_ITEMS)
    corrected_run = make_run_responses("corrected", THREE_ITEMS)
    landing.deliver(
        [slow_run[1], *corrected_run, *make_run_responses("withdrawn", [], on=day(1))]
    )
    run_available_now(monitor.writer)
    assert values(lake.raw.read(), "run_id") == ["corrected", "corrected", "withdrawn"]

    earlier_response = make_response(
        "corrected", 2, make_page([make_item(4)], 2, 3), at=-1
    )
    landing.deliver(
        [
            *slow_run,
            earlier_response,
            make_response("withdrawn", 1, None, on=day(1), at=-1, http_status=None),
        ]
    )
    expected = sorted(
        (row["fetch_id"], row["body"])
        for row in [*slow_run, corrected_run[0], earlier_response]
    )
    assert values(run_with_stops(monitor, "raw"), "fetch_id", "payload") == expected
    pending_pages = values(
        spark.read.parquet(str(tmp_path / "waiting")).dropna(), "run_id", "page_no"
    )
    assert set(pending_pages) == {("corrected", 2), ("withdrawn", 1)}


def test_source_health_deduplicates_calls_regardless_of_lateness(
    spark, tmp_path, run_with_stops
):
    landing = LandingFolder(spark, tmp_path / "landing", schemas.RESPONSE)
    monitor = monitors.source_health(landing.stream, str(tmp_path))
    early_response = make_response("run", 1, make_page([]), at=59)
    landing.deliver(
        [
            early_response,
            make_response("run", 2, "junk", at=60),
            make_response("run", 3, make_page([]), at=10**6),
        ]
    )
    run_available_now(monitor.writer)
    landing.deliver(
        [early_response, make_response("run", 4, None, at=0, http_status=None)]
    )
    count_columns = ["call_count", "ok_count", "timeout_count", "non_json_count"]
    hourly_counts = values(run_with_stops(monitor), "window_start", *count_columns)
    assert [row[1:] for row in hourly_counts] == [
        (2, 1, 1, 0),
        (1, 0, 0, 1),
        (1, 1, 0, 0),
    ]


def test_restatement_of_older_date_does_not_overwrite_latest_quote(
    spark, tmp_path, run_with_stops
):
    landing = LandingFolder(spark, tmp_path / "landing", schemas.QUOTE_BATCH)
    monitor = monitors.latest_quotes(landing.stream, str(tmp_path))
    landing.deliver(
        [
            make_quote(1, day(1)),
            make_quote(2),
            make_quote(3),
            make_quote(5, feed_id=10**4),
        ]
    )
    run_available_now(monitor.writer)
    other_partition_files = list_data_files(
        tmp_path / "table" / f"part={10**4 // monitors.FEEDS_PER_PARTITION}"
    )
    restated_quotes = [
        make_quote(number, transformed_at=minute(5), close_price=7) for number in (1, 2)
    ]
    invalid_quotes = [
        make_quote(3, day(2), close_price=None),
        make_quote(3, base_date=day(2)),
        make_quote(4, isin_code=" "),
    ]
    landing.deliver(restated_quotes + invalid_quotes)
    assert values(run_with_stops(monitor), "isin_code", "base_date", "close_price") == [
        (isin(1), day(1), 1001),
        (isin(2), DAY, 7),
        (isin(3), DAY, 1003),
        (isin(5), DAY, 1005),
    ]
    assert set() < set(other_partition_files) < set(list_data_files(tmp_path / "table"))


def test_live_overview_aggregates_late_quotes_exactly_once(
    spark, tmp_path, run_with_stops
):
    landing = LandingFolder(spark, tmp_path / "landing", schemas.STAGING)
    monitor = monitors.live_overview(landing.stream, str(tmp_path))
    max_bigint = 2**63 - 1
    landing.deliver(
        [make_quote(1, feed_id=2, trading_value=max_bigint), make_quote(1, day(400))]
    )
    run_available_now(monitor.writer)
    landing.deliver([make_quote(2, trading_value=max_bigint, close_price=1)])
    assert values(run_with_stops(monitor)) == [
        (DAY, 2, 1, 1, 0, 30, 2 * max_bigint, 1, isin(2)),
        (day(400), 1, 1, 0, 0, 10, 10_000, 1, isin(1)),
    ]


def test_run_progress_uses_earliest_record_per_page(spark, tmp_path, run_with_stops):
    landing = LandingFolder(spark, tmp_path / "landing", schemas.RAW)
    monitor = monitors.run_progress(landing.stream, str(tmp_path))
    slow_run = make_raw_run("slow", THREE_ITEMS)
    reverted_run = make_raw_run("undone", THREE_ITEMS)
    columns = ["run_id", "pages_seen", "items_seen", "items_expected", "is_complete"]
    landing.deliver([slow_run[1], *reverted_run])
    run_available_now(monitor.writer)
    assert values(monitor.read(), *columns) == [
        ("slow", 1, 1, None, False),
        ("undone", 2, 3, 3, True),
    ]
    landing.deliver(
        [*slow_run, reverted_run[1] | {"response_id": -1, "returned_item_count": None}]
    )
    assert values(run_with_stops(monitor), *columns) == [
        ("slow", 2, 3, 3, True),
        ("undone", 2, 2, 3, False),
    ]


def test_reconciliation_handles_pages_and_quotes_in_either_order(
    spark, tmp_path, run_with_stops
):
    quotes_landing = LandingFolder(spark, tmp_path / "quotes", schemas.QUOTE_BATCH)
    pages_landing = LandingFolder(spark, tmp_path / "pages", schemas.PAGE_METADATA)
    monitor = monitors.page_reconciliation(
        quotes_landing.stream, pages_landing.stream, str(tmp_path)
    )

    def write_batch(source_response_ids, page_response_ids):
        quotes_landing.deliver(
            [
                make_quote(1, source_response_id=response_id)
                for response_id in source_response_ids
            ]
        )
        pages_landing.deliver(
            [
                make_raw_run("run", THREE_ITEMS)[0] | {"response_id": response_id}
                for response_id in page_response_ids
            ]
        )

    write_batch([1, 1, 3, 3, 4, None], [2, 3, 5])
    run_available_now(monitor.writer)
    write_batch([2, 3], [1])
    assert values(run_with_stops(monitor)) == [
        (1, 2, 2, "matched"),
        (2, 1, 2, "short"),
        (3, 3, 2, "surplus"),
        (4, 1, None, "no_page"),
    ]
