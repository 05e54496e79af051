"""Start one job on a lake. Schedules, retries and alerts are left to whatever calls this.

The exit code is 0 on success, 2 for bad arguments, 65 after a quality error, 69 if the source
refused or garbled a page, and 75 if trying again may help: after a timeout, a server error, or
pages that do not fit together.
"""

from __future__ import annotations

import argparse
import logging
import os
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from quotelake.errors import DataQualityError, SourceError
from quotelake.functions.dates import LOOKBACK_DAYS
from quotelake.operators.winners import newest_runs
from quotelake.plans.backfill import (
    backfill,
    build_date_range_requests,
    explode_request_days,
)
from quotelake.plans.daily import days_to_collect, refresh, stop_at_failures
from quotelake.plans.dashboard import refresh_dashboard
from quotelake.plans.mart import read_date, repair_mart
from quotelake.plans.publish import republish_run
from quotelake.plans.publish_log import verify_logged_publishes
from quotelake.plans.release import recover_interrupted_release
from quotelake.plans.steps import collect_step, publish_step
from quotelake.reports.operations import freshness
from quotelake.schemas import REQUESTED_DAY_KEY, RUN_KEY
from quotelake.session import build_session
from quotelake.sources.live import CONNECTIONS, LiveSource
from quotelake.sources.paged import (
    DEFAULT_PAGE_SIZE,
    PageSource,
    RecordedSource,
    fetch_runs,
)
from quotelake.storage import files
from quotelake.storage.scratch import scratch_scope
from quotelake.storage.tables import Lake

logger = logging.getLogger(__name__)

SERVICE_KEY_ENV_VAR = "QUOTELAKE_SERVICE_KEY"

EXIT_QUALITY = 65
EXIT_SOURCE = 69
EXIT_RETRYABLE = 75

_MAX_DISPLAY_ROWS = 50
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

Job = Callable[[Lake, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the selected job, print the first rows of its report, and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    lake = Lake(spark or build_session(), args.lake)
    if args.job not in (_refresh, _backfill, _collect) and not files.path_exists(
        lake.spark, lake.root
    ):
        parser.error(f"there is no lake at {lake.root}")
    if args.report and files.path_exists(lake.spark, args.report):
        parser.error(f"the report folder {args.report} exists already")
    try:
        with scratch_scope(lake.spark):
            report = args.job(lake, args)
            if args.report:
                report.write.csv(args.report, **_CSV_OPTIONS)
            report.show(_MAX_DISPLAY_ROWS, truncate=False)
    except DataQualityError as error:
        logger.error("%s: %s", type(error).__name__, error)
        if error.retryable:
            return EXIT_RETRYABLE
        return EXIT_SOURCE if isinstance(error, SourceError) else EXIT_QUALITY
    except ValueError as error:
        parser.error(str(error))
    return 0


def _refresh(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Publish the latest day with quotes, or a given date."""
    return refresh(
        lake,
        _source(lake, args),
        args.feeds,
        at=args.at,
        base_date=args.date,
        page_size=args.page_size,
        lookback_days=args.lookback_days,
    )


def _backfill(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Publish a range of dates, stopping at the first that fails."""
    source = _source(lake, args)
    report = backfill(
        lake,
        source,
        args.feeds,
        args.first_date,
        args.last_date,
        args.page_size,
        resume=args.resume,
    )
    return report.orderBy("feed_id", "base_date")


def _collect(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Only collect dates into Raw, for a later publish."""
    source = _source(lake, args)
    requests = build_date_range_requests(
        lake.spark, args.feeds, args.first_date, args.last_date, args.page_size
    )
    days = days_to_collect(explode_request_days(requests))
    runs = collect_step(lake, fetch_runs(source, source.start_runs(days)))
    report = days.join(runs, REQUESTED_DAY_KEY, "left").selectExpr(
        "feed_id",
        "requested_base_date AS base_date",
        "run_id",
        "IF(status = 'stored', status, 'failed') AS status",
        "raw_page_count",
        "raw_item_count",
    )
    return stop_at_failures(lake, report, "dates were not collected")


def _publish(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Publish what was collected for some dates, without calling the source; fail if a newest run does."""
    summary = publish_step(lake, _get_date_range(args))
    latest_runs = newest_runs(lake.collected_runs.read(_get_date_range(args)))
    failed_runs = summary.filter("status LIKE '%failed'").join(
        latest_runs, RUN_KEY, "left_semi"
    )
    failed_runs = failed_runs.selectExpr(
        "feed_id", "requested_base_date AS base_date", "run_id", "'failed' AS status"
    )
    stop_at_failures(lake, failed_runs, "dates were not published")
    return summary


def _verify(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Check the logged publishes of some dates against a fresh read of Staging and the Mart."""
    return verify_logged_publishes(lake, _get_date_range(args))


def _republish(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Publish one stored run again, without calling the source."""
    return republish_run(lake, args.feed, args.date, args.run_id)


def _recover(lake: Lake, _: argparse.Namespace) -> DataFrame:
    """Finish an interrupted publish, and rebuild Mart dates that do not match Staging."""
    recover_interrupted_release(lake)
    return repair_mart(lake.mart, lake.staging.read())


def _dashboard(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Rebuild the dashboard's tables."""
    return refresh_dashboard(lake, args.namespace)["recent_trend"].orderBy("recency")


def _rankings(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Read one date of the Mart."""
    return read_date(lake.mart, args.date)


def _status(lake: Lake, _: argparse.Namespace) -> DataFrame:
    """Show the rows and the newest date of Staging and the Mart."""
    return freshness(lake.staging.read(), lake.mart.read())


def _get_date_range(args: argparse.Namespace) -> list[date]:
    num_days = ((args.last_date or args.first_date) - args.first_date).days + 1
    if num_days < 1:
        raise ValueError("the last date lies before the first")
    return [args.first_date + timedelta(offset) for offset in range(num_days)]


def _source(lake: Lake, args: argparse.Namespace) -> PageSource:
    if args.recorded:
        return RecordedSource(lake.spark.read.parquet(args.recorded))
    return LiveSource(
        args.url, os.environ.get(SERVICE_KEY_ENV_VAR, ""), args.connections
    )


def parse_compact_date(text: str) -> date:
    """Parse a yyyyMMdd date argument, requiring exactly eight digits."""
    if not re.fullmatch("[0-9]{8}", text):
        raise ValueError(text)
    return date(int(text[:4]), int(text[4:6]), int(text[6:]))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, job: Job) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--lake", required=True, help="root folder of the lake")
        subparser.add_argument(
            "--report", help="new folder for the job's whole report, as CSV"
        )
        return subparser

    def add_collection_command(name: str, job: Job) -> argparse.ArgumentParser:
        subparser = add_command(name, job)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--url",
            help=f"address of the live source; its key is read from {SERVICE_KEY_ENV_VAR}",
        )
        source_group.add_argument(
            "--recorded", help="Parquet table of recorded responses to use instead"
        )
        subparser.add_argument("--feeds", type=int, nargs="+", default=[1])
        subparser.add_argument("--page-size", type=int, default=DEFAULT_PAGE_SIZE)
        subparser.add_argument("--connections", type=int, default=CONNECTIONS)
        return subparser

    subparser = add_collection_command("refresh", _refresh)
    subparser.add_argument("--date", type=parse_compact_date, help="yyyyMMdd")
    subparser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="ISO instant",
    )
    subparser.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)

    def add_date_range_args(
        subparser: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--first-date", type=parse_compact_date, required=True, help="yyyyMMdd"
        )
        subparser.add_argument(
            "--last-date", type=parse_compact_date, help="yyyyMMdd, included"
        )
        return subparser

    subparser = add_date_range_args(add_collection_command("backfill", _backfill))
    subparser.add_argument(
        "--resume",
        action="store_true",
        help="skip finished dates, and retry a failed one twice",
    )

    add_date_range_args(add_collection_command("collect", _collect))
    add_date_range_args(add_command("publish", _publish))
    add_date_range_args(add_command("verify", _verify))

    subparser = add_command("republish", _republish)
    subparser.add_argument("--feed", type=int, default=1)
    subparser.add_argument(
        "--date", type=parse_compact_date, required=True, help="yyyyMMdd"
    )
    subparser.add_argument("--run-id", required=True)

    add_command("rankings", _rankings).add_argument(
        "--date", type=parse_compact_date, required=True, help="yyyyMMdd"
    )
    add_command("recover", _recover)
    add_command("dashboard", _dashboard).add_argument(
        "--namespace", help="name them and the Mart in the catalog"
    )
    add_command("status", _status)
    return parser
