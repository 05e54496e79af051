"""The paginated source protocol used by the jobs, and an implementation that replays recorded responses."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from quotelake.functions import named_columns
from quotelake.ingest.responses import ParsedResponses
from quotelake.operators.skew import skew_semi_join, get_latest_per_key
from quotelake.schemas import REQUESTED_DAY_KEY, RUN_KEY
from quotelake.storage.scratch import materialize

DEFAULT_PAGE_SIZE = 100


class PageSource(Protocol):
    """A paginated source, fetched in two phases because the page count is unknown until page 1 is read."""

    def start_runs(self, days: DataFrame) -> DataFrame:
        """Assign a ``run_id`` to each feed-day that can be collected.

        ``days`` holds distinct feed-days with a ``page_size``, plus a 1-based ``attempt`` if the caller tracks retries.
        """

    def first_pages(self, runs: DataFrame) -> DataFrame:
        """Return the page 1 responses for the given runs."""

    def later_pages(self, first_responses: DataFrame) -> DataFrame:
        """Return the responses for all remaining pages, given the runs' parsed page 1 responses."""


def fetch_remaining_pages(
    source: PageSource, first_pages: ParsedResponses
) -> ParsedResponses:
    """Fetch the remaining pages of each run and union them with ``first_pages``."""
    remaining_pages = ParsedResponses.of(source.later_pages(first_pages.answers))
    return ParsedResponses(
        first_pages.responses.unionByName(remaining_pages.responses),
        first_pages.answers.unionByName(remaining_pages.answers),
    )


def fetch_runs(source: PageSource, runs: DataFrame) -> ParsedResponses:
    """Fetch all pages of runs that the source has started."""
    return fetch_remaining_pages(source, ParsedResponses.of(source.first_pages(runs)))


@dataclass(frozen=True)
class RecordedSource:
    """Page source that replays a feed-day's latest recorded run, or its nth oldest for attempt n. Ignores page size."""

    responses: DataFrame

    def start_runs(self, days: DataFrame) -> DataFrame:
        requests = self.responses.select(*RUN_KEY, "fetched_at")
        if "attempt" in days.columns:
            attempt_expr = "row_number() OVER (PARTITION BY feed_id, requested_base_date ORDER BY max(fetched_at), run_id)"
            runs = days.join(
                requests.groupBy(*RUN_KEY).agg(*named_columns(attempt=attempt_expr)),
                [*REQUESTED_DAY_KEY, "attempt"],
            )
        else:
            runs = days.join(
                get_latest_per_key(
                    requests, REQUESTED_DAY_KEY, ["fetched_at", "run_id"]
                )[RUN_KEY],
                REQUESTED_DAY_KEY,
            )
        return materialize(runs, "runs")

    def first_pages(self, runs: DataFrame) -> DataFrame:
        return skew_semi_join(self.responses.filter("page_no = 1"), runs, RUN_KEY)

    def later_pages(self, first_responses: DataFrame) -> DataFrame:
        return skew_semi_join(
            self.responses.filter("page_no > 1"), first_responses, RUN_KEY
        )
