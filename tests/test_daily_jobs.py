"""Tests for the backfill and daily refresh jobs, run through their entry points and the CLI."""

import pytest

from quotelake.cli import EXIT_QUALITY, EXIT_SOURCE, EXIT_RETRYABLE, main
from quotelake.errors import DataQualityError, SourceError
from quotelake.plans.backfill import backfill, plan_schedule, find_resume_points
from quotelake.plans.publish_log import verify_logged_publishes
from quotelake.schemas import BACKFILL_REQUEST, PUBLISH_LOG, RESPONSE
from quotelake.sources.paged import RecordedSource
from tests.support import (
    DAY,
    make_run_responses,
    day,
    make_df,
    isin,
    make_item,
    minute,
    make_page,
    make_response,
    values,
)


def make_recorded_days(spark, *feed_scenarios):
    """Build recorded responses from one string per feed, with one scenario code per day starting at DAY.

    t: trading day, e: empty result, q: invalid quote, r: duplicate key, o: rate overflow, p: incomplete page,
    -: no recorded response, s: timeout, k: rejected API key (401), d: source unavailable (503).
    """
    overrides = {
        "q": {"trqu": "-1"},
        "r": {"isinCd": isin(0)},
        "o": {"mkp": "1", "clpr": "20000000000"},
    }
    http_statuses = {"s": None, "k": 401, "d": 503}
    rows = []
    for feed_id, scenarios in enumerate(feed_scenarios, 1):
        for offset, scenario in enumerate(scenarios):
            run_kwargs = {"on": day(offset), "feed_id": feed_id}
            items = [
                make_item(0, day(offset)),
                make_item(1, day(offset)),
                make_item(2, day(offset), **overrides.get(scenario, {})),
            ]
            if scenario == "p":
                rows.append(
                    make_response("run", 1, make_page(items[:1], total=2), **run_kwargs)
                )
            elif scenario in http_statuses:
                rows.append(
                    make_response(
                        "run",
                        1,
                        "no",
                        http_status=http_statuses[scenario],
                        **run_kwargs,
                    )
                )
            elif scenario != "-":
                rows += make_run_responses(
                    "run", [] if scenario == "e" else items, **run_kwargs
                )
    return make_df(spark, RESPONSE, rows)


def make_backfill_requests(spark, *ranges):
    rows = [
        (request_id, 1, minute(0), f"{day(start):%Y%m%d}", f"{day(end):%Y%m%d}", None)
        for request_id, (start, end) in enumerate(ranges)
    ]
    return make_df(spark, BACKFILL_REQUEST, rows)


def collect_feed_days(df, date_column):
    return [
        (feed_id, (base_date - DAY).days)
        for feed_id, base_date in values(df.select("feed_id", date_column).distinct())
    ]


def test_backfill_keeps_dates_before_first_failure(spark, lake):
    source = RecordedSource(make_recorded_days(spark, "teqt", "tptt", "ette"))
    with pytest.raises(DataQualityError) as exc_info:
        backfill(lake, source, [1, 2, 3], DAY, day(3))
    assert values(
        exc_info.value.findings,
        "feed_id",
        "requested_base_date",
        "cause",
        "page_no",
        "item_pos",
    ) == [
        (1, day(2), "negative", 2, 1),
        (2, day(1), "item_sum", None, None),
    ]
    assert collect_feed_days(lake.mart.read(), "base_date") == [
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 2),
    ]
    expected_raw_days = [(1, 0), (1, 1), (1, 2), (2, 0), (3, 0), (3, 1), (3, 2), (3, 3)]
    assert (
        collect_feed_days(lake.raw.read(), "requested_base_date") == expected_raw_days
    )


def test_rate_overflow_fails_only_the_affected_run(spark, lake):
    with pytest.raises(
        DataQualityError,
        match="cause=rate_overflow, error_class=quality, page_no=2, item_pos=1",
    ):
        backfill(
            lake,
            RecordedSource(make_recorded_days(spark, "tt", "to")),
            [1, 2],
            DAY,
            day(1),
        )
    assert collect_feed_days(lake.mart.read(), "base_date") == [(1, 0), (1, 1), (2, 0)]


def test_interrupted_backfill_is_verified_and_resumed_from_lake_state(spark, lake):
    with pytest.raises(SourceError):
        backfill(
            lake, RecordedSource(make_recorded_days(spark, "tedt")), [1], DAY, day(3)
        )
    assert values(verify_logged_publishes(lake), "verification_status") == [
        "skipped_empty_source",
        "verified",
    ]
    assert values(
        find_resume_points(
            make_backfill_requests(spark, (0, 3)), lake.publish_log.read()
        ),
        "resume_date",
    ) == [day(2)]

    retry = make_df(
        spark,
        RESPONSE,
        make_run_responses("retry", [make_item(1, day(2))], on=day(2), at=1),
    )
    report = backfill(
        lake,
        RecordedSource(make_recorded_days(spark, "kkst").union(retry)),
        [1],
        DAY,
        day(3),
        resume=True,
    )
    assert values(
        report, "base_date", "status", "attempt_count", "run_id", "row_count"
    ) == [
        (DAY, "already_finished", 0, None, 0),
        (day(1), "already_finished", 0, None, 0),
        (day(2), "published", 2, "retry", 1),
        (day(3), "published", 1, "run", 3),
    ]
    assert values(lake.publish_log.read(), "base_date") == [
        day(offset) for offset in range(4)
    ]


def test_collect_publish_and_verify_run_separately_and_are_idempotent(
    spark, lake, tmp_path
):
    make_recorded_days(spark, "te").write.parquet(
        recorded_path := str(tmp_path / "recorded")
    )

    def run_job(job, *options):
        return main(
            [
                job,
                "--lake",
                lake.root,
                "--first-date",
                "20240304",
                "--last-date",
                "20240305",
                *options,
            ],
            spark,
        )

    for _ in range(2):
        assert (
            run_job("collect", "--recorded", recorded_path)
            == run_job("publish")
            == run_job("verify")
            == 0
        )
        tables = (
            lake.raw,
            lake.collected_runs,
            lake.mart,
            lake.publish_log,
            lake.verifications,
        )
        assert [table.read().count() for table in tables] == [3, 2, 3, 2, 2]
    lake.mart.replace(lake.mart.read().limit(0), [DAY])
    assert run_job("verify") == EXIT_QUALITY
    assert values(lake.verifications.read([DAY]), "verification_status") == [
        "mart_count_mismatch"
    ]


@pytest.mark.parametrize(
    "kind, code, cause",
    [
        ("r", EXIT_RETRYABLE, "cause=duplicate_key"),
        ("k", EXIT_SOURCE, "page_no=1, http_status=401"),
    ],
)
def test_failed_refresh_logs_cause_and_signals_retryability(
    spark, lake, tmp_path, caplog, kind, code, cause
):
    make_recorded_days(spark, kind).write.parquet(
        recorded_path := str(tmp_path / "recorded")
    )
    assert (
        main(
            [
                "refresh",
                "--lake",
                lake.root,
                "--recorded",
                recorded_path,
                "--date",
                "20240304",
            ],
            spark,
        )
        == code
    )
    assert cause in caplog.text


def test_schedule_selects_last_trading_day_before_each_run(spark):
    plan = plan_schedule(
        make_backfill_requests(spark, (1, 12)),
        make_recorded_days(spark, "tteetettteet"),
    )
    scheduled = [
        ((base_date - DAY).days, is_repeat)
        for _, base_date, is_repeat in values(
            plan, "run_date", "base_date", "is_repeat"
        )
    ]
    assert [offset for offset, _ in scheduled] == [0, 1, 1, 1, 4, 4, 6, 7, 8, 8, 8, 11]
    assert [offset for offset, is_repeat in scheduled if not is_repeat] == [
        0,
        1,
        4,
        6,
        7,
        8,
        11,
    ]


def test_backfill_resumes_at_first_unlogged_date(spark):
    publish_log = make_df(
        spark,
        PUBLISH_LOG,
        [
            (log_id, "run", 1, day(offset), 1, 0, minute(0))
            for log_id, offset in enumerate([0, 0, 1, 3])
        ],
    )
    assert values(
        find_resume_points(
            make_backfill_requests(spark, (0, 4), (0, 1), (1, 0)), publish_log
        )
    ) == [
        (0, 1, 5, 3, day(2), 3),
        (1, 1, 2, 2, None, 0),
    ]


def test_cli_runs_jobs_and_distinguishes_failures_by_exit_code(
    spark, lake, tmp_path, capsys
):
    recorded_path = str(tmp_path / "recorded")
    make_recorded_days(spark, "tpq").write.parquet(recorded_path)

    def run_job(job, *options):
        return main([job, "--lake", lake.root, *options], spark)

    date_range_args = ["--first-date", "20240304", "--last-date", "20240306"]
    assert (
        run_job("backfill", "--recorded", recorded_path, *date_range_args)
        == EXIT_RETRYABLE
    )
    assert (
        run_job("refresh", "--recorded", recorded_path, "--date", "20240306")
        == EXIT_QUALITY
    )
    assert run_job("recover") == run_job("dashboard") == run_job("status") == 0
    assert "2024-03-04" in capsys.readouterr().out
    assert (
        run_job("rankings", "--date", "20240304", "--report", str(tmp_path / "report"))
        == 0
    )
    assert values(spark.read.csv(str(tmp_path / "report"), header=True), "row_no") == [
        "1",
        "2",
        "3",
    ]
    with pytest.raises(SystemExit, match="2"):
        run_job("rankings", "--date", "2024-03-04")
    with pytest.raises(SystemExit, match="2"):
        run_job("status", "--report", str(tmp_path / "report"))
    with pytest.raises(SystemExit, match="2"):
        run_job("status", "--lake", str(tmp_path / "mistyped"))
