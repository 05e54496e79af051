"""Tests for the live source and landing folder. No network calls are made; the service key and URL are fake."""

import io
import json
from itertools import groupby
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from quotelake.plans.backfill import backfill
from quotelake.sources import live
from quotelake.sources.live import LiveSource
from quotelake.sources.page_files import ingest_landing_folder
from quotelake.sources.paged import fetch_runs
from tests.support import DAY, day, make_df, make_item, make_page, values

BASE_URL = "https://quotes.invalid/feeds/{feed_id}/"
SERVICE_KEY = "made+up/key=="


def fetch_first_pages(spark, transport, days=1):
    source = LiveSource(BASE_URL, SERVICE_KEY, connections=2, transport=transport)
    schema = "feed_id bigint, requested_base_date date, page_size int"
    requests_df = make_df(
        spark, schema, [(1, day(offset), 2) for offset in range(days)]
    )
    return source.first_pages(source.start_runs(requests_df))


def test_live_backfill_requests_each_page_once(lake, tmp_path):
    items = [make_item(i) for i in range(5)]
    bodies = {
        ("20240304", str(page_no)): make_page(
            items[2 * page_no - 2 : 2 * page_no], page_no, 5
        )
        for page_no in (1, 2, 3)
    }
    empty_page = make_page("", total=0)
    call_log = tmp_path / "calls"

    def transport(url, timeout):
        with call_log.open("a") as log:
            log.write(f"{url} {timeout}\n")
        params = dict(parse_qsl(urlsplit(url).query))
        return (
            200,
            "application/json",
            bodies.get((params["basDt"], params["pageNo"]), empty_page),
        )

    report_df = backfill(
        lake,
        LiveSource(BASE_URL, SERVICE_KEY, transport=transport),
        [7],
        DAY,
        day(1),
        page_size=2,
    )
    assert values(report_df, "base_date", "status", "row_count") == [
        (DAY, "published", 5),
        (day(1), "skipped_empty_source", 0),
    ]
    assert lake.mart.read().count() == 5
    url_prefix = "https://quotes.invalid/feeds/7/getStockPriceInfo?serviceKey=made%2Bup%2Fkey%3D%3D&numOfRows=2"
    assert sorted(call_log.read_text().splitlines()) == [
        f"{url_prefix}&pageNo={page_no}&resultType=json&basDt={base_date} 10"
        for page_no, base_date in [
            (1, 20240304),
            (1, 20240305),
            (2, 20240304),
            (3, 20240304),
        ]
    ]


@pytest.mark.parametrize(
    "days, total, wave", [(300, 0, "page_no = 1"), (1, 301, "page_no > 1")]
)
def test_page_requests_are_range_partitioned_across_connections(
    spark, days, total, wave
):
    body = make_page([], total=total)

    def transport(*_):
        return 200, f"connection {TaskContext.get().partitionId()}", body

    source = LiveSource(BASE_URL, SERVICE_KEY, connections=3, transport=transport)
    schema = "feed_id bigint, requested_base_date date, page_size int"
    runs_df = source.start_runs(
        make_df(spark, schema, [(1, day(offset), 1) for offset in range(days)])
    )
    calls = values(
        fetch_runs(source, runs_df).responses.filter(wave),
        "requested_base_date",
        "page_no",
        "content_type",
    )
    assert len({call[:2] for call in calls}) == len(calls) == 300
    range_sizes = [
        len(list(pages)) for _, pages in groupby(calls, key=lambda call: call[2])
    ]
    assert range_sizes == pytest.approx([100] * 3, abs=25)


def test_failed_requests_are_recorded_with_service_key_redacted(spark):
    service_key = SERVICE_KEY

    def transport(url, _):
        if url.endswith("0304"):
            raise TimeoutError(url)
        if url.endswith("0305"):
            raise ConnectionRefusedError(url)
        return 403, "text/plain", f"{service_key} may not call {url}"

    calls = values(
        fetch_first_pages(spark, transport, days=3),
        "requested_base_date",
        "http_status",
        "body",
    )
    assert [status for _, status, _ in calls] == [None, None, 403]
    assert calls[2][2].startswith("*** may not call") and "made" not in str(
        calls
    ) + repr(LiveSource(BASE_URL, SERVICE_KEY))


def test_unexpected_error_identifies_page_without_leaking_service_key(spark):
    def transport(url, _):
        raise ValueError(url)

    with pytest.raises(PySparkException, match="ValueError while fetching") as exc_info:
        fetch_first_pages(spark, transport)
    assert "made" not in str(exc_info.value)


@pytest.mark.parametrize(
    "address, key", [("quotes.invalid", SERVICE_KEY), (BASE_URL, "")]
)
def test_live_source_requires_valid_url_and_service_key(address, key):
    with pytest.raises(ValueError):
        LiveSource(address, key)


def test_http_get_returns_error_response_without_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(
            url,
            503,
            "busy",
            {"Content-Type": "text/html"},
            io.BytesIO(f"wait {timeout} 초".encode()),
        )

    monkeypatch.setattr(live, "urlopen", raise_http_error)
    assert live.http_get(BASE_URL, 10) == (503, "text/html", "wait 10 초")


def test_landing_documents_are_ingested_or_quarantined_exactly_once(spark, tmp_path):
    def write_landing_file(filename, documents, last_line=""):
        lines = [
            json.dumps({"fetch_id": fetch_id, "document": text})
            for fetch_id, text in documents.items()
        ]
        (tmp_path / "landing" / filename).write_text("\n".join([*lines, last_line]))

    def ingest():
        return ingest_landing_folder(
            spark, str(tmp_path / "landing"), str(tmp_path / "ingested")
        )

    (tmp_path / "landing").mkdir()
    assert ingest().pages.isEmpty()
    indented_json = json.dumps(json.loads(make_page([make_item(1)])), indent=1)
    # The last line is intentionally truncated.
    write_landing_file(
        "a.json",
        {1: indented_json, 2: "", 3: "<fault>\r\n</fault>"},
        '{"fetch_id": 4, "docu',
    )
    ingest()
    write_landing_file(
        "b.json",
        {5: make_page("not ready", page_no="x", total=3), 6: make_page([], code="99")},
    )
    ingest()
    pages_df, quarantine_df = ingest()
    assert values(pages_df, "fetch_id", "page_no", "total_count", "item_count") == [
        (1, 1, 1, 1),
        (5, None, 3, 0),
    ]
    assert values(pages_df.filter("fetch_id = 1"), "document") == [indented_json]
    assert values(quarantine_df, "document", "outcome") == [
        ("", "non_json"),
        ("<fault>\r\n</fault>", "non_json"),
        ('{"fetch_id": 4, "docu', "non_json"),
        (make_page([], code="99"), "api_error"),
    ]
