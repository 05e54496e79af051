"""Tests for page decoding and item type casting. The malformed pages are synthetic."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest

from quotelake.ingest.pages import _wrap_with_sentinel, decode_pages, is_json
from quotelake.ingest.quotes import (
    select_item_fields,
    extract_page_items,
    replay_runs,
    standardize,
)
from quotelake.schemas import QUOTE, QUOTE_FIELDS, RAW
from tests.support import (
    DAY,
    day,
    make_df,
    make_item,
    make_page,
    make_quote,
    make_raw_run,
    values,
)


def decode_page_fields(spark, payloads, *fields, with_items=False):
    pages_df = decode_pages(
        make_df(spark, "number int, text string", enumerate(payloads)),
        "text",
        with_items=with_items,
    )
    rows = values(pages_df, "number", *(f"page.{field}" for field in fields))
    return [row[1] if len(fields) == 1 else row[1:] for row in rows]


def make_raw_df(spark, *payloads):
    return make_df(
        spark,
        RAW,
        [make_raw_run("run", [])[0] | {"payload": payload} for payload in payloads],
    )


@pytest.mark.parametrize("with_items", [False, True])
def test_decode_counts_items_and_flags_malformed_shapes(spark, with_items):
    valid_cases = [
        ([], 0),
        ([make_item(1), make_item(2)], 2),
        ([{}, {}], 2),
        ([1, make_item(1), None, "x", [make_item(2)]], 5),
        (make_item(1), 1),
    ]
    valid_cases += [
        ({"unknown": None}, 1),
        *((empty_value, 0) for empty_value in (None, "", {}, 0, 0.0, False)),
    ]
    malformed_shapes = ["not ready", "0", "[]", "{}", "null", " ", 1, -0.5, True]
    payloads = [
        make_page(shape, total=0)
        for shape in [*(shape for shape, _ in valid_cases), *malformed_shapes]
    ]
    expected = [(count, False) for _, count in valid_cases] + [(0, True)] * len(
        malformed_shapes
    )
    assert (
        decode_page_fields(
            spark, payloads, "item_count", "badly_shaped", with_items=with_items
        )
        == expected
    )


def test_body_without_item_key_has_no_items(spark):
    bodies = [
        {},
        {"items": ""},
        {"items": None},
        {"items": {}},
        {"items": [{"item": [make_item(1)]}]},
    ]
    payloads = [
        json.dumps({"response": {"header": {}, "body": body}}) for body in bodies
    ]
    assert decode_page_fields(
        spark, payloads, "has_envelope", "item_count", "badly_shaped"
    ) == [(True, 0, False)] * len(bodies)


def test_envelope_requires_header_and_body_objects(spark):
    documents = [
        [],
        3,
        None,
        {"response": None},
        {"response": {"header": {}}},
        [json.loads(make_page([]))],
    ]
    documents += [
        {"response": {"header": "", "body": {}}},
        {"response": {"header": {}, "body": []}},
    ]
    payloads = map(json.dumps, documents)
    assert decode_page_fields(spark, payloads, "is_json", "has_envelope") == [
        (True, False)
    ] * len(documents)


def test_is_json_requires_exactly_one_strict_json_value(spark):
    valid_page = make_page([make_item(1)])
    invalid = [
        None,
        "",
        " \n",
        "<fault/>",
        valid_page[:-1],
        valid_page[:90],
        f"{valid_page} x",
        f"{valid_page}}}",
        f"{valid_page},{valid_page}",
    ]
    invalid += [
        f"{valid_page}]}}",
        f'{valid_page}],"x":[1',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
    ]
    invalid += [
        valid_page + ',{"end_of_document":true}]} junk',
        "{1.5: 2}",
        "[01.5]",
        "[1.5.5]",
    ]
    valid = [
        valid_page,
        f"\n {valid_page}\r\n",
        '{"a": 1, "a": 2}',
        '[{"a": 1, "a": 2}]',
        '"text"',
        "null",
    ]
    expected = [False] * len(invalid) + [True] * len(valid)
    assert decode_page_fields(spark, invalid + valid, "is_json") == expected
    assert (
        decode_page_fields(spark, invalid + valid, "is_json", with_items=True)
        == expected
    )
    assert decode_page_fields(spark, invalid, "has_envelope", "item_count") == [
        (False, 0)
    ] * len(invalid)
    payloads_df = make_df(spark, "number int, text string", enumerate(invalid + valid))
    assert [
        is_valid for _, is_valid in values(payloads_df, "number", is_json("text"))
    ] == expected


def test_only_text_with_json_prefix_is_parsed(spark):
    error_bodies = [
        "",
        " \n",
        "<html>busy</html>",
        "not found",
        "try later",
        "forbidden",
        "Error: {}",
        "\ufeff{}",
    ]
    documents = ["{}", "[]", '""', "-1", "true", "false", "null", *"0123456789"]
    documents += [f" \t\r\n{document}" for document in documents]
    payloads_df = make_df(
        spark, "number int, text string", enumerate(error_bodies + documents)
    )
    actual = values(
        payloads_df,
        "number",
        f"{_wrap_with_sentinel('text')} IS NOT NULL",
        is_json("text"),
    )
    assert [row[1:] for row in actual] == [(False, False)] * len(error_bodies) + [
        (True, True)
    ] * len(documents)


def test_counts_must_be_integers_or_integer_strings(spark):
    totals = [7, "7", -7, "+7", 2**31 - 1, 2**31, 7.0, "7.0", "many", "", True, [7], {}]
    expected = [7, 7, -7, 7, 2**31 - 1] + [None] * 8
    assert (
        decode_page_fields(
            spark, [make_page([], total=total) for total in totals], "total_count"
        )
        == expected
    )
    assert (
        decode_page_fields(
            spark, [make_page("", total=total) for total in totals], "total_count"
        )
        == expected
    )


def test_decode_distinguishes_null_from_missing_page_no(spark):
    missing_page_no = make_page([]).replace('"pageNo": 1, ', "")
    payloads = [
        make_page([], page_no=None),
        make_page("", page_no=None),
        missing_page_no,
    ]
    assert decode_page_fields(spark, payloads, "has_page_no", "page_no") == [
        (True, None),
        (True, None),
        (False, None),
    ]


def test_only_result_code_00_is_success(spark):
    payloads = [make_page([], code=code) for code in ("00", "0", 0, " 00", None)] + [
        make_page([]).replace('"00"', r'"0\u0030"')
    ]
    expected = [
        (True, True),
        (True, False),
        (True, False),
        (True, False),
        (False, False),
        (True, True),
    ]
    assert (
        decode_page_fields(spark, payloads, "has_result_code", "is_success") == expected
    )


def test_unquoted_values_preserve_json_text(spark):
    item_json = '{"fltRt" : -0.12345678901234567890, "clpr": 1.50, "vs": -0, "mkp": 1e2, "trqu": 9007199254740993,'
    item_json += r' "hipr": true, "lopr": [1,{"a":2}], "itmsNm": "\"vs\": 1.50, \ud55c", "extra": 2.50}'
    row = select_item_fields(
        extract_page_items(
            make_raw_df(spark, make_page("?", total=1).replace('"?"', item_json))
        )
    ).first()
    assert (row.flt_rt, row.clpr, row.vs, row.mkp) == (
        "-0.12345678901234567890",
        "1.50",
        "-0",
        "1e2",
    )
    assert (row.trqu, row.hipr, row.lopr) == ("9007199254740993", "true", '[1,{"a":2}]')
    assert (row.itms_nm, row.isin_cd) == ('"vs": 1.50, 한', None)


def test_numeric_precision_is_preserved_at_any_nesting_level(spark):
    item_json = r'{"f\u006ctRt": 0.123456789012345678, "itmsNm": {"vs": 1.50}, "vs": [1e2, "1e2"], "trqu": '
    item_json += "7" * 43 + "}"
    payloads = [
        make_page("?", total=1).replace('"?"', shape)
        for shape in (item_json, f"[{item_json}]", f"[{item_json}, 0.5]")
    ]
    items_df = select_item_fields(
        extract_page_items(make_raw_df(spark, *payloads))
    ).filter("item_pos = 1")
    expected = ("0.123456789012345678", '{"vs":1.50}', '[1e2,"1e2"]', "7" * 43)
    assert values(items_df, "flt_rt", "itms_nm", "vs", "trqu") == [expected] * 3


@pytest.mark.parametrize("with_items", [False, True])
def test_decode_tolerates_duplicate_json_keys(spark, with_items):
    shapes = [[make_item(1)], make_item(1), "", [make_item(1), 7]]
    payloads = [
        make_page(shape, total=1).replace('"numOfRows"', '"numOfRows": 1, "numOfRows"')
        for shape in shapes
    ]
    payloads = [payload.replace('"vs"', '"vs": 1, "vs"') for payload in payloads]
    actual = decode_page_fields(
        spark,
        payloads,
        "is_success",
        "total_count",
        "badly_shaped",
        "item_count",
        with_items=with_items,
    )
    assert actual == [(True, 1, False, count) for count in (1, 1, 0, 2)]


def test_malformed_array_elements_keep_their_position(spark):
    items_df = select_item_fields(
        extract_page_items(
            make_raw_df(
                spark,
                make_page(
                    [7, make_item(1), {}, make_item(1), json.dumps(make_item(2))]
                ),
            )
        )
    )
    assert values(items_df, "item_pos", "clpr") == [
        (1, None),
        (2, "1001"),
        (3, None),
        (4, "1001"),
        (5, None),
    ]


def test_standardize_casts_item_to_quote_schema(spark):
    indented_json = json.dumps(
        json.loads(make_page(dict(reversed(make_item(1).items())), total=1)), indent=2
    )
    for row in standardize(
        extract_page_items(make_raw_df(spark, make_page([make_item(1)]), indented_json))
    ).collect():
        assert {column: row[column] for column in QUOTE} == {
            column: make_quote(1)[column] for column in QUOTE
        }
        assert row.unparsable_columns == ""


def test_standardize_distinguishes_blank_from_unparsable_values(spark):
    malformed_item = make_item(
        1,
        basDt="20240230",
        vs="\u3000",
        fltRt=" 1e-2",
        mkp="1,000",
        clpr="1.0",
        trqu=None,
        srtnCd=" 1 ",
    )
    row = standardize(
        extract_page_items(make_raw_df(spark, make_page([malformed_item])))
    ).first()
    assert row.unparsable_columns == "base_date,close_price,open_price"
    assert (row.price_change, row.trading_volume) == (None, None)
    assert (row.change_rate, row.short_code) == (Decimal("0.01"), " 1 ")


def test_replay_rejects_whole_runs_with_failure_reason(spark):
    rows = make_raw_run("sound", [make_item(1, trqu="-1"), make_item(1), make_item(2)])
    rows += make_raw_run("junk", [make_item(1), make_item(2, vs="n/a")])
    rows += make_raw_run("short", [make_item(1), make_item(2), make_item(3)])[:1]
    rows += [
        make_raw_run("no total", [make_item(1)])[0] | {"response_total_count": None}
    ]
    rows += [make_raw_run("refused", [make_item(1)])[0] | {"result_code": "99"}]
    replay = replay_runs(make_df(spark, RAW, rows + make_raw_run("empty", [])))
    assert values(replay.quotes, "run_id", "trading_volume") == [
        ("sound", -1),
        ("sound", 10),
        ("sound", 20),
    ]
    assert values(replay.failures, "run_id", "reason", "error_class") == [
        ("junk", "unparsable", "quality"),
        ("no total", "item_count", "pagination"),
        ("refused", "no_pages", "quality"),
        ("short", "item_count", "pagination"),
    ]


def test_replay_processes_only_selected_runs(spark):
    raw_df = make_df(
        spark,
        RAW,
        make_raw_run("a", [make_item(1)]) + make_raw_run("b", [make_item(2)]),
    )
    selected_runs_df = make_df(
        spark,
        "feed_id bigint, requested_base_date date, run_id string",
        [(1, DAY, "b"), (1, DAY, "lost")],
    )
    replay = replay_runs(raw_df, selected_runs_df)
    assert values(replay.quotes, "run_id") == ["b"]
    assert values(replay.failures, "run_id", "reason") == [("lost", "no_pages")]


def test_quotes_round_trip_across_page_sizes_and_formats(spark):
    rng = random.Random(7)
    sample_strings = [
        "",
        " ",
        'a "b" \\',
        "\ud55c\U0001f33f",
        "line\nbreak",
        '"clpr": 1.5,',
        "x" * 600,
    ]
    generators = {
        "date": lambda: day(rng.randint(-(10**5), 10**5)),
        "string": lambda: rng.choice(sample_strings),
        "bigint": lambda: rng.choice([None, 0, rng.randint(-(2**63), 2**63 - 1)]),
        "decimal(38,18)": lambda: rng.choice(
            [None, Decimal(f"{rng.randint(1 - 10**38, 10**38 - 1)}e-18")]
        ),
    }

    def serialize_value(value):
        if isinstance(value, (int, Decimal)):
            return rng.choice([f"{value}", f'"{value}"', f'" {value}\\t"'])
        return (
            f'"{value:%Y%m%d}"'
            if isinstance(value, date)
            else json.dumps(value, ensure_ascii=rng.random() < 0.5)
        )

    def serialize_page(quotes):
        names = [field.source for field in QUOTE_FIELDS]
        fields = [
            [f'"{name}": {serialize_value(value)}' for name, value in zip(names, row)]
            for row in quotes
        ]
        items = ", ".join(
            "{" + ", ".join(rng.sample(row, len(row))) + "}" for row in fields
        )
        return make_page("?").replace(
            '"?"', items if len(quotes) == 1 else f"[{items}]"
        )

    pages = [
        [
            tuple(generators[data_type]() for data_type in QUOTE.values())
            for _ in range(size)
        ]
        for size in (1, 1, 1, 2, 7, 100)
    ]
    typed_df = standardize(
        extract_page_items(make_raw_df(spark, *map(serialize_page, pages)))
    )
    assert [row[2:] for row in values(typed_df)] == [
        (*row, "") for quotes in pages for row in quotes
    ]
