"""Decode the source's JSON pages.

A regular page matches the declared schema and is parsed exactly once. The source also sends an
object in place of a single-item array, several representations of "no items", and malformed
payloads. Only those pages, which are rare and small, are reparsed part by part to determine their
structure.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame

from quotelake.functions import named_columns
from quotelake.functions.text import to_integer
from quotelake.schemas import QUOTE_FIELDS

SUCCESS_CODE = "00"

# Selects the Raw rows that count toward a run; other rows only record failed calls.
HAS_SUCCESS_CODE = f"result_code <=> '{SUCCESS_CODE}'"

ITEM_SCHEMA = (
    "struct<" + ", ".join(f"{field.source}: string" for field in QUOTE_FIELDS) + ">"
)

# Values the source sends in place of an empty array.
_EMPTY_ITEMS_VALUES = ["null", '""', "{}", "false", "0", "0.0", "-0.0"]

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"

# Injected into a page before parsing. Random, so that it cannot collide with source data.
_SENTINEL = secrets.token_hex(8)
_END_SENTINEL = f'{{"end_of_document":"{_SENTINEL}"}}'

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Matches the start of any valid JSON document.
_JSON_START = r'\A[ \t\r\n]*+(?:[\x7B\["0-9-]|true|false|null)'

# The variant type distinguishes 0, "0", null and a missing key.
_HEADER_SCHEMA = "struct<resultCode: variant, resultMsg: string>"
_COUNT_FIELDS = "pageNo: variant, totalCount: variant"
_ITEM_PATH = "response.body.items.item"


def is_json(text: str) -> str:
    """Check whether the text is exactly one valid JSON value of any type."""
    parsed = f"from_json({_wrap_with_sentinel(text)}, 'framed array<string>, corrupt string', {_STRICT_JSON_OPTIONS})"
    is_single_value = f"p.corrupt IS NULL AND size(p.framed) = 2 AND get(p.framed, 1) = '{_END_SENTINEL}'"
    return f"(exists(array({parsed}), p -> {is_single_value}) IS TRUE)"


def decode_pages(df: DataFrame, text: str, *, with_items: bool = False) -> DataFrame:
    """Add a ``page`` struct parsed from the JSON in the expression ``text``.

    Its fields are ``is_json``, ``has_envelope``, ``has_result_code``, ``is_success``,
    ``result_message``, ``has_page_no``, ``page_no``, ``has_total_count``, ``total_count``,
    ``badly_shaped``, ``item_count`` and, optionally, ``items``. Without ``with_items`` the
    parser only counts the items, which is cheaper. For duplicate keys, the last value is used.
    """
    parsed = (
        _parse_page_json(df, _quote_json_numbers(text), ITEM_SCHEMA)
        if with_items
        else _parse_page_json(df, text, "struct<>")
    )
    # The generator blocks predicate pushdown, which would repeat the parse for every field.
    return parsed.selectExpr(
        *df.columns, f"explode(array({_build_page_struct(with_items)})) AS page"
    )


def _parse_page_json(df: DataFrame, text: str, item_schema: str) -> DataFrame:
    """Add ``_is_json`` and a ``_parts`` struct with the header, counts, items and ``badly_shaped`` flag."""
    body_schema = f"struct<{_COUNT_FIELDS}, items: struct<item: array<{item_schema}>>>"
    document_schema = f"struct<response: struct<header: {_HEADER_SCHEMA}, body: {body_schema}>, end_of_document: string>"
    is_single_value = f"size(_strict.framed) = 2 AND get(_strict.framed, 1).end_of_document = '{_SENTINEL}'"
    response = "get(_strict.framed, 0).response"
    regular_parts = f"""struct(
        {response}.header AS header,
        IF({response}.body IS NULL, NULL, struct({response}.body.pageNo, {response}.body.totalCount)) AS counts,
        {response}.body.items.item AS items,
        false AS badly_shaped
    )"""
    derived_columns = named_columns(
        _text=text,
        _strict=f"from_json({_wrap_with_sentinel('_text')}, 'framed array<{document_schema}>, corrupt string', {_STRICT_JSON_OPTIONS})",
        _fits=f"(_strict.corrupt IS NULL AND {is_single_value}) IS TRUE",
        _is_json=f"_fits OR {is_json('_text')}",
        _parts=f"CASE WHEN _fits THEN {regular_parts} WHEN _is_json THEN {_parse_irregular_parts(item_schema)} END",
    )
    for column in derived_columns:
        df = df.select("*", column)
    return df


def _parse_irregular_parts(item_schema: str) -> str:
    """Parse each part of a page separately, so a type mismatch only makes that part null."""

    def parse_path(path: str, schema: str) -> str:
        for key in reversed(path.split(".")):
            schema = f"struct<{key}: {schema}>"
        return f"from_json(_text, '{schema}', {_STRICT_JSON_OPTIONS}).{path}"

    # Blank out all strings so that a string containing JSON is not confused with an actual object.
    masked_elements = (
        f"""from_json(regexp_replace(node, r'{_JSON_STRING}', '""'), 'array<string>')"""
    )
    parsed_element = (
        f"from_json(IF(startswith(outline, '{{'), element, NULL), '{item_schema}')"
    )
    array_items = f"zip_with({parse_path(_ITEM_PATH, 'array<string>')}, {masked_elements}, (element, outline) -> {parsed_element})"
    single_item = f"filter(array({parse_path(_ITEM_PATH, item_schema)}), item -> item IS NOT NULL AND node != '{{}}')"
    empty_literals = ", ".join(f"'{item_json}'" for item_json in _EMPTY_ITEMS_VALUES)
    item_json = _restore_json_numbers(f"to_json({parse_path(_ITEM_PATH, 'variant')})")
    parts = f"""struct(
        {parse_path("response.header", _HEADER_SCHEMA)} AS header,
        {parse_path("response.body", f"struct<{_COUNT_FIELDS}>")} AS counts,
        coalesce({array_items}, {single_item}) AS items,
        exists(array({item_json}), s -> left(s, 1) NOT IN ('[', '{{') AND s NOT IN ({empty_literals})) AS badly_shaped
    )"""
    return f"transform(array({parse_path(_ITEM_PATH, 'string')}), node -> {parts})[0]"


def _build_page_struct(with_items: bool) -> str:
    fields = {
        "is_json": "_is_json",
        "has_envelope": "_parts.header IS NOT NULL AND _parts.counts IS NOT NULL",
        "has_result_code": "(to_json(_parts.header.resultCode) != 'null') IS TRUE",
        "is_success": f"to_json(_parts.header.resultCode) <=> '\"{SUCCESS_CODE}\"'",
        "result_message": _restore_json_numbers("_parts.header.resultMsg"),
        "has_page_no": "_parts.counts.pageNo IS NOT NULL",
        "page_no": _parse_count("_parts.counts.pageNo"),
        "has_total_count": "_parts.counts.totalCount IS NOT NULL",
        "total_count": _parse_count("_parts.counts.totalCount"),
        "badly_shaped": "_parts.badly_shaped IS TRUE",
        "item_count": "coalesce(array_size(_parts.items), 0)",
    }
    if with_items:
        restored_fields = ", ".join(
            f"{_restore_json_numbers(f'item.{field.source}')} AS {field.source}"
            for field in QUOTE_FIELDS
        )
        restored_items = f"transform(_parts.items, item -> struct({restored_fields}))"
        fields["items"] = (
            f"IF(contains(_text, '{_SENTINEL}'), {restored_items}, _parts.items)"
        )
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def _wrap_with_sentinel(text: str) -> str:
    """Wrap the text in a JSON array that ends with a sentinel.

    Spark's parsers stop after the first value and ignore trailing content. Once wrapped, anything
    other than a single value either fails to parse or displaces the sentinel.

    Text that does not start like JSON, such as an error page, yields null. This avoids the cost
    of the parser rejecting it with an exception.
    """
    wrapped = f"concat('{{\"framed\":[', {text}, ',{_END_SENTINEL}]}}')"
    return f"IF(startswith({text}, '{{') OR {text} RLIKE r'{_JSON_START}', {wrapped}, NULL)"


def _parse_count(variant: str) -> str:
    """Parse a 32-bit count from a JSON integer or an integer string."""
    digits = f"try_cast({variant} AS string)"
    return f"IF(schema_of_variant({variant}) IN ('BIGINT', 'STRING'), {to_integer(digits, 'int')}, NULL)"


def _quote_json_numbers(text: str) -> str:
    """Convert numeric literals to sentinel-tagged strings so that they are not parsed as floats.

    The regex skips string literals, so it identifies numbers by position alone. Plain integers
    parse losslessly and are left unchanged. A cheap check for any other number runs first.
    """
    value_end = r"(?=\s*+[,\]\x7D])"
    skip_pattern = rf'(?:[^"0-9-]++|{_JSON_STRING}|(?:0|-?[1-9][0-9]*+){value_end})*+'
    number_pattern = (
        rf"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?{value_end}"
    )
    quoted = rf"""regexp_replace({text}, r'\G({skip_pattern})({number_pattern})', '$1"<{_SENTINEL}$2>"')"""
    return f"IF({text} RLIKE r'[-.eE][+-]?[0-9]++{value_end}', {quoted}, {text})"


def _restore_json_numbers(value: str) -> str:
    """Restore sentinel-tagged numbers to their original text, including inside nested values."""
    return f"""regexp_replace({value}, '"?<{_SENTINEL}([^>]*)>"?', '$1')"""
