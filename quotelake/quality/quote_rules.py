"""Validation rules for quotes loaded into Staging from pages or typed batches.

A close outside the day's high and low is allowed: halted instruments report 0 for both.
"""

from __future__ import annotations

from quotelake.functions.text import is_blank, matches
from quotelake.operators.rules import Rule
from quotelake.schemas import QUOTE

# Regex patterns for the exchange's short code and the ISIN. The ISIN check digit is not verified.
CODE_FORMATS = {"short_code": "[A-Z0-9]{6}", "isin_code": "[A-Z]{2}[A-Z0-9]{9}[0-9]"}

# The source leaves these blank when there is no previous close. Only these columns can be negative.
OPTIONAL_COLUMNS = ["price_change", "change_rate"]

REQUIRED_COLUMNS = [column for column in QUOTE if column not in OPTIONAL_COLUMNS]
AMOUNT_COLUMNS = [column for column in REQUIRED_COLUMNS if QUOTE[column] == "bigint"]

# Only rows with a complete key are checked for duplicates.
HAS_KEY = f"base_date IS NOT NULL AND NOT {is_blank('isin_code')}"


def _is_empty(column: str) -> str:
    return is_blank(column) if QUOTE[column] == "string" else f"{column} IS NULL"


def _is_unparsable(column: str) -> str:
    return f"find_in_set('{column}', unparsable_columns) > 0"


_VALUE_RULES = [
    *(Rule("negative", f"{column} < 0", column) for column in AMOUNT_COLUMNS),
    Rule("high_below_low", "high_price < low_price", "high_price"),
    Rule("wrong_date", "base_date != requested_base_date", "base_date"),
    *(
        Rule(
            "bad_format",
            f"NOT {matches(column, pattern)} AND NOT {is_blank(column)}",
            column,
        )
        for column, pattern in CODE_FORMATS.items()
    ),
]

# Rules for standardized items, which record whether a null came from a blank or an unparsable value.
ITEM_RULES = [
    *(
        Rule("unparsable", f"{column} IS NULL AND {_is_unparsable(column)}", column)
        for column, data_type in QUOTE.items()
        if data_type != "string"
    ),
    *(
        Rule("missing", f"{_is_empty(column)} AND NOT {_is_unparsable(column)}", column)
        for column in REQUIRED_COLUMNS
    ),
    *_VALUE_RULES,
]

# Rules for quotes that arrive already typed.
BATCH_RULES = [
    Rule("missing", "source_response_id IS NULL", "source_response_id"),
    *(Rule("missing", _is_empty(column), column) for column in REQUIRED_COLUMNS),
    *_VALUE_RULES,
]
