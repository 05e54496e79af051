"""SQL expressions for blank detection, strict casting and previews of source text.

Spark's built-in casts are too lenient for validation, so each conversion first checks the exact
input format and returns null on a mismatch. With ``padded``, leading and trailing Unicode
whitespace is allowed.
"""

from __future__ import annotations

_SPACE = r"\p{IsWhite_Space}"
_INTEGER = "[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_COMPACT_DATE = "(?!0000)[0-9]{8}"

PREVIEW_LENGTH = 200


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only Unicode whitespace."""
    return f"({text} IS NULL OR {text} NOT RLIKE r'[^{_SPACE}]')"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches. Unlike with ``$``, a trailing newline is rejected."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def to_integer(text: str, kind: str = "bigint", *, padded: bool = False) -> str:
    """Parse optionally signed ASCII digits as ``kind``, returning null on overflow."""
    return f"try_cast({_extract_token(text, _INTEGER, padded)} AS {kind})"


def to_decimal(text: str, kind: str = "decimal(38,18)", *, padded: bool = False) -> str:
    """Parse a decimal with optional sign, point and exponent as ``kind``, rounding half away from zero.

    The result never passes through a float. The double cast only detects values such as ``0e99``
    or ``1e-999999999``, which are zero in every decimal type but which the decimal cast cannot rescale.
    """
    number = _extract_token(text, _DECIMAL, padded)
    return f"try_cast(IF(abs(try_cast({number} AS double)) < 1e-40, '0', {number}) AS {kind})"


def to_compact_date(text: str, *, padded: bool = False) -> str:
    """Parse eight ASCII digits as a yyyyMMdd date, returning null if the date is invalid."""
    return f"try_cast(overlay(overlay({_extract_token(text, _COMPACT_DATE, padded)}, '-', 7, 0), '-', 5, 0) AS date)"


def preview(text: str) -> str:
    """Collapse the text to one line for logging, truncating it with ``...`` if it is too long."""
    line = f"trim(regexp_replace(coalesce({text}, ''), r'{_SPACE}+', ' '))"
    return rf"regexp_replace({line}, r'(?s)\A(.{{{PREVIEW_LENGTH}}}).+', '$1...')"


def _extract_token(text: str, pattern: str, padded: bool) -> str:
    padding = f"{_SPACE}*+" if padded else ""
    return rf"nullif(regexp_extract({text}, r'\A{padding}({pattern}){padding}\z'), '')"
