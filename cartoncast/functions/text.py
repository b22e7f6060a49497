"""String trimming, matching and lenient parsing."""

from __future__ import annotations

from collections.abc import Iterable

from cartoncast.functions.literals import literal
from cartoncast.functions.numbers import is_finite

# All Unicode whitespace, including tabs and non-breaking spaces; U+3000 is the highest such code point.
_WHITESPACE_CHARS = "".join(
    f"\\u{code_point:04x}" for code_point in range(0x3001) if chr(code_point).isspace()
)
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_LEADING_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. Spark's built-in ``trim`` only removes spaces."""
    return f"btrim({text}, '{_WHITESPACE_CHARS}')"


def contains_any(text: str, substrings: Iterable[str]) -> str:
    """Check whether the text contains any of the substrings. Several times faster than a regex."""
    return (
        "("
        + " OR ".join(
            f"contains({text}, {literal(substring)})" for substring in substrings
        )
        + ")"
    )


def parse_number(text: str) -> str:
    """Parse a spreadsheet cell as a double, returning null unless it is a plain, finite decimal number."""
    number = f"try_cast(regexp_extract({trim_whitespace(text)}, {literal(_DECIMAL_PATTERN)}, 0) AS DOUBLE)"
    return f"CASE WHEN {is_finite(number)} THEN {number} END"


def parse_leading_date(text: str) -> str:
    """The date at the start of a stamp such as ``2025-08-14AM``, or null if there is no real one."""
    return f"try_cast(regexp_extract({text}, {literal(_LEADING_ISO_DATE_PATTERN)}, 0) AS DATE)"
