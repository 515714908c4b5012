"""Tolerant parsers for raw text fields.

Raw exports hold every field as text.  These expressions turn that text into
typed values and return NULL for anything that does not match the expected
form, so one bad field never fails a job (the JSON readers are the deliberate
exception: a non-numeric JSON value is a broken export and fails loudly).

All parsers are anchored regular expressions guarding Spark casts, so the
accepted syntax is exactly what is written here and not whatever the cast
happens to tolerate (Spark would otherwise accept ``12d`` or ``NaN``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns stand inside SQL strings, where ``\\\\z`` is the very end of the text
# (``$`` would also match before a final line break).
# A signed decimal with an optional fraction and an optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?\\z"
# A zero-padded calendar date.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
# A zero-padded date with an optional 24-hour time, separated by a space or T.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\\z"

# Each rule is one SQL expression over a named column (written ``@``), so a
# parsed column costs a single call to build however many steps it has.
TEXT = "upper(trim(@))"
EMAIL = "lower(trim(@))"
NUMBER = f"CASE WHEN trim(@) RLIKE '{NUMBER_PATTERN}' THEN try_cast(trim(@) AS DOUBLE) END"
SPACED_NUMBER = (
    f"CASE WHEN replace(@, ' ', '') RLIKE '{NUMBER_PATTERN}' "
    "THEN try_cast(replace(@, ' ', '') AS DOUBLE) END"
)
DATE = f"CASE WHEN @ RLIKE '{DATE_PATTERN}' THEN try_to_date(@, 'yyyy-MM-dd') END"
STAMP_DATE = f"CASE WHEN @ RLIKE '{TIMESTAMP_PATTERN}' THEN try_to_date(substring(@, 1, 10), 'yyyy-MM-dd') END"
STAMP_TIME = (
    f"CASE WHEN ({STAMP_DATE}) IS NOT NULL "
    "THEN CASE WHEN length(@) = 10 THEN '00:00:00' ELSE substring(@, 12, 8) END END"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _rule(template: str, column: str) -> Column:
    """The rule ``template`` applied to the column named ``column``."""
    return F.expr(template.replace("@", f"`{column}`"))


def normalize_text(column: str) -> Column:
    """Strip leading and trailing spaces (tabs stay) and upper-case.

    Upper-casing follows the full Unicode mapping, so ``ß`` becomes ``SS``.
    """
    return _rule(TEXT, column)


def normalize_email(column: str) -> Column:
    """Strip leading and trailing spaces and lower-case."""
    return _rule(EMAIL, column)


def parse_number(column: str) -> Column:
    """Text to DOUBLE after stripping outer spaces; NULL unless it is a number."""
    return _rule(NUMBER, column)


def parse_spaced_number(column: str) -> Column:
    """Like :func:`parse_number` after deleting every space (``12 500`` is 12500)."""
    return _rule(SPACED_NUMBER, column)


def parse_date(column: str) -> Column:
    """A valid zero-padded ``YYYY-MM-DD`` date, else NULL (``2023-02-30`` is NULL)."""
    return _rule(DATE, column)


def split_field(c: Column | str, sep: str, n: int) -> Column:
    """The n-th field (from 1) of a delimited line; '' when missing, NULL for a NULL line."""
    return F.split_part(_col(c), F.lit(sep), F.lit(n))


def split_timestamp(column: str) -> tuple[Column, Column]:
    """Date and ``HH:MM:SS`` time of a ``YYYY-MM-DD[( |T)HH:MM:SS]`` field.

    A bare date gives ``00:00:00``.  Anything else, or an impossible date,
    gives NULL for both.  No time zone is involved.
    """
    return _rule(STAMP_DATE, column), _rule(STAMP_TIME, column)


def json_text(v: Column | str, key: str) -> Column:
    """A top-level JSON value as text: strings as they are, numbers as digits."""
    return F.variant_get(_col(v), f"$.{key}", "string")


def json_number(v: Column | str, key: str) -> Column:
    """A top-level JSON number, or a string holding one, as DOUBLE.

    A missing key or JSON null gives NULL; any other value (true, an object,
    text that is no decimal number) fails the job, because it means the export
    itself is broken.
    """
    value = F.variant_get(_col(v), f"$.{key}", "variant")
    kind, text = F.schema_of_variant(value), F.variant_get(_col(v), f"$.{key}", "string")
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    is_text = (kind == "STRING") & text.rlike(NUMBER_PATTERN.replace("\\\\", "\\"))
    wrong = F.raise_error(F.concat(F.lit(f"{key} is no number: "), text))
    return F.when(value.isNull() | (kind == "VOID"), F.lit(None).cast("double")).when(is_number | is_text, text.try_cast("double")).otherwise(wrong)
