"""Column expressions that clean values into staging types.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.

Rounding is half to even on a double's shortest decimal form: ``bround`` on a double rounds the
decimal text that reads back as the same double, so 2.675 gives 2.68 and 2.665 gives 2.66. Values
are clamped to the staging bound before rounding, and NULL and NaN give NULL.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import MONEY, RATE

# Staging bounds: decimal(18,2) money holds 15 integer digits; decimal(8,4) rates hold 4.
MONEY_BOUND = Decimal("999999999999999.99")
RATE_BOUND = Decimal("9999.9999")
# The archived loader clamped every float or decimal to 16 integer digits.
ARCHIVED_BOUND = Decimal("9999999999999999.99")

# Patterns end in \z, as $ would also accept text that ends in a line break.
# Numeric text accepted by the text parser: an ASCII decimal number with an optional exponent,
# or inf, infinity or nan in any case, each with an optional sign.
NUMERIC_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
SPECIAL_TEXT_PATTERN = r"(?i)^[+-]?(inf|infinity|nan)\z"
NUMERIC_TEXT_MAX_LENGTH = 25

# ISO date text from the CRM: date, 'T', time, an optional fraction and an optional zone.
ISO_TEXT_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{4}|[+-][0-9]{2}:[0-9]{2})?\z"
PLAIN_TEXT_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2})\z"


def _dec(value: Decimal, dtype: T.DecimalType) -> Column:
    return F.lit(value).cast(dtype)


def clamp_round(col: Column, source_type: T.DataType, bound: Decimal, scale: int, target: T.DecimalType) -> Column:
    """Clamp a double or decimal column to ±bound, then round half to even to ``scale`` places."""
    upper = _dec(bound, target)
    lower = _dec(-bound, target)
    if isinstance(source_type, T.DecimalType):
        return (
            F.when(col.isNull(), F.lit(None).cast(target))
            .when(col > F.lit(bound), upper)
            .when(col < F.lit(-bound), lower)
            .otherwise(F.bround(col, scale).cast(target))
        )
    as_double = col.cast("double")
    # The double nearest the bound: a double at or beyond it clamps; anything inside rounds within it.
    limit = float(bound)
    return (
        F.when(as_double.isNull() | F.isnan(as_double), F.lit(None).cast(target))
        .when(as_double >= F.lit(limit), upper)
        .when(as_double <= F.lit(-limit), lower)
        .otherwise(F.bround(as_double, scale).cast(target))
    )


def clean_money_col(col: Column, source_type: T.DataType = T.DoubleType()) -> Column:
    """Money into decimal(18,2): clamp to ±999,999,999,999,999.99, round half even to cents."""
    return clamp_round(col, source_type, MONEY_BOUND, 2, MONEY)


def clean_rate_col(col: Column, source_type: T.DataType = T.DoubleType()) -> Column:
    """Rates and splits into decimal(8,4): clamp to ±9,999.9999, round half even to 4 places."""
    return clamp_round(col, source_type, RATE_BOUND, 4, RATE)


def clean_archived_col(col: Column, source_type: T.DataType = T.DoubleType()) -> Column:
    """The archived name-blind rule: clamp to ±9,999,999,999,999,999.99 and round to 2 places.

    The bound uses all 16 integer digits of decimal(18,2), one more than the staging money bound.
    """
    return clamp_round(col, source_type, ARCHIVED_BOUND, 2, MONEY)


def numeric_text_ok(text: Column) -> Column:
    """True when trimmed text is a number the parser accepts; NULL for NULL or blank text."""
    trimmed = F.btrim(text, F.lit(" \t"))
    shaped = trimmed.rlike(NUMERIC_TEXT_PATTERN) | trimmed.rlike(SPECIAL_TEXT_PATTERN)
    return (
        F.when(text.isNull() | (trimmed == F.lit("")), F.lit(None).cast("boolean"))
        .otherwise(shaped & (F.length(trimmed) <= F.lit(NUMERIC_TEXT_MAX_LENGTH)))
    )


def parse_numeric_text(text: Column, rate: bool = False) -> Column:
    """Numeric text into money (or a rate): accepted text is read as a double and cleaned."""
    trimmed = F.btrim(text, F.lit(" \t"))
    value = F.when(numeric_text_ok(text), trimmed.try_cast("double"))
    return clean_rate_col(value) if rate else clean_money_col(value)


def truncate_to_second(ts: Column) -> Column:
    """Drop the fraction of a second of a wall-clock timestamp (toward the earlier second)."""
    seconds = F.extract(F.lit("SECOND"), ts)
    fraction = seconds - F.floor(seconds)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def parse_iso_text(text: Column) -> Column:
    """CRM date text into a wall-clock timestamp to the second; fraction and zone are discarded.

    'yyyy-MM-ddTHH:mm:ss' with an optional fraction and zone, or 'yyyy-MM-dd HH:mm:ss', gives that
    date and time; anything else, including impossible dates, gives NULL.
    """
    iso = F.concat_ws(" ", F.regexp_extract(text, ISO_TEXT_PATTERN, 1), F.regexp_extract(text, ISO_TEXT_PATTERN, 2))
    plain = F.concat_ws(" ", F.regexp_extract(text, PLAIN_TEXT_PATTERN, 1), F.regexp_extract(text, PLAIN_TEXT_PATTERN, 2))
    normal = F.when(text.rlike(ISO_TEXT_PATTERN), iso).when(text.rlike(PLAIN_TEXT_PATTERN), plain)
    return normal.try_cast("timestamp_ntz")


def prefixed(prefix: str, col: Column) -> Column:
    """The external id: prefix followed by the id; a NULL id gives the bare prefix."""
    return F.concat_ws("", F.lit(prefix), col.cast("string"))


def match_id(prefix: str, col: Column) -> Column:
    """The external id to match CRM records with; a NULL id matches nothing."""
    return F.concat(F.lit(prefix), col.cast("string"))


def key_text(col: Column) -> Column:
    """A surrogate key as its decimal text (1 gives '1'); NULL stays NULL."""
    return col.cast("string")


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal, independent of the session time zone (NULL for None)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
