"""Coercion of landed text into registry types, as JVM-side column expressions.

Landed CSV holds every value as text. Curation turns it into typed columns with
lenient, documented rules:

* integers: any decimal number parses (spaces around it allowed, exponent
  allowed) and its fraction is dropped toward zero; junk, NaN and empty text
  become the fill value (0 by default, or NULL when the fill is ``None``);
  numbers beyond the target type raise, as ANSI casts do.
* doubles: numbers parse; junk, NaN and empty text become the fill (0.0).
* strings: carried unchanged; NULL stays NULL unless a NULL text is requested.
* dates and timestamps: ISO forms parse, other formats only when listed;
  anything else becomes NULL.

Every rule is a plain Catalyst expression, so curation is one ``select`` that
stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text accepted as a decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, optional surrounding spaces.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# A decimal number without exponent.
PLAIN_DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
# Text accepted as an infinite double.
INFINITY_TEXT = r"^\s*[+-]?(?i)(inf|infinity)\s*$"

# A full ISO date, optionally with a time of day and a zone, which is not applied.
DATE_TIME_TEXT = (r"^\s*(\d{4}-\d{1,2}-\d{1,2}(?:[ T]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d{1,9})?)?)?)"
                  r"\s*(?:Z|UTC|[+-]\d{1,2}:?\d{2})?\s*$")

_WIDE_DECIMAL = "decimal(38,18)"

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Type names accepted where a DataType is expected.
TYPE_NAMES = {
    "bigint": T.LongType(), "long": T.LongType(), "int": T.IntegerType(),
    "integer": T.IntegerType(), "smallint": T.ShortType(), "double": T.DoubleType(),
    "float": T.FloatType(), "string": T.StringType(), "date": T.DateType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
}


def data_type(t: T.DataType | str) -> T.DataType:
    """A DataType from itself or from one of the simple type names above."""
    return TYPE_NAMES[t.lower()] if isinstance(t, str) else t


def coerce_integer(c: Column | str, fill: int | None = 0, dtype: T.DataType | str = "bigint",
                   source_type: T.DataType | None = None) -> Column:
    """Parse text as an integer of ``dtype``, truncating fractions toward zero."""
    target = data_type(dtype)
    col = _col(c)
    if source_type is not None and isinstance(source_type, _NUMERIC):
        value = col.cast(target)
    else:
        text = col.cast("string")
        # Plain integer text (the common case) parses directly. A decimal
        # without exponent keeps its sign and integer digits, which truncates
        # toward zero exactly however long the fraction is. Only text with an
        # exponent is parsed as a number and then truncated.
        sign = F.regexp_extract(text, r"^\s*([+-]?)", 1)
        digits = F.regexp_extract(text, r"^\s*[+-]?(\d*)", 1)
        whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
        scaled = F.when(text.rlike(NUMBER_TEXT), text)
        value = F.coalesce(
            text.try_cast(target),
            F.when(text.rlike(PLAIN_DECIMAL_TEXT), whole.cast(target)),
            scaled.try_cast(_WIDE_DECIMAL).cast(target),
            scaled.try_cast("double").cast(target),
        )
    return value if fill is None else F.coalesce(value, F.lit(fill).cast(target))


def coerce_double(c: Column | str, fill: float | None = 0.0,
                  source_type: T.DataType | None = None) -> Column:
    """Parse text as a double; NaN, junk and empty text become ``fill``."""
    col = _col(c)
    if source_type is not None and isinstance(source_type, _NUMERIC):
        value = col.cast("double")
    else:
        text = col.cast("string")
        number = F.when(text.rlike(NUMBER_TEXT) | text.rlike(INFINITY_TEXT), text)
        value = number.try_cast("double")
    value = F.nanvl(value, F.lit(None).cast("double"))
    return value if fill is None else F.coalesce(value, F.lit(float(fill)))


def coerce_string(c: Column | str, null_text: str | None = None) -> Column:
    """Carry text unchanged; NULL stays NULL unless ``null_text`` is given."""
    value = _col(c).cast("string")
    return value if null_text is None else F.coalesce(value, F.lit(null_text))


def _wall_clock(text: Column) -> Column:
    """The date and time as written, without any zone; NULL for all other text."""
    return F.nullif(F.regexp_extract(text, DATE_TIME_TEXT, 1), F.lit("")).try_cast("timestamp_ntz")


def coerce_date(c: Column | str, formats: Sequence[str] = (),
                source_type: T.DataType | None = None) -> Column:
    """Parse ISO dates and date-times (time of day dropped), then each listed format."""
    col = _col(c)
    if isinstance(source_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return col.cast("date")
    text = col.cast("string")
    parsed = [_wall_clock(text).cast("date")]
    parsed += [F.try_to_timestamp(text, F.lit(fmt)).cast("date") for fmt in formats]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def coerce_timestamp(c: Column | str, formats: Sequence[str] = (),
                     source_type: T.DataType | None = None) -> Column:
    """Parse ISO timestamps (space or ``T`` separated, or a bare date) as wall-clock time."""
    col = _col(c)
    if isinstance(source_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return col.cast("timestamp")
    text = col.cast("string")
    parsed = [_wall_clock(text).cast("timestamp")]
    parsed += [F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def coerce(c: Column | str, dtype: T.DataType, *, numeric_fill: bool = True,
           null_text: str | None = None, date_formats: Sequence[str] = (),
           source_type: T.DataType | None = None) -> Column:
    """Apply the rule for ``dtype``; types without a rule pass through unchanged.

    ``numeric_fill=False`` keeps NULL where the rules would fill 0 or 0.0.
    """
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return coerce_integer(c, 0 if numeric_fill else None, dtype, source_type)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        value = coerce_double(c, 0.0 if numeric_fill else None, source_type)
        return value.cast(dtype)
    if isinstance(dtype, T.StringType):
        return coerce_string(c, null_text)
    if isinstance(dtype, T.DateType):
        return coerce_date(c, date_formats, source_type)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return coerce_timestamp(c, date_formats, source_type).cast(dtype)
    return _col(c)
