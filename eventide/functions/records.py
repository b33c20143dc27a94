"""Text renderings of records: record strings, CSV lines and JSON values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_number_text(c: str | Column) -> Column:
    """Numbers as the JVM prints them: ``35.0``, ``-3.5``, ``1.0E7``.

    Doubles keep at least one digit after the point and switch to the
    exponent form at 1e7 and above or below 1e-3 in size. The text is the
    shortest that reads back as the same double: where the cast gives 16 digits or
    more, rounding to 15, 16 and 17 is tried first.
    """
    value = _col(c).cast("double")
    text, size = value.cast("string"), F.abs(value)

    def without_zeros(number: Column) -> Column:
        return F.regexp_replace(number, r"(\.\d+?)0*$", "$1")

    shortest = F.when(F.length(text) < 17, text)
    for digits in (15, 16, 17):
        rounded = F.format_string(f"%.{digits - 1}e", value)
        parts = F.split(rounded, "e")
        exponent = F.concat(without_zeros(parts[0]), F.lit("E"), parts[1].try_cast("int").cast("string"))
        plain = without_zeros(rounded.try_cast("decimal(38,20)").cast("string"))
        shortest = shortest.when(rounded.try_cast("double") == value,
                                 F.when((size >= 1e7) | (size < 1e-3), exponent).otherwise(plain))
    return shortest.otherwise(text)


def sensor_record_text(id_col: str | Column, epoch_col: str | Column,
                       temp_col: str | Column) -> Column:
    """``SensorReading{id='<id>', timestamp=<s>, temperature=<t>}``."""
    return F.concat(F.lit("SensorReading{id='"), _col(id_col),
                    F.lit("', timestamp="), _col(epoch_col).cast("string"),
                    F.lit(", temperature="), java_number_text(temp_col),
                    F.lit("}"))


def csv_line(cols: Sequence[str | Column], sep: str = ",") -> Column:
    """Fields joined by ``sep``; a null field is written as empty text.

    (``concat_ws`` would skip a null field and shift the ones after it.)
    """
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.coalesce(_col(c).cast("string"), F.lit("")))
    return F.concat(*parts)


def compact_json(fields: Sequence[tuple[str, str | Column]]) -> Column:
    """A JSON object of string fields in the given order, without spaces.

    Quotes, backslashes and control characters are escaped; other characters
    are written as they are.
    """
    return F.to_json(F.struct(*[_col(c).alias(name) for name, c in fields]))


def field_at(line: str | Column, sep: str, index: int, dtype: str = "string") -> Column:
    """Field ``index`` of a delimited line, converted without failing."""
    part = F.get(F.split(_col(line), sep, -1), index)
    return part if dtype == "string" else part.try_cast(dtype)
