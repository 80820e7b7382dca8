"""Text expressions: fixed-width trimming, CSV fields, decimals, delimited lines."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field of a comma-separated record followed by its comma: either a double
# quoted run (a doubled quote stands for one quote) or any run without commas.
CSV_FIELD_PATTERN = r'("(?:[^"]|"")*+"|[^,]*),'


def strip_one_cr(raw: Column) -> Column:
    """The line without one trailing carriage return (only the last one)."""
    return F.when(raw.endswith("\r"), F.substring(raw, F.lit(1), F.length(raw) - F.lit(1))).otherwise(raw)


def unquote_field(field: Column) -> Column:
    """Drop the enclosing double quotes of a field and undouble inner quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_csv_fields(line: Column) -> Column:
    """Fields of a comma-separated line, honouring double quotes.

    Commas inside quotes do not split; a quoted field loses its quotes and each
    doubled quote inside becomes one; empty fields are kept as empty strings; an
    empty line has no fields.
    """
    parts = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1)
    return F.when(line == "", F.array().cast("array<string>")).otherwise(F.transform(parts, unquote_field))


# One field and its comma, taken the way the splitter above takes it: the
# quoted form when it is followed by a comma, else the run up to the next
# comma. The atomic group keeps a later failure from re-splitting earlier
# fields, so an anchored repetition reproduces the splitter's first fields.
_FIELD_UNIT = r'(?>"(?:[^"]|"")*+",|[^,]*,)'
# The next field itself, chosen the same way, with its comma left unread.
_FIELD_TEXT = r'((?>"(?:[^"]|"")*+"(?=,)|[^,]*(?=,)))'


def has_fields(line: Column, n: int) -> Column:
    """Whether the line has at least ``n`` CSV fields, as ``split_csv_fields``
    counts them; one anchored match instead of a full split."""
    if n <= 0:
        return F.when(line.isNotNull(), F.lit(True))
    return (line != "") & F.concat(line, F.lit(",")).rlike("^" + _FIELD_UNIT + "{%d}" % n)


def csv_field_text(line: Column, index: int) -> Column:
    """Field ``index`` (from 0) of the line as written, quotes included, or
    null when the line has fewer fields. Reads only the fields up to
    ``index``; ``unquote_field`` of it equals ``split_csv_fields(line)[index]``."""
    text = F.concat(line, F.lit(","))
    pattern = "^" + _FIELD_UNIT + "{%d}" % index + _FIELD_TEXT
    return F.when((line != "") & text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def csv_field(line: Column, index: int) -> Column:
    """Field ``index`` (from 0) of the line, unquoted as ``split_csv_fields``
    gives it, or null when the line has fewer fields."""
    return unquote_field(csv_field_text(line, index))


def has_field(line: Column, value: str) -> Column:
    """Whether one of the line's CSV fields, unquoted, equals ``value`` (text
    without double quotes). Steps from field to field with the splitter's own
    choices and stops at the first match, without splitting the line."""
    if '"' in value:
        raise ValueError("has_field compares with text that holds no double quote")
    name = '(?:' + re.escape(value) + '|"' + re.escape(value) + '"),'
    # Possessive, so that the matcher keeps no state per field of a long line.
    pattern = "^(?:(?!" + name + ")" + _FIELD_UNIT + ")*+" + name
    return (line != "") & F.concat(line, F.lit(",")).rlike(pattern)


def decimal_text(col: Column, scale: int) -> Column:
    """Plain decimal text with ``scale`` digits, rounded half up, leading zero kept."""
    return col.cast(f"decimal(38,{scale})").cast("string")


def quoted(col: Column) -> Column:
    """The value inside double quotes, inner quotes left as they are."""
    return F.concat(F.lit('"'), col, F.lit('"'))


def export_text(col: Column, data_type: str, null_text: str = "None") -> Column:
    """Render one value for the delimited export: dates as ``yyyyMMdd``, other
    values as their text, a null as ``null_text``."""
    if data_type == "date":
        text = F.date_format(col, "yyyyMMdd")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(null_text))


def any_of(names: Iterable[str]) -> str:
    """A pattern that finds any of ``names`` anywhere in a text.

    Names share their common beginnings, so that a place in the text is compared
    with few of them, however many there are. A name that begins with another
    one adds nothing.
    """
    names = sorted(set(names))
    shared = os.path.commonprefix(names)
    if shared in names:
        return re.escape(shared)
    branches = groupby((name[len(shared):] for name in names), key=lambda rest: rest[0])
    return f"{re.escape(shared)}(?:{'|'.join(any_of(rests) for _, rests in branches)})"
