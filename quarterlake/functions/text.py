"""Text expressions for release CSV lines: decoding, splitting, numbers, part names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after a leading comma: a double-quoted field with "" escapes,
# or an unquoted run up to the next comma. Possessive quantifiers keep long
# quoted fields from backtracking.
CSV_FIELD_REGEX = r',("(?:[^"]++|"")*+"|[^,]*+)'

# A part name is the run of letters right before the final digits and ".csv".
PART_REGEX = r"(?i)([a-z]+)[0-9]+\.csv$"

BIGINT_REGEX = r"^[+-]?[0-9]+$"
DECIMAL_REGEX = r"^[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_line(line, utf8) -> Column:
    """Decode raw line bytes as UTF-8, or Latin-1 when ``utf8`` is false, and
    drop one trailing carriage return."""
    text = F.when(_c(utf8), F.decode(_c(line), "UTF-8")) \
            .otherwise(F.decode(_c(line), "ISO-8859-1"))
    return F.regexp_replace(text, "\r$", "")


def split_csv(text) -> Column:
    """Split a CSV line on commas outside double quotes.

    Enclosing quotes are removed and doubled quotes made single; empty fields
    are null; other text keeps its spaces and case.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), _c(text)), F.lit(CSV_FIELD_REGEX), 1)

    def unquote(f):
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        v = F.when(quoted, inner).otherwise(f)
        return F.nullif(v, F.lit(""))

    return F.transform(raw, unquote)


def header_names(fields) -> Column:
    """Header fields trimmed and upper-cased."""
    return F.transform(_c(fields), lambda f: F.upper(F.trim(f)))


def part_name(name) -> Column:
    """Lower-cased letters before the final digits and ``.csv``; null otherwise."""
    return F.nullif(F.lower(F.regexp_extract(_c(name), PART_REGEX, 1)), F.lit(""))


def strip_thousands(v) -> Column:
    return F.replace(_c(v), F.lit(","), F.lit(""))


def parse_bigint(v) -> Column:
    """Whole number with optional thousands separators, else null."""
    s = strip_thousands(v)
    return F.when(s.rlike(BIGINT_REGEX), s.try_cast("bigint"))


def parse_double(v) -> Column:
    """Decimal number with optional thousands separators, else null."""
    s = strip_thousands(v)
    return F.when(s.rlike(DECIMAL_REGEX), s.try_cast("double"))


def is_bigint_text(v) -> Column:
    return strip_thousands(v).rlike(BIGINT_REGEX)


def is_decimal_text(v) -> Column:
    return strip_thousands(v).rlike(DECIMAL_REGEX)


def has_non_ascii(line) -> Column:
    """True when the bytes hold a value above 127."""
    b = _c(line)
    return F.when(~F.is_valid_utf8(b), F.lit(True)) \
            .otherwise(F.length(F.decode(b, "UTF-8")) < F.octet_length(b))


def ends_with_cr(line) -> Column:
    """True when the last byte is a carriage return."""
    return F.hex(F.substring(_c(line), -1, 1)) == F.lit("0D")


def quote_name(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def name_array(names) -> Column:
    """Array literal of column names; one text literal keeps the plan small
    for tables thousands of columns wide."""
    if not names:
        return F.array().cast("array<string>")
    return F.split(F.lit("\x01".join(names)), "\x01")
