"""Quarter-end date expressions.

Every function returns a Spark ``Column`` built from native expressions, so it
runs inside whole-stage code generation and needs no Python on executors.
Invalid input gives null rather than an error, which keeps the expressions
safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years at or above this pivot are 19YY, below it 20YY.
YEAR_PIVOT = 69


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quarter_end(date) -> Column:
    """Last day of the calendar quarter holding ``date``."""
    return F.last_day(F.add_months(F.trunc(_c(date), "quarter"), 2))


def quarter_start(date) -> Column:
    """First day of the calendar quarter holding ``date``."""
    return F.trunc(_c(date), "quarter")


def shift_quarter(date, n: int) -> Column:
    """Move a quarter-end date ``n`` quarters forward (negative: back).

    ``last_day`` keeps the result on a month end, because ``add_months``
    alone takes Sep 30 to Dec 30.
    """
    return F.last_day(F.add_months(_c(date), 3 * n))


def two_digit_year(yy) -> Column:
    """Century for a two-digit year: 69-99 are 19YY, 00-68 are 20YY."""
    yy = _c(yy).cast("int")
    return F.when(yy >= YEAR_PIVOT, yy + 1900).otherwise(yy + 2000)


def safe_month_start(year, month) -> Column:
    """First day of ``year``-``month``, null for a month outside 1-12."""
    year = _c(year).cast("int")
    month = _c(month).cast("int")
    return F.when(month.between(1, 12) & year.between(1, 9999),
                  F.make_date(year, month, F.lit(1)))


def quarter_from_dir(dir_col) -> Column:
    """Quarter end named by a release directory ``risYYMM``; null otherwise."""
    d = _c(dir_col)
    ok = d.rlike(r"^ris[0-9]{4}$")
    yy = F.substring(d, 4, 2)
    mm = F.substring(d, 6, 2)
    return F.when(ok, quarter_end(safe_month_start(two_digit_year(yy), mm)))


def dir_label(q_end) -> Column:
    """Release directory of a quarter: ``ris`` then the quarter end as yyMM."""
    return F.concat(F.lit("ris"), F.date_format(_c(q_end), "yyMM"))


def file_label(q_end) -> Column:
    """Export file label of a quarter: ``ris_`` then the quarter end as yyyyMM."""
    return F.concat(F.lit("ris_"), F.date_format(_c(q_end), "yyyyMM"))


def _strict_date(text: Column, pattern: str) -> Column:
    """``try_to_date`` that also rejects text the pattern would read loosely."""
    parsed = F.try_to_date(text, pattern)
    return F.when(F.date_format(parsed, pattern) == text, parsed)


def period_to_quarter_end(label) -> Column:
    """Quarter end for a period label as users type it, or null.

    Accepted, with no trimming: ``2021Q3`` / ``2021q3``; four digits, an
    optional ``-`` and a quarter month (``2021-09``, ``2021-9``, ``202109``);
    a valid ``yyyy-MM-dd`` date, which maps to its own quarter's end.
    """
    s = _c(label)
    qm = r"^([0-9]{4})[Qq]([1-4])$"
    mm = r"^([0-9]{4})-?(0?3|0?6|0?9|12)$"
    dd = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
    by_quarter = F.last_day(safe_month_start(
        F.regexp_extract(s, qm, 1), F.regexp_extract(s, qm, 2).cast("int") * 3))
    by_month = F.last_day(safe_month_start(
        F.regexp_extract(s, mm, 1), F.regexp_extract(s, mm, 2)))
    by_date = quarter_end(_strict_date(s, "yyyy-MM-dd"))
    return (F.when(s.rlike(qm), by_quarter)
             .when(s.rlike(mm), by_month)
             .when(s.rlike(dd), by_date))


def parse_range_bound(label) -> Column:
    """Date for a range bound, or null; surrounding spaces are ignored.

    Six digits are yyyyMM and four digits yyMM (two-digit year pivot at 69),
    each meaning the month's first day; ``yyyy-MM`` is its first day;
    ``yyyy-MM-dd`` is that date; ``yyyyQn`` is the quarter's first day.
    """
    s = F.trim(_c(label))
    six = r"^([0-9]{4})([0-9]{2})$"
    four = r"^([0-9]{2})([0-9]{2})$"
    ym = r"^([0-9]{4})-([0-9]{2})$"
    dd = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
    qm = r"^([0-9]{4})[Qq]([1-4])$"
    return (
        F.when(s.rlike(six), safe_month_start(F.regexp_extract(s, six, 1),
                                              F.regexp_extract(s, six, 2)))
        .when(s.rlike(four), safe_month_start(
            two_digit_year(F.regexp_extract(s, four, 1)), F.regexp_extract(s, four, 2)))
        .when(s.rlike(ym), safe_month_start(F.regexp_extract(s, ym, 1),
                                            F.regexp_extract(s, ym, 2)))
        .when(s.rlike(dd), _strict_date(s, "yyyy-MM-dd"))
        .when(s.rlike(qm), safe_month_start(
            F.regexp_extract(s, qm, 1), F.regexp_extract(s, qm, 2).cast("int") * 3 - 2))
    )


def quarter_ends_between(start, end) -> Column:
    """Array of quarter-end dates q with ``start <= q <= end`` (inclusive).

    Empty when either bound is null or ``end`` precedes ``start``.
    """
    s, e = _c(start), _c(end)
    starts = F.sequence(quarter_start(s), quarter_start(e), F.expr("INTERVAL 3 MONTHS"))
    ends = F.transform(starts, lambda x: F.last_day(F.add_months(x, 2)))
    valid = s.isNotNull() & e.isNotNull() & (quarter_start(e) >= quarter_start(s))
    return F.when(valid, F.filter(ends, lambda q: (q >= s) & (q <= e))) \
            .otherwise(F.array().cast("array<date>"))


# Text formats the report date takes inside release files.
REPORT_DATE_FORMATS = ("yyyyMMdd", "yyyy-MM-dd", "M/d/yyyy")


def parse_report_date(text) -> Column:
    """Report date from release text in any of ``REPORT_DATE_FORMATS``, else null."""
    s = F.trim(_c(text))
    return (F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))
             .when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                   F.try_to_date(s, "yyyy-MM-dd"))
             .when(s.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
                   F.try_to_date(s, "M/d/yyyy")))
