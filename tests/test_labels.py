"""Period labels, range bounds and quarter calendars on hand-made labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarterlake.functions.quarters import (dir_label, parse_range_bound, period_to_quarter_end,
                                            quarter_from_dir,
                                            shift_quarter)

D = dt.date


def _eval(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_directory_labels_and_back(spark):
    labels = ["ris8403", "ris9912", "ris0003", "ris2109", None]
    assert _eval(spark, lambda s: dir_label(quarter_from_dir(s)), labels) == labels


def test_period_to_quarter_end(spark):
    labels = ["2020Q1", "2020q1", "2020-03", "202003", "2020-3", "2020-03-31", "2020-05-15",
              "2020Q5", "junk", "", " 2020Q1", "2020-02", "2021-02-30"]
    want = [D(2020, 3, 31)] * 6 + [D(2020, 6, 30), None, None, None, None, None, None]
    assert _eval(spark, period_to_quarter_end, labels) == want


def test_parse_range_bound(spark):
    labels = ["198403", "8403", "201203", "6903", "6803", " 2021-09 ", "2021-09-30",
              "2021Q3", "2021q4", "2021Q5", "202113", "junk", "2021-02-30"]
    want = [D(1984, 3, 1), D(1984, 3, 1), D(2012, 3, 1), D(1969, 3, 1), D(2068, 3, 1),
            D(2021, 9, 1), D(2021, 9, 30), D(2021, 7, 1), D(2021, 10, 1), None, None, None, None]
    assert _eval(spark, parse_range_bound, labels) == want


def test_dirs_and_shifts(spark):
    assert _eval(spark, quarter_from_dir, ["ris6903", "ris6803", "ris2112", "ris2113", "x2112"]) == \
        [D(1969, 3, 31), D(2068, 3, 31), D(2021, 12, 31), None, None]
    df = spark.createDataFrame([(D(2020, 9, 30),)], "d date")
    row = df.select(shift_quarter("d", 1), shift_quarter("d", -1)).first()
    assert tuple(row) == (D(2020, 12, 31), D(2020, 6, 30))


def test_scale_settings_size_partitions():
    from quarterlake.session import scale_settings
    s = scale_settings(100 * 2**40, 8000)
    assert int(s["spark.sql.shuffle.partitions"]) == 409600
    assert int(scale_settings(10, 8)["spark.sql.shuffle.partitions"]) == 16
