"""The set of quarters a panel covers, as a small broadcastable table.

Quarter ends are calendar-bounded (four per year), so the distinct report
dates of any panel form a table of at most a few hundred rows. It is collected
once as metadata and handed back to Spark as a broadcast side, which lets
joins on quarters avoid shuffling the panel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_QUARTER_SCHEMA = T.StructType([
    T.StructField("q", T.DateType(), False),
    T.StructField("q_idx", T.IntegerType(), False),
])


def distinct_quarters(df: DataFrame, col: str = "CALLYMD") -> list[dt.date]:
    """Sorted distinct non-null dates of ``col`` (collected metadata)."""
    rows = (df.select(F.col(col).alias("q")).where(F.col("q").isNotNull())
              .distinct().collect())
    return sorted(r["q"] for r in rows)


def quarter_table(spark, quarters: list[dt.date]) -> DataFrame:
    """Broadcast table ``(q, q_idx)`` of the given quarters, 0-based rank."""
    data = [(q, i) for i, q in enumerate(sorted(set(quarters)))]
    return F.broadcast(spark.createDataFrame(data, _QUARTER_SCHEMA))


def panel_quarters(df: DataFrame, col: str = "CALLYMD") -> DataFrame:
    return quarter_table(df.sparkSession, distinct_quarters(df, col))
