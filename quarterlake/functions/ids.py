"""Holder-id expressions.

Two owner definitions are in use and both are kept on purpose:

* ``bhc_id`` – the industry summary and concentration view: the top holding
  company, else the bank's own id. Zero is an ordinary value and the direct
  holder is ignored.
* ``top_holder`` – the ownership-change view: zeros mean "none", then the top
  holding company, else the direct holder, else the bank's own id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_COLUMNS = ("RSSDID", "RSSDHCD", "RSSDHCR")


def zero_to_null(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(0).cast("bigint"))


def bhc_id(rssdhcr="RSSDHCR", rssdid="RSSDID") -> Column:
    """Owner for concentration: top holder, else own id; zeros kept."""
    return F.coalesce(F.col(rssdhcr), F.col(rssdid)).cast("bigint")


def top_holder(rssdhcr="RSSDHCR", rssdhcd="RSSDHCD", rssdid="RSSDID") -> Column:
    """Top holder after zeros become null: top, else direct holder, else own id."""
    return F.coalesce(zero_to_null(rssdhcr), zero_to_null(rssdhcd),
                      zero_to_null(rssdid)).cast("bigint")
