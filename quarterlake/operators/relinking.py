"""Link a bank that stops reporting to the new number under which it goes on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.session import cut_lineage

TEXTS = ("NAME", "CITY", "STALP", "BKCLASS")
AMOUNTS = ("ASSET", "DEP", "EQ", "LNLSNET", "NUMEMP")
#: Longest time between the last quarter of the old number and the first of the new one.
MONTHS = 12
#: Amounts of one bank in both quarters differ less than this factor, as a rule.
STEP = 1.5


def _tidy(c: str) -> Column:
    return F.nullif(F.trim(F.regexp_replace(F.upper(c), r"[^\p{L}\p{N}]+", " ")), F.lit("")).alias(c)


def _edges(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every bank's last row, unless it reports to the end; and its first one, unless it
    was there from the beginning."""
    rows = panel.select("CERT", "CALLYMD", *map(_tidy, TEXTS), *AMOUNTS)
    whole = F.struct("CALLYMD", *TEXTS, *AMOUNTS)
    spans = cut_lineage(rows.groupBy("CERT").agg(F.max_by(whole, "CALLYMD").alias("last"),
                                                F.min_by(whole, "CALLYMD").alias("first")), "bank_spans")
    ends = spans.agg(F.min("first.CALLYMD").alias("first"), F.max("last.CALLYMD").alias("last")).first()
    return (spans.where(F.col("last.CALLYMD") < F.lit(ends.last)).select(F.col("CERT").alias("CERT_OLD"), F.col("last").alias("old")),
            spans.where(F.col("first.CALLYMD") > F.lit(ends.first)).select(F.col("CERT").alias("CERT_NEW"), F.col("first").alias("new")))


def _blocks(side: str, spread: bool) -> Column:
    """Keys that two rows of a bank most likely share: its name, or its city or state
    and class, each with the size of its assets. One side also takes the sizes next to its own."""
    v = F.col(side)
    size = F.floor(F.log(F.greatest(v["ASSET"], F.lit(1)).cast("double")) / F.log(F.lit(STEP)))
    sizes = F.array(size - 1, size, size + 1) if spread else F.array(size)
    word = lambda *parts: F.concat_ws("|", *[F.coalesce(p, F.lit("?")) for p in parts])
    by_size = F.transform(sizes, lambda s: s.cast("string"))
    keys = [F.transform(by_size, lambda s: word(F.lit("class"), v["STALP"], v["BKCLASS"], v["CITY"], s)),
            F.transform(by_size, lambda s: word(F.lit("name"), F.substring_index(v["NAME"], " ", 2), s)),
            F.array(word(F.lit("whole"), v["NAME"], v["STALP"]))]
    return F.explode(F.array_distinct(F.filter(F.concat(*keys), lambda k: k.isNotNull())))


def relink_renumbered_banks(panel: DataFrame, least: float = 0.75) -> DataFrame:
    """``(CERT_OLD, CERT_NEW)``: pairs of numbers that belong to one bank.

    Banks that stop are compared with those that appear within a year and share a
    block. Texts and amounts that both rows have each give a likeness from 0 to 1; the
    average must reach ``least``. A pair counts if each is the other's best.
    """
    ended, started = _edges(panel)
    pairs = (ended.withColumn("block", _blocks("old", True)).join(started.withColumn("block", _blocks("new", False)), "block")
                  .where((F.col("new.CALLYMD") > F.col("old.CALLYMD"))
                         & (F.months_between("new.CALLYMD", "old.CALLYMD") <= MONTHS))
                  .dropDuplicates(["CERT_OLD", "CERT_NEW"]))
    old, new = F.col("old"), F.col("new")
    text = lambda c: 1 - F.levenshtein(old[c], new[c]) / F.greatest(F.length(old[c]), F.length(new[c]))
    amount = lambda c: F.when((old[c] > 0) & (new[c] > 0), F.exp(-4 * F.abs(F.log(new[c] / old[c]))))
    parts = F.filter(F.array(text("NAME"), text("NAME"), *[F.when(old[c].isNotNull() & new[c].isNotNull(), (old[c] == new[c]).cast("double"))
                                                           for c in TEXTS[1:]], *map(amount, AMOUNTS)), lambda x: x.isNotNull())
    likeness = F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / F.size(parts)
    scored = cut_lineage(pairs.select("CERT_OLD", "CERT_NEW", likeness.alias("likeness"),
                                      F.months_between("new.CALLYMD", "old.CALLYMD").alias("gap"))
                              .where(F.col("likeness") >= least), "relinked")
    rank = lambda one, other: F.row_number().over(Window.partitionBy(one).orderBy(F.desc("likeness"), "gap", other))
    return (scored.withColumn("a", rank("CERT_OLD", "CERT_NEW")).withColumn("b", rank("CERT_NEW", "CERT_OLD"))
                  .where("a = 1 and b = 1").select("CERT_OLD", "CERT_NEW"))
