"""Drop lines that many documents share, with an index that can be undone.

The index knows which document holds which long line. It keeps an exact count
for each line, and for each shard of the lines a cuckoo filter of those that
enough documents share. The filters sort out nearly all lines of a document at
once; what they let through is looked up in the exact counts. Documents can be
added and removed: removing them leaves the index as if they had never come.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_intdigest

from quarterlake.llm.cuckoo import CuckooFilter
from quarterlake.session import cut_lineage

#: Lines of a shard, about.
SHARD_LINES = 1 << 15
#: Each filter is copied this often, so that a line most documents have isn't
#: looked up in a single task.
COPIES = 16

_WHITE = " \t\n\r\v\f"
_KEY = ["high", "low"]


def line_key(line: str, shortest: int) -> int | None:
    """128-bit hash of a line without outer white space, A-Z in lower case; None
    if that has fewer than `shortest` code points."""
    if len(line) < shortest or len(line := line.strip(_WHITE)) < shortest:
        return None
    return xxh3_128_intdigest(line.encode().lower())


def _signed(value: int) -> int:
    return value - (value >> 63 << 64)


def line_holders(docs: DataFrame, shortest: int) -> DataFrame:
    """(high, low, doc_id): each long line of each document once, by its key."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [(key, doc) for doc, text in zip(rows.doc_id, rows.text) if text
                     for key in {line_key(x, shortest) for x in text.split("\n")} if key is not None]
            yield pd.DataFrame({"high": [_signed(k >> 64) for k, _ in found],
                                "low": [_signed(k & (1 << 64) - 1) for k, _ in found],
                                "doc_id": [d for _, d in found]}, dtype="int64")

    return docs.select("doc_id", "text").mapInPandas(find, "high long, low long, doc_id long")


@dataclass
class LineIndex:
    """holders: (high, low, doc_id), each line of each document once; counts:
    (high, low, n_docs, last_doc); filters: (shard, filter); shards: how many."""

    holders: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    shortest: int

    def _shard(self):
        return F.pmod(F.shiftright("high", 40), F.lit(self.shards)).alias("shard")

    def _shared(self, counts: DataFrame) -> DataFrame:
        return counts.where(F.col("n_docs") >= self.min_docs)

    def _new_filters(self, shared: DataFrame) -> DataFrame:
        def build(shard: tuple, keys: pd.DataFrame) -> pd.DataFrame:
            size = len(keys)
            while True:
                made = CuckooFilter.for_size(size)
                if all(map(made.add, *_unsigned(keys))):
                    return pd.DataFrame({"shard": shard, "filter": [made.to_bytes()]})
                size *= 2

        return shared.select(self._shard(), *_KEY).groupBy("shard").applyInPandas(build, "shard long, filter binary")

    def _changed(self, holders: DataFrame, touched: DataFrame) -> "LineIndex":
        """The index with other holders, of which only the touched lines differ."""
        holders = cut_lineage(holders, "line-index")
        new = holders.join(touched, _KEY, "left_semi").groupBy(*_KEY).agg(
            F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        counts = cut_lineage(self.counts.join(touched, _KEY, "left_anti").unionByName(new), "line-index")
        now, before = self._shared(counts).select(_KEY), self._shared(self.counts).select(_KEY)
        moves = now.join(before, _KEY, "left_anti").withColumn("comes", F.lit(True)).unionByName(
            before.join(now, _KEY, "left_anti").withColumn("comes", F.lit(False)))

        def update(shard: tuple, old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
            made = CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old) else CuckooFilter(4)
            for come, high, low in sorted(zip(keys.comes, *_unsigned(keys))):
                if not come:
                    made.remove(high, low)
                elif not made.add(high, low):
                    return pd.DataFrame({"shard": shard, "filter": [None]})
            return pd.DataFrame({"shard": shard, "filter": [made.to_bytes()]})

        filters = cut_lineage(self.filters.groupBy("shard").cogroup(
            moves.select(self._shard(), "comes", *_KEY).groupBy("shard")
        ).applyInPandas(update, "shard long, filter binary"), "line-index")
        full = filters.where("filter is null").select("shard")
        rebuilt = self._new_filters(self._shared(counts).withColumn("shard", self._shard())
                                    .join(full, "shard", "left_semi"))
        filters = cut_lineage(filters.where("filter is not null").unionByName(rebuilt), "line-index")
        return LineIndex(holders, counts, filters, self.shards, self.min_docs, self.shortest)

    def add(self, docs: DataFrame) -> "LineIndex":
        """The index with more documents; those it has already change nothing."""
        new = cut_lineage(line_holders(docs, self.shortest).distinct()
                          .join(self.holders, [*_KEY, "doc_id"], "left_anti"), "line-index")
        return self._changed(self.holders.unionByName(new), new.select(_KEY).distinct())

    def remove(self, doc_ids: DataFrame) -> "LineIndex":
        """The index without the documents in the column doc_id."""
        gone = doc_ids.select("doc_id").distinct()
        touched = self.holders.join(gone, "doc_id", "left_semi").select(_KEY).distinct()
        return self._changed(self.holders.join(gone, "doc_id", "left_anti"), touched)

    def surplus(self, holders: DataFrame) -> DataFrame:
        """(high, low, doc_id) of lines that enough documents share, without those
        of the largest doc_id that has the line."""
        none = F.lit(0).cast("long")  # a null would turn the keys into floating-point numbers
        copies = self.filters.select(
            "shard", "filter", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"),
            *[none.alias(c) for c in (*_KEY, "doc_id")])
        lines = holders.select(self._shard(), F.pmod(F.xxhash64("doc_id"), F.lit(COPIES)).cast("int").alias("copy"),
                               *_KEY, "doc_id")
        both = copies.unionByName(lines, allowMissingColumns=True).withColumn("is_line", F.isnull("filter"))

        def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            shard, current = None, None
            for rows in batches:
                for own, part in rows.groupby("shard", sort=False):
                    if not part.is_line.iloc[0]:
                        shard, current = own, CuckooFilter.from_bytes(part["filter"].iloc[0])
                    part = part[part.is_line]
                    if own == shard and len(part):
                        high, low = (part[k].to_numpy("int64").view("uint64") for k in _KEY)
                        yield part[[*_KEY, "doc_id"]][current.may_have(high, low)].astype("int64")

        likely = both.repartition("shard", "copy").sortWithinPartitions("shard", "copy", "is_line") \
            .mapInPandas(screen, "high long, low long, doc_id long")
        return likely.join(self._shared(self.counts), _KEY).where("doc_id < last_doc").select(*_KEY, "doc_id")


def _unsigned(keys: pd.DataFrame) -> list[list[int]]:
    return [keys[k].to_numpy("int64").view("uint64").tolist() for k in _KEY]


def index_lines(docs: DataFrame, min_docs: int = 5, shortest: int = 40) -> LineIndex:
    """Index the lines of a first set of documents."""
    holders = cut_lineage(line_holders(docs, shortest).distinct(), "line-index")
    counts = cut_lineage(holders.groupBy(*_KEY).agg(
        F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")), "line-index")
    shared = counts.where(F.col("n_docs") >= min_docs)
    index = LineIndex(holders, counts, shared, 1 + shared.count() // SHARD_LINES, min_docs, shortest)
    index.filters = cut_lineage(index._new_filters(shared), "line-index")
    return index


def drop_shared_lines(docs: DataFrame, index: LineIndex | None = None,
                      min_docs: int = 5, shortest: int = 40) -> DataFrame:
    """Documents without the lines that many of them share.

    Lines are compared without outer white space and with A-Z in lower case.
    Those of at least `shortest` code points found in at least `min_docs`
    documents go everywhere but in the largest doc_id that has them. Other
    lines stay as they are. index: one that has these documents; made of them
    if not given, and then it decides instead of min_docs and shortest.

    Columns stay, with n_lines (before) and n_dropped added or replaced. A null
    text becomes an empty one, with one line. Rows with the same doc_id count as
    one document.
    """
    own = index or index_lines(docs, min_docs, shortest)
    holders = own.holders if index is None else line_holders(docs, own.shortest).distinct()
    surplus = own.surplus(holders).groupBy("doc_id").agg(
        F.collect_list(F.struct(*_KEY)).alias("surplus_keys"))
    shortest = own.shortest
    texts = docs.drop("n_lines", "n_dropped", "surplus_keys")
    result = texts.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema

    def strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for text, keys in zip(rows.text, rows.surplus_keys):
                lines = kept = (text or "").split("\n")
                if keys is not None:
                    gone = {(x["high"] % (1 << 64) << 64) + x["low"] % (1 << 64) for x in keys}
                    kept = [x for x in lines if line_key(x, shortest) not in gone]
                found.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
            text, n_lines, n_dropped = zip(*found) if found else ((), (), ())
            yield rows.assign(text=text, n_lines=n_lines, n_dropped=n_dropped)[result.names]

    return texts.join(surplus, "doc_id", "left").mapInPandas(strip, result)
