"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found with binary tries that
are joined with themselves: pairs of nodes are followed downwards together, the
bits in which they differ add up, and a pair is dropped when they exceed the
limit. To spread the work, fingerprints are cut into blocks, two more than bits
may differ, so two of the blocks of any close pair are equal; there is one trie
for every choice and content of two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quarterlake.llm.components import connected_components
from quarterlake.session import cut_lineage

#: A trie with more fingerprints is joined in parts of this size, pair by pair.
TRIE_SIZE = 2048
#: Node pairs followed at once.
FRONTIER = 1 << 21

_SPREAD = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the XXH64 values (seed 42) of a text's word shingles, 64 bits.

    Words are runs without ASCII white space, A-Z in lower case. A bit is set if
    more than half of the shingles have it, each as often as it occurs. A text
    with fewer words than a shingle has one shingle, a text without words none
    and the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(joined, 42)
    ends = np.fromiter(map(len, words), "int64", len(words)) + 1
    ends = ends.cumsum()
    starts = [0, *ends[:len(words) - shingle].tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], 42)
                       for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())], "uint64")
    return majority(hashes)


def majority(hashes: np.ndarray) -> int:
    """The bits set in more than half of the numbers. Eight bits are counted at
    once, each in a byte of its own, over at most 255 numbers."""
    pad = np.zeros(-len(hashes) % 255, "uint64")
    rows = np.concatenate([hashes, pad]).reshape(-1, 255)
    bits = np.empty((8, 8), bool)
    for bit in range(8):
        sums = ((rows >> np.uint64(bit)) & _SPREAD).sum(axis=1, dtype="uint64")
        bits[:, bit] = sums.astype("<u8").view("uint8").reshape(-1, 8).sum(axis=0, dtype="int64") * 2 > len(hashes)
    return int.from_bytes(np.packbits(bits, axis=1, bitorder="little").tobytes(), "little")


def add_simhash(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, bits): every document's fingerprint as a signed 64-bit integer."""
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            bits = np.array([fingerprint(t, shingle) for t in rows.text], "uint64")
            yield pd.DataFrame({"doc_id": rows.doc_id, "bits": bits.view("int64")})

    return docs.select("doc_id", "text").mapInPandas(convert, "doc_id long, bits long")


def _levels(trie: np.ndarray, bits: np.ndarray) -> list[np.ndarray]:
    """Where the nodes of each level begin among sorted fingerprints, one level
    for each byte, the tries' roots first."""
    new = np.r_[True, trie[1:] != trie[:-1]]
    starts = [np.flatnonzero(new)]
    for shift in range(56, -8, -8):
        top = bits >> np.uint64(shift)
        new = new | np.r_[True, top[1:] != top[:-1]]
        starts.append(np.flatnonzero(new))
    return starts


def trie_join(trie: np.ndarray, bits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in the same trie that differ in `most` bits or fewer.

    trie, bits: the fingerprints of one or more tries, sorted by both and distinct.
    """
    starts = _levels(trie, bits)
    found = [(np.zeros(0, "int64"),) * 2]
    roots = np.arange(len(starts[0]))
    stack = [(0, roots, roots, np.zeros(len(roots), "int64"))]
    while stack:
        level, a, b, errors = stack.pop()
        if level == 8:
            apart = a < b
            found.append((a[apart], b[apart]))
            continue
        first = np.searchsorted(starts[level + 1], np.r_[starts[level], len(bits)])
        count = np.diff(first)
        grown = count[a] * count[b]
        if grown.sum() > FRONTIER and len(a) > 1:
            half = len(a) // 2
            stack += [(level, a[:half], b[:half], errors[:half]), (level, a[half:], b[half:], errors[half:])]
            continue
        pair = np.repeat(np.arange(len(a)), grown)
        each = np.arange(len(pair)) - np.repeat(grown.cumsum() - grown, grown)
        below_a, below_b = first[a[pair]] + each // count[b[pair]], first[b[pair]] + each % count[b[pair]]
        byte = (bits[starts[level + 1]] >> np.uint64(56 - 8 * level)) & np.uint64(255)
        errors = errors[pair] + np.bitwise_count(byte[below_a] ^ byte[below_b])
        keep = (errors <= most) & (below_a <= below_b)
        stack.append((level + 1, below_a[keep], below_b[keep], errors[keep]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each position is linked with."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def close_links(prints: DataFrame, most: int) -> DataFrame:
    """(a, b): ids of fingerprints that are linked through others within `most` bits.

    prints: distinct (bits, id). A tree of links is returned for each group of
    close fingerprints, not all their pairs.
    """
    edges = [64 * k // (most + 2) for k in range(most + 3)]
    blocks = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    masks = [(x | y) - ((x | y) >> 63 << 64) for x, y in combinations(blocks, 2)]
    keyed = prints.select("bits", "id", F.posexplode(F.array(
        *[F.col("bits").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("choice", "content"))
    sizes = keyed.groupBy("choice", "content").count().where("count > 1") \
        .withColumn("parts", F.ceil(F.col("count") / TRIE_SIZE).cast("int"))
    part = F.pmod(F.xxhash64("bits", F.lit(1)), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    tries = keyed.join(sizes, ["choice", "content"]).select(
        "choice", "content", "bits", "id",
        F.explode(F.transform(others, lambda o: F.least(part, o) * F.col("parts") + F.greatest(part, o))).alias("pair"))
    order = ["choice", "content", "pair"]

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches, order):
            trie = rows.groupby(order, sort=False).ngroup().to_numpy()
            bits = rows.bits.to_numpy().view("uint64")
            by = np.lexsort((bits, trie))
            a, b = trie_join(trie[by], bits[by], most)
            ids = rows.id.to_numpy()[by]
            root = _roots(len(by), a, b)
            linked = np.flatnonzero(root != np.arange(len(by)))
            yield pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    return tries.repartition(*order).sortWithinPartitions(*order).mapInPandas(join, "a long, b long")


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Sorted rows again, cut only where a new group begins."""
    held = pd.DataFrame()
    for rows in batches:
        rows = pd.concat([held, rows], ignore_index=True) if len(held) else rows
        if not len(rows):
            continue
        last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(rows) - int(last[::-1].cumprod().sum())
        held = rows.iloc[cut:]
        if cut:
            yield rows.iloc[:cut]
    if len(held):
        yield held


def near_duplicates(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in `most` bits or fewer are linked; a
    component is what is linked directly or through others, and its id is its
    smallest doc_id. Fingerprints are 16 hexadecimal digits. Null and empty
    texts, and texts of white space, have fingerprint 0 and are linked like any
    other. Repeated rows come out as often as they came in.
    """
    prints = cut_lineage(add_simhash(docs, shingle), "simhash")
    firsts = cut_lineage(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "simhash")
    roots = connected_components(close_links(firsts, most)).select(F.col("node").alias("id"), "root")
    components = firsts.join(roots, "id", "left").select("bits", F.coalesce("root", "id").alias("component_id"))
    return prints.join(components, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller doc_id.

    Every document that is linked to others, directly or through others, goes
    except the one with the smallest doc_id.
    """
    extra = near_duplicates(docs, shingle, most).where("doc_id != component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
