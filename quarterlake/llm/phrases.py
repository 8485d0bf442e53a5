"""Phrases whose words come together more often than apart.

Every word begins a suffix, of which only the first words count. Pointers to the
suffixes are sorted by a three-way quicksort that compares one word at a time: the
pointers equal to the pivot form a partition that goes on with the next word, and
the size of such a partition is how often its phrase occurs. All partitions are
split side by side, so a pass over the pointers is a few array operations.

Suffixes are dealt to tasks by their two leading words, after equal ones of the same
texts were put together. A task then has all suffixes with a beginning, so a partition
with too few occurrences is given up as soon as it forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.session import cut_lineage

#: Text that a task cuts into suffixes at once.
TEXT_BYTES = 1 << 23
#: Where one piece of text ends and the next begins.
BREAKS = r"[.,;:!?\x0A-\x0D]"
_BREAK = "."
DEALT = {"part": "int", "lang": "string", "names": "string", "suffixes": "binary", "numbers": "binary"}


def equal_partitions(keys: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sort pointers to columns of keys, row by row, and yield the partitions whose
    first rows are equal: (rows, a pointer into each partition, its weight).

    Partitions that weigh less than `least` are given up. Each comes once, in no order.
    """
    order = np.arange(keys.shape[1], dtype="int32")
    starts, depth = np.zeros(min(1, len(order)), "int32"), np.zeros(min(1, len(order)), "int32")
    while len(order):
        sizes = np.diff(starts, append=len(order))
        key = keys[np.repeat(depth, sizes), order]
        pivot = np.repeat(key[starts + sizes // 2], sizes)
        below, equal = key < pivot, key == pivot
        sums = np.zeros((2, len(order) + 1), "int32")
        np.cumsum(below, out=sums[0, 1:])
        np.cumsum(equal, out=sums[1, 1:])
        ends = starts + sizes
        n_below, n_equal = sums[:, ends] - sums[:, starts]
        counts = np.stack([n_below, n_equal, sizes - n_below - n_equal], axis=1).ravel()
        begins = np.cumsum(counts, dtype="int32") - counts.astype("int32")
        moved = np.empty_like(order)
        for side, own in enumerate((below, equal, ~(below | equal))):  # each keeps its order
            at = np.flatnonzero(own)
            own_counts = counts[side::3]
            shift = begins[side::3] - (np.cumsum(own_counts) - own_counts)
            moved[np.arange(len(at)) + np.repeat(shift, own_counts)] = order[at]
        full = np.flatnonzero(counts)
        counts, begins = counts[full], begins[full]
        weight = np.add.reduceat(weights[moved], begins)
        matched = full % 3 == 1
        level = depth[full // 3] + matched
        enough = weight >= least
        single = enough & (counts == 1)  # equal to itself in all rows that follow
        for rows in range(1, len(keys) + 1):
            found = np.flatnonzero(enough & matched & (level == rows) | single & (level < rows))
            if len(found):
                yield rows, moved[begins[found]], weight[found]
        goes_on = enough & (level < len(keys)) & ~single
        order = moved[np.repeat(goes_on, counts)]
        left = counts[goes_on]
        starts, depth = (np.cumsum(left) - left).astype("int32"), level[goes_on].astype("int32")


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Different words of some texts, and all their words as places among them. The
    first two names are the empty one and the break after each piece."""
    spaced = pc.replace_substring_regex(pc.ascii_lower(texts), f"{BREAKS}+", f" {_BREAK} ")
    split = pc.split_pattern_regex(pc.binary_join_element_wise(spaced, _BREAK, " "), r"[ \t]+")
    encoded = pa.concat_arrays([pa.array(["", _BREAK]), split.flatten()]).dictionary_encode()
    ids = encoded.indices.to_numpy()[2:]
    return encoded.dictionary, ids[ids != 0]


def _joined(names: pa.Array) -> str:
    """Names as one text, a line each."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(names)], names), "\n")[0].as_py()


def _own_suffixes(ids: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Different suffixes of a run of words (a column each) and their numbers.

    Words after the end of a piece are 0. Besides, a suffix of one word counts all its
    occurrences, and an empty one all words."""
    ids = np.r_[ids, np.ones(words, ids.dtype)]
    keys = np.stack([ids[k:len(ids) - words + k] for k in range(words)])
    keys = keys[:, keys[0] != 1]
    for k in range(1, words):
        keys[k, (keys[k] == 1) | (keys[k - 1] == 0)] = 0
    single, n_single = np.unique(keys[0], return_counts=True)
    keys = keys[:, keys[1] > 0]
    keys = keys[:, np.lexsort(keys[::-1])]
    new = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)][:keys.shape[1]])
    short = np.zeros((words, len(single) + 1), keys.dtype)
    short[0, 1:] = single
    return np.c_[short, keys[:, new]], np.r_[n_single.sum(), n_single, np.diff(new, append=keys.shape[1])]


def deal_suffixes(docs: DataFrame, words: int, parts: int) -> DataFrame:
    """(part, lang, names, suffixes, numbers): the suffixes of all texts by the part that
    their language and first two words choose.

    A row has those of some texts: the different words, a line each; `words` places
    among them for each suffix, the first words of all, then the second ones and so on;
    and how often each occurs. Both are packed unsigned 32-bit integers.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype="int64")
                cuts = [*np.flatnonzero(np.diff(ends // TEXT_BYTES, prepend=0)), len(texts)]
                for a, b in zip([0, *cuts], cuts):
                    if a < b:
                        yield from one_block(lang.as_py(), texts.slice(a, b - a))

    def one_block(lang: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        names, ids = _words(texts)
        keys, numbers = _own_suffixes(ids, words)
        marks = np.fromiter(map(crc32, _joined(names).encode().split(b"\n")), "uint64")
        mixed = (marks[keys[0]] * np.uint64(0x9E3779B97F4A7C15) + marks[keys[1]] + np.uint64(crc32(lang.encode()))) \
            * np.uint64(0xD6E8FEB86659FD93)
        part = (mixed >> np.uint64(33)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        keys, numbers, part = keys[:, order], numbers[order], part[order]
        starts = np.flatnonzero(np.diff(part, prepend=parts))
        rows = []
        for a, b in zip(starts, [*starts[1:], len(part)]):
            used, places = np.unique(keys[:, a:b], return_inverse=True)
            rows.append((int(part[a]), lang, _joined(names.take(pa.array(used))),
                         places.astype("<u4").tobytes(), numbers[a:b].astype("<u4").tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], list(DEALT))

    kinds = [pa.int32(), pa.string(), pa.string(), pa.binary(), pa.binary()]
    return docs.select(F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")) \
        .mapInArrow(deal, ", ".join(f"{name} {kind}" for name, kind in DEALT.items()))


def count_phrases(docs: DataFrame, words: int = 3, least: int = 10) -> DataFrame:
    """(lang, phrase, words, n): every phrase of up to `words` words (2 at least) that
    occurs at least that often within the pieces of a language's texts, its words joined
    by a space. The empty phrase, of 0 words, counts all words.

    A very common beginning brings at most one suffix for each block of text and
    different next word to the task that has its two words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if rows:
            table = pa.Table.from_batches(rows)
            for lang in pc.unique(table["lang"]):
                yield from one_language(lang, table.filter(pc.equal(table["lang"], lang)))

    def one_language(lang: pa.Scalar, table: pa.Table) -> Iterator[pa.RecordBatch]:
        split = [pc.split_pattern(c, "\n") for c in table["names"].chunks]
        encoded = pa.chunked_array([pa.array([""]), *[s.flatten() for s in split]]).dictionary_encode()
        names = encoded.chunk(encoded.num_chunks - 1).dictionary
        ids = np.concatenate([c.indices.to_numpy() for c in encoded.chunks])  # 0: no word
        starts = np.cumsum([1, *[n for s in split for n in pc.list_value_length(s).to_pylist()]])
        keys = np.concatenate([ids[start:][np.frombuffer(own.as_buffer(), "<u4")].reshape(words, -1)
                               for start, own in zip(starts, table["suffixes"])], axis=1)
        weights = np.concatenate([np.frombuffer(own.as_buffer(), "<u4") for own in table["numbers"]]).astype("int64")
        for depth, pointers, weight in equal_partitions(keys, weights, least):
            found = keys[:, pointers]
            if depth < 2:  # other tasks have more of these
                continue
            phrases = {depth: found[depth - 1] > 0}
            if depth == 2:
                phrases |= {1: (found[1] == 0) & (found[0] > 0), 0: found[0] == 0}
            for size, own in phrases.items():
                if own.any():
                    parts = [names.take(pa.array(found[k, own])) for k in range(max(1, size))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(parts[0])), pc.binary_join_element_wise(*parts, " "),
                         pa.array(np.full(len(parts[0]), size, "int32")), pa.array(weight[own])],
                        ["lang", "phrase", "words", "n"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return deal_suffixes(docs, words, parts).repartitionById(parts, "part") \
        .mapInArrow(count, "lang string, phrase string, words int, n long")


def collocations(docs: DataFrame, words: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases of 2 to `words`
    words that stick together most.

    A phrase that occurs a times is cut into two parts, which occur l and r times; the
    score is floor(1,000,000 * a * a / (l * r)) at the cut where it is lowest (of equal
    ones the first). n is the number of words of the language. A phrase is left out if
    a longer one that contains it occurs at least `covered` percent as often. Ranks go
    by score, then a, both descending, then phrase; numbers are exact.

    Texts without a language count as "und", null texts as empty; A-Z are lower-cased.
    A language without frequent phrases has no rows. Repeated rows count as often as
    they come; other columns are ignored.
    """
    counts = cut_lineage(count_phrases(docs, words, least), "phrases")
    split = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(split, start, size), " ")
    found = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = found.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"),
        part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("rest"))
    known = lambda phrase, n: counts.select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n))
    big = "cast({} as decimal(15, 0))".format
    scored = cuts.join(known("first", "l"), ["lang", "first"]).join(known("rest", "r"), ["lang", "rest"]).withColumn(
        "score", F.expr(f"1000000 * {big('a')} * {big('a')} div ({big('l')} * {big('r')})"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low")) \
        .select("lang", "phrase", "a", "low.l", "low.r", "low.score")
    inner = found.where("words > 2").select("lang", F.col("a").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), "
        "at -> array_join(slice(split(phrase, ' '), at, size), ' '))))")).alias("phrase"))
    covers = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = lowest.join(covers, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
