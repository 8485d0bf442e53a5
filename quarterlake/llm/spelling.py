"""Group spelling variants: words one edit apart, led by the most frequent of them.

The vocabulary is composed with a transducer for one edit and with itself again. Words
are dealt by the half that an edit leaves alone, the first or the last one. For each
half, what the words have besides becomes a minimal acceptor; its start is the state
that the half leads to in the acceptor of the whole vocabulary. Pairs of states are then
followed together, with at most one edit, and every pair of paths that is accepted is a
pair of neighbouring words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.session import cut_lineage

#: Letters of a word.
LETTERS = "A-Za-zÀ-ÿ"
#: Rows returned at once.
ROWS = 50_000


class Acceptor:
    """The smallest deterministic automaton that accepts some sorted, different words.

    By state: whether a word ends there; and its ways on, by letter: the next state, and
    how many of the words that pass the state come before those that take this way. Added
    up along a path, these give the word's place in the list.
    """

    def __init__(self, words: list[str]):
        self.final: list[bool] = []
        self.ways: list[dict[str, tuple[int, int]]] = []
        self._sizes: list[int] = []
        self._known: dict[tuple, int] = {}
        open_: list[tuple[list[bool], list[tuple[str, int]]]] = [([False], [])]
        last = ""

        def close(depth: int) -> None:
            while len(open_) > depth + 1:
                state = self._state(*open_.pop())
                open_[-1][1].append((last[len(open_) - 1], state))

        for word in words:
            same = next((k for k, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            close(same)
            open_.extend(([False], []) for _ in word[same:])
            open_[-1][0][0] = True
            last = word
        close(0)
        self.start = self._state(*open_[0])

    def _state(self, final: list[bool], edges: list[tuple[str, int]]) -> int:
        """The state with these ways on; states that accept the same endings are one."""
        key = (final[0], *edges)
        if key not in self._known:
            self._known[key] = len(self.final)
            size, ways = int(final[0]), {}
            for letter, state in edges:
                ways[letter] = state, size
                size += self._sizes[state]
            self.final.append(final[0])
            self.ways.append(ways)
            self._sizes.append(size)
        return self._known[key]

    def one_edit_pairs(self) -> Iterator[tuple[int, int]]:
        """Places of all words with one letter replaced, or inserted in the second one."""
        same, edited = [(self.start, 0)], []
        while same:
            state, at = same.pop()
            ways = [(letter, to, at + skip) for letter, (to, skip) in self.ways[state].items()]
            for k, (letter, to, place) in enumerate(ways):
                same.append((to, place))
                # A letter inserted before its like is the same as one inserted after it; only that counts.
                edited.append((state, to, at, place, letter))
                edited.extend((to, other, place, its, "") for _, other, its in ways[k + 1:])
            while edited:
                a, b, at_a, at_b, barred = edited.pop()
                if self.final[a] and self.final[b]:
                    yield at_a, at_b
                ways_b = self.ways[b]
                for letter, (to, skip) in self.ways[a].items():
                    if letter in ways_b and letter != barred:
                        to_b, skip_b = ways_b[letter]
                        edited.append((to, to_b, at_a + skip, at_b + skip_b, ""))


def count_words(docs: DataFrame, length: int = 6) -> DataFrame:
    """(word, n): runs of letters of at least that length, A-Z in lower case.
    Null texts have no words."""
    run = re.compile(f"[{LETTERS}]{{{length},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            total: Counter[str] = Counter()
            for text in rows.text:
                total.update(run.findall(text.encode("utf-8", "replace").lower().decode()))
            yield pd.DataFrame({"word": pd.Series(list(total), dtype="object"), "n": pd.Series(list(total.values()), dtype="int64")})

    return docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every word beside each one that takes one edit to reach.

    words: different words of at least two letters, with their numbers (word, n). A task
    holds the words that share a half, which has half as many letters as the words.
    """
    def compose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[str, str, int]] = []
        rows = (row for batch in batches for row in zip(batch.part, batch.letters, batch.word, batch.n))
        for (part, size), own in groupby(rows, itemgetter(0, 1)):
            half, first = size // 2, part[0] == "^"
            rest = sorted((word[half:] if first else word[:len(word) - size + half], word, n) for _, _, word, n in own)
            if len(rest) < 2:
                continue
            for i, j in Acceptor([r[0] for r in rest]).one_edit_pairs():
                (_, a, n_a), (_, b, n_b) = rest[i], rest[j]
                # Longer words meet again in a part of their own; the first halves had theirs.
                if len(a) == size and (first or a[:half] != b[:half]):
                    found += (a, b, n_b), (b, a, n_a)
            if len(found) > ROWS:
                yield pd.DataFrame(found, columns=["word", "near", "near_n"])
                found = []
        if found:
            yield pd.DataFrame(found, columns=["word", "near", "near_n"])

    # An edit changes words of a length, or leads from it to the next one.
    sized = words.select("word", "n", F.explode(F.expr("array(length(word), length(word) - 1)")).alias("letters"))
    parts = sized.withColumn("part", F.explode(F.expr(
        "array('^' || left(word, int(letters div 2)), '$' || right(word, int(letters - letters div 2)))")))
    return parts.repartition("part", "letters").sortWithinPartitions("part", "letters") \
        .mapInPandas(compose, "word string, near string, near_n long")


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of words (word, n).

    n_near is the number of words one edit away. The form is the one of them that occurs
    most (of equal ones the first by code point), if it does at least `ratio` times as often
    as the word, else null. The root follows forms to the last one; a word without a form
    is its own. An empty table gives no rows.
    """
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    judged = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")), "forms")
    roots, moved = judged.where("form is not null").select("word", F.col("form").alias("root")), True
    while moved:  # each time the way that a root is ahead doubles; forms are `ratio` times as frequent, so ways are short
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = bool(roots.where("moved").take(1))
        roots = roots.drop("moved")
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, length: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """group_variants for all words of the documents' texts of at least that length that
    occur at least that often. Repeated rows count as often as they come."""
    return group_variants(cut_lineage(count_words(docs, length).where(F.col("n") >= least), "words"), ratio)
