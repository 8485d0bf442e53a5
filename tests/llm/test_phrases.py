"""Phrases against plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from quarterlake.llm.phrases import collocations, equal_partitions

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_collocations(rows, least, top):
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                count[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in count.items():
        found, longer = [], defaultdict(set)
        for x in f:
            if len(x) == 3:
                longer[x[:2]].add(x)
                longer[x[1:]].add(x)
        for phrase, a in list(f.items()):
            if len(phrase) == 1 or a < least:
                continue
            if any(f[x] >= least and f[x] * 100 >= 50 * a for x in longer[phrase]):
                continue
            score, _, left, right = min((10 ** 6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                        for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


def test_phrases_equal_plain_python(documents, odd_docs):
    for docs, least, top in ((documents, 10, 2000), (odd_docs, 2, 50)):
        wanted = sorted(plain_collocations([(r.text, r.lang) for r in docs.collect()], least, top))
        assert sorted(map(tuple, collocations(docs, least=least, top=top).collect())) == wanted
        assert wanted
    assert collocations(odd_docs.limit(0)).count() == 0


def test_numbers_beyond_64_bits_are_exact(spark, monkeypatch):
    from quarterlake.llm import phrases
    rows = [("und", "", 0, 9 * 10 ** 12), ("und", "a", 1, 3 * 10 ** 12), ("und", "b", 1, 3 * 10 ** 12 + 1), ("und", "a b", 2, 3 * 10 ** 12 - 1)]
    monkeypatch.setattr(phrases, "count_phrases", lambda docs, *_: spark.createDataFrame(rows, "lang string, phrase string, words int, n long"))
    row, = collocations(spark.range(1)).collect()
    assert row.score == 10 ** 6 * (3 * 10 ** 12 - 1) ** 2 // (3 * 10 ** 12 * (3 * 10 ** 12 + 1)) == 999999


def test_partitions_are_the_counts_of_equal_beginnings():
    draw = random.Random(5)
    for size in (0, 1, 2, 500):
        rows = [(draw.randrange(3), draw.randrange(9), int(draw.expovariate(0.1))) for _ in range(size)]
        weights = [draw.randrange(1, 4) for _ in rows]
        wanted = Counter()
        for row, n in zip(rows, weights):
            for depth in (1, 2, 3):
                wanted[row[:depth]] += n
        for least in (1, 7):
            found = [(tuple(rows[p][:depth]), n) for depth, pointers, weight in equal_partitions(
                np.array(rows, "int32").reshape(-1, 3).T, np.array(weights, "int64"), least)
                for p, n in zip(pointers, weight)]
            assert len(found) == len(dict(found))
            assert dict(found) == {k: n for k, n in wanted.items() if n >= least}
