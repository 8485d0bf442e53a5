"""Mixed sources against plain Python."""

import re
from collections import Counter, defaultdict

import pytest

from quarterlake.llm.mixing import draw_copies, mix_documents, source_targets


def plain_targets(sizes, weights, most):
    """Share everything by weight, cut off what is above the limit and share it again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free = dict.fromkeys(names, 0.0), set(names)
    while free:
        left = sum(sizes.values()) - sum(target[s] for s in names if s not in free)
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > most * sizes[s]}
        target |= share | {s: most * sizes[s] for s in above}
        free = free - above if above else set()
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 1000, "c": 10, None: 5000}, {"é": 0, "z": 7, "Z": 900, "": 30, None: 0},
    {"a": 0}, {f"s{i:03}": (i * 37) ** 2 % 1009 for i in range(60)}])
def test_targets_equal_repeated_sharing(spark, sizes):
    rows = [(s, part) for s, n in sizes.items() for part in (n // 3, n - n // 3)]
    found = source_targets(spark.createDataFrame(rows, "source string, size long")).collect()
    wanted = plain_targets(sizes, (5, 2, 1), 3)
    assert {r.source: r.target for r in found} == pytest.approx(wanted)
    assert {r.source: (r.source_size, r.n_docs) for r in found} == {s: (n, 2) for s, n in sizes.items()}


def test_mix_comes_near_its_targets_and_is_repeatable(spark, documents, odd_docs):
    for docs in (documents, odd_docs):
        drawn = sorted(draw_copies(docs).collect())
        assert drawn == sorted(draw_copies(docs.repartition(7)).collect())
        source, text = ({r.doc_id: r[k] for r in docs.collect()} for k in ("source", "text"))
        assert {r.doc_id: r.size for r in drawn} == {
            i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in text.items()}
        taken, longest, target = Counter(), defaultdict(int), {}
        for r in drawn:
            rate = r.target / r.source_size if r.source_size else 0
            assert rate - 1 < r.copies < rate + 1 and r.copies <= 3
            taken[source[r.doc_id]] += r.copies * r.size
            longest[source[r.doc_id]] = max(longest[source[r.doc_id]], r.size)
            target[source[r.doc_id]] = r.target
        for s, t in target.items():
            assert abs(taken[s] - t) <= longest[s]


def test_mixed_documents_come_as_often_as_drawn(spark, odd_docs):
    copies = {r.doc_id: r.copies for r in draw_copies(odd_docs).collect()}
    mixed = mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in copies.items() if n})
    assert mix_documents(odd_docs.limit(0)).count() == 0

