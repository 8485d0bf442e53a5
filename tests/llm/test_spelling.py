"""Spelling variants against plain Python."""

import random
import re
from collections import Counter

from quarterlake.llm.spelling import Acceptor, group_variants, spelling_variants

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def one_edit(a, b):
    """Whether exactly one letter is inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and len(b) - len(a) < 2 and a[k + (len(a) == len(b)):] == b[k + 1:]


def plain_groups(count, ratio=5):
    near = {w: [v for v in count if one_edit(w, v)] for w in count}
    form = {}
    for w, own in near.items():
        best = min(own, key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= ratio * count[w] else None
    for w in count:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, count[w], len(near[w]), count.get(form[w])


def plain_words(texts, length, least):
    count = Counter(w.translate(LOWER) for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    return {w: n for w, n in count.items() if len(w) >= length and n >= least}


def test_variants_of_documents_equal_all_pairs(documents, odd_docs):
    for docs, least in ((odd_docs, 2), (documents, 8)):
        count = plain_words([r.text for r in docs.collect()], 6, least)
        found = sorted(map(tuple, spelling_variants(docs, least=least).collect()), key=str)
        assert found == sorted(plain_groups(count), key=str)
        assert found
    assert spelling_variants(odd_docs.limit(0)).count() == 0


def test_chains_ties_and_repeated_letters(spark):
    draw = random.Random(1)
    count = {"".join(draw.choice("aabé") for _ in range(draw.randrange(2, 9))): 5 ** draw.randrange(6) for _ in range(700)}
    count |= {"x" * 3000: 7, "x" * 3001: 40, "x" * 1500 + "y" + "x" * 1500: 1}
    found = group_variants(spark.createDataFrame(list(count.items()), "word string, n long")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_groups(count), key=str)


def test_acceptor_is_minimal_and_finds_each_pair_once():
    words = sorted({"", "a", "aa", "aaa", "ab", "abb", "b", "ba", "bab", "cab"})
    own = Acceptor(words)
    endings = {tuple(sorted(w[k:] for w in words if w[:k] == p)) for x in words for k in range(len(x) + 1) for p in [x[:k]]}
    assert len(own.final) == len(endings)
    pairs = [tuple(sorted((words[i], words[j]))) for i, j in own.one_edit_pairs()]
    assert sorted(pairs) == sorted((a, b) for a in words for b in words if a < b and one_edit(a, b))
