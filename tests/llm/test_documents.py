"""Near duplicates, shared lines, fingerprints and languages against plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import xxhash

from quarterlake.llm.components import connected_components
from quarterlake.llm.cuckoo import CuckooFilter
from quarterlake.llm.fingerprints import add_fingerprints, fingerprint, sample
from quarterlake.llm.language import add_language, fit_languages
from quarterlake.llm.line_dedup import drop_shared_lines, index_lines
from quarterlake.llm.simhash import close_links, drop_near_duplicates, near_duplicates
from pyspark.sql import functions as F

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints, most=4):
    ids = sorted(prints)
    bits, root = np.array([prints[i] for i in ids], "uint64"), list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in np.flatnonzero(np.bitwise_count(bits[i + 1:] ^ bits[i]) <= most) + i + 1:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: ids[find(k)] for k, i in enumerate(ids)}


def test_near_duplicates_equal_all_pairs(odd_docs, documents):
    for docs in (odd_docs, documents):
        prints = {r.doc_id: plain_simhash(r.text) for r in docs.collect()}
        wanted = plain_components(prints)
        rows = near_duplicates(docs).collect()
        assert len(rows) == len(prints)
        assert all((int(r.fingerprint, 16), r.component_id) == (prints[r.doc_id], wanted[r.doc_id]) for r in rows)
        kept = {r.doc_id for r in drop_near_duplicates(docs).select("doc_id").collect()}
        assert kept == set(wanted.values())
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_large_group_of_close_fingerprints_is_split_without_losing_links(spark):
    draw, prints = np.random.default_rng(3), {}
    base = draw.integers(0, 1 << 63, size=20, dtype="uint64")
    for i in range(5000):
        bits = int(base[i % 20 if i < 1500 else 0])
        for b in draw.integers(0, 64, size=draw.integers(0, 7)):
            bits ^= 1 << int(b)
        prints.setdefault(bits, i)
    table = pd.DataFrame({"bits": np.array(list(prints), "uint64").view("int64"), "id": list(prints.values())})
    links = connected_components(close_links(spark.createDataFrame(table), 4)).collect()
    roots = {r.node: r.root for r in links}
    assert {i: roots.get(i, i) for i in prints.values()} == plain_components({i: b for b, i in prints.items()})


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(i + 1, i) for i in range(300)] + [(7, 7), (500, 400)], "a long, b long")
    assert {(r.node, r.root) for r in connected_components(path).collect()} == {(i, 0) for i in range(1, 301)} | {(500, 400)}


def plain_lines(docs):
    key, holders = lambda line: line.strip(" \t\n\r\v\f").translate(LOWER), defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(doc)
    kept = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc]
        kept[doc] = ("\n".join(stay), len(lines), len(lines) - len(stay))
    return kept


def test_shared_lines(spark, odd_docs, documents):
    line = "A line that is long enough to be compared with others"
    rows = [(i, f"{line if i % 2 else line.upper()} \nown {i}\n{line}") for i in range(6)] + [(9, line), (10, None)]
    small = spark.createDataFrame(rows, "doc_id long, text string")
    for docs in (small, odd_docs, documents):
        wanted = plain_lines([(r.doc_id, r.text) for r in docs.collect()])
        rows = drop_shared_lines(docs).collect()
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows} == wanted
    assert drop_shared_lines(small.limit(0)).count() == 0


def test_line_index_can_be_undone(documents):
    def state(index):
        return (sorted(map(tuple, index.counts.collect())), sorted(map(tuple, index.surplus(index.holders).collect())))

    some, rest = documents.where("doc_id % 2 = 0"), documents.where("doc_id % 2 = 1")
    index = index_lines(some)
    both = index.add(rest)
    assert state(both) == state(index_lines(documents)) != state(index)
    assert state(both.remove(rest)) == state(index)


def test_cuckoo_filter():
    draw = np.random.default_rng(5)
    high, low = draw.integers(0, 1 << 64, (2, 3000), "uint64")
    made = CuckooFilter.for_size(1000)
    assert all(made.add(int(h), int(x)) for h, x in zip(high[:1000], low))
    assert made.may_have(high[:1000], low[:1000]).all() and made.may_have(high[1000:], low[1000:]).sum() < 20
    for h, x in zip(high[:500], low):
        made.remove(int(h), int(x))
    assert made.may_have(high[500:1000], low[500:1000]).all() and made.may_have(high[:500], low[:500]).sum() < 20


def test_equal_samples_follow_jaccard_similarity():
    draw, likeness, wanted = np.random.default_rng(2), [], []
    for _ in range(60):
        terms = np.sort(draw.integers(1, 1 << 62, 80, "uint64"))
        a, b = draw.integers(1, 9, (2, 80))
        one, other = slice(0, 60), slice(20, 80)
        common = np.minimum(a[20:60], b[20:60]).sum()
        wanted.append(common / (a[one].sum() + b[other].sum() - common))
        likeness.append((sample(terms[one], a[one]) == sample(terms[other], b[other])).mean())
    assert abs(np.mean(likeness) - np.mean(wanted)) < 0.03


def test_likeness_holds_for_long_texts():
    """Half of the terms are common, with weights that differ a lot, as those of words do."""
    draw, size, likeness, wanted = np.random.default_rng(3), 100_000, [], []
    for _ in range(24):
        terms = draw.integers(1, 1 << 62, size * 3 // 2, "uint64")
        weights = draw.zipf(1.8, len(terms)).clip(1, 2000)
        wanted.append(weights[size // 2:size].sum() / weights.sum())
        likeness.append((sample(terms[:size], weights[:size]) == sample(terms[size // 2:], weights[size // 2:])).mean())
    assert abs(np.mean(likeness) - np.mean(wanted)) < 0.04


def test_texts_without_spaces_may_shift():
    text = "".join(chr(0x4E00 + i * i % 5003) for i in range(4000))
    a, b = (np.frombuffer(bytes.fromhex(fingerprint(t)), ">u2") for t in (text, "x" + text))
    assert (a == b).mean() > 0.95


def test_fingerprints_replace_a_column_of_their_name(spark):
    docs = spark.createDataFrame([("a b", "old", 1)], "text string, print string, n int")
    assert add_fingerprints(docs, {"text": "print"}).collect() == [(fingerprint("a b"), 1)]


def test_fingerprints_of_odd_texts(odd_docs):
    rows = add_fingerprints(odd_docs, {"text": "print"}).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert all(r.print == fingerprint(texts[r.doc_id]) and r.bits == "extra" for r in rows) and len(rows) == len(texts)


def test_languages(odd_docs, documents):
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(documents.where(~held))
    rows = add_language(documents.where(held), model).select("lang", "lang_pred", "score").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97 and all(0 <= r.score <= 1 for r in rows)
    for r in add_language(odd_docs, model).collect():
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, r.text or "")))
    assert Counter(r.lang_pred for r in add_language(odd_docs, fit_languages(odd_docs.limit(0))).collect()) == {"und": 26}
