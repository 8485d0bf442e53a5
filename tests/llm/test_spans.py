"""Personal data, secrets, page texts and vector search against plain Python.

All names, numbers and passwords here are made up for the tests."""

import random
import re
from html import unescape
from itertools import product

import numpy as np

from quarterlake.llm.html_text import align, extract_text, page_wrapper
from quarterlake.llm.personal_data import find_personal_data, mask_personal_data
from quarterlake.llm.secrets import SecretTagger, _word_numbers, examples, find_secrets, fit_tagger, strict_spans
from quarterlake.llm.vector_search import index_vectors, search

PERSONAL = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
PARTS = ["a", "b.", "@", "x.com", "0", "00", "10", "0.", "127.0.0.1", "1", "12", "255", "256", ".", "-", " ", "+", "(", ")", "é", "😀", "4111111111111111",
         "\n", "_", "%", "1.2.3.4", "0049", "a@b.c", "..", "+1 (319) 555-5132", "555-123-4567", "joe [at] ex [dot] org"]


def valid(kind, hit):
    digits = [int(c) for c in hit if c in "0123456789"]
    luhn = sum(digits[-1::-2]) + sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])
    return {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in hit.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]


def plain_personal(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PERSONAL.items()
            for m in re.finditer(pattern, text or "") if valid(kind, m[0])]


def test_personal_data(spark, odd_docs, documents):
    draw = random.Random(2)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(12))) for _ in range(3000)]
    texts += ["a@" + "b." * 30_000 + "c", "1" * 50_000, "1." * 20_000]
    mixed = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for docs in (mixed, odd_docs, documents):
        wanted = {r.doc_id: plain_personal(r.text) for r in docs.collect()}
        for row in find_personal_data(docs).collect():
            assert [(s.kind, s.start, s.end) for s in row.personal_spans if s.strict] == wanted.pop(row.doc_id)
        assert not wanted
    assert find_personal_data(odd_docs.limit(0)).count() == 0


def test_masking_keeps_all_other_text(spark):
    rows = [(1, "Tel: +1 (319) 555-5132, a@b.co. x"), (6, "at 10.0.0.1 or 0.0.0.0"), (2, None), (3, "nothing 12"), (4, "é😀 a@b.co"), (5, "")]
    masked = mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(masked.collect()) == {1: "Tel: [phone], [email]. x", 6: "at [ip] or [ip]",
                                      2: None, 3: "nothing 12", 4: "é😀 [email]", 5: ""}


def test_masking_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([("a@b.co", 1, 2, 3)], "text string, personal_finds int, row int, personal_spans int")
    assert mask_personal_data(docs).collect() == [("[email]", 1, 2, 3)]


SECRETS = {"assign": r"((?i:p)(?i:a)ssword|PASSWORD|passwd|secret|Secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
           "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}


def test_strict_secrets():
    draw = random.Random(4)
    parts = ["password", "secret", "token", "api_key", "=", ":", " ", '"', "abcdef012345", "0123456789abcdef", "AKIA",
             "ABCDEFGH12", "x", ".", "é", "\n"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randrange(14)))
        wanted = []
        for place, (kind, pattern) in enumerate(SECRETS.items()):
            for m in re.finditer(pattern, text):
                if len(m[2] if kind == "assign" else m[0]) >= {"assign": 12, "access": 18, "hex": 16}[kind]:
                    wanted.append((m.start(), place, m.end(), kind))
        assert strict_spans(text) == [(a, b, kind) for a, _, b, kind in sorted(wanted)]


def test_tagger_adds_secrets_no_pattern_has(spark, odd_docs):
    draw = random.Random(6)
    word = lambda signs, n: "".join(draw.choices(signs, k=n))
    rows = [(i, f"some words {i} before password={word('0123456789abcdef', 20)} and after 12.5% or 2023-10-{i % 28:02d} "
                f"mail{i}@example.org") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = fit_tagger(docs)
    assert all(len([s for s in r.secret_spans if not s.strict]) == 0 for r in find_secrets(docs, tagger).collect())
    text = "use the token Ab12Cd34Ef56Gh78Ij90 here"
    assert [text[a:b] for a, b, _ in tagger.spans(text, strict_spans(text))] == ["Ab12Cd34Ef56Gh78Ij90"]
    assert find_secrets(odd_docs).count() == 26 and SecretTagger.fit([]).tag([[1], [2]]) == [2, 2]


def test_tagger_reads_every_run():
    draw = random.Random(7)
    word = lambda signs, n: "".join(draw.choices(signs, k=n))
    letters, digits = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    texts = [f'{{"id":"{word(letters, 6)}","password":"{word(letters + digits, 14)}"}} is one of {k} rows' for k in range(150)]
    texts += [f"my password = {word(letters, 18)} and some more words" for _ in range(150)]
    tagger = SecretTagger.fit([e for t in texts for e in examples(t, 10)])
    added = lambda text: [text[a:b] for a, b, _ in tagger.spans(text, strict_spans(text))]
    assert added('{"password":"abcdefabcdef","pwd":"Xy12Cd34Ef56"}') == ["Xy12Cd34Ef56"]
    assert added("passphrase = CorrectHorseBattery") == ["CorrectHorseBattery"]
    assert added("no more than a few common words, 12.5% of them in 2023") == []


def test_tags_are_the_best_of_all():
    draw = np.random.default_rng(8)
    tagger = SecretTagger(draw.normal(size=(40, 3)), draw.normal(size=(3, 3)))
    for size in range(1, 7):
        features = draw.integers(0, 40, (size, 4)).tolist()

        def score(tags):
            if any(b == 1 and a == 2 for a, b in zip((2, *tags), tags)):
                return -np.inf  # no secret goes on that hasn't begun
            return sum(tagger.weights[f, tag].sum() for f, tag in zip(features, tags)) \
                + sum(tagger.moves[a, b] for a, b in zip((2, *tags), tags))
        assert tuple(tagger.tag(features)) == max(product(range(3), repeat=size), key=score)


def test_training_raises_the_likelihood_of_the_given_tags():
    draw = np.random.default_rng(9)
    sequences = [(draw.integers(0, 30, (n, 3)).tolist(), [2, 0, 1, 2, 0][:n]) for n in (1, 2, 3, 5, 4, 5)]
    tagger = SecretTagger.fit(sequences, counts=[3, 1, 2, 1, 1, 4])
    assert all(tagger.tag(features) == tags for features, tags in sequences)


def test_words_around_a_run_tell_secrets_from_other_numbers(spark):
    draw = random.Random(10)
    number = lambda: "".join(draw.choices("0123456789", k=4)) + "-" + "".join(draw.choices("0123456789", k=4))
    code = lambda: "".join(draw.choices("0123456789abcdef", k=16))
    rows = [(k, f"please unlock {code()} today, call {number()} or order {number()} soon") for k in range(400)]
    tagger = fit_tagger(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {"before unlock", "before call", "after today"} <= tagger.words
    added = lambda text: [text[a:b] for a, b, _ in tagger.spans(text, strict_spans(text))]
    assert added("please unlock 12ab34cd56ef today") == ["12ab34cd56ef"]
    assert added("please call 5551-3824 or order 5551-3824 soon") == []
    # Passing over runs never hides one that the tags of the whole text have.
    for word in ("unlock", "call", "order", "other"):
        for run in ("12ab34cd56ef", "5551-3824", "5551382455", "words", "a1b2c3"):
            around = _word_numbers((f"before {word}", "after today"), tagger.words)
            assert not tagger._run_spans(run, False, "prose", around) or tagger._run_spans(run, False, "prose", None)


def test_phone_numbers_are_no_secrets(spark, documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    for row in find_secrets(documents).collect():
        for s in row.secret_spans:
            assert s.strict or not re.search(r"\+[0-9 ()-]*$", texts[row.doc_id][:s.start])


def test_examples_are_spread_over_a_text():
    text = " ".join(f"n{k}" for k in range(500)) + " x" * 20 + " password=abcdef012345 " + "a,b;" * 50 + "token=abcdef543210"
    tags = [tags for _, tags in examples(text, 10)]
    assert len(tags) == 10 and sum(0 in t for t in tags) == 2


def test_page_texts(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    source = {r.page_id: r.html or "" for r in pages.collect()}
    for row in extract_text(pages).collect():
        article = re.search(r"(?s)<article>(.*)</article>", source.pop(row.page_id))
        parts = re.split(r"</?(?:h1|p)>", article[1] if article else "")
        texts = [" ".join(unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts]
        assert row.text == "\n".join(filter(None, texts))
    assert not source


def test_pages_without_known_elements_use_what_varies(spark):
    page = lambda k: (f"<div class='menu'>Home</div><div><h2>Site</h2></div><div><section><p>Text &amp; more {k}<p>a <b>b</b>"
                      f"\n c{k}</section></div><div id=comments><p>Reader {k}</p></div><script>x('</p>')</script>")
    rows = [(k, "http://one.example/x", page(k)) for k in range(5)] + [(8, None, None), (9, "", "<!-- open"), (10, "x", "a < b")]
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {**{k: f"Text & more {k}\na b c{k}" for k in range(5)}, 8: "", 9: "", 10: "a < b"}


def test_blocks_that_one_page_has_are_main_text(spark):
    page = lambda k: (f"<div><h2>Site</h2></div><section><p>Text {k}</p>"
                      + "<blockquote>Only here</blockquote><h3>Site</h3>" * (k == 3) + "</section><h5>Imprint</h5>")
    rows = [(k, "http://one.example/x", page(k)) for k in [*range(6), 3, 3, 3]] + [(9, "http://two.example", page(3))]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{k: f"Text {k}" for k in range(6)}, 3: "Text 3\nOnly here\nSite",
                     9: "Site\nText 3\nOnly here\nSite\nImprint"}


def test_wrappers_have_optional_and_repeated_parts():
    one, other = page_wrapper("<h1>T</h1><p>a</p><p>b</p>"), page_wrapper("<h1>T</h1><ul><li>x</ul><p>c</p>")
    assert [(i.path, i.optional, i.repeated, i.text < 0) for i in align(one, other)] == [
        ("h1", False, False, False), ("ul/li", True, False, False), ("p", False, True, True)]


def test_groups_of_blocks_repeat_together():
    part = lambda k: f"<h3>Title {k}</h3><p>a{k}</p>" + f"<p>b{k}</p>" * (k % 2)
    one, other = page_wrapper("<h1>T</h1>" + part(1) + part(2) + part(3)), page_wrapper("<h1>U</h1>" + part(4))
    for wrapper in (one, align(one, other), align(other, one)):
        assert [(i.path, i.repeated, i.optional) for i in wrapper] == [("h1", 0, False), ("h3", 2, False), ("p", 1, False)]


def test_pages_with_missing_ends_and_builder_classes(spark):
    pages = {1: "<head><title>T</title><body><article><p>Text</p></article>",
             2: "<title>T</title><article><div class='elementor-widget'><p>In a widget</p></div>"
                "<div class='ad'>Buy</div></article>",
             3: "<body><div class='elementor-widget share-box'><p>All there is</p></div><nav>Home</nav>",
             4: "<nav>Home</nav>"}
    rows = [(k, f"http://{k}.example/", html) for k, html in pages.items()]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: "Text", 2: "In a widget", 3: "All there is", 4: ""}


def test_search_equals_all_products(spark):
    draw = np.random.default_rng(8)
    vectors = [draw.normal(size=8).tolist() for _ in range(900)] + [[0.5] * 8] * 300
    vectors += [None, [None] + [1.0] * 7, [float("nan")] * 8, [1.0, 2.0], []]
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, distance string")
    whole = {i: np.floor(256 * np.float32((v + [0] * 8)[:8]).astype("float64")).astype("int64")
             for i, v, _ in rows if v is not None and None not in v and not np.isnan(v).any()}
    wanted = set()
    for q in [i for i in whole if i % 50 == 0 or i > 1195]:
        best = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:5]
        wanted |= {(q, k + 1, i, -score) for k, (score, i) in enumerate(best)}
    found = search(index_vectors(table), table.where("vec_id % 50 = 0 or vec_id > 1195"))
    assert set(map(tuple, found.collect())) == wanted
    assert search(index_vectors(table.limit(0)), table.limit(0)).count() == 0
