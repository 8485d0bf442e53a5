"""Secrets in texts: strict patterns, and a linear-chain conditional random field.

Strict patterns find assignments to names like password, access keys and long
hexadecimal numbers. The random field tags tokens as the beginning or inside of
a secret, or outside, by their shape, the words around them and what kind of
text they are in. It learns from the strict finds in a sample of documents, and
from ordinary numbers and words there, and adds secrets that match no pattern.

A secret has no white space, which is always outside. The best tags of a whole
text are therefore those of each run between white space on its own, and runs
that look the same in the same surroundings are tagged only once. Runs that hold
no secret whatever the words around them are passed over.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from heapq import nsmallest
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex"]
_ASSIGN = re.compile(
    r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
    r"|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_NAMED = re.compile(r"(?i:passw|secret|token|api_?key)")

#: Words that often name a secret.
SECRET_WORDS = {"access", "api", "apikey", "auth", "aws", "bearer", "client", "credential", "credentials", "key",
                "passphrase", "passwd", "password", "private", "pwd", "secret", "session", "token"}
#: Signs after which another name and value begin.
FIELD_ENDS = {",", ";", "&"}
#: Feature numbers of tokens; those of the words around a run follow.
FEATURES = 1 << 12
#: Words count as features if they stand beside this share of the secrets or of the other
#: examples, so there are at most a few hundred.
WORD_SHARE = 0.01
#: Tokens of a training example; longer runs give several.
TRAINED_TOKENS = 16
#: Runs whose tags a Python worker remembers, and their longest length.
REMEMBERED, REMEMBERED_LENGTH = 200_000, 40

_RUN = re.compile(r"\S+")
_SIGNIFICANT = re.compile(r"[A-Za-z0-9]")
_DIGIT = re.compile("[0-9]")
_LAST_WORD, _FIRST_WORD = re.compile(r"(?<![A-Za-z])([A-Za-z]+)[^A-Za-z]*\Z"), re.compile("[A-Za-z]+")
_TOKEN = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
#: A secret word, and what follows it up to the second word after it.
_NEAR = re.compile(rf"(?i:(?<![a-z])(?:{'|'.join(sorted(SECRET_WORDS))})(?![a-z]))"
                   r"(?=([^A-Za-z]{0,39}[A-Za-z]{0,39}[^A-Za-z]{0,39}))")
_BEGIN, _INSIDE, _OUTSIDE = range(3)

Span = tuple[int, int, str]


def strict_spans(text: str) -> list[Span]:
    """(start, end, kind) of all matches of the strict patterns, by start, then kind."""
    found = []
    if _NAMED.search(text):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def secret_words(text: str) -> list[re.Match]:
    lower = text.lower()
    return [*_NEAR.finditer(text)] if any(w in lower for w in SECRET_WORDS) else []


def named_places(text: str, words: list[re.Match]) -> set[int]:
    """Where runs begin that have a secret word among the two words before them, less
    than 40 characters back."""
    return {run.start() for word in words
            for run in _RUN.finditer(text, word.end(), min(word.end(1), word.end() + 39) + 1)}


#: Letters and digits that features don't tell apart, but in secret words.
_ALIKE = str.maketrans({c: kind for signs, kind in (("0123456789", "0"), ("abcdef", "a"), ("ghijklmnopqrstuvwxyz", "g"),
                                                    ("ABCDEF", "A"), ("GHIJKLMNOPQRSTUVWXYZ", "G")) for c in signs})


#: Tokens that aren't hexadecimal, in an outline, and their letters.
_NOT_HEX, _PLAIN = re.compile(r"[aA0]*[gG][A-Za-z0-9]*"), str.maketrans("aA", "gG")


def outline(text: str, words: list[re.Match]) -> str:
    """A text of the same length and features with far fewer different runs."""
    alike, parts, at = text.translate(_ALIKE), [], 0
    for word in words:
        parts += alike[at:word.start()], word[0]
        at = word.end()
    return "".join([*parts, alike[at:]])


def _shape(token: str) -> list[str]:
    digits = sum(map(str.isdigit, token))
    letters = "lower" if token.islower() else "upper" if token.isupper() else "mixed" if digits < len(token) else "none"
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:]))
    hexadecimal = all(c in "0123456789abcdefABCDEF" for c in token)
    return [f"length {min(len(token), 40) // 4}", f"letters {letters} {hexadecimal}",
            f"digits {8 * digits // len(token)}", f"turns {min(turns, 8)} {len(token) >= 12}"]


@lru_cache(1 << 16)
def _numbers(token: str, named: bool, before: str, after: str, file: str) -> list[int]:
    names = [*(_shape(token) if token.isalnum() and token.isascii() else [f"sign {token}"]), f"named {named}",
             f"before {before}", f"after {after}", f"file {file} {len(token) >= 12}"]
    return [crc32(n.encode("utf-8", "replace")) % FEATURES for n in names]


def token_features(run: str, named: bool, file: str) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Places in the run and feature numbers of its tokens. named: whether a secret word
    comes before the run; one within it counts up to the end of its field."""
    tokens = [(*m.span(), m[0]) for m in _TOKEN.finditer(run)]
    signs = ["word", *("word" if t.isalnum() else t for _, _, t in tokens), "word"]
    found = []
    for k, (_, _, token) in enumerate(tokens):
        found.append(_numbers(token, named, signs[k], signs[k + 2], file))
        named = (named or token.lower() in SECRET_WORDS) and token not in FIELD_ENDS
    return [(a, b) for a, b, _ in tokens], found


def words_around(text: str, start: int, end: int) -> tuple[str, str]:
    """The last word before a run and the first after it, up to 40 characters away."""
    before, after = _LAST_WORD.search(text, max(start - 40, 0), start), _FIRST_WORD.search(text, end, end + 40)
    return f"before {before[1].lower()}" if before else "", f"after {after[0].lower()}" if after else ""


def _word_numbers(around: tuple[str, str], words: frozenset[str]) -> tuple[int, ...]:
    return tuple(FEATURES + crc32(w.encode()) % FEATURES for w in around if w in words)


def file_kind(text: str) -> str:
    """Code, settings or prose, by the signs that end lines or stand between words."""
    signs = sum(map(text.count, "{};="))
    return "code" if signs * 50 > len(text) else "settings" if signs * 400 > len(text) else "prose"


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


@dataclass
class SecretTagger:
    """weights: by feature and tag; moves: by tag and next tag; words: those that are
    features, as words_around gives them. A run is entered from outside, and a secret
    has a beginning."""

    weights: np.ndarray
    moves: np.ndarray
    words: frozenset[str] = frozenset()
    known: dict[tuple[str, bool, str, tuple[int, ...] | None], list[tuple[int, int]]] = field(default_factory=dict, repr=False)
    quiet: dict[str, set[str]] = field(default_factory=dict, repr=False)

    @classmethod
    def fit(cls, sequences: list[tuple[list[list[int]], list[int]]], rounds: int = 80,
            counts: list[int] | None = None, words: frozenset[str] = frozenset()) -> "SecretTagger":
        """Maximise the likelihood of tagged token sequences, all at once, by adaptive
        gradient steps with expected counts from the forward-backward algorithm.
        counts: how often each sequence comes, once if not given."""
        model = cls(np.zeros((2 * FEATURES, 3)), np.zeros((3, 3)), words)
        model.weights[:FEATURES, _OUTSIDE] = 0.01
        if not sequences:
            return model
        times = np.ones(len(sequences)) if counts is None else np.array(counts, float)
        order = sorted(range(len(sequences)), key=lambda s: -len(sequences[s][1]))
        sequences, times = [sequences[s] for s in order], times[order]
        lengths = np.array([len(tags) for _, tags in sequences])
        there = np.arange(lengths[0]) < lengths[:, None]
        longer = there.sum(axis=0)  # how many sequences, from the first, have a token at a place
        numbers = [own for features, _ in sequences for own in features]
        feature = np.full((len(numbers), max(map(len, numbers))), len(model.weights))  # a row of zeros fills up
        for row, own in zip(feature, numbers):
            row[:len(own)] = own
        truth = np.zeros((*there.shape, 3))
        truth[there] = np.eye(3)[[tag for _, tags in sequences for tag in tags]]
        moved = np.einsum("s,sta,stb->ab", times, truth[:, :-1], truth[:, 1:])
        moved[_OUTSIDE] += times @ truth[:, 0]
        square_w, square_m = np.full_like(model.weights, 1e-6), np.full_like(model.moves, 1e-6)
        # Words beside few examples count little.
        held = np.where(np.arange(len(model.weights)) < FEATURES, 1e-3, 10.0)[:, None]
        local, ahead, back = np.zeros_like(truth), np.zeros_like(truth), np.zeros_like(truth)
        for _ in range(rounds):
            local[there] = np.vstack([model.weights, np.zeros(3)])[feature].sum(axis=1)
            moves = model._allowed()
            ahead[:, 0] = local[:, 0] + moves[_OUTSIDE]
            for t, n in enumerate(longer[1:], 1):
                ahead[:n, t] = local[:n, t] + _log_sum(ahead[:n, t - 1, :, None] + moves, 1)
            total = _log_sum(ahead[np.arange(len(lengths)), lengths - 1], 1)
            slope_m = moved - 1e-3 * model.moves
            for t, n in reversed([*enumerate(longer)][1:]):
                ways = moves + (local[:n, t] + back[:n, t])[:, None, :]
                back[:n, t - 1] = _log_sum(ways, 2)
                chance = np.exp(ahead[:n, t - 1, :, None] + ways - total[:n, None, None])
                slope_m -= np.einsum("s,sab->ab", times[:n], chance)
            chance = np.exp(ahead + back - total[:, None, None])
            slope_m[_OUTSIDE] -= times @ chance[:, 0]
            missing = ((truth - chance) * times[:, None, None])[there]
            slope_w = np.column_stack([np.bincount(feature.ravel(), np.repeat(m, feature.shape[1]), len(model.weights) + 1)[:-1]
                                       for m in missing.T]) - held * model.weights
            for value, slope, square in ((model.weights, slope_w, square_w), (model.moves, slope_m, square_m)):
                square += slope ** 2
                value += 0.5 * slope / np.sqrt(square)
        return model

    def _allowed(self) -> np.ndarray:
        moves = self.moves.copy()
        moves[_OUTSIDE, _INSIDE] = -1e3
        return moves

    @cached_property
    def favour(self) -> np.ndarray:
        """By tag, the most that any two words around a run can add to a token's score,
        measured from that of outside. Runs after a secret word are always tagged, so
        these words don't count."""
        best = np.zeros(3)
        for side in ("before", "after"):
            own = self.weights[[n for w in self.words
                                if w.startswith(side) and w.removeprefix("before ") not in SECRET_WORDS for n in _word_numbers((w, ""), self.words)]]
            best += (own - own[:, [_OUTSIDE]]).max(axis=0, initial=0)
        return best

    def tag(self, features: list[list[int]], around: np.ndarray | float = 0.0) -> list[int]:
        """The most likely tags of a token sequence (Viterbi). around: by tag, what the
        words around it add to the score of each token."""
        moves, best, came = self._allowed(), None, []
        for numbers in features:
            local = self.weights[numbers].sum(axis=0) + around
            if best is None:
                best = local + moves[_OUTSIDE]
                continue
            ways = best[:, None] + moves
            came.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + local
        tags = [int(best.argmax())]
        for step in reversed(came):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def _run_spans(self, run: str, named: bool, file: str, around: tuple[int, ...] | None) -> list[tuple[int, int]]:
        """Places of the secrets in a run of an outline. around: the features of the words
        around it, or None for the most favourable ones."""
        run = _NOT_HEX.sub(lambda token: token[0].translate(_PLAIN), run)
        if (run, named, file, around) in self.known:
            return self.known[run, named, file, around]
        places, features = token_features(run, named, file)
        added = self.favour if around is None else self.weights[list(around)].sum(axis=0)
        found, opened = [], None
        for (a, b), tag in [*zip(places, self.tag(features, added)), ((0, 0), _OUTSIDE)]:
            if opened and tag != _INSIDE:
                if _SIGNIFICANT.search(run, *opened):
                    found.append(opened)
                opened = None
            if tag != _OUTSIDE:
                opened = (opened[0] if opened else a, b)
        if len(run) <= REMEMBERED_LENGTH:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[run, named, file, around] = found
        return found

    def spans(self, text: str, strict: list[Span]) -> list[Span]:
        """Secrets that the tags add to the strict finds, which they don't overlap."""
        file, words = file_kind(text), secret_words(text)
        named, alike = named_places(text, words), outline(text, words)
        # Runs without secrets whatever the words around them, unless a secret word comes before.
        quiet = self.quiet.setdefault(file, set())
        new = set(alike.split()) - quiet
        telling = {run for run in new if self._run_spans(run, False, file, None)}
        if len(quiet) >= REMEMBERED:
            quiet.clear()
        quiet.update(run for run in new - telling if len(run) <= REMEMBERED_LENGTH)
        if not telling and not named:
            return []
        added = []
        for match in _RUN.finditer(alike):
            start = match.start()
            if start in named or match[0] in telling:
                around = _word_numbers(words_around(text, *match.span()), self.words)
                added += [(start + a, start + b) for a, b in self._run_spans(match[0], start in named, file, around)]
        return [(a, b, _kind(text[a:b])) for a, b in _apart(added, strict)]


def _apart(places: list[tuple[int, int]], strict: list[Span]) -> Iterator[tuple[int, int]]:
    """The places that no strict find overlaps; both are in order."""
    k, reach = 0, 0
    for a, b in places:
        while k < len(strict) and strict[k][0] < b:
            reach = max(reach, strict[k][1])
            k += 1
        if reach <= a:
            yield a, b


def _kind(secret: str) -> str:
    return "access" if _ACCESS.fullmatch(secret) else "hex" if re.fullmatch("[0-9a-f]+", secret) else "assign"


def _mixed(place: int) -> int:
    return place * 0x9E3779B1 % (1 << 32)


def _chosen_runs(text: str, most: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, bool]]]:
    """Places of the values that strict patterns find, and up to `most` runs with whether
    they hold any: those that do first, then up to half of `most` that look alike, with
    digits or long, then others, chosen by a hash of their place."""
    values = sorted([m.span(2) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
                    + [(a, b) for a, b, kind in strict_spans(text) if kind != "assign"])
    places = [m.span() for m in _RUN.finditer(text)]
    ends, mixed = [b for _, b in places], lambda k: _mixed(places[k][0])
    secret = {bisect_right(ends, a) for a, _ in values}
    alike = {bisect_right(ends, m.start()) for m in _DIGIT.finditer(text)}
    alike |= {k for k, (a, b) in enumerate(places) if b - a >= 12}
    alike = set(nsmallest(most // 2, alike - secret, key=mixed))
    chosen = nsmallest(most, range(len(places)), key=lambda k: (k not in secret, k not in alike, mixed(k)))
    return values, [(*places[k], k in secret) for k in sorted(chosen)]


def examples(text: str, most: int, words: frozenset[str] = frozenset()) -> list[tuple[list[list[int]], list[int]]]:
    """Features and tags, as the strict patterns have them, of up to `most` pieces of runs.
    words: those around a run that are features."""
    values, runs = _chosen_runs(text, most)
    file, named, found = file_kind(text), named_places(text, secret_words(text)), []
    for start, end, _ in runs:
        tokens, features = token_features(text[start:end], start in named, file)
        around = _word_numbers(words_around(text, start, end), words)
        features = [[*own, *around] for own in features]
        tags, k = [], 0
        for a, b in tokens:
            while k < len(values) and values[k][1] <= start + a:
                k += 1
            inside = k < len(values) and values[k][0] < start + b
            tags.append(_OUTSIDE if not inside else _INSIDE if tags and tags[-1] != _OUTSIDE else _BEGIN)
        at = 0
        while at < len(tags):
            piece = slice(at, at + TRAINED_TOKENS)
            found.append((set(tags[piece]) == {_OUTSIDE}, _mixed(start + tokens[at][0]), features[piece], tags[piece]))
            at += TRAINED_TOKENS
            while at < len(tags) and tags[at] == _INSIDE:  # a piece is entered from outside
                at += 1
    return [(f, t) for _, _, f, t in nsmallest(most, found, key=lambda x: x[:2])]


def fit_tagger(docs: DataFrame, sample: int = 20_000, per_doc: int = 10) -> SecretTagger:
    """Train on about `sample` documents, chosen by a hash of their doc_id, and at most
    `per_doc` examples of each. The driver holds the features of all that differ."""
    share = min(1.0, sample / max(docs.count(), 1))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [(word, secret) for t in rows.text if t for a, b, secret in _chosen_runs(t, per_doc)[1]
                     for word in words_around(t, a, b)]
            yield pd.DataFrame(found, columns=["word", "secret"])

    beside = chosen.select("text").mapInPandas(neighbours, "word string, secret boolean").groupBy("secret", "word").count()
    # Every run has two entries, one for each side.
    share = 2 * F.col("count") / F.sum("count").over(Window.partitionBy("secret"))
    words = frozenset(r.word for r in beside.withColumn("share", share).where(
        (F.col("word") != "") & (F.col("share") >= WORD_SHARE)).select("word").distinct().collect())

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [example for t in rows.text if t for example in examples(t, per_doc, words)]
            yield pd.DataFrame({"features": [f for f, _ in found], "tags": [t for _, t in found]}, dtype="object")

    rows = sorted(chosen.select("text").mapInPandas(collect, "features array<array<int>>, tags array<int>")
                  .groupBy("features", "tags").count().collect())
    return SecretTagger.fit([(r["features"], r["tags"]) for r in rows], counts=[r["count"] for r in rows], words=words)


def find_secrets(docs: DataFrame, tagger: SecretTagger | None = None) -> DataFrame:
    """(doc_id, secret_spans) of every document: (start, end, kind, strict), by start,
    then kind as in KINDS. Places count code points, ends are exclusive.

    tagger: fitted on the documents themselves if not given. Null and empty texts
    have no spans. Repeated rows come out as often as they came in.
    """
    tagger = tagger or fit_tagger(docs)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            spans = []
            for text in rows.text:
                strict = strict_spans(text or "")
                both = [(*s, True) for s in strict] + [(*s, False) for s in tagger.spans(text or "", strict)]
                spans.append([dict(zip(("start", "end", "kind", "strict"), s))
                              for s in sorted(both, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))])
            yield pd.DataFrame({"doc_id": rows.doc_id, "secret_spans": spans})

    return docs.select("doc_id", "text").mapInPandas(
        find, "doc_id long, secret_spans array<struct<start:int,end:int,kind:string,strict:boolean>>")
