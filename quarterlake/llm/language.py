"""Language identification in two steps: first the family, then the language.

A linear classifier for each family tells it from the others; within a family,
one linear support vector machine for each pair of languages votes. Features
are the shares of letter sequences, so the score of a text is a sum over its
words, and what a word adds is worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Families by ISO 639-1 codes. Any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "celtic": ["br", "cy", "ga", "gd"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "ky", "tr", "tt", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"],
    "dravidian": ["kn", "ml", "ta", "te"],
}
#: Letter sequences are hashed to this many features.
FEATURES = 1 << 14
#: Texts of each language from which the families are learned.
PER_FAMILY = 75
#: Words remembered by a Python worker.
MAX_WORDS = 200_000
#: Texts that are cut into words at once.
TEXTS_AT_ONCE = 100
UNKNOWN = "und"

_LONGEST = 4
_IS_LETTER = np.array([b >= 128 or chr(b).isalpha() or b == 32 for b in range(256)])


def sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all sequences of one to four letter bytes in the words,
    white space at both ends included, and the number of the word of each."""
    data = np.frombuffer((" " + " ".join(words) + " ").lower().encode(), "uint8")
    word = (data == 32).cumsum() - 1  # a word owns the space before it
    gaps = (~_IS_LETTER[data]).cumsum()
    code, found, owner = np.zeros(len(data), "uint64"), [], []
    for n in range(1, _LONGEST + 1):
        starts = len(data) - n + 1
        if starts <= 0:
            break
        code = (code[:starts] * np.uint64(257) + data[n - 1:]) if n > 1 else data.astype("uint64")
        good = gaps[n - 1:] - gaps[:starts] + ~_IS_LETTER[data[:starts]] == 0
        good &= (word[n - 1:] == word[:starts]) | ((data[n - 1:] == 32) & (word[n - 1:] == word[:starts] + 1))
        good &= word[:starts] < len(words)
        if n == 1:
            good &= data != 32
        found.append((code[good] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(50))
        owner.append(word[:starts][good])
    return np.concatenate(found).astype("int64"), np.concatenate(owner)


def features(text: str) -> bytes:
    """The features a text has and their shares, packed."""
    feature, count = np.unique(sequences(text.split())[0], return_counts=True)
    return np.concatenate([feature, count / max(count.sum(), 1)]).astype("float32").tobytes()


def _dense(packed: list[bytes]) -> np.ndarray:
    """A row for each text, a column for each feature."""
    rows = np.zeros((len(packed), FEATURES), "float32")
    for row, data in zip(rows, packed):
        feature, share = np.frombuffer(data, "float32").reshape(2, -1)
        row[feature.astype("int64")] = share
    return rows


def support_vector_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0,
                           rounds: int = 40) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear classifier for y = 1 or -1, with squared
    hinge loss, by coordinate ascent on the dual problem."""
    x = np.c_[x, np.full(len(x), x.std() * 10 or 1, "float32")]
    products = (x @ x.T).astype("float64")
    scale = products.diagonal().mean() or 1.0
    products /= scale
    alpha, margin = np.zeros(len(y)), np.zeros(len(y))
    for _ in range(rounds):
        for i in range(len(y)):
            gradient = y[i] * margin[i] - 1 + alpha[i] / (2 * cost)
            new = max(0.0, alpha[i] - gradient / (products[i, i] + 1 / (2 * cost)))
            if new != alpha[i]:
                margin += (new - alpha[i]) * y[i] * products[i]
                alpha[i] = new
    weights = (alpha * y) @ x / scale
    return weights[:-1], weights[-1] * x[0, -1]


@dataclass
class LanguageModel:
    """weights: a column for each family, then one for each pair of languages of a
    family; offsets likewise."""

    families: list[list[str]]
    pairs: list[tuple[int, int, int]]
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, texts: dict[str, list[bytes]]) -> "LanguageModel":
        """texts: features of the texts of each language."""
        family_of = {lang: family for family, own in FAMILIES.items() for lang in own}
        members: dict[str, list[str]] = {}
        for lang in sorted(texts):
            members.setdefault(family_of.get(lang, lang), []).append(lang)
        families, fitted, pairs = list(members.values()), [], []
        some = {lang: own[:PER_FAMILY] for lang, own in texts.items()}
        x = _dense([t for own in some.values() for t in own])
        langs = np.repeat(list(some), [len(own) for own in some.values()])
        for own in families:
            fitted.append(support_vector_machine(x, np.where(np.isin(langs, own), 1, -1))
                          if len(families) > 1 else (np.zeros(FEATURES), 1.0))
        for k, own in enumerate(families):
            for a, b in combinations(range(len(own)), 2):
                one, other = texts[own[a]], texts[own[b]]
                fitted.append(support_vector_machine(
                    _dense(one + other), np.repeat([1, -1], [len(one), len(other)])))
                pairs.append((k, a, b))
        weights = np.array([w for w, _ in fitted], "float32").reshape(-1, FEATURES).T
        return cls(families, pairs, weights, np.array([o for _, o in fitted]))

    def decide(self, sums: np.ndarray) -> tuple[str, float]:
        """Language and confidence for a text: what its words add up to, and last
        the number of its letter sequences."""
        if not sums[-1] or not self.families:
            return UNKNOWN, 0.0
        margins = sums[:-1] / sums[-1] + self.offsets
        family = int(margins[:len(self.families)].argmax())
        surest = float(margins[family])
        own = self.families[family]
        votes = np.zeros(len(own))
        for (k, a, b), margin in zip(self.pairs, margins[len(self.families):]):
            if k == family:
                votes[a if margin > 0 else b] += 1 + np.tanh(abs(margin)) / len(own)
        best = int(votes.argmax())
        for (k, a, b), margin in zip(self.pairs, margins[len(self.families):]):
            if k == family and best in (a, b):
                surest = min(surest, float(margin if a == best else -margin))
        return own[best], float(1 / (1 + np.exp(-2 * np.clip(surest, -20, 20))))


class TextScorer:
    """Adds up what the words of texts contribute, remembering words."""

    def __init__(self, model: LanguageModel):
        self.model, self.known = model, {}
        self.table = np.zeros((MAX_WORDS, len(model.offsets) + 1), "float32")

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > len(self.table):
            self.known, new = {}, list(words)
            if len(new) > len(self.table):
                self.table = np.zeros((len(new), self.table.shape[1]), "float32")
        if not new:
            return
        code, word = sequences(new)
        own = self.table[len(self.known):len(self.known) + len(new)]
        for k in range(len(self.model.offsets)):
            own[:, k] = np.bincount(word, self.model.weights[code, k], len(new))
        own[:, -1] = np.bincount(word, minlength=len(new))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        words = [t.split() for t in texts]
        self._learn(set().union(*words))
        return [self.model.decide(self.table[list(map(self.known.__getitem__, own))].sum(axis=0, dtype="float64"))
                if any(map(str.isalpha, text)) else (UNKNOWN, 0.0) for text, own in zip(texts, words)]


def fit_languages(labelled: DataFrame, per_language: int = 300) -> LanguageModel:
    """Fit a model on a sample of labelled texts: (doc_id, text, lang).

    Each language gives at most `per_language` texts, those whose doc_id has the
    smallest hash. The driver holds their features. Rows without text or
    language don't count.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel.fit({})
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, (1.2 * per_language + 30) / n))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    likely = rows.withColumn("place", place).where(F.col("place") < share[F.col("lang")] * (1 << 30))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            yield part.assign(x=[features(t) for t in part.text])[["lang", "place", "doc_id", "x"]]

    texts: dict[str, list[bytes]] = {}
    for row in sorted(likely.mapInPandas(count, "lang string, place long, doc_id long, x binary").collect()):
        own = texts.setdefault(row.lang, [])
        if len(own) < per_language:
            own.append(bytes(row.x))
    return LanguageModel.fit(texts)


def add_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) to documents, from their whole text alone.

    Texts that are null or have no letter, and all texts if the model was fitted
    on none, get the language "und" and score 0. Other columns and all rows
    stay; columns of these two names are replaced.
    """
    rest = docs.drop("lang_pred", "score")
    result = rest.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = TextScorer(model)
        for rows in batches:
            texts = [t or "" for t in rows.text]
            found = [one for at in range(0, len(texts), TEXTS_AT_ONCE)
                     for one in scorer.predict(texts[at:at + TEXTS_AT_ONCE])]
            yield rows.assign(lang_pred=[x for x, _ in found], score=[x for _, x in found])

    return rest.mapInPandas(predict, result)
