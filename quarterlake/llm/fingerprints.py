"""Document fingerprints by consistent weighted sampling.

Terms are pairs of neighbouring words, weighted by how often they occur. Each
sample draws, for every term, gamma-distributed numbers that depend only on the
term and the sample, and keeps the term with the smallest value. Two documents
keep the same term at the same level with a probability equal to the
generalised Jaccard similarity of their weights: the sum of the smaller weights
over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Samples of a fingerprint; each takes four hexadecimal digits.
SAMPLES = 64
#: Longer words, in bytes, as in texts without spaces, count as overlapping groups of GROUP letters.
LONGEST_WORD, GROUP = 32, 3
#: Terms handled at once.
BLOCK = 256

_ODD = np.random.default_rng(7).integers(1 << 62, size=(4, SAMPLES), dtype="uint64") * 2 + 1


#: Where the gamma distribution of shape 2 has its quantiles, from either end.
_X = np.geomspace(1e-5, 40, 4096)
_BELOW, _ABOVE = -np.expm1(-_X) - _X * np.exp(-_X), np.exp(-_X) * (1 + _X)


def _gamma(below: np.ndarray) -> np.ndarray:
    return np.interp(below, _BELOW, _X)


def _gamma_tail(above: np.ndarray) -> np.ndarray:
    return np.interp(-above, -_ABOVE, _X)


#: Numbers drawn by 12 and 16 bits. The smallest value of many terms comes from the ends of
#: the distribution, so the outer cells (TAIL_R last ones, TAIL_C first ones) are drawn by 12 more.
_R = _gamma((np.arange(1 << 12) + 0.5) / (1 << 12)).astype("float32")
_LOG_C = np.log(_gamma((np.arange(1 << 16) + 0.5) / (1 << 16))).astype("float32")
TAIL_R, TAIL_C = 32, 256


def weighted_terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the distinct word pairs of a text, and their counts.
    A text of one word has that word, a text of none a single fixed term."""
    words = text.encode("utf-8", "replace").split()
    if words and len(max(words, key=len)) > LONGEST_WORD:
        words = [part for w in words for part in ([w] if len(w) <= LONGEST_WORD else _groups(w.decode()))]
    one = np.fromiter(map(crc32, words), "uint64", len(words)) if words else np.zeros(1, "uint64")
    two = (one[:-1] << np.uint64(32)) | one[1:] if len(one) > 1 else one
    return np.unique(two, return_counts=True)


def _groups(word: str) -> list[bytes]:
    return [word[i:i + GROUP].encode() for i in range(len(word) - GROUP + 1)]


def sample(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """SAMPLES numbers of 16 bits, each naming the term kept and its level."""
    best = np.full(SAMPLES, np.inf, "float32")
    kept = np.zeros(SAMPLES, "uint64")
    each = np.arange(SAMPLES)
    for at in range(0, len(terms), BLOCK):
        block = terms[at:at + BLOCK]
        bits = block[:, None] * _ODD[0]
        bits ^= bits >> np.uint64(32)
        bits *= _ODD[1]
        cell_c = (bits >> np.uint64(48)).astype("int32")
        cell_r = (bits >> np.uint64(36)).astype("int32") & 0xFFF
        r, value = _R.take(cell_r), _LOG_C.take(cell_c)
        outer = np.flatnonzero(cell_r >= len(_R) - TAIL_R)
        finer = (bits.ravel()[outer] & np.uint64(0xFFF)).astype("int64") + 0.5
        r.ravel()[outer] = _gamma_tail((len(_R) - cell_r.ravel()[outer] - finer / 4096) / len(_R))
        outer = np.flatnonzero(cell_c < TAIL_C)
        finer = (bits.ravel()[outer] >> np.uint64(12) & np.uint64(0xFFF)).astype("int64") + 0.5
        value.ravel()[outer] = np.log(_gamma((cell_c.ravel()[outer] + finer / 4096) / len(_LOG_C)))
        beta = ((bits >> np.uint64(24)).astype("int32") & 0xFFF).astype("float32") * np.float32(2.0 ** -12)
        value += r * (beta - 1)
        level = np.zeros_like(value)  # of terms with weight 1
        heavy = np.flatnonzero(weights[at:at + BLOCK] > 1)
        if len(heavy):
            log_weight = np.log(weights[at:at + BLOCK][heavy].astype("float32"))[:, None]
            level[heavy] = np.floor(log_weight / r[heavy] + beta[heavy])
            value[heavy] -= r[heavy] * level[heavy]
        row = value.argmin(axis=0)
        low = value[row, each]
        better = low < best
        best[better] = low[better]
        name = (block[row] ^ (level[row, each].astype("int64").astype("uint64") * _ODD[3, 0])) * _ODD[3]
        kept[better] = name[better]
    return (kept >> np.uint64(48)).astype(">u2")


@lru_cache(maxsize=256)
def fingerprint(text: str) -> str:
    return sample(*weighted_terms(text)).tobytes().hex()


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints, under new names.

    columns: fingerprint column by text column. A null text counts as empty;
    empty texts and texts of white space have one fingerprint of their own.
    Equal texts have equal fingerprints. All other columns and rows stay, in their
    order; but a column that is named like a new one gives way to it.
    """
    new = set(columns.values())
    renamed = df.select([F.col(c).alias(columns.get(c, c)) for c in df.columns if c in columns or c not in new])

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for name in columns.values():
                rows[name] = [fingerprint(t or "") for t in rows[name]]
            yield rows

    return renamed.mapInPandas(convert, renamed.schema)


def likeness(a: str, b: str) -> Column:
    """Share of equal samples of two fingerprint columns, 0 to 1."""
    return F.expr(f"aggregate(sequence(0, {SAMPLES - 1}), 0, (n, i) -> n + "
                  f"int(substr({a}, 4 * i + 1, 4) = substr({b}, 4 * i + 1, 4))) / {SAMPLES}D")
