"""Byte-level BPE encoding and decoding with a finite-state transducer.

The merge ranks are compiled into a transducer whose states are made on first
use. A state is the longest end of the bytes read that could still grow into a
token; a transition names the tokens that end at its byte, of which exactly one
continues the encoding. Tokens are given out when every way on passes through
them, after a bounded lookahead. Work is linear in the length of a word.

Two facts make this exact. The encoding of every prefix of a word is unique,
and a token sequence is the encoding of its bytes when each neighbouring pair
of tokens is the encoding of its own bytes.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pandas as pd
import regex
from pyspark.sql import DataFrame

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Words, and pairs of tokens, remembered by a Python worker; it forgets them all beyond these numbers.
MAX_REMEMBERED, MAX_PAIRS = 200_000, 200_000
#: Documents handled at a time.
ROWS = 500

_WHITE = r"\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_MARKS = tuple(".,;:!?")
_INNER_SPACE = re.compile(f"[{_WHITE}] (?:[{_WHITE}]|$)")
_SEPARATOR = re.compile(f"(?<![{_WHITE}]) | (?=[^{_WHITE}])")


def space_chunks(text: str) -> list[str]:
    """Cut a text at spaces where SPLIT_PATTERN always starts a new piece.

    Each chunk but the first had one space before it, which belongs to it. Only
    a space between two other white-space characters, or after one at the end,
    may lie inside a piece; such texts are cut more carefully.
    """
    if _INNER_SPACE.search(text):
        return _SEPARATOR.split(text)
    return text.split(" ")


class Remembered(dict):
    """Results of a function, kept for the next time its argument occurs."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        found = self[key] = self.make(key)
        return found


class ChunkEncoder:
    """Encode texts chunk by chunk, remembering what each chunk gave.

    encode_chunk: packed ids of a part of a text that space_chunks may cut out.
    """

    def __init__(self, encode_chunk: Callable[[str], bytes], limit: int = MAX_REMEMBERED):
        self.encode_chunk = encode_chunk
        self.first = Remembered(encode_chunk)
        self.spaced = Remembered(self._encode_spaced)
        self.limit = limit

    def _encode_spaced(self, chunk: str) -> bytes:
        if chunk[-1:] in _MARKS and chunk[:-1].isalpha():  # a word and a sign are always two pieces
            return self.spaced[chunk[:-1]] + self.first[chunk[-1]]
        return self.encode_chunk(" " + chunk)

    def encode(self, text: str) -> bytes:
        chunks = space_chunks(text)
        found = self.first[chunks[0]] + b"".join(map(self.spaced.__getitem__, chunks[1:]))
        for kept in (self.first, self.spaced):
            if len(kept) > self.limit:
                kept.clear()
        return found


class _Node:
    """The longest end of the bytes read that could still grow into a token."""

    __slots__ = ("tail", "next")

    def __init__(self, tail: bytes):
        self.tail = tail
        #: By byte: the next node, and (length, id) of every token that ends there.
        self.next: dict[int, tuple[_Node, tuple[tuple[int, int], ...]]] = {}


class Transducer:
    """Turns the bytes of one piece into token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.begins = {t[:n] for t in ranks for n in range(len(t))}
        self.longest = max(map(len, ranks))
        self.nodes = {b"": _Node(b"")}
        self.pairs = Remembered(self._fits)
        self.edges = cache(self._edges)

    def merge(self, data: bytes, below: int | None = None) -> list[bytes]:
        """Merge the lowest-ranked pair, leftmost first, while its rank is below a limit."""
        parts = [data[i:i + 1] for i in range(len(data))]
        none = len(self.ranks) if below is None else below
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[k] + parts[k + 1], none), k)
                          for k in range(len(parts) - 1))
            if rank >= none:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edges(self, token: int) -> tuple[list, list] | None:
        """What stands at the left and at the right edge of a token while it is
        merged, each with the rank of the merge that uses it up; None if merging
        never makes the token."""
        data = self.tokens[token]
        if self.merge(data) != [data]:
            return None
        never = len(self.ranks)
        left, right = [(data, never)], [(data, never)]
        for edge, side in ((left, 0), (right, -1)):
            while len(edge[-1][0]) > 1:
                whole = edge[-1][0]
                edge.append((self.merge(whole, self.ranks[whole])[side], self.ranks[whole]))
        return left, right

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether a token may follow another one (-1: start of the piece): no merge
        across their border comes before the merges inside them."""
        before, token = pair
        after = self.edges(token)
        if after is None or before < 0:
            return after is not None
        never = len(self.ranks)
        return not any((rank := self.ranks.get(x + y, never)) < x_used and rank <= y_used
                       and rank < never
                       for x, x_used in self.edges(before)[1] for y, y_used in after[0])

    def _step(self, node: _Node, byte: int) -> tuple[_Node, tuple[tuple[int, int], ...]]:
        """Make the transition of a node for a byte."""
        tail = node.tail + bytes((byte,))
        ends = tuple((len(tail) - at, self.ranks[tail[at:]])
                     for at in range(len(tail)) if tail[at:] in self.ranks)
        while tail not in self.begins:
            tail = tail[1:]
        found = node.next[byte] = (self.nodes.setdefault(tail, _Node(tail)), ends)
        return found

    def _back(self, last: list[int], at: int) -> list[int]:
        """Tokens from the start of the list up to a position."""
        ids = []
        while at:
            ids.append(last[at])
            at -= len(self.tokens[last[at]])
        return ids[::-1]

    def _settled(self, last: list[int], live: int) -> int:
        """The last position that all ways to the newest positions pass through."""
        ways = []
        for at in range(len(last) - 1 - live, len(last)):
            way = {at}
            while at:
                at -= len(self.tokens[last[at]])
                way.add(at)
            ways.append(way)
        return max(set.intersection(*ways))

    def encode(self, data: bytes) -> list[int]:
        node, pairs, ids, most = self.nodes[b""], self.pairs, [], 8 * self.longest
        if len(pairs) > MAX_PAIRS:
            pairs.clear()
        last = [-1]  # by position since the last token given out: the token that ends there
        for byte in data:
            node, ends = node.next.get(byte) or self._step(node, byte)
            for length, token in ends:
                if pairs[last[-length], token]:
                    last.append(token)
                    break
            if len(last) > most:
                at = self._settled(last, len(node.tail))
                ids += self._back(last, at)
                last = last[at:]
                last[0] = ids[-1] if ids else -1
        return ids + self._back(last, len(last) - 1)


class Utf8Stream:
    """Incremental UTF-8 decoder: a character whose bytes are split over several
    calls comes out whole; bytes that are no UTF-8 become U+FFFD."""

    def __init__(self):
        self.held = b""

    @staticmethod
    def _open_at(data: bytes) -> int:
        """Where a character begins that more bytes could still complete."""
        for at in range(max(0, len(data) - 3), len(data)):
            need, low, high = Utf8Stream._after_lead(data[at])
            for byte in data[at + 1:]:
                if not need or not low <= byte <= high:
                    break
                need, low, high = need - 1, 0x80, 0xBF
            else:
                if need:
                    return at
        return len(data)

    @staticmethod
    def _after_lead(byte: int) -> tuple[int, int, int]:
        """Bytes that must follow a lead byte, and the range of the first of them."""
        if 0xC2 <= byte <= 0xDF:
            return 1, 0x80, 0xBF
        if 0xE0 <= byte <= 0xEF:
            return 2, 0xA0 if byte == 0xE0 else 0x80, 0x9F if byte == 0xED else 0xBF
        if 0xF0 <= byte <= 0xF4:
            return 3, 0x90 if byte == 0xF0 else 0x80, 0x8F if byte == 0xF4 else 0xBF
        return 0, 0, 0

    def feed(self, data: bytes) -> str:
        data = self.held + data
        cut = self._open_at(data)
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        rest, self.held = self.held, b""
        return rest.decode("utf-8", "replace")


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a .tiktoken file: a base64 token and its rank on every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BpeCodec:
    """Encoder and decoder for one file of ranks. Ids are packed as little-endian
    unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.tokens = self.transducer.tokens
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.encode = ChunkEncoder(self._encode_chunk).encode

    def _encode_chunk(self, chunk: str) -> bytes:
        whole = chunk[:1] == " " and chunk[1:].isalpha()
        ids = [i for piece in ([chunk] if whole else self.split(chunk))
               for i in self.transducer.encode(piece.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def decode_bytes(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(packed).cast("I").tolist()))

    def decode(self, packed: bytes) -> bytes:
        """The bytes of packed ids, which are decoded in parts, as text that arrives bit by bit."""
        text = "".join(self.decode_stream(packed[k:k + PART_BYTES] for k in range(0, len(packed), PART_BYTES)))
        return self.decode_bytes(packed) if "\ufffd" in text else text.encode()

    def decode_stream(self, parts: Iterable[bytes]) -> Iterator[str]:
        """Text of packed ids that arrive in parts, as far as it is certain."""
        stream = Utf8Stream()
        for part in parts:
            yield stream.feed(self.decode_bytes(part))
        yield stream.close()


#: Bytes of packed ids that are decoded at a time.
PART_BYTES = 4 * 4096


@cache
def codec(path: str) -> BpeCodec:
    return BpeCodec(read_ranks(path))


def ranks_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (rows[k:k + ROWS] for rows in batches for k in range(0, len(rows), ROWS))


def encode_documents(docs: DataFrame, path: str | None = None, decoded: bool = False) -> DataFrame:
    """(doc_id, ids) of every text: packed little-endian unsigned 32-bit token ids.

    path: a .tiktoken file that every executor can open; by default
    byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR. decoded: add a column data,
    the bytes that the ids decode to. A null text counts as empty and has no ids.
    Repeated rows give repeated rows; further columns of docs are ignored. Strings
    of special tokens are ordinary text.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(ranks_path(path))
        for rows in _batches(batches):
            out = pd.DataFrame({"doc_id": rows.doc_id, "ids": [own.encode(t or "") for t in rows.text]})
            yield out.assign(data=list(map(own.decode, out.ids))) if decoded else out

    return docs.select("doc_id", "text").mapInPandas(
        encode, "doc_id long, ids binary" + (", data binary" if decoded else ""))


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, data): the bytes that the ids of encode_documents decode to.

    Null ids count as none. An id that the file doesn't have is an error.
    """
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(ranks_path(path))
        for rows in _batches(batches):
            yield pd.DataFrame({"doc_id": rows.doc_id, "data": [own.decode(i or b"") for i in rows.ids]})

    return encoded.select("doc_id", "ids").mapInPandas(decode, "doc_id long, data binary")
