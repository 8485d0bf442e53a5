"""Pack tokenized documents into training sequences of a fixed length.

Documents wait in one queue per source. Deficit round-robin fills sequence
after sequence: a queue is granted its share of every window, is served while
its grant covers a piece, and carries what is left over, or owed, into the next
window. Documents are first spread over the partitions whatever their source, in
an order that brings each source as fast as it is served, so the mix holds in
every partition however the documents were stored. Sequences run on across
partitions: only the very last one can be short.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from quarterlake.llm.bpe import SPLIT_PATTERN
from quarterlake.session import checkpoint_root, cut_lineage

#: Sources with queues of their own if no mixture names them, the largest ones; all others share one more.
OWN_QUEUES = 63
#: Tokens that wait while more documents of a partition are to come, so that queues don't run dry.
HELD_TOKENS = 1 << 20
PACKED = ("doc_id long, source string, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class DeficitPacker:
    """Deficit round-robin over queues, for one run of documents.

    shares: each queue's part of the mix, 1 in all; deficits: tokens that each
    queue is owed so far; position: tokens packed before this run; window:
    tokens of a sequence; piece: a queue is served when it is owed this many
    tokens, or all that its document has left.
    """

    def __init__(self, shares: np.ndarray, deficits: np.ndarray, position: int,
                 window: int, piece: int):
        self.shares, self.deficits = shares.tolist(), deficits.tolist()
        self.position, self.window, self.piece = position, window, piece

    def pack(self, queues: list[int], sizes: list[int], done: list[int] | None = None,
             keep: int = 0) -> list[tuple[int, int, int, int]]:
        """(document, start, length, position) of every piece, for all documents.

        done: tokens of each document that are packed already, brought up to date;
        keep: with no more tokens than this waiting, stop at the end of a window."""
        done = [0] * len(sizes) if done is None else done
        end = self.position + sum(sizes) - sum(done) - keep
        waiting: dict[int, deque] = {}
        for k, queue in enumerate(queues):
            waiting.setdefault(queue, deque()).append(k)
        pieces, owed = [], self.deficits

        def serve(queue: int, most: int) -> int:
            k = waiting[queue][0]
            length = min(sizes[k] - done[k], most)
            at = self.position
            if pieces and at % self.window and pieces[-1][0] == k:  # goes on in the same window
                pieces[-1] = (k, pieces[-1][1], pieces[-1][2] + length, pieces[-1][3])
            else:
                pieces.append((k, done[k], length, at))
            done[k] += length
            owed[queue] -= length
            self.position += length
            if done[k] == sizes[k]:
                waiting[queue].popleft()
                if not waiting[queue]:
                    del waiting[queue]
            return length

        while waiting and self.position < end:
            room = self.window - self.position % self.window
            granted = sum(map(self.shares.__getitem__, waiting))
            for queue in waiting:  # an empty queue saves nothing up, which would come as a block later
                owed[queue] += room * (self.shares[queue] / granted if granted else 1 / len(waiting))
            while room and waiting:
                before = room
                for queue in list(waiting):
                    while room and queue in waiting:
                        k = waiting[queue][0]
                        if owed[queue] < min(self.piece, sizes[k] - done[k], room):
                            break
                        room -= serve(queue, min(room, int(owed[queue])))
                if room == before:  # nobody is owed a piece: the queue that is owed most borrows
                    queue = max(waiting, key=owed.__getitem__)
                    room -= serve(queue, min(room, self.piece) if len(waiting) > 1 else room)
        return pieces


#: Characters that stand for bytes which aren't printable, by byte, in byte-level
#: vocabularies: those from 256 on, in order.
_STAND_INS = {byte: 256 + n for n, byte in enumerate(
    b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}


def _byte_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """The vocabulary of a plain byte-level BPE tokenizer, whose ids follow the order of
    its merges; None for other kinds."""
    made = json.loads(tokenizer.to_str())
    model, before = made["model"], made["pre_tokenizer"] or {}
    plain = not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix",
                                           "byte_fallback", "ignore_merges"))
    if model["type"] != "BPE" or not plain or made["normalizer"] or before.get("type") != "ByteLevel" \
            or before.get("add_prefix_space") or not before.get("use_regex"):
        return None
    added, bytes_of = {t["content"] for t in made["added_tokens"]}, {chr(c): b for b, c in _STAND_INS.items()}
    merged = [model["vocab"][a + b] for a, b in model["merges"]]
    return {bytes(bytes_of.get(c, ord(c) & 0xFF) for c in token): i for token, i in model["vocab"].items()
            if token not in added} if merged == sorted(merged) else None


@cache
def _encoder(path: str, width: str) -> Callable[[str], bytes]:
    """Packed ids of a text. Byte-level vocabularies are left to the library tiktoken,
    which gives the same ids in less than half the time."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    ranks = _byte_ranks(tokenizer)
    if ranks:
        own = Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        return lambda text: np.array(own.encode_ordinary(text), width).tobytes()
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, width).tobytes()


def tokenize(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """(doc_id, source, n_tokens, ids) of every document, its ids ended by end_id.
    Ids take two bytes each where the vocabulary allows, else four."""
    width = id_width(path)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, end = _encoder(path, width), np.array([end_id], width).tobytes()
        for rows in batches:
            ids = [own(t or "") + end for t in rows.text]
            yield pd.DataFrame({"doc_id": rows.doc_id, "source": rows.source,
                                "n_tokens": [len(i) // len(end) for i in ids], "ids": ids})

    return docs.select("doc_id", "text", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")) \
        .mapInPandas(encode, "doc_id long, source string, n_tokens long, ids binary")


@cache
def id_width(path: str) -> str:
    return "<u2" if Tokenizer.from_file(path).get_vocab_size() <= 1 << 16 else "<u4"


def pack_documents(docs: DataFrame, path: str | None = None, window: int = 2048,
                   end_id: int = 1, piece: int = 256,
                   mixture: dict[str, float] | None = None) -> DataFrame:
    """Cut all documents into pieces and place them in sequences of `window` tokens.

    path: a tokenizer file for the library tokenizers that every executor can
    open; by default byte_bpe_50k.json in the folder TOKENIZER_DIR. mixture:
    weight by source; by default each source weighs as much as it has tokens.
    Sources that a mixture doesn't name come once the others run out.
    Every token is placed once whatever the mixture, so a source that runs out
    leaves the rest of the windows to the others.

    Returns (doc_id, source, start, length, ids, doc_tokens, sequence_id,
    offset): a piece's ids as little-endian unsigned 32-bit integers, where it
    starts in its document and in its sequence. Null texts count as empty and
    give the end id alone; null sources count as the source "". An empty table
    gives no rows. Repeated rows are packed again; other columns are ignored.

    The driver holds one number for each input partition and queue.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    width = id_width(path)
    checkpoint_root(docs.sparkSession)
    tokens = tokenize(docs, path, end_id).repartition("doc_id", "ids") \
        .withColumn("part", F.spark_partition_id()).checkpoint()
    counts = cut_lineage(tokens.groupBy("part", "source").agg(F.sum("n_tokens").alias("n")), "packing")
    sources = counts.groupBy("source").agg(F.sum("n").alias("n"))
    mixture = {source: weight for source, weight in (mixture or {}).items() if weight > 0}
    chosen = sources.where(F.col("source").isin(list(mixture))) if mixture \
        else sources.orderBy(F.desc("n"), "source").limit(OWN_QUEUES)
    queue_of = {row.source: k for k, row in enumerate(sorted(chosen.collect(), key=lambda r: (-r.n, r.source)))}
    own = counts.where(F.col("source").isin(list(queue_of)))
    rest = counts.join(own, ["part", "source"], "left_anti").withColumn("source", F.lit(None).cast("string"))
    sums = own.unionByName(rest).groupBy("part", "source").agg(F.sum("n").alias("n")).collect()

    served = np.zeros((max((r.part for r in sums), default=0) + 2, len(queue_of) + 1))
    for row in sums:
        served[row.part + 1, queue_of.get(row.source, len(queue_of))] = row.n
    served = served.cumsum(axis=0)
    before = docs.sparkSession.sparkContext.broadcast(served)
    order = [F.xxhash64("doc_id", "ids") / F.lit(2.0 ** 64) + 0.5]
    if mixture and queue_of:  # a source comes the faster, the less it has for its weight; those without one come last
        pace = F.create_map(*[F.lit(x) for source, k in queue_of.items()
                              for x in (source, float(served[-1, k] / mixture[source]))])[F.col("source")]
        order = [pace.isNull(), F.coalesce(pace, F.lit(1.0)) * order[0]]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, to_come, waiting, done = None, 0, None, []
        for rows in batches:
            if not len(rows):
                continue
            if packer is None:
                so_far, after = before.value[rows.part.iloc[0]:][:2]
                to_come = int((after - so_far).sum())
                shares = np.array([*map(mixture.get, queue_of), 0.0]) if mixture else after - so_far
                packer = DeficitPacker(shares / (shares.sum() or 1), np.zeros(len(shares)), int(so_far.sum()), window, piece)
            to_come -= int(rows.n_tokens.sum())
            done += [0] * len(rows)
            rows = rows if waiting is None else pd.concat([waiting, rows], ignore_index=True)
            pieces = packer.pack([queue_of.get(s, len(queue_of)) for s in rows.source],
                                 rows.n_tokens.tolist(), done, HELD_TOKENS if to_come else 0)
            if pieces:
                k, start, length, position = np.array(pieces, "int64").T
                ids = [np.frombuffer(i, width) for i in rows.ids]
                yield pd.DataFrame({
                    "doc_id": rows.doc_id.to_numpy()[k], "source": rows.source.to_numpy()[k],
                    "start": start, "length": length,
                    "ids": [ids[d][s:s + n].astype("<u4").tobytes() for d, s, n, _ in pieces],
                    "doc_tokens": rows.n_tokens.to_numpy()[k],
                    "sequence_id": position // window, "offset": position % window})
            left = rows.n_tokens.to_numpy() > done
            waiting, done = rows[left], [n for n, more in zip(done, left) if more]

    return tokens.sortWithinPartitions(*order).mapInPandas(place, PACKED)
