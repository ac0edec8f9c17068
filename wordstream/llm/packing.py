"""Packing documents into training sequences of several context sizes.

Each document becomes its token ids and an end id.  Parts as long as the
longest context are sequences of their own.  The rest of a document is routed to
the smallest context size that holds it.  Sizes are packed from long to short:
the gap behind a piece is filled with pieces routed to shorter sizes, whole where
one fits and cut where none does, so that sequences are full.  Full sequences of
one size are dealt into step groups, which all hold the same number of tokens.

Every task packs the documents it reads, in one pass and without a shuffle.
Only pieces that wait for a place stay in memory, at most ``BLOCK`` of them.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_ID = 0
#: pieces that may wait before a task packs them
BLOCK = 4096
#: bytes of token ids in one batch of results
RESULT_BYTES = 8 << 20

#: split pattern that belongs to the vocabulary
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def load_encoding(path: str):
    """Byte-pair encoding of a rank file, loaded once per Python worker."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


class Packer:
    """Packs pieces ``(doc, start, ids)`` into sequences ``(size, pieces)``."""

    def __init__(self, sizes: Sequence[int]):
        self.sizes = sorted(sizes, reverse=True)
        self.waiting: dict[int, list] = {}  # length -> pieces
        self.lengths: list[int] = []  # lengths with waiting pieces, ascending
        self.count = 0

    def add(self, doc: int, start: int, ids: np.ndarray) -> None:
        n = len(ids)
        if not self.waiting.get(n):
            self.waiting[n] = []
            insort(self.lengths, n)
        self.waiting[n].append((doc, start, ids))
        self.count += 1

    def _pop(self, at: int):
        n = self.lengths[at]
        piece = self.waiting[n].pop()
        if not self.waiting[n]:
            del self.lengths[at]
        self.count -= 1
        return piece

    def _fill(self, room: int, longest: int):
        """A piece of at most ``room`` ids: the longest that fits, else the front of one not over ``longest``."""
        if at := bisect_right(self.lengths, room):
            return self._pop(at - 1)
        if not self.lengths or self.lengths[0] > longest:
            return None
        doc, start, ids = self._pop(0)
        self.add(doc, start + room, ids[room:])
        return doc, start, ids[:room]

    def pack(self) -> Iterator[tuple[int, list]]:
        """Full sequences from the waiting pieces; pieces of unfilled ones go on waiting."""
        left = []
        for size, shorter in zip(self.sizes, [*self.sizes[1:], 0]):
            while self.lengths and self.lengths[-1] > shorter:
                pieces = [self._pop(len(self.lengths) - 1)]
                room = size - len(pieces[0][2])
                while room and (piece := self._fill(room, shorter or size)):
                    pieces.append(piece)
                    room -= len(piece[2])
                if room:
                    left += pieces
                else:
                    yield size, pieces
        for piece in left:
            self.add(*piece)

    def finish(self) -> Iterator[tuple[int, list]]:
        """The remaining pieces in a row, cut at the largest size or power of two that they fill."""
        yield from self.pack()
        total = sum(n * len(self.waiting[n]) for n in self.lengths)
        while total:
            size = self.sizes[0] if total >= self.sizes[0] else 1 << (total.bit_length() - 1)
            pieces, room = [], size
            while room:
                pieces.append(self._fill(room, self.sizes[0]))
                room -= len(pieces[-1][2])
            total -= size
            yield size, pieces


RESULT = pa.schema(
    [
        ("row", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("context", pa.int32()),
        ("step_group", pa.int64()),
    ]
)


def pack_documents(
    docs: DataFrame,
    *,
    ranks_path: str | None = None,
    sizes: Sequence[int] = (1024, 512, 256, 128),
    step_tokens: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: its ids and its place in a sequence.

    Columns: the id column; start and length (ids of the document before the
    piece, and in it); ids (binary, little-endian unsigned 32-bit); doc_tokens;
    sequence_id and offset; context (ids in the sequence) and step_group.  Each
    id of each document, its end id included, lies in exactly one piece.  Every
    sequence is full; only at the end of a task are there contexts below the
    smallest of ``sizes``, then powers of two.  ``sizes`` must be powers of two.

    A null text is an empty one: its only id is the end id.  Repeated rows are
    separate documents.  An empty table gives an empty result.  ``ranks_path`` is
    the vocabulary's rank file, by default in the folder ``TOKENIZER_DIR``.
    """
    if any(s < 1 or s & (s - 1) for s in sizes) or step_tokens % max(sizes):
        raise ValueError("sizes must be powers of two that divide step_tokens")
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    id_type = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer = load_encoding(path), Packer(sizes)
        first = TaskContext.get().partitionId() << 33
        longest, sequences, steps, filled = max(sizes), 0, 0, {}
        open_steps: dict[int, int] = {}
        out: dict[str, list] = {name: [] for name in RESULT.names}
        held = 0

        def place(done: Iterator[tuple[int, list]]) -> None:
            nonlocal sequences, steps, held
            for size, pieces in done:
                if size not in open_steps or filled[size] + size > step_tokens:
                    open_steps[size], filled[size] = steps, 0
                    steps += 1
                filled[size] += size
                offset = 0
                for (doc, tokens), start, ids in pieces:
                    values = (doc, start, len(ids), ids.tobytes(), tokens, first + sequences, offset, size, first + open_steps[size])
                    for column, value in zip(out.values(), values):
                        column.append(value)
                    offset += len(ids)
                sequences += 1
                held += 4 * size

        def results() -> pa.RecordBatch:
            nonlocal held
            held = 0
            arrays = [pa.array(out["row"], type=ids_type), *(pa.array(out[f.name], type=f.type) for f in list(RESULT)[1:])]
            for column in out.values():
                column.clear()
            return pa.record_batch(arrays, names=[id_col, *RESULT.names[1:]])

        ids_type = None
        for batch in batches:
            ids_type = batch.column(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), np.uint32(END_ID)).astype("<u4", copy=False)
                whole = len(ids) - len(ids) % longest
                key = (doc, len(ids))
                place((longest, [(key, at, ids[at : at + longest])]) for at in range(0, whole, longest))
                if whole < len(ids):
                    packer.add(key, whole, ids[whole:].copy())
                if packer.count >= BLOCK:
                    place(packer.pack())
                if held >= RESULT_BYTES:
                    yield results()
        place(packer.finish())
        if out["row"]:
            yield results()

    from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

    kinds = {pa.int64(): LongType(), pa.int32(): IntegerType(), pa.binary(): BinaryType()}
    schema = StructType([StructField(id_col, id_type), *(StructField(f.name, kinds[f.type]) for f in list(RESULT)[1:])])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)
