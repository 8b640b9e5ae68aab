"""Packing token streams into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailframes.llm.bpe import broadcast_tokenizer, byte_level_ids, tokenizer_path
from retailframes.llm.tables import by_bytes, read_table

# A piece: row id, first token's place in the document, token ids, tokens of the document.
Piece = tuple[object, int, np.ndarray, int]


class OpenWindows:
    """Bounded-space best-fit packing of one stream of documents.

    At most ``windows`` sequences are open at a time, so memory does not depend
    on the stream.  A document longer than a sequence fills whole sequences
    first.  Its rest goes to the open sequence that it fits most tightly.  When
    none has room, the fullest is topped up with the head of the rest and
    leaves complete, which makes room.  ``close`` merges what is still open.
    """

    def __init__(self, length: int, windows: int):
        self.length, self.windows = length, windows
        self.open: list[list[Piece]] = []
        self.free: list[int] = []

    def add(self, doc: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        start, total = 0, len(ids)
        while total - start >= self.length:
            yield [(doc, start, ids[start:start + self.length], total)]
            start += self.length
        while start < total:
            need = total - start
            fits = [(room, i) for i, room in enumerate(self.free) if room >= need]
            if not fits and len(self.open) < self.windows:
                self.open.append([])
                self.free.append(self.length)
                fits = [(self.length, len(self.open) - 1)]
            room, i = min(fits) if fits else min((room, i) for i, room in enumerate(self.free))
            taken = min(room, need)
            self.open[i].append((doc, start, ids[start:start + taken], total))
            self.free[i] -= taken
            start += taken
            if not self.free[i]:
                self.free.pop(i)
                yield self.open.pop(i)

    def close(self) -> Iterator[list[Piece]]:
        """The open sequences merged into complete ones, fullest first.

        What remains at the very end is less than one sequence.  It leaves in
        sequences whose lengths are powers of two, which need no padding.
        """
        order = sorted(range(len(self.open)), key=lambda i: self.free[i])
        left = sum(self.length - room for room in self.free)
        target, current, filled = 0, [], 0
        for doc, start, ids, total in (piece for i in order for piece in self.open[i]):
            while len(ids):
                target = target or (self.length if left >= self.length else 1 << (left.bit_length() - 1))
                taken = min(target - filled, len(ids))
                current.append((doc, start, ids[:taken], total))
                start, ids, filled, left = start + taken, ids[taken:], filled + taken, left - taken
                if filled == target:
                    yield current
                    target, current, filled = 0, [], 0
        self.open, self.free = [], []


def pack(df: DataFrame, path: str, length: int = 1024, windows: int = 32, end_id: int = 0,
         text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Pieces of documents placed in training sequences of at most ``length`` tokens.

    A document is its ids under the byte-level tokenizer file ``path`` followed
    by ``end_id``; every id lies in exactly one piece.  Columns: the document's
    id, ``start`` (its ids before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (place in
    the sequence).  All sequences are full but for a few per partition of the
    input, whose lengths are powers of two.

    Each partition packs on its own, so nothing is shuffled and a lost task
    repeats alone with the same result.  A null text is a document of only
    ``end_id``.  Repeated rows are packed each; other columns are left out.
    """
    spec: Broadcast = broadcast_tokenizer(df.sparkSession, path)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_ids(spec.value)
        packer, sequence = OpenWindows(length, windows), TaskContext.get().partitionId() << 33
        end = np.array([end_id], dtype="<u4")
        done: list[tuple] = []
        held = 0

        def keep(pieces: list[Piece]) -> None:
            nonlocal sequence, held
            offset = 0
            for doc, start, ids, total in pieces:
                done.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence, held = sequence + 1, held + offset

        def flush() -> pa.RecordBatch:
            nonlocal held
            columns = [pa.array(c, t) for c, t in zip(zip(*done), types)]
            done.clear()
            held = 0
            return pa.RecordBatch.from_arrays(columns, names)

        types = None
        for batch in by_bytes(batches, "text"):
            types = types or [batch.schema.field("id").type, pa.int64(), pa.int64(), pa.binary(), pa.int64(),
                              pa.int64(), pa.int64()]
            for doc, value in zip(batch.column("id").to_pylist(), pc.fill_null(batch.column("text"), "").to_pylist()):
                ids = encode(value).astype("<u4", copy=False)
                for pieces in packer.add(doc, np.concatenate([ids, end])):
                    keep(pieces)
            if held >= 1 << 20:
                yield flush()
        for pieces in packer.close():
            keep(pieces)
        if done:
            yield flush()

    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    rows = df.select(F.col(id_col).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(place, f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                  "sequence_id bigint, offset bigint").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
