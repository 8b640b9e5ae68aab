"""Packed token matrices: best-fit-decreasing placement, with what attention needs to keep documents apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailframes.llm.bpe import broadcast_tokenizer, byte_level_ids, tokenizer_path
from retailframes.llm.tables import by_bytes, read_table


class RoomTree:
    """A segment tree over free capacities that finds the tightest row with enough room."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """(room, row) of a row with the least room that is at least ``need``, removed from the tree."""
        node = need + self.size
        while not self.count[node]:
            while node & 1:  # a right child: everything to its right lies further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return room, self.rows[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of pieces per row, longest pieces first, each in the row it fills most tightly."""
    tree, rows = RoomTree(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if not found:
            rows.append([])
            found = capacity, len(rows) - 1
        rows[found[1]].append(i)
        tree.put(found[0] - lengths[i], found[1])
    return rows


def token_matrix(df: DataFrame, path: str, length: int = 1024, buffer_tokens: int = 1 << 22, end_id: int = 0,
                 text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row of ``length`` token ids per packed sequence.

    Columns: ``sequence_id``; ``input_ids`` and ``position_ids`` (little-endian
    unsigned 32-bit, padded with 0; positions restart with every piece);
    ``cu_seqlens`` (cumulative piece lengths from 0); and per piece the
    document's id (``doc_ids``) and its place there (``starts``).

    A document longer than a row is cut into whole rows and a rest, so no id is
    lost.  Each partition packs about ``buffer_tokens`` at a time.  A null text
    is a document of only ``end_id``; other columns are left out.
    """
    spec = broadcast_tokenizer(df.sparkSession, path)
    names = ["sequence_id", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "starts"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = byte_level_ids(spec.value), TaskContext.get().partitionId() << 33
        pieces: list[tuple] = []
        held, kind = 0, None

        def packed() -> pa.RecordBatch:
            nonlocal sequence, held
            out = []
            for row in best_fit_decreasing([len(ids) for _, _, ids in pieces], length):
                ids, positions, ends = np.zeros(length, "<u4"), np.zeros(length, "<u4"), [0]
                for i in row:
                    at, n = ends[-1], len(pieces[i][2])
                    ids[at:at + n], positions[at:at + n] = pieces[i][2], np.arange(n)
                    ends.append(at + n)
                out.append((sequence, ids.tobytes(), positions.tobytes(), ends, [pieces[i][0] for i in row],
                            [pieces[i][1] for i in row]))
                sequence += 1
            pieces.clear()
            held = 0
            kinds = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(kind), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

        for batch in by_bytes(batches, "text"):
            kind = batch.schema.field("id").type
            for doc, value in zip(batch.column("id").to_pylist(), pc.fill_null(batch.column("text"), "").to_pylist()):
                ids = np.append(encode(value), np.uint32(end_id))
                pieces += [(doc, start, ids[start:start + length]) for start in range(0, len(ids), length)]
                held += len(ids)
            if held >= buffer_tokens:
                yield packed()
        if pieces:
            yield packed()

    rows = df.select(F.col(id_col).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(place, "sequence_id bigint, input_ids binary, position_ids binary, cu_seqlens array<int>, "
                                  f"doc_ids array<{kind}>, starts array<bigint>")


def document_token_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as packed rows of 1024 token ids."""
    return token_matrix(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
