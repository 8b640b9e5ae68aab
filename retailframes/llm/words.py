"""Splitting batches of texts into words with array operations."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GAP, BREAK = 0x20, 0x0A


class Words(NamedTuple):
    """The words of a batch of texts, one after the other."""

    ids: np.ndarray  # each word's place in ``vocabulary``
    owner: np.ndarray  # the text that each word belongs to
    joined: np.ndarray  # whether no break and no text's end stands between a word and the next one
    vocabulary: pa.BinaryArray  # distinct words, and some entries that no word uses


def byte_table(gaps: bytes, breaks: bytes = b"") -> bytes:
    """A translation of UTF-8 bytes for ``split_words``: lower case A-Z, one byte for gaps and one for breaks."""
    table = bytearray(range(256))
    table[0x41:0x5B] = range(0x61, 0x7B)
    for b in gaps:
        table[b] = GAP
    for b in breaks:
        table[b] = BREAK
    return bytes(table)


def split_words(texts: pa.Array, table: bytes) -> Words:
    """The words of ``texts`` between the gaps and breaks of ``table``; a null text has none."""
    parts = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    data = bytes([BREAK]).join(parts).translate(table)
    bytes_ = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff((bytes_ != GAP) & (bytes_ != BREAK), prepend=False, append=False))
    if not len(edges):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none.astype(bool), pa.array([], pa.binary()))
    # Words and the gaps between them take turns, so their edges are the offsets of an Arrow array.
    spans = pa.Array.from_buffers(pa.binary(), len(edges) - 1,
                                  [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
    codes = spans.indices.to_numpy().astype(np.int64)
    breaks = pc.match_substring(spans.dictionary, bytes([BREAK])).to_numpy(zero_copy_only=False)
    starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
    owner = np.repeat(np.arange(len(parts)), np.diff(np.searchsorted(edges[::2], starts)))
    return Words(codes[::2], owner, np.append(~breaks[codes[1::2]], False), spans.dictionary)
