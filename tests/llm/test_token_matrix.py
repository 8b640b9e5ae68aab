"""Packed matrices against an exact round trip, and the capacity search against a plain scan."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from retailframes.llm import bpe
from retailframes.llm.token_matrix import RoomTree, token_matrix


def test_room_tree_finds_the_tightest_row():
    rng, tree, rooms = random.Random(1), RoomTree(20), []
    for row in range(500):
        room, need = rng.randint(0, 20), rng.randint(0, 20)
        tree.put(room, row)
        rooms.append(room)
        found = tree.take(need)
        assert (found and found[0]) == min((r for r in rooms if r >= need), default=None)
        if found:
            rooms.remove(found[0])


def test_round_trip(spark):
    texts = [None, "", "one two", "same", "same", "long text " * 900] + [f"text {i} " * i for i in range(60)]
    path = bpe.tokenizer_path("byte_bpe_50k.json")
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    rebuilt = defaultdict(dict)
    for r in token_matrix(df, path, length=200, buffer_tokens=3000).collect():
        ids, positions = (np.frombuffer(b, dtype="<u4").tolist() for b in (r.input_ids, r.position_ids))
        assert len(ids) == 200
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:]):
            rebuilt[doc][start] = ids[a:b]
            assert positions[a:b] == list(range(b - a))
    library = Tokenizer.from_file(path)
    assert {d: sum((p[s] for s in sorted(p)), []) for d, p in rebuilt.items()} == {
        i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
