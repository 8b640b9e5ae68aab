"""Very long gaps in texts, and tables whose own columns have the names that operators use inside."""

import corpus_pipeline
from retailframes.llm import bpe, decontamination, near_copies, packing, repeated_lines

OWN = ["_id", "_key1", "_key2", "_node", "_toxicity", "_gone", "row", "node", "class_id"]


def test_a_very_long_gap_is_packed_as_the_library_encodes_it(spark):
    path = bpe.tokenizer_path("byte_bpe_50k.json")
    text = "a" + " " * 1_500_000 + "b  c"
    pieces = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), path, length=1 << 20).collect()
    with open(path, encoding="utf-8") as f:
        want = bpe.tokenizer(f.read()).encode(text, add_special_tokens=False).ids + [0]
    got = b"".join(bytes(p.ids) for p in sorted(pieces, key=lambda p: p.start))
    assert got == b"".join(i.to_bytes(4, "little") for i in want)


def test_own_columns_come_through(spark):
    passage = "\n".join(" ".join(f"word{i}x{j}" for j in range(12)) for i in range(6))
    item = " ".join(f"item{i}" for i in range(20))
    texts = [passage + "\nfirst end", "other start\n" + passage, "short text", "short text", f"before {item} after", None]
    rows = [(i, t, *[f"{c}{i}" for c in OWN]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in OWN))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = {
        "lines": (repeated_lines.remove_repeated_passages(df), {0, 1, 2, 3, 4, 5}),
        "copies": (near_copies.one_per_class(df), {0, 2, 4, 5}),
        "leaks": (decontamination.without_leaks(df, benchmark), {0, 1, 2, 3, 5}),
    }
    for name, (out, ids) in kept.items():
        assert out.columns == df.columns
        found = {r.doc_id: r for r in out.collect()}
        assert set(found) == ids, name
        assert all(r[c] == f"{c}{i}" for i, r in found.items() for c in OWN), name


def test_toxicity_stage_keeps_own_columns(spark, monkeypatch):
    from pyspark.sql import functions as F

    class Scorer:
        def score(self, df, text="text", into="toxicity"):
            return df.withColumn(into, F.when(F.col(text) == "bad", 0.9).otherwise(0.1))

    monkeypatch.setattr(corpus_pipeline.toxicity, "fit_on_labels", lambda *_: Scorer())
    df = spark.createDataFrame([(1, "bad", "a"), (2, "good", "b")], "doc_id long, text string, _toxicity string")
    assert [tuple(r) for r in corpus_pipeline.drop_toxic(spark, df, "").collect()] == [(2, "good", "b")]
