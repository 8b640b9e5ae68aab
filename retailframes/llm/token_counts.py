"""Token counts of whole texts, without keeping any ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailframes.llm.bpe import broadcast_tokenizer, tokenizer_path, word_end_counter
from retailframes.llm.tables import by_bytes, read_table

PIECE_CHARS = 1 << 20


def pieces(value: str, limit: int = PIECE_CHARS) -> Iterator[str]:
    """``value`` cut at spaces into pieces of about ``limit`` characters.

    Tokens of a word-end vocabulary never span white space, so the counts of the
    pieces add up to the count of the whole.  A longer run without a space stays whole.
    """
    start = 0
    while len(value) - start > limit:
        cut = value.find(" ", start + limit)
        if cut < 0:
            break
        yield value[start:cut]
        start = cut
    yield value[start:]


def token_counts(df: DataFrame, path: str, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Rows (id, n_bytes, n_tokens) with the UTF-8 length and token count of every whole text.

    ``path`` is a word-end BPE tokenizer file (see ``word_end_counter``).  Special
    strings inside a text count as the library counts them by default.  A null
    text counts as empty: 0 bytes, 0 tokens.  Rows that repeat are counted each;
    other columns are left out.
    """
    spec: Broadcast = broadcast_tokenizer(df.sparkSession, path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = word_end_counter(spec.value)
        for batch in by_bytes(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pc.cast(pc.binary_length(texts), pa.int64()),
                 pa.array([sum(map(count_tokens, pieces(t))) for t in texts.to_pylist()], pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint")
            .withColumnRenamed("id", id_col))


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 2048) -> DataFrame:
    """Token counts of every document, and whether it exceeds a context of ``limit`` tokens."""
    counts = token_counts(read_table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
