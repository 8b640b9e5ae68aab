"""Phrases whose words keep company, found by counting runs of words dynamically."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailframes.llm.near_copies import mix
from retailframes.llm.tables import by_bytes, read_table, stored
from retailframes.llm.words import Words, byte_table, split_words
from retailframes.session import run_folder

SEPARATORS = byte_table(gaps=b" \t", breaks=b".,;:!?\n\v\f\r")
UNKNOWN_LANG = "und"
SHARDS = 3
# Runs that reached the threshold are marked in 2**28 bits (32 MB), whatever the corpus holds.
# Runs that share a bit by chance are counted in vain, never wrongly.
MARK_BITS = 28
RANKING_PARTS = 64
# Texts are numbered in blocks of 2**15 rows, about one slice each.
BLOCK_BITS = 15
ODD = np.uint64(0x9E3779B97F4A7C15)


class Marks:
    """Marks on hashes of runs.  Only the parts in use travel; each Python worker unfolds them once."""

    def __init__(self, words: np.ndarray, bits: np.ndarray):
        order = np.argsort(words)
        self.words, self.bits, self.table = words[order], bits[order], None

    @classmethod
    def of(cls, keys: DataFrame) -> Marks:
        """The marks of a table of ``key`` values, at most 2**22 rows of one word each."""
        place = F.col("key").bitwiseAND(F.lit((1 << MARK_BITS) - 1))
        words = (keys.groupBy(F.shiftright(place, 6).cast("int").alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, CAST(key & 63 AS int))")).alias("bits")).toArrow())
        return cls(words["word"].to_numpy(), words["bits"].to_numpy().view(np.uint64))

    def __eq__(self, other: Marks) -> bool:
        return np.array_equal(self.words, other.words) and np.array_equal(self.bits, other.bits)

    def hold(self, keys: np.ndarray) -> np.ndarray:
        """Which ``keys`` are marked."""
        if self.table is None:
            self.table = np.zeros(1 << MARK_BITS - 6, dtype=np.uint64)
            self.table[self.words] = self.bits
        place = keys & np.uint64((1 << MARK_BITS) - 1)
        return (self.table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def word_keys(words: Words, lang: str) -> np.ndarray:
    """A hash for every word, other ones for every language."""
    seed = xxhash.xxh32_intdigest(lang)
    hashes = [xxhash.xxh64_intdigest(w, seed) for w in words.vocabulary.to_pylist()]
    return np.array(hashes, dtype=np.uint64)[words.ids]


class Runs:
    """The runs of words in a batch of texts that are worth counting.

    A run is active if its first and its last words but one, the two runs that
    are one word shorter, are marked.  ``lengthen`` goes on to the next length.
    """

    def __init__(self, words: Words, keys: np.ndarray, marks: Marks):
        self.words, self.first, self.marks = words, keys, marks
        self.length, self.keys = 1, keys
        self.active = np.ones(len(keys), dtype=bool)

    def lengthen(self) -> None:
        ends = self.active.copy()
        ends[ends] = self.marks.hold(self.keys[ends])
        self.active = ends[:-1] & ends[1:] & self.words.joined[:max(0, len(ends) - 1)]
        at = np.flatnonzero(self.active)
        keys = np.zeros(len(self.active), dtype=np.uint64)
        keys[at] = mix(self.keys[at] * ODD + self.first[at + self.length])
        self.length, self.keys = self.length + 1, keys


def per_language(batches: Iterator[pa.RecordBatch],
                 count: Callable[[Words, str, int], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """What ``count`` yields for the words of each language in each block of texts."""
    for batch in by_bytes(batches, "text", 16 << 20):
        for block in pc.unique(batch.column("block")).to_pylist():
            texts = batch.filter(pc.equal(batch.column("block"), block))
            langs = texts.column("lang")
            for lang in pc.unique(langs).to_pylist():
                words = split_words(texts.column("text").filter(pc.equal(langs, lang)), SEPARATORS)
                if len(words.ids):
                    yield from count(words, lang, block)


def frequent_runs(spark: SparkSession, shard: Callable[[int], DataFrame], threshold: int, longest: int,
                  shards: int) -> tuple[DataFrame, Broadcast]:
    """(key, n, size, block) of all runs of up to ``longest`` words with ``threshold`` occurrences or more.

    ``block`` is one of the blocks that hold the run.  The marks are those of the
    runs that have fewer than ``longest`` words.

    The shards of the corpus are scanned in turn, over and over.  Every step
    counts runs of all lengths at once: words from the first step on, a longer
    run as soon as both runs within it that are one word shorter have reached
    the threshold in what was scanned so far.  A run has its whole count after
    one full cycle of the shards.  The scans end when a cycle has brought no new
    frequent run, so nothing is left to activate.
    """
    none = spark.sparkContext.broadcast(Marks(np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.uint64)))
    history, counted, step = deque([none] * (shards + 1), maxlen=shards + 1), None, 0
    while step < shards or history[0].value != history[-1].value:
        now, before, with_words = history[-1], history[0], step < shards

        def count(words: Words, lang: str, block: int) -> Iterator[pa.RecordBatch]:
            keys = word_keys(words, lang)
            if with_words:
                yield tally(keys, 1, block)
            # What was active when this shard was last scanned has been counted there.
            runs, earlier = Runs(words, keys, now.value), Runs(words, keys, before.value)
            for _ in range(longest - 1):
                runs.lengthen()
                earlier.lengthen()
                yield tally(runs.keys[runs.active & ~earlier.active], runs.length, block)

        fresh = (shard(step % shards).mapInArrow(lambda batches: per_language(batches, count),
                                                 "key bigint, n bigint, size int, block int")
                 .withColumn("since", F.lit(step)))
        counted = (fresh if counted is None else counted.union(fresh)).groupBy("key").agg(
            F.sum("n").alias("n"), *(F.min(c).alias(c) for c in ("size", "block", "since")))
        # A run that stayed rare over its full cycle is done with.
        counted = stored(counted.where((F.col("n") >= threshold) | (F.col("since") > step - shards + 1)), "phrase-runs")
        frequent = counted.where(F.col("n") >= threshold)
        history.append(spark.sparkContext.broadcast(Marks.of(frequent.where(F.col("size") < longest))))
        step += 1
    return frequent.select("key", "n", "size", "block"), history[-1]


def tally(keys: np.ndarray, size: int, block: int) -> pa.RecordBatch:
    found, n = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_arrays([
        pa.array(found.view(np.int64)), pa.array(n.astype(np.int64)), pa.array(np.full(len(n), size, dtype=np.int32)),
        pa.array(np.full(len(n), block, dtype=np.int32))], ["key", "n", "size", "block"])


def run_parts(texts: DataFrame, frequent: DataFrame, marks: Broadcast, longest: int) -> DataFrame:
    """(lang, key, a, part, size, cut, n): the shorter runs within every frequent run of two words or more.

    ``a`` and ``n`` are the occurrences of the run and of its part, ``size`` is
    the part's number of words, and ``cut`` is the place where a cut leaves the
    part, or 0 for a part from the middle.  A run is taken apart in the one block
    that its row names, so common runs cost no more than others.
    """
    named = frequent.where("size > 1").select(F.col("key").bitwiseXOR(F.col("block").cast("long")).alias("key"))
    here = texts.sparkSession.sparkContext.broadcast(Marks.of(named))

    def take_apart(words: Words, lang: str, block: int) -> Iterator[pa.RecordBatch]:
        runs = Runs(words, word_keys(words, lang), marks.value)
        keys = [runs.keys]
        while runs.length < longest:
            runs.lengthen()
            at = np.flatnonzero(runs.active)
            at = at[here.value.hold(runs.keys[at] ^ np.uint64(block))]
            found, first = np.unique(runs.keys[at], return_index=True)
            for size in range(1, runs.length):
                for start in range(runs.length - size + 1):
                    cut = size if start == 0 else start if start + size == runs.length else 0
                    yield pa.RecordBatch.from_arrays([
                        pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)),
                        pa.array(keys[size - 1][at[first] + start].view(np.int64)),
                        *(pa.array(np.full(len(found), v, dtype=np.int32)) for v in (size, start, cut))],
                        ["lang", "key", "part", "size", "start", "cut"])
            keys.append(runs.keys)

    parts = texts.select("lang", "text", "block").mapInArrow(
        lambda batches: per_language(batches, take_apart),
        "lang string, key bigint, part bigint, size int, start int, cut int").dropDuplicates(["key", "size", "start"])
    return stored(parts.join(frequent.select("key", F.col("n").alias("a")), "key")
                  .join(frequent.select(F.col("key").alias("part"), "n"), "part")
                  .select("lang", "key", "a", "part", "size", "cut", "n"), "phrase-parts")


def strongest(scored: DataFrame, number: Column, order: list[Column], top: int) -> DataFrame:
    """The rows of each language that ``number`` ranks up to ``top``, with their ``rank``."""
    # Every part of a language's phrases sends on its own best, so none is ranked in one place.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("key"), F.lit(RANKING_PARTS))).orderBy(*order)
    return (scored.withColumn("rank", number.over(parts)).where(F.col("rank") <= top)
            .withColumn("rank", number.over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= top))


def phrase_counts(texts: DataFrame, keys: DataFrame, longest: int) -> DataFrame:
    """(lang, key, phrase, size, n): the occurrences of the runs with the given ``keys``, and of some others.

    The keys include those of all shorter runs within a run.  A row with an empty
    phrase and size 0 has the number of all words of its language.
    """
    marks = texts.sparkSession.sparkContext.broadcast(Marks.of(keys))

    def count(words: Words, lang: str, block: int) -> Iterator[pa.RecordBatch]:
        """Hashes only choose what to count here; the counts are those of the words themselves."""
        total = {"lang": [lang], "key": [0], "phrase": [""], "size": [0], "n": [len(words.ids)]}
        yield pa.RecordBatch.from_pydict(total, SCHEMA)
        runs, codes = Runs(words, word_keys(words, lang), marks.value), words.ids
        while True:
            at = np.flatnonzero(runs.active)
            at = at[marks.value.hold(runs.keys[at])]
            _, first, n = np.unique(codes[at], return_index=True, return_counts=True)
            parts = [words.vocabulary.take(pa.array(words.ids[at[first] + i])) for i in range(runs.length)]
            phrases = pc.binary_join_element_wise(*parts, b" ") if runs.length > 1 else parts[0]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(n), pa.string()), pa.array(runs.keys[at[first]].view(np.int64)),
                phrases.cast(pa.string()), pa.array(np.full(len(n), runs.length), pa.int32()),
                pa.array(n.astype(np.int64))], schema=SCHEMA)
            if runs.length == longest:
                return
            runs.lengthen()
            at = np.flatnonzero(runs.active)
            longer = np.zeros(len(runs.active), dtype=np.int64)
            longer[at] = pd.factorize(codes[at] * len(words.vocabulary) + words.ids[at + runs.length - 1])[0]
            codes = longer

    found = texts.select("lang", "text", "block").mapInArrow(
        lambda batches: per_language(batches, count), "lang string, key bigint, phrase string, size int, n bigint")
    return stored(found.groupBy("lang", "key", "phrase", "size").agg(F.sum("n").alias("n")), "phrase-counts")


SCHEMA = pa.schema([("lang", pa.string()), ("key", pa.int64()), ("phrase", pa.string()), ("size", pa.int32()),
                    ("n", pa.int64())])


def collocations(df: DataFrame, text: str = "text", lang: str = "lang", threshold: int = 30, longest: int = 4,
                 top: int = 2000, absorbed: int = 80, shards: int = SHARDS) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words that occur ``threshold`` times or more.

    Texts are lower-cased (A-Z), split at punctuation and line ends, and then at
    spaces and tabs.  A phrase that occurs ``a`` times is cut in two at every
    place; with ``l`` and ``r`` occurrences of the parts, its score is the least
    ``2000000 * a // (l + r)``, at the earliest cut of equal ones.  A phrase
    inside a longer one that has ``absorbed`` percent of its occurrences or more
    is left out.  ``n`` is the number of all words of the language.  Equal scores
    go by occurrences, then by the phrase's bytes.

    A null text has no words, a null language is ``und``, rows that repeat count
    each, and other columns are left out.  An empty table gives no rows.

    Counts by 64-bit hashes choose the phrases; all numbers returned are counts of
    the words themselves.  Two runs of words that shared a hash would be taken for
    one in that choice.
    """
    spark = df.sparkSession
    path = run_folder(spark, "phrase-texts")
    row = F.monotonically_increasing_id()
    (df.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"),
               F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
               F.pmod(F.hash(F.shiftright(row, BLOCK_BITS)), F.lit(1 << 20)).alias("block"),
               (row % shards).cast("int").alias("shard"))
     .write.partitionBy("shard").parquet(path))
    texts = spark.read.schema("lang string, text string, block int, shard int").parquet(path)
    frequent, marks = frequent_runs(spark, lambda i: texts.where(F.col("shard") == i).select("lang", "text", "block"),
                                    threshold, longest, shards)

    # Counts of hashes choose the phrases; equal scores all stay, since only their texts can tell them apart.
    parts = run_parts(texts, frequent, marks, longest)
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    inside = parts.where((F.col("size") > 1) & (exact("a") * 100 >= exact("n") * absorbed)).select(F.col("part").alias("key"))
    score = "2000000 * CAST(a AS decimal(20,0)) div {}"
    rated = (parts.where("cut > 0").join(inside, "key", "left_anti")
             .groupBy("lang", "key", "a", "cut").agg(F.sum(exact("n")).alias("both"))
             .groupBy("lang", "key", "a").agg(F.min(F.expr(score.format("both"))).alias("score")))
    chosen = stored(strongest(rated, F.rank(), [F.desc("score"), F.desc("a")], top).select("key"), "phrase-choice")

    counts = phrase_counts(texts, chosen.union(parts.join(chosen, "key", "left_semi").select("part")), longest)
    cuts = (counts.where("size > 1").join(chosen, "key", "left_semi").withColumn("words", F.split("phrase", " "))
            .select("lang", "key", "phrase", "words", "size", F.col("n").alias("a"),
                    F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
            .select("lang", "key", "phrase", "a", "cut", F.expr("array_join(slice(words, 1, cut), ' ')").alias("left"),
                    F.expr("array_join(slice(words, cut + 1, size - cut), ' ')").alias("right")))
    part = lambda name, n: counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .withColumn("score", F.expr(score.format("(CAST(l AS decimal(20,0)) + r)")))
              .groupBy("lang", "key", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
              .select("lang", "key", "phrase", "a", "best.l", "best.r", "best.score"))
    ranked = strongest(scored, F.row_number(), [F.desc("score"), F.desc("a"), F.col("phrase")], top)
    total = counts.where("size = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language of the documents."""
    return collocations(read_table(spark, sf_dir, "documents").select("lang", "text"))
