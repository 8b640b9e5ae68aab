"""Finding benchmark items inside documents, so that a model is not tested on what it has read."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailframes.llm.tables import KEY, read_table, row_key, stored

SHINGLE = 5
BITS, BLOCKS = 64, 4
BLOCK = BITS // BLOCKS
# Texts at the threshold lie outside the radius once in some hundred times, and hardly ever under two hash functions.
HASHES = 2
# Shingle hashes of 8 bytes each that are sent to every executor at most; more are joined by a shuffle.
BROADCAST_HASHES = 2_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text.cast("string")), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(found: Column) -> Column:
    """Every run of five words, as an array of structs."""
    count = F.greatest(F.size(found) - (SHINGLE - 1), F.lit(0))
    return F.arrays_zip(*(F.slice(found, i + 1, count).alias(f"w{i}") for i in range(SHINGLE)))


def with_simhash(df: DataFrame, found: str) -> DataFrame:
    """``df`` with a row for each hash function, and its 64-bit ``fingerprint`` of the array ``found``.

    Each bit is the sign of a vote of all words, repeated words voting as often.
    """
    votes = lambda bit: F.aggregate("hashes", F.lit(0), lambda sum_, h: sum_ + F.getbit(h, bit).cast("int") * 2 - 1)
    fingerprint = F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"), lambda bits, bit: bits.bitwiseOR(
        F.when(votes(bit) > 0, F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))))
    return (df.select("*", F.explode(F.lit(list(range(HASHES)))).alias("by"))
            .withColumn("hashes", F.transform(found, lambda w: F.xxhash64(w, "by")))
            .withColumn("fingerprint", fingerprint).drop("hashes"))


def near_blocks(df: DataFrame, flips: int, fingerprint: str = "fingerprint") -> DataFrame:
    """``df`` with a row for each 16-bit ``block`` of its fingerprint and each ``value`` up to ``flips`` bits from it."""
    masks = [sum(1 << b for b in flipped) for n in range(flips + 1) for flipped in combinations(range(BLOCK), n)]
    parts = F.array(*(F.shiftrightunsigned(fingerprint, i * BLOCK).bitwiseAND(F.lit((1 << BLOCK) - 1)) for i in range(BLOCKS)))
    return (df.select("*", F.posexplode(parts).alias("block", "part"))
            .select("*", F.explode(F.lit(masks)).alias("mask"))
            .withColumn("value", F.col("part").bitwiseXOR(F.col("mask").cast("long"))).drop("part", "mask"))


def within(contents: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """All pairs (content, item) whose fingerprints by one hash function differ in at most ``radius`` bits.

    Two such fingerprints differ in at most ``radius / 4`` bits in one of their
    four blocks.  Both sides list the block values near their own, one bit on
    the side of the contents and the others on that of the items, so an equality
    join finds all pairs.
    """
    flips = radius // BLOCKS
    asked = near_blocks(contents.select("text", "by", "fingerprint"), min(flips, 1))
    listed = near_blocks(items.select("item", "by", F.col("fingerprint").alias("other")), max(flips - 1, 0), "other")
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    pairs = asked.join(listed, ["by", "block", "value"]).where(distance <= radius).select("text", "item").distinct()
    return pairs.join(contents.where("by = 0").select("text", "content"), "text").select("content", "item")


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two arrays of shingles, each weighing as often as it occurs."""
    times = lambda array, x: F.size(F.filter(array, lambda y: y == x))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda sum_, x: sum_ + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def short_items(texts: DataFrame, items: DataFrame, sizes: list[int]) -> DataFrame:
    """Every place where the words of an item, as many as in ``sizes``, stand in a row in ``texts`` (id, text)."""
    def runs(size: int) -> Column:
        return F.transform("words", lambda _, i: F.struct(i.alias("at"), F.slice("words", i + 1, size).alias("run")))

    best = F.struct(F.lit(1.0).alias("similarity"), (-F.col("r.at")).alias("before"), F.size("r.run").alias("n_words"))
    return (texts.select(*row_key("id", "text"), "id", words(F.col("text")).alias("words"))
            .select(*KEY, "id", F.explode(F.flatten(F.array(*map(runs, sizes)))).alias("r"))
            .join(items.select("item", F.col("words").alias("run")), F.col("r.run") == F.col("run"))
            .select(*KEY, "id", "item", best.alias("best")))


def find_leaks(df: DataFrame, benchmark: DataFrame, text: str = "text", id_col: str = "doc_id",
               item_text: str = "text", item_id: str = "item_id", threshold: float = 0.8,
               radius: int = 15) -> DataFrame:
    """The benchmark items that rows of ``df`` hold: one row per row key and item.

    Columns: the key of the row (see ``row_key``), its id, the item's id, and
    ``start``, ``n_words`` and ``similarity`` of the best window, in words.

    1. A window can only reach the threshold if it shares a five-word shingle
       with an item.  Each shared shingle sets one window of the item's size
       where the item would stand.
    2. Distinct window contents get a SimHash, and a multi-index over its blocks
       finds all items whose fingerprints are within ``radius`` bits.
    3. The exact similarity of weighted shingles decides.

    Items under five words have no shingle; a row holds them where their words
    stand in a row.  Null texts hold nothing, and items without words are in no row.
    """
    searched = stored(benchmark.select(F.col(item_id).alias("item"), words(F.col(item_text)).alias("words"))
                      .where(F.size("words") > 0).distinct(), "benchmark-items")
    items = searched.where(F.size("words") >= SHINGLE)
    known = (items.select(F.size("words").alias("size"), F.posexplode(shingles(F.col("words"))).alias("offset", "s"))
             .select(F.xxhash64("s").alias("hash"), "offset", "size").distinct())
    hashes = stored(known.groupBy("hash").agg(F.collect_set(F.struct("offset", "size")).alias("places")),
                    "benchmark-shingles")
    small = hashes.count() <= BROADCAST_HASHES
    probe = hashes.select("hash")

    texts = df.select(F.col(id_col).alias("id"), F.col(text).cast("string").alias("text")).where("text is not null")
    hits = (texts.select(*row_key("id", "text"), words(F.col("text")).alias("words"))
            .select(*KEY, F.posexplode(shingles(F.col("words"))).alias("at", "s"))
            .select(*KEY, "at", F.xxhash64("s").alias("hash"))
            .join(F.broadcast(probe) if small else probe, "hash"))
    windows = stored(hits.join(hashes, "hash").select(*KEY, "at", F.explode("places").alias("p"))
                     .groupBy(*KEY).agg(F.collect_set(F.struct((F.col("at") - F.col("p.offset")).alias("start"),
                                                               F.col("p.size").alias("size"))).alias("windows")),
                     "benchmark-windows")

    def window(w: Column) -> Column:
        start = F.greatest(F.lit(0), F.least(w["start"], F.size("words") - w["size"]))
        return F.struct(start.alias("start"), F.slice("words", start + 1, w["size"]).alias("content"))

    placed = stored(texts.withColumns(dict(zip(KEY, row_key("id", "text")))).join(windows, KEY)
                    .select(*KEY, "id", words(F.col("text")).alias("words"), "windows")
                    .select(*KEY, "id", F.explode(F.array_distinct(F.transform("windows", window))).alias("w"))
                    .select(*KEY, "id", "w.*").distinct(), "benchmark-contents")
    contents = stored(with_simhash(placed.select("content").distinct(), "content")
                      .withColumn("text", F.xxhash64("content")), "benchmark-fingerprints")
    pairs = within(contents, with_simhash(items, "words"), radius)
    alike = (pairs.join(items, "item")
             .withColumns({"a": shingles(F.col("content")), "b": shingles(F.col("words"))})
             .withColumn("similarity", similarity(F.col("a"), F.col("b")))
             .where(F.col("similarity") >= threshold).select("content", "item", "similarity"))
    best = F.struct("similarity", (-F.col("start")).alias("before"), F.size("content").alias("n_words"))
    found = placed.join(alike, "content").select(*KEY, "id", "item", best.alias("best"))
    short = searched.where(F.size("words") < SHINGLE)
    sizes = [r.n for r in short.select(F.size("words").alias("n")).distinct().collect()]  # four at most
    if sizes:
        found = found.unionByName(short_items(texts, short, sizes))
    return (found.groupBy(*KEY, "item").agg(F.first("id").alias("id"), F.max("best").alias("best"))
            .select(*KEY, F.col("id").alias(id_col), F.col("item").alias(item_id), (-F.col("best.before")).alias("start"),
                    "best.n_words", "best.similarity"))


def without_leaks(df: DataFrame, benchmark: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``df`` that hold no benchmark item, with all their columns."""
    leaks = stored(find_leaks(df, benchmark, text, id_col).select(*KEY).distinct(), "leaking-rows")
    return df.select(F.struct(*df.columns).alias("row"), *row_key(id_col, text)).join(leaks, KEY, "left_anti").select("row.*")


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place in the document."""
    leaks = find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return leaks.drop(*KEY)
