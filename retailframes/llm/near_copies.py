"""Classes of near copies: weighted MinHash, banding, and exact verification of what the bands propose."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailframes.llm.tables import read_table, stored

SHINGLE = 5
BANDS, ROWS = 25, 5  # at similarity 0.8, a pair shares no band once in 20,000 pairs
FEW = 6  # texts of a bucket that are all compared with each other
HUBS = 3  # texts of a larger bucket that meet all others in one round
BLOCK, BLOCK_BYTES = 1024, 8 << 20  # texts and bytes of shingles in one side of a block comparison, about
COLUMNS = 4096
WORD = re.compile(r"\w+")
CACHED_WORDS = 500_000
# Ids of 16 bytes each that are sent to every executor at most; more are joined by a shuffle.
BROADCAST_NODES = 2_000_000


class _WordHashes(dict):
    """64-bit hashes of words, remembered for the words of the current stretch of text."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(value: str) -> np.ndarray:
    """A hash for every run of five words of a text; a shorter text is one run, an empty one has none."""
    words = WORD.findall(value.lower())
    hashes = np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    runs = max(1, len(words) - SHINGLE + 1) if words else 0
    out = np.zeros(runs, dtype=np.uint64)
    for i in range(min(SHINGLE, len(words))):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + runs]
    return mix(out)


def weighted_minhash(elements: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """The element that each register holds.

    Two weighted sets agree in a register with their probability Jaccard
    similarity.  Every element sends arrivals of a Poisson process whose rate is
    its weight; each arrival goes to a random register, which keeps its earliest
    one.  An element stops once its next arrival is later than what every
    register already holds, so most elements send a single one.
    """
    earliest, holder = np.full(registers, np.inf), np.zeros(registers, dtype=np.uint64)
    time, step = np.zeros(len(elements)), 0
    while len(elements):
        step += 1
        drawn = mix(elements + np.uint64(step * 0xD1342543DE82EF95 & (1 << 64) - 1))
        time = time - np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / weights
        register = (mix(drawn) % np.uint64(registers)).astype(np.int64)
        early = np.flatnonzero(time < earliest[register])
        early = early[np.argsort(-time[early], kind="stable")]  # the earliest is written last
        earliest[register[early]], holder[register[early]] = time[early], elements[early]
        going = time < earliest.max()
        elements, weights, time = elements[going], weights[going], time[going]
    return holder


def band_hashes(value: str) -> list[int]:
    """One hash per band of a text's MinHash; an empty text has none."""
    elements, counts = np.unique(shingle_hashes(value), return_counts=True)
    if not len(elements):
        return []
    rows = weighted_minhash(elements, counts.astype(np.float64), BANDS * ROWS).reshape(BANDS, ROWS)
    out = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return out.view(np.int64).tolist()


def counted(value: str) -> bytes:
    """A text's shingles as a sorted set of 64-bit numbers: 44 bits of hash, 20 bits that count repeats."""
    hashes = np.sort(shingle_hashes(value) >> np.uint64(20))
    first = np.searchsorted(hashes, hashes)
    return np.sort((hashes << np.uint64(20)) + (np.arange(len(hashes)) - first).astype(np.uint64)).tobytes()


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two texts, given their counted shingles."""
    x, y = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
    if not min(len(x), len(y)) or min(len(x), len(y)) < 0.5 * max(len(x), len(y)):
        return 0.0  # under one half whatever they share
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return shared / (len(x) + len(y) - shared)


def per_text(compute: Callable[[str], object], kind: str, text: str) -> Column:
    """``compute`` over a text column, in Arrow batches."""
    @F.pandas_udf(kind)
    def values(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: compute(t or ""))
    return values(F.col(text).cast("string"))


def content_id(text: Column) -> Column:
    """16 bytes that name a text; a null text counts as empty."""
    return F.unhex(F.md5(F.coalesce(text.cast("string"), F.lit("")).cast("binary")))


def verified(pairs: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (a, b) of nodes whose texts are at least ``threshold`` similar."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = [similarity(x, y) >= threshold for x, y in zip(batch["x"], batch["y"])]
            yield batch.loc[alike, ["a", "b"]]

    return (pairs.join(shingles.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(shingles.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInPandas(check, "a binary, b binary"))


def components(links: DataFrame) -> DataFrame:
    """(node, label) with the smallest node that links reach from each linked node.

    Labels spread along links, and each node then takes its label's label, so
    long chains halve with every pass.  Links and labels stay distributed.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "copy-links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    labels = stored(labels, "copy-labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        spread = (labels.join(near, labels["node"] == near["a"])
                  .select("node", F.col("label").alias("before"), F.least("label", "near").alias("label")))
        hops = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        spread = stored(spread.join(hops, "label").select("node", "before", F.least("label", "next").alias("label")),
                        "copy-labels")
        labels = spread.select("node", "label")
        if spread.where("label != before").isEmpty():
            return labels


def meetings(left: DataFrame) -> DataFrame:
    """The buckets of ``left`` that still hold several classes, each member with the ``partners`` it meets.

    In a bucket of few texts every two of them meet, so no member there meets more
    than ``FEW`` others.  In a larger one all members meet its hubs, which are the
    greatest members of ``HUBS`` random parts of the bucket.
    """
    own, part = F.struct("member", "label"), F.pmod(F.xxhash64("member.node"), F.lit(HUBS))
    hubs = F.array_compact(F.array(*[F.max(F.when(part == i, own)) for i in range(HUBS)]))
    buckets = (left.groupBy("band")
               .agg(hubs.alias("hubs"), F.collect_list(F.when(F.col("size") <= FEW, own)).alias("peers"),
                    F.min("label").alias("low"), F.max("label").alias("high"))
               .where("low != high").select("band", "hubs", "peers"))
    partners = F.when(F.col("size") <= FEW, F.col("peers")).otherwise(F.col("hubs"))
    return left.join(buckets, "band").select("band", "size", "member", "label", partners.alias("partners"))


def alike(left: list[bytes], right: list[bytes], threshold: float) -> np.ndarray:
    """Which texts of ``left`` (rows) and ``right`` (columns) are similar enough, given their counted shingles."""
    sets = [np.frombuffer(x, dtype=np.uint64) for x in left + right]
    sizes = np.array([len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[column] > 1  # the others are in no intersection
    row, column = np.repeat(np.arange(len(sets)), sizes)[common], (np.cumsum(times > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(left), len(right)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        here = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        holds[row[here], column[here] - start] = 1
        shared += holds[:len(left)] @ holds[len(left):].T
    return shared / (sizes[:len(left), None] + sizes[None, len(left):] - shared) >= threshold


def links_between_classes(left: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that join all classes of ``left`` (band, node, label) that near copies in one bucket connect.

    Every two members of a bucket with different labels are compared.  Members
    are dealt into blocks of bounded size, and every two blocks of a bucket are
    one task.  A large class has blocks of its own, which never meet each other.
    """
    open_ = left.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    sizes = shingles.select("node", F.greatest(F.lit(1 / BLOCK), F.length("shingles") / BLOCK_BYTES).alias("weight"))
    members = stored(left.join(open_.select("band"), "band").join(sizes, "node"), "copy-members")
    classes = members.groupBy("band", "label").agg(F.sum("weight").alias("weight"))
    own = F.when(F.col("weight") >= 0.5, F.col("label")).alias("own")
    classes = classes.select("band", "label", "weight", own)
    parts = classes.groupBy("band", "own").agg(F.ceil(F.sum("weight")).alias("parts"))
    dealt = stored(members.drop("weight").join(classes.drop("weight"), ["band", "label"])
                   .join(parts.withColumnsRenamed({"band": "_band", "own": "_own"}),
                         (F.col("band") == F.col("_band")) & F.col("own").eqNullSafe(F.col("_own")))
                   .select("band", "node", "label", F.struct(F.coalesce("own", F.lit(b"")).alias("own"), F.pmod(
                       F.xxhash64("node"), F.col("parts")).alias("part")).alias("block")), "copy-blocks")
    blocks = dealt.select("band", "block").distinct()
    meeting = (blocks.withColumnRenamed("block", "one").join(blocks.withColumnRenamed("block", "two"), "band")
               .where((F.col("one") < F.col("two")) & (F.col("one.own") != F.col("two.own"))
                      | (F.col("one") <= F.col("two")) & (F.col("one.own") == F.lit(b"")) & (F.col("two.own") == F.lit(b""))))
    sides = F.explode(F.array_distinct(F.array("one", "two"))).alias("block")
    tasks = (dealt.join(meeting.select("band", "one", "two", sides), ["band", "block"])
             .select("band", "one", "two", (F.col("block") == F.col("one")).alias("first"), "node", "label")
             .join(shingles, "node"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        one = rows[rows["first"]]
        two = one if len(one) == len(rows) else rows[~rows["first"]]
        numbers, _ = pd.factorize(pd.concat([one["label"], two["label"]]))
        found = alike(list(one["shingles"]), list(two["shingles"]), threshold)
        a, b = np.nonzero(found & (numbers[:len(one), None] != numbers[None, len(one):]))
        # One link between two classes is enough.
        pairs = np.sort(np.stack([numbers[a], numbers[len(one) + b]], axis=1), axis=1)
        _, chosen = np.unique(pairs, axis=0, return_index=True)
        return pd.DataFrame({"a": one["node"].to_numpy()[a[chosen]], "b": two["node"].to_numpy()[b[chosen]]})

    return tasks.groupBy("band", "one", "two").applyInPandas(compare, "a binary, b binary").distinct()


def near_copy_classes(df: DataFrame, text: str = "text", id_col: str = "doc_id", threshold: float = 0.8) -> DataFrame:
    """(id, node, class_id) for every row: near copies share the smallest id of their class.

    Texts are near copies if their weighted five-word shingles are at least
    ``threshold`` similar; a class joins all that such links connect.  ``node``
    names a row's exact text.  Null and empty texts are copies of each other.

    Equal texts are one node from the start.  The few nodes of a small bucket are
    all compared with each other.  In a larger bucket each is compared with a few
    hubs, members that meet most others over all their bands.  Edited copies of
    one text resemble their common origin more than each other, so the hubs link
    most of what can be linked.  Large buckets that still hold several classes go
    on with their next hubs, until a round finds no new link.  Then all members of
    different classes that are left in one bucket are compared.
    """
    rows = stored(df.select(F.col(id_col).alias("id"), content_id(F.col(text)).alias("node"),
                            per_text(band_hashes, "array<bigint>", text).alias("bands")), "copy-bands")
    nodes = rows.groupBy("node").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    bands = stored(nodes.select("node", F.explode("bands").alias("band")), "copy-buckets")
    shared = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(bands.join(shared, "band"), "copy-members")
    reach = members.groupBy("node").agg(F.sum("size").alias("reach"))
    member = F.struct("reach", "node").alias("member")
    left = stored(members.join(reach, "node").select("band", "size", member, F.col("node").alias("label")),
                  "copy-members")

    reach = stored(reach.select("node"), "copy-nodes")
    few = reach.count() <= BROADCAST_NODES
    texts = df.select(content_id(F.col(text)).alias("node"), F.col(text).cast("string").alias("text"))
    shingles = stored(texts.join(F.broadcast(reach) if few else reach, "node", "left_semi")
                      .groupBy("node").agg(F.first("text").alias("text")).select("node", per_text(counted, "binary", "text").alias("shingles")),
                      "copy-shingles")

    def relabelled(df: DataFrame, merged: DataFrame) -> DataFrame:
        return df.join(merged, "label", "left").withColumn("label", F.coalesce("merged", "label")).drop("merged")

    def merged_classes(labels: DataFrame, found: DataFrame) -> DataFrame:
        """(label, merged) for the classes that the links ``found`` touch; only their labels are followed."""
        of = lambda side: labels.select(F.col("node").alias(side), F.col("label").alias(f"{side}_label"))
        links = (found.join(of("a"), "a").join(of("b"), "b")
                 .select(F.col("a_label").alias("a"), F.col("b_label").alias("b")).distinct())
        return components(links).select(F.col("node").alias("label"), F.col("label").alias("merged"))

    labels = reach.select("node", F.col("node").alias("label"))
    while True:
        # Buckets whose members all have one class are done, and so are small ones after their round.
        met = stored(meetings(left), "copy-members")
        others = F.transform(F.filter("partners", lambda p: p["label"] != F.col("label")), lambda p: p["member"]["node"])
        # A node meets the same partners in many bands, so they are told apart before each becomes a row.
        pairs = (met.groupBy("member.node").agg(F.array_distinct(F.flatten(F.collect_list(others))).alias("others"))
                 .select("node", F.explode("others").alias("other"))
                 .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
        left = met.where((F.col("size") > FEW) & ~F.exists("partners", lambda p: p["member"] == F.col("member")))
        found = stored(verified(pairs, shingles, threshold), "copy-links")
        if found.isEmpty():
            break
        merged = merged_classes(labels, found)
        labels = stored(relabelled(labels, merged), "copy-labels")
        left = stored(relabelled(left.select("band", "size", "member", "label"), merged), "copy-members")

    if not left.isEmpty():
        found = stored(links_between_classes(left.select("band", "member.node", "label"), shingles, threshold), "copy-links")
        if not found.isEmpty():
            labels = stored(relabelled(labels, merged_classes(labels, found)), "copy-labels")

    ids = stored(rows.groupBy("node").agg(F.min("id").alias("id")).join(labels, "node", "left")
                 .select("node", "id", F.coalesce("label", "node").alias("label")), "copy-classes")
    classes = ids.join(ids.groupBy("label").agg(F.min("id").alias("class_id")), "label").select("node", "class_id")
    return rows.select("id", "node").join(classes, "node").select(F.col("id").alias(id_col), "node", "class_id")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-copy class of every document."""
    return near_copy_classes(read_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("node")


def one_per_class(df: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row of every near-copy class of ``df``, the one with the smallest id, with all its columns."""
    classes = stored(near_copy_classes(df, text, id_col).select(F.col(id_col).alias("_id"), F.col("node").alias("_node"),
                                                                "class_id"), "copy-classes")
    # Rows that share an id may hold different texts, and the smallest id of a class may be null.
    chosen = stored(classes.where(F.col("_id").eqNullSafe(F.col("class_id")))
                    .groupBy("class_id").agg(F.min("_node").alias("_node"), F.count("*").alias("_times")), "copy-chosen")
    rows = (df.select(F.struct(*df.columns).alias("row"), content_id(F.col(text)).alias("_node"), F.col(id_col).alias("_id"))
            .join(chosen.withColumnRenamed("class_id", "_class"), "_node")
            .where(F.col("_id").eqNullSafe(F.col("_class"))))
    if chosen.where("_times > 1").isEmpty():
        return rows.select("row.*")
    single = rows.where("_times = 1").select("row", "_node")
    return single.union(rows.where("_times > 1").select("row", "_node").dropDuplicates(["_node"])).select("row.*")
