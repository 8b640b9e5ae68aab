"""Ranked search by words: posting lists in blocks of similar documents, skipped where exact bounds allow."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailframes.llm.tables import by_bytes, read_table, stored
from retailframes.llm.words import byte_table, split_words

TERMS = byte_table(gaps=bytes(b for b in range(128) if not chr(b).isalnum()))
BLOCK = 64  # documents in a block of a posting list, about
SHARD_TERMS = 1 << 20  # postings that are indexed and searched together
BLOCK_TERMS = 1 << 20  # terms of the queries that are sent to every executor, about; more go in several passes
PILOT = 4096  # documents that set the first floors, about
DIMENSIONS = 32


class Query:
    """An item's terms: places in the vocabulary, each with its weight times its repeats."""

    def __init__(self, item: int, terms: np.ndarray, weights: np.ndarray):
        self.item, self.terms, self.weights = item, terms, weights


class Best:
    """The best documents of one query so far, equal scores by smaller id."""

    def __init__(self, k: int, floor: int = 1):
        self.k, self.floor = k, floor
        self.scores, self.ids = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.floor
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.floor = max(self.floor, int(self.scores[-1]))


class BlockedIndex:
    """Posting lists of some documents.

    Each list is clustered by the similarity of its documents, and every cluster
    has a summary: for each term, the greatest impact on any of its documents.
    The inner product of a query and a summary is then at least the score of
    every document there.  ``starts`` has where each document's ``terms`` and
    ``impacts`` begin, and the end of the last.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        self.ids, self.starts, self.terms, self.impacts = ids, starts, terms, impacts
        self.vocabulary = vocabulary
        order = np.argsort(terms, kind="stable")
        self.postings = np.repeat(np.arange(len(ids)), np.diff(starts))[order]
        self.lists = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.most = np.zeros(vocabulary, dtype=np.int64)
        np.maximum.at(self.most, terms, impacts)
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        self.points: np.ndarray | None = None

    def places(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the terms of ``docs`` stand, and where each document begins among them."""
        sizes = self.starts[docs + 1] - self.starts[docs]
        begins = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self.starts[docs] - begins, sizes), begins

    def clusters(self, docs: np.ndarray) -> np.ndarray:
        """A cluster for each document of a posting list, the one whose centre points most nearly the same way."""
        if len(docs) <= BLOCK:
            return np.zeros(len(docs), dtype=np.int64)
        if self.points is None:
            axes = np.random.default_rng(0).standard_normal((self.vocabulary, DIMENSIONS)).astype(np.float32)
            full = np.flatnonzero(np.diff(self.starts))
            self.points = np.zeros((len(self.ids), DIMENSIONS), dtype=np.float32)
            for some in np.array_split(full, len(full) // 4096 + 1):
                at, begins = self.places(some)
                sums = np.add.reduceat(axes[self.terms[at]] * self.impacts[at, None].astype(np.float32), begins)
                self.points[some] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        centres = docs[np.linspace(0, len(docs) - 1, -(-len(docs) // BLOCK)).astype(np.int64)]
        return np.concatenate([np.argmax(self.points[some] @ self.points[centres].T, axis=1)
                               for some in np.array_split(docs, len(docs) // 4096 + 1)])

    def blocked(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents in the order of their blocks, where each block begins, and the blocks' summaries."""
        if term not in self.blocks:
            docs = self.postings[self.lists[term]:self.lists[term + 1]]
            label = self.clusters(docs)
            order = np.argsort(label, kind="stable")
            docs, (_, begins, label) = docs[order], np.unique(label[order], return_index=True, return_inverse=True)
            at, _ = self.places(docs)
            summaries = np.zeros((len(begins), self.vocabulary), dtype=np.int32)
            row = np.repeat(label, self.starts[docs + 1] - self.starts[docs])
            np.maximum.at(summaries.reshape(-1), row * self.vocabulary + self.terms[at], self.impacts[at].astype(np.int32))
            self.blocks[term] = docs, np.append(begins, len(docs)), summaries
        return self.blocks[term]

    def search(self, query: Query, best: Best) -> None:
        """Add to ``best`` all documents that belong there.

        Terms that together can't reach the floor need no look at their lists: a
        document without any other term scores less.  In the other lists a block
        is skipped only if its bound is under the floor, which rises on the way.
        """
        reach = query.weights * self.most[query.terms]
        order = np.argsort(reach, kind="stable")
        needed = order[np.cumsum(reach[order]) >= best.floor]
        found = [(bound, term, block) for term in query.terms[needed]
                 for block, bound in enumerate(self.blocked(term)[2][:, query.terms] @ query.weights)
                 if bound >= best.floor]
        found.sort(reverse=True)
        weights = np.zeros(self.vocabulary, dtype=np.int64)
        weights[query.terms] = query.weights
        seen, start, some = np.zeros(len(self.ids), dtype=bool), 0, 4
        while start < len(found) and found[start][0] >= best.floor:
            docs = []
            for bound, term, block in found[start:start + some]:
                if bound >= best.floor:
                    members, begins, _ = self.blocked(term)
                    docs.append(members[begins[block]:begins[block + 1]])
            start, some = start + some, 2 * some
            docs = np.unique(np.concatenate(docs))
            docs = docs[~seen[docs]]
            if len(docs):
                seen[docs] = True
                at, begins = self.places(docs)
                best.add(np.add.reduceat(weights[self.terms[at]] * self.impacts[at], begins), self.ids[docs])


def term_counts(df: DataFrame, text: str, id_col: str, vocabulary: pa.Array) -> DataFrame:
    """(id, n, terms, times): every text's number of terms, and which of ``vocabulary`` it holds how often."""
    known = df.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", 16 << 20):
            words = split_words(batch.column("text"), TERMS)
            place = pc.fill_null(pc.index_in(words.vocabulary, known.value), -1).to_numpy()[words.ids]
            size, held = max(1, len(known.value)), place >= 0
            keys, times = np.unique(words.owner[held] * size + place[held], return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * size), pa.int32())
            n = np.bincount(words.owner, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(keys % size, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], ["id", "n", "terms", "times"])

    return df.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")) \
        .mapInArrow(count, "id bigint, n bigint, terms array<int>, times array<int>")


def impacts(n: np.ndarray, times: np.ndarray, documents: int, length: int) -> np.ndarray:
    """What a term that a document of ``n`` terms holds so many ``times`` adds, before its weight."""
    damping = 25 + 75 * n * documents // max(1, length)
    return 1_000_000_000 * times // (1000 * times + 8 * damping)


def indexed(rows: pd.DataFrame, documents: int, length: int, vocabulary: int) -> BlockedIndex:
    sizes = rows["terms"].map(len).to_numpy(dtype=np.int64)
    terms, times = (np.concatenate([*rows[c], np.zeros(0, dtype=np.int32)]).astype(np.int64) for c in ("terms", "times"))
    return BlockedIndex(rows["id"].to_numpy(dtype=np.int64), np.append(0, np.cumsum(sizes)), terms,
                        impacts(np.repeat(rows["n"].to_numpy(dtype=np.int64), sizes), times, documents, length), vocabulary)


def search(df: DataFrame, queries: DataFrame, k: int = 10, text: str = "text", id_col: str = "doc_id",
           query_text: str = "text", query_id: str = "item_id") -> DataFrame:
    """(query id, rank, id, score): the ``k`` rows of ``df`` that score highest for each query, if above 0.

    Terms are runs of letters and digits, and of all characters beyond ASCII,
    with A-Z lower-cased.  A score adds up, for every term of the query with its
    repeats, the term's weight times its damped count in the document, in whole
    numbers; equal scores go by the smaller id.  Long documents are damped more.

    Each task indexes the documents it reads and searches them for all queries,
    so no document moves.  The floors that the search starts with are exact
    scores among a few of the documents.  A null or empty text has no terms.
    Rows that repeat are documents of their own.  Rows without an id count in
    the statistics but are not returned.  Where rows repeat a query's id, the
    smallest text asks.  Other columns are left out, and empty tables give no rows.
    """
    asked = stored(queries.groupBy(F.col(query_id).alias("item")).agg(F.min(F.col(query_text).cast("string")).alias("text"))
                   .where("text IS NOT NULL").withColumn("size", F.length("text")), "search-queries")
    passes = -(-(asked.agg(F.sum("size")).first()[0] or 0) // (4 * BLOCK_TERMS)) or 1
    found = [_search(df, asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i), k, text, id_col) for i in range(passes)]
    best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return (out.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("item").alias(query_id), "rank", F.col("id").alias(id_col), "score"))


def _search(df: DataFrame, asked: DataFrame, k: int, text: str, id_col: str) -> DataFrame:
    """The best documents for queries of a bounded size, of which every task finds its own."""
    spark = df.sparkSession
    items = asked.select("item", "text").toArrow()
    words = split_words(items["text"].combine_chunks(), TERMS)
    used, place = np.unique(words.ids, return_inverse=True)
    vocabulary = words.vocabulary.take(pa.array(used))
    vectors = stored(term_counts(df, text, id_col, vocabulary), "search-terms")

    documents, length = vectors.agg(F.count(F.when(F.col("n") > 0, 1)), F.sum("n")).first()
    length, frequency = length or 0, np.zeros(len(used), dtype=np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * frequency + 1))).astype(np.int64)
    queries = []
    for i in range(len(items)):
        terms, repeats = np.unique(place[words.owner == i], return_counts=True)
        queries.append(Query(i, terms, weight[terms] * repeats))

    # The k-th score among some documents is no more than that among all.
    pilot = vectors.where(F.pmod(F.xxhash64("id"), F.lit(-(-documents // PILOT) or 1)) == 0).toPandas()
    floors, index = [], indexed(pilot, documents, length, len(used))
    for query in queries:
        best = Best(k)
        index.search(query, best)
        floors.append(best.floor)
    shared = spark.sparkContext.broadcast((queries, floors))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, floors = shared.value
        best = [Best(k, floor) for floor in floors]
        held, size = [], 0

        def look() -> None:
            index = indexed(pd.concat(held), documents, length, len(used))
            for query in queries:
                index.search(query, best[query.item])

        for batch in batches:
            held.append(batch)
            size += int(batch["terms"].map(len).sum())
            if size >= SHARD_TERMS:
                look()
                held, size = [], 0
        if held:
            look()
        yield pd.DataFrame({"place": np.repeat(np.arange(len(best)), [len(b.ids) for b in best]),
                            "id": np.concatenate([*(b.ids for b in best), np.zeros(0, dtype=np.int64)]),
                            "score": np.concatenate([*(b.scores for b in best), np.zeros(0, dtype=np.int64)])})

    kind = asked.schema["item"].dataType
    names = spark.createDataFrame([(i, x) for i, x in enumerate(items["item"].to_pylist())],
                                  f"place bigint, item {kind.simpleString()}")
    return (vectors.where("id IS NOT NULL").mapInPandas(find, "place bigint, id bigint, score bigint")
            .join(F.broadcast(names), "place").select("item", "id", "score"))


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, sf_dir, "documents").select("doc_id", "text"), read_table(spark, sf_dir, "benchmark"))
