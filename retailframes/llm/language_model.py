"""Scoring texts with a log-bilinear language model that is trained on the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailframes.llm.tables import by_bytes, read_table, stored
from retailframes.llm.words import byte_table, split_words

WORDS = byte_table(gaps=b" \t\v\f\r", breaks=b"\n")
CLASSES = 2048  # the end of a text, the most frequent words, and one class for all other words
DIMENSIONS = 32
NOISE, BATCH, RATE = 64, 1024, 0.1
ROUNDS = 3
# Counts of this many frequent words go to every executor; those of other words are joined.
KNOWN_WORDS, KNOWN_BYTES = 200_000, 64
END, OTHER = 0, CLASSES - 1


class LogBilinear:
    """Predicts a class from the two before it.

    The prediction is a sum of the vectors of both, each weighted by position,
    and a class scores by its inner product with that, plus a bias.  All
    parameters lie in one matrix, so that models can be averaged.
    """

    def __init__(self, rows: np.ndarray):
        self.rows = rows.astype(np.float32)
        self.before, self.target = self.rows[:CLASSES, :-1], self.rows[CLASSES:2 * CLASSES, :-1]
        self.bias, self.position = self.rows[CLASSES:2 * CLASSES, -1], self.rows[2 * CLASSES:, :-1]

    @classmethod
    def fresh(cls, share: np.ndarray) -> LogBilinear:
        """A model that gives every class its ``share``, whatever stands before."""
        rows = np.random.default_rng(0).standard_normal((2 * CLASSES + 2, DIMENSIONS + 1)) * 0.1
        rows[:CLASSES, -1], rows[2 * CLASSES:] = 0, 1
        rows[CLASSES:2 * CLASSES, -1] = np.log(share)
        return cls(rows)

    def predicted(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        return self.before[one] * self.position[0] + self.before[two] * self.position[1]

    def train(self, one: np.ndarray, two: np.ndarray, target: np.ndarray, share: np.ndarray,
              squares: np.ndarray, rng: np.random.Generator) -> None:
        """One pass of noise-contrastive estimation: tell each class from classes drawn by their share.

        A batch shares its noise.  ``squares`` holds the sums of squared
        gradients that the step sizes follow.
        """
        expected = np.log(NOISE * share).astype(np.float32)
        drawn = rng.choice(CLASSES, size=(len(target) // BATCH + 1, NOISE), p=share)
        order = rng.permutation(len(target))
        for i, noise in enumerate(drawn):
            at = order[i * BATCH:(i + 1) * BATCH]
            if not len(at):
                return
            a, b, w = one[at], two[at], target[at]
            guess, true, false = self.predicted(a, b), self.target[w], self.target[noise]
            right = sigmoid(expected[w] - (guess * true).sum(axis=1) - self.bias[w])[:, None]
            wrong = -sigmoid(guess @ false.T + self.bias[noise] - expected[noise])
            back = right * true + wrong @ false
            places = np.concatenate([a, b, CLASSES + w, CLASSES + noise])
            slopes = np.zeros((len(places), DIMENSIONS + 1), dtype=np.float32)
            n = len(at)
            slopes[:n, :-1], slopes[n:2 * n, :-1] = back * self.position[0], back * self.position[1]
            slopes[2 * n:3 * n, :-1], slopes[2 * n:3 * n, -1:] = right * guess, right
            slopes[3 * n:, :-1], slopes[3 * n:, -1] = wrong.T @ guess, wrong.sum(axis=0)
            sort = np.argsort(places, kind="stable")
            rows, begins = np.unique(places[sort], return_index=True)
            self.step(rows, np.add.reduceat(slopes[sort], begins), squares)
            weights = np.stack([(back * self.before[a]).sum(axis=0), (back * self.before[b]).sum(axis=0)])
            self.step(np.array([2 * CLASSES, 2 * CLASSES + 1]), np.pad(weights, ((0, 0), (0, 1))), squares)

    def step(self, rows: np.ndarray, slopes: np.ndarray, squares: np.ndarray) -> None:
        squares[rows] += slopes ** 2
        self.rows[rows] += RATE * slopes / np.sqrt(squares[rows])

    def log_probabilities(self, one: np.ndarray, two: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The natural log of each target's probability; those of all classes add up to one."""
        context = one * CLASSES + two
        held = np.zeros(CLASSES * CLASSES, dtype=bool)
        held[context] = True
        distinct = np.flatnonzero(held)
        total = np.zeros(CLASSES * CLASSES, dtype=np.float32)
        for some in np.array_split(distinct, len(distinct) // 2048 + 1):
            scores = self.predicted(some // CLASSES, some % CLASSES) @ self.target.T + self.bias
            top = scores.max(axis=1, initial=-np.inf, keepdims=True)
            total[some] = top[:, 0] + np.log(np.exp(scores - top).sum(axis=1))
        out = np.empty(len(target))
        for start in range(0, len(target), 1 << 18):
            part = slice(start, start + (1 << 18))
            own = (self.predicted(one[part], two[part]) * self.target[target[part]]).sum(axis=1)
            out[part] = own + self.bias[target[part]] - total[context[part]]
        return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def stream(classes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of some texts with the two before each, and their texts; every text has its end as last token."""
    tokens, of = np.full(len(classes) + texts, END), np.empty(len(classes) + texts, dtype=np.int64)
    tokens[np.arange(len(classes)) + owner] = classes
    sizes = np.bincount(owner, minlength=texts) + 1
    of = np.repeat(np.arange(texts), sizes)
    one = np.append(END, tokens[:-1])
    two = np.where(one == END, END, np.append(END, one[:-1]))
    return tokens, one, two, of


def held_out(id_col: str) -> Column:
    """Whether a row is left out of the training: the seventh of all ids with remainder 2."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 7 == 2


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all ``text`` values, the end of a text included as an empty word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", 16 << 20):
            words = split_words(batch.column("text"), WORDS)
            n = np.bincount(words.ids, minlength=len(words.vocabulary))
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([words.vocabulary.take(pa.array(used)), pa.array([b""], pa.binary())]),
                 pa.array(np.append(n[used], batch.num_rows), pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """The most frequent words and their counts, in falling order, ``KNOWN_WORDS`` at most.

    Words are told apart by the size of their count, in steps of a fifth, so
    that none of the others has to be sorted or moved.
    """
    usable = counts.where((F.length("word") > 0) & (F.length("word") <= KNOWN_BYTES)).withColumn(
        "step", F.floor(4 * F.log2("n")))
    steps = sorted(((r["step"], r["count"]) for r in usable.groupBy("step").count().collect()), reverse=True)
    held = np.cumsum([n for _, n in steps]) <= KNOWN_WORDS
    least = min((step for (step, _), fits in zip(steps, held) if fits), default=1 << 10)
    found = usable.where(F.col("step") >= least).select("word", "n").toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return pa.concat_arrays([pa.array([], pa.binary()), *found["word"].chunks]), found["n"].to_numpy()


def train(texts: DataFrame, words: pa.Array, share: np.ndarray, rounds: int = ROUNDS) -> LogBilinear:
    """A model of the classes of ``words``, trained on every row of ``texts`` (row, text).

    Each round takes its part of the rows.  Every task goes on from the common
    model with the texts that it reads, and the results are averaged by the
    tokens behind them.
    """
    spark = texts.sparkSession
    model = LogBilinear.fresh(share)
    known = spark.sparkContext.broadcast(words)
    for i in range(rounds):
        start = spark.sparkContext.broadcast(model.rows)

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
            own, rng = LogBilinear(start.value.copy()), np.random.default_rng(i)
            squares, seen = np.ones_like(own.rows), 0
            for batch in by_bytes(batches, "text", 8 << 20):
                split = split_words(batch.column("text"), WORDS)
                tokens, one, two, _ = stream(classes_of(split.vocabulary, known)[split.ids], split.owner, batch.num_rows)
                own.train(one, two, tokens, share, squares, rng)
                seen += len(tokens)
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(own.rows)), pa.int32()), pa.array(np.full(len(own.rows), float(seen))),
                     pa.array(list(own.rows.astype(np.float64)), pa.list_(pa.float64()))], ["place", "seen", "row"])

        part = texts.where(F.pmod(F.xxhash64("row"), F.lit(rounds)) == i).select("text")
        means = [(F.sum(F.col("row")[j] * F.col("seen")) / F.sum("seen")).alias(f"v{j}") for j in range(DIMENSIONS + 1)]
        rows = (part.mapInArrow(fit, "place int, seen double, row array<double>").groupBy("place").agg(*means).toPandas()
                .sort_values("place").drop(columns="place").to_numpy())
        if len(rows):
            model = LogBilinear(rows)
    return model


def classes_of(vocabulary: pa.Array, words: Broadcast) -> np.ndarray:
    """The class of each entry: words follow the end of a text in their order, all others share the last class."""
    place = pc.fill_null(pc.index_in(vocabulary, words.value), OTHER - 1)
    return place.to_numpy().astype(np.int64) + 1


def score_texts(df: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row.

    Texts are lower-cased (A-Z) and split at white space; the end of a text is a
    token too.  The model learns from all rows but those that ``held_out`` marks.
    ``score`` is the log10 probability that it gives the whole text.  Words
    outside the ``CLASSES`` most frequent ones have the probability of their
    common class times their smoothed share in it, so any text has one.
    ``base_score`` is the log10 probability by smoothed counts of single tokens.

    A null text counts as empty: one token, its end.  Rows that repeat are
    scored, and learned from, each.  Other columns are left out.  An empty table
    gives no rows; without any row to learn from, all words are unknown.
    """
    spark = df.sparkSession
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), held_out(id_col).alias("held_out"),
                     F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    learned = rows.where(~F.col("held_out"))
    counts = stored(word_counts(learned), "word-counts")
    tokens, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    tokens = tokens or 0
    words, n = frequent_words(counts)
    ends = (counts.where(F.length("word") == 0).first() or {"n": 0})["n"]

    short = words[:CLASSES - 2]
    in_classes = int(n[:CLASSES - 2].sum())
    others, other_words = tokens - ends - in_classes, distinct - len(short) - (ends > 0)
    share = np.ones(CLASSES)
    share[END] += ends
    share[1:len(short) + 1] += n[:CLASSES - 2]
    share[OTHER] += others
    share /= share.sum()
    model = spark.sparkContext.broadcast(train(learned, short, share).rows)
    short, known = spark.sparkContext.broadcast(short), spark.sparkContext.broadcast((words, np.append(n, 0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lbl, (words, n) = LogBilinear(model.value), known.value
        for batch in by_bytes(batches, "text", 8 << 20):
            texts = batch.num_rows
            split = split_words(batch.column("text"), WORDS)
            classes = classes_of(split.vocabulary, short)
            target, one, two, of = stream(classes[split.ids], split.owner, texts)
            place = pc.fill_null(pc.index_in(split.vocabulary, words), -1).to_numpy()
            times = n[place]
            logs = np.log10(times + 1.0)
            per_text = lambda values: np.bincount(split.owner, weights=values[split.ids], minlength=texts)
            # Words without a known count leave with their text, to meet their count later.
            open_ = place[split.ids] < 0
            keys, repeats = np.unique(split.owner[open_] * max(1, len(place)) + split.ids[open_], return_counts=True)
            offsets = pa.array(np.searchsorted(keys, np.arange(texts + 1) * max(1, len(place))), pa.int32())
            rare = pa.StructArray.from_arrays([split.vocabulary.take(pa.array(keys % max(1, len(place)))),
                                               pa.array(repeats, pa.int32())], ["word", "times"])
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("id"), batch.column("held_out"),
                pa.array(np.bincount(of, minlength=texts), pa.int64()),
                pa.array(per_text((times > 0).astype(float)).astype(np.int64) + (ends > 0)),
                pa.array(per_text(logs) + np.log10(ends + 1)),
                pa.array(np.bincount(of, weights=lbl.log_probabilities(one, two, target), minlength=texts) / np.log(10)
                         + per_text(np.where(classes == OTHER, logs - np.log10(others + other_words + 1), 0))),
                pa.ListArray.from_arrays(offsets, rare)],
                ["row", "id", "held_out", "n_tokens", "known", "base", "model", "rare"])

    kind = rows.schema["id"].dataType.simpleString()
    scored = stored(rows.mapInArrow(score, f"row bigint, id {kind}, held_out boolean, n_tokens bigint, known bigint, "
                                           "base double, model double, rare array<struct<word:binary,times:int>>"), "text-scores")
    rest = (scored.select("row", F.inline("rare")).join(counts, "word").groupBy("row")
            .agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs")))
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("known") + more).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("model") + logs).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log probability of every document under a model trained on six sevenths of them."""
    return score_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
