"""Removing passages of lines that repeat across a corpus, wherever they start and end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailframes.llm.tables import KEY, read_table, row_key, stored

NEWLINE = "\n"
ORIGIN = ["from1", "from2", "from_at"]


def _words(line: Column) -> Column:
    """Words of a line, counted by the spaces between them; a blank line has none."""
    trimmed = F.trim(line)
    return F.when(trimmed == "", 0).otherwise(F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit(""))) + 1)


def line_of_words(min_words: int) -> Column:
    """The line number of each word of the array column ``lines``; a line counts ``min_words`` words at most."""
    return F.flatten(F.transform("lines", lambda line, i: F.array_repeat(i, F.least(_words(line), F.lit(min_words)))))


def shortest_passages(min_words: int) -> Column:
    """(at, n): first line and number of lines of the passages that just reach ``min_words`` words.

    There is one from each line on and one up to each line, read from the array
    column ``line_of``.  Together they cover every longer passage to its first
    and last line, and they depend on nothing outside it.
    """
    line = lambda p: F.get("line_of", p)
    last = lambda p: p + (min_words - 1)
    starts = lambda p: ~line(p - 1).eqNullSafe(line(p))
    ends = lambda p: ~line(last(p) + 1).eqNullSafe(line(last(p)))
    words = F.sequence(F.lit(0), F.greatest(F.size("line_of") - min_words, F.lit(0)))
    found = F.filter(words, lambda p: line(last(p)).isNotNull() & (starts(p) | ends(p)))
    return F.array_distinct(F.transform(found, lambda p: F.struct(
        line(p).alias("at"), (line(last(p)) - line(p) + 1).alias("n"))))


def joined_runs(copies: DataFrame) -> DataFrame:
    """``copies`` (key, at, n, origin) joined where they touch or overlap and follow each other in their origin too."""
    same = Window.partitionBy(*KEY, "from1", "from2", "shift").orderBy("at", "n")
    before = F.max(F.col("at") + F.col("n")).over(same.rowsBetween(Window.unboundedPreceding, -1))
    return (copies.withColumn("shift", F.col("at") - F.col("from_at"))
            .withColumn("new", F.coalesce(F.col("at") > before, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(same.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*KEY, "from1", "from2", "shift", "run")
            .agg(F.min("at").alias("at"), F.max(F.col("at") + F.col("n")).alias("end"))
            .select(*KEY, "at", (F.col("end") - F.col("at")).alias("n"), "from1", "from2",
                    (F.col("at") - F.col("shift")).alias("from_at")))


def remove_repeated_passages(df: DataFrame, text: str = "text", id_col: str = "doc_id", min_words: int = 50,
                             removed: str | None = None) -> DataFrame:
    """``df`` without the passages of whole lines that an earlier row, or the same text further up, already holds.

    A passage counts if it has at least ``min_words`` words, however short its
    lines; its first occurrence by id and place stays.  Hashes only propose: a
    passage goes if its bytes equal those of the earlier occurrence.  All rows
    and columns stay, in a text that was wholly repeated no words remain, and
    null texts stay null.  Rows equal in id and text are treated alike.
    ``removed`` names a column for the number of lines taken out.
    """
    texts = (df.select(F.col(id_col).alias("id"), F.col(text).cast("string").alias("_text"))
             .where(F.length("_text") >= 2 * min_words - 1)
             .select("id", *row_key("id", "_text"), F.split("_text", NEWLINE, -1).alias("lines")))
    hashed = lambda p: F.struct(p["at"].alias("at"), p["n"].alias("n"),
                                F.xxhash64(F.slice("hashes", p["at"] + 1, p["n"])).alias("hash"))
    found = stored(texts.withColumns({"hashes": F.transform("lines", lambda line: F.xxhash64(line)),
                                      "line_of": line_of_words(min_words)})
                   .select("id", *KEY, "hashes", shortest_passages(min_words).alias("passages"))
                   .select("id", *KEY, F.explode(F.transform("passages", hashed)).alias("p"))
                   .select(F.struct("id", *KEY, "p.at").alias("place"), "p.n", "p.hash"), "passages")
    # Occurrences are counted by hash before any text moves; only repeated passages are read again.
    repeated = (found.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("times"))
                .where(F.col("times") > 1).select("hash", "first"))
    copies = (found.join(repeated, "hash")
              .select("place._key1", "place._key2", "place.at", "n", F.col("first._key1").alias("from1"),
                      F.col("first._key2").alias("from2"), F.col("first.at").alias("from_at"))
              # A passage that overlaps its first occurrence is part of what stays.
              .where((F.col("_key1") != F.col("from1")) | (F.col("_key2") != F.col("from2"))
                     | (F.col("at") >= F.col("from_at") + F.col("n"))))
    runs = stored(joined_runs(copies), "repeated-runs")

    origins = runs.select(F.col("from1").alias("_key1"), F.col("from2").alias("_key2"), F.col("from_at").alias("at"), "n",
                          *ORIGIN).distinct()
    asked = (runs.withColumn("stays", F.lit(False)).unionByName(origins.withColumn("stays", F.lit(True)))
             .groupBy(*KEY).agg(F.collect_list(F.struct("at", "n", *ORIGIN, "stays")).alias("asked")))
    passage = F.array_join(F.slice("lines", F.col("a.at") + 1, F.col("a.n")), NEWLINE).alias("passage")
    read = stored(texts.join(asked, KEY).select(*KEY, "lines", F.explode("asked").alias("a")).select(*KEY, "a.*", passage),
                  "repeated-passages")
    staying = read.where("stays").select(*ORIGIN, "n", "passage").distinct()
    gone = (read.where("not stays").join(staying, [*ORIGIN, "n", "passage"])
            .groupBy(*KEY).agg(F.collect_set(F.struct("at", "n")).alias("_gone")))

    own = F.col("row")[text]
    lines = F.split(own.cast("string"), NEWLINE, -1)
    kept = F.filter(lines, lambda line, i: ~F.exists("_gone", lambda g: (i >= g["at"]) & (i < g["at"] + g["n"])))
    joined = df.select(F.struct(*df.columns).alias("row"), *row_key(id_col, text)).join(gone, KEY, "left")
    cleaned = F.when(F.col("_gone").isNull(), own).otherwise(F.array_join(kept, NEWLINE))
    count = F.when(F.col("_gone").isNull(), 0).otherwise(F.size(lines) - F.size(kept))
    return joined.select(*(cleaned.alias(c) if c == text else F.col("row")[c].alias(c) for c in df.columns),
                         *([count.alias(removed)] if removed else []))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 50 or more words that stand in an earlier one."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents, removed="removed_lines")
