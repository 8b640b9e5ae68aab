"""The store's multi-table JSON export, read as distributed lines.

An export file is one JSON array of records: a header, a database record and
table records whose ``data`` is an array of flat row objects.  Line breaks may
fall wherever JSON allows them: one row per line, a whole table or the whole
file on one line, or every cell on a line of its own.  Files are read as
(file_name, line_no, line) rows and parsed in parallel, whatever their size.

A line break never falls inside a JSON string, so every line can be cut into
its brackets, complete flat objects and the text between them.  How deep each of
these parts is nested follows from running sums: within blocks of lines, and
over one row per block.  The same way each part finds the record, array and row
that were opened last before it.  Only rows that are spread over several lines
are put together again; all others are decoded where they were found.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from .. import schema as S

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

EXPORT_TABLES = tuple(S.TABLES)  # users, address, category, ... bill

_RECORD = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("data", T.StringType()),
])
_CELLS = T.MapType(T.StringType(), T.StringType())

# Lines that are nested and numbered together by one task.
BUCKET = 1 << 16

# Possessive repeats never step back, so texts and lines of any length match without recursion.
_TEXT = r'(?:[^"{}\[\]]++|"(?:[^"\\]++|\\.)*+")'
_PART = rf"\{{{_TEXT}*+\}}|[{{}}\[\]]|{_TEXT}++"

# Depth of a part: the file's array is 1, its records 2, their arrays 3 and the rows in those 4.
_RECORDS, _IN_RECORD, _ROWS, _IN_ROW = 1, 2, 3, 4


def _nested_parts(lines: DataFrame) -> DataFrame:
    """The parts of all lines in order, each with its ``depth`` once it is read.

    A complete flat object keeps the depth around it.
    """
    parts = F.regexp_extract_all("line", F.lit(_PART), F.lit(0))
    block = F.floor(F.col("line_no") / BUCKET).cast("bigint").alias("block")
    # All that follows reads the lines from this one shuffle.
    lines = (lines.select("file_name", "line_no", "line", block).repartition("file_name", "block")
             .select("file_name", "line_no", "block", parts.alias("parts")))
    among = lambda *brackets: F.size(F.filter("parts", lambda p: p.isin(*brackets)))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    rises = (lines.groupBy("file_name", "block").agg(F.sum(among("{", "[") - among("}", "]")).alias("rise"))
             .select("file_name", "block", F.coalesce(F.sum("rise").over(before), F.lit(0)).alias("outer")))
    step = F.when(F.col("part").isin("{", "["), 1).when(F.col("part").isin("}", "]"), -1).otherwise(0)
    depth = F.col("outer") + F.sum(step).over(Window.partitionBy("file_name", "block").orderBy("line_no", "place"))
    return (lines.join(rises, ["file_name", "block"])
            .select("file_name", "block", "line_no", "outer", F.posexplode("parts").alias("place", "part"))
            .select("file_name", "block", "line_no", "place", "part", depth.alias("depth"))
            # Commas between records and between rows have no more use.
            .where(~(F.col("depth").isin(_RECORDS, _ROWS) & F.col("part").rlike(r"^[\s,]*$"))))


def _placed_parts(lines: DataFrame, keep: bool) -> DataFrame:
    """Nested parts with the start of their ``record``, ``array`` and ``row``, and the ``rows`` begun so far."""
    parts = _nested_parts(lines)
    if keep:
        parts = parts.checkpoint(eager=True)
    at, opens, depth = F.struct("line_no", "place"), F.col("part").isin("{", "["), F.col("depth")
    begins = {
        "record": opens & (depth == _IN_RECORD) | _whole(_RECORDS),
        "array": opens & (depth == _ROWS),
        "row": opens & (depth == _IN_ROW) | _whole(_ROWS),
    }
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (parts.groupBy("file_name", "block")
               .agg(*[F.max(F.when(begun, at)).alias(name) for name, begun in begins.items()],
                    F.count_if(begins["row"]).alias("rows"))
               .select("file_name", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows"),
                       *[F.last(name, ignorenulls=True).over(before).alias("_" + name) for name in begins]))
    here = Window.partitionBy("file_name", "block").orderBy("line_no", "place")
    return parts.join(carried, ["file_name", "block"]).select(
        "file_name", "line_no", "place", "part", "depth",
        (F.col("_rows") + F.count_if(begins["row"]).over(here)).alias("rows"),
        *[F.coalesce(F.last(F.when(begun, at), ignorenulls=True).over(here), F.col("_" + name)).alias(name)
          for name, begun in begins.items()])


def _whole(depth: int) -> Column:
    """Whether a part is a complete flat object at ``depth``."""
    return (F.col("depth") == depth) & F.col("part").startswith("{") & (F.length("part") > 1)


def _joined(start: str) -> Column:
    """The parts of one group as text, in order."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "place", "part"))),
                                    lambda p: p["part"]), "").alias(start)


def _counted_tables(parts: DataFrame) -> DataFrame:
    """(file_name, table_name, array, first) of the table records that count: where their data starts, and at which row.

    Within a file a repeated table name keeps only its last record; a record without data has no rows.
    """
    depth, part = F.col("depth"), F.col("part")
    # In a record's own text every nested array is replaced by its place, so that ``data`` tells where its rows are.
    place = F.concat_ws(" ", F.lit('"'), "line_no", "place", "rows", F.lit('"'))
    text = (F.when((depth == _ROWS) & (part == "["), place).when((depth == _ROWS) & (part == "{"), F.lit("null"))
            .when((depth == _RECORDS) & (part == "}") | _whole(_RECORDS), part)
            .when((depth == _IN_RECORD) & ~part.isin("]", "}"), part))
    records = (parts.withColumn("part", text).where("part IS NOT NULL AND record IS NOT NULL")
               .groupBy("file_name", "record").agg(_joined("text"))
               .select("file_name", "record", F.from_json("text", _RECORD).alias("json")))
    last = Window.partitionBy("file_name", "json.name").orderBy(F.desc("record"))
    numbers = F.split(F.trim("json.data"), " ")
    return (records.where((F.col("json.type") == "table") & F.col("json.name").isin(*EXPORT_TABLES))
            .withColumn("rank", F.row_number().over(last))
            .where((F.col("rank") == 1) & F.col("json.data").rlike("^ [0-9]+ [0-9]+ [0-9]+ $"))
            .select("file_name", F.col("json.name").alias("table_name"),
                    F.struct(numbers[0].cast("bigint").alias("line_no"), numbers[1].cast("int").alias("place")).alias("array"),
                    numbers[2].cast("bigint").alias("first")))


def parse_exports(lines: DataFrame, keep: bool = True) -> DataFrame:
    """Data rows of the ten store tables: (file_name, line_no, table_name, row_no, cells).

    ``line_no`` is the line that a row starts in and ``row_no`` its place in its
    table's data, from 1.  ``cells`` maps column name to the cell's JSON text
    value (a JSON null is a null value; a missing field has no entry).  Files
    are independent.

    ``keep`` puts the nested parts in the checkpoint folder, so that they are
    cut out once.  That writes all texts as they are: without it nothing is
    written, which loads need that must hash passwords first.
    """
    parts = _placed_parts(lines, keep)
    depth = F.col("depth")
    whole = parts.where(_whole(_ROWS)).select("file_name", "line_no", "array", "rows", F.col("part").alias("text"))
    spread = (parts.where((depth >= _IN_ROW) | (depth == _ROWS) & F.col("part").isin("]", "}"))
              .groupBy("file_name", "row").agg(F.first("array").alias("array"), F.min("rows").alias("rows"), _joined("text"))
              .where(F.col("text").startswith("{"))
              .select("file_name", "row.line_no", "array", "rows", "text"))
    return (whole.union(spread).join(_counted_tables(parts), ["file_name", "array"])
            .select("file_name", "line_no", "table_name", (F.col("rows") - F.col("first")).alias("row_no"),
                    F.from_json("text", _CELLS).alias("cells")))


def read_export_tables(lines: DataFrame, keep: bool = True) -> DataFrame:
    """Data rows of the ten store tables with their line: (file_name, line_no, table_name, cells)."""
    return parse_exports(lines, keep).drop("row_no")


BROADCAST_SPLITS = 100_000


def read_export_files(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read export files as (file_name, line_no, line) with exact 1-based line numbers.

    Files are split like any text input.  A line belongs to the split it starts
    in, and a split's lines arrive in file order, so a line's number is the
    count of lines in earlier splits of its file plus its rank within the split.
    Per-split counts are tiny (one row per split) and are summed with a window
    over splits only.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return number_lines(spark.read.text(paths).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_block")))


def number_lines(raw: DataFrame) -> DataFrame:
    """(line, file_path, file_name, _block) text rows numbered 1.. within each file.

    A base name that files of several folders share is replaced by their paths,
    so no two files ever pass for one.

    The numbering needs the same rows twice (counts, then ranks), so they are
    pinned in the shared checkpoint folder: a lost executor cannot renumber a split.
    """
    raw = raw.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    splits = raw.groupBy("file_name", "file_path", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                                 F.min("_mid").alias("_first"))
    named = Window.partitionBy("file_name")
    shared = F.min("file_path").over(named) != F.max("file_path").over(named)
    splits = splits.withColumn("file_name", F.when(shared, F.col("file_path")).otherwise(F.col("file_name")))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    splits = splits.drop("_n").checkpoint(eager=True)
    # One row per input split: sent to every task up to a checked size, so lines stay where they were read.
    small = splits.count() <= BROADCAST_SPLITS
    return (raw.drop("file_name").join(F.broadcast(splits) if small else splits, ["file_path", "_block"], "inner")
               .select("file_name", (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
                       .alias("line_no"), "line"))


def read_dump(spark: SparkSession, paths: str | Iterable[str]) -> dict[str, DataFrame]:
    """Read export files into one all-text DataFrame per store table, with each row's position.

    Each table has its declared columns as text (a missing cell is null) plus
    ``file_name`` and ``line_no``, so source order is kept without relying on
    partition order.  Tables the export lacks are empty.
    """
    rows = read_export_tables(read_export_files(spark, paths))
    out = {}
    for t in S.TABLES.values():
        out[t.name] = (rows.where(F.col("table_name") == t.name)
                       .select("file_name", "line_no", *[F.col("cells")[c].alias(c) for c in t.column_names]))
    return out
