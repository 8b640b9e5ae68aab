"""Store text semantics: comparisons that ignore case, accents and trailing spaces.

The relational store compares, groups and deduplicates text under a case- and
accent-insensitive collation with trailing-space padding.  Documents compare
exactly.  ``fold`` builds a plain string key with those semantics, so grouping
and joining on it stays a hash-partitioned, code-generated JVM expression.
Leading spaces still count.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Latin and Greek letters with diacritics mapped to their base letter.

    Built from Unicode decomposition over the Latin-1 Supplement, the Latin
    Extended-A, -B and Additional blocks and both Greek blocks: a letter whose
    canonical decomposition is a letter followed only by combining marks folds
    to that letter.
    """
    src, dst = [], []
    for cp in [*range(0xC0, 0x250), *range(0x370, 0x400), *range(0x1E00, 0x2000)]:
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if len(nfd) > 1 and nfd[0].isalpha() and all(
            unicodedata.combining(c) for c in nfd[1:]
        ):
            src.append(ch)
            dst.append(nfd[0])
    # Marks of decomposed letters come last and have no counterpart, which removes them.
    return "".join(src) + "".join(map(chr, range(0x300, 0x370))), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ident(name: str) -> str:
    """A column name quoted for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fold_sql(expr: str) -> str:
    """The collation key of a SQL expression, as SQL text."""
    return f"rtrim(lower(translate({expr}, {sql_string(ACCENTED)}, {sql_string(UNACCENTED)})))"


def fold(c: str | Column) -> Column:
    """Collation key: lower case, accents removed, trailing spaces dropped."""
    if isinstance(c, str):
        return F.expr(fold_sql(ident(c)))
    return F.rtrim(F.lower(F.translate(c, ACCENTED, UNACCENTED)))


STORE_COLLATION = "UNICODE_CI_AI_RTRIM"


def collated(c: str | Column) -> Column:
    """``c`` under Spark's case- and accent-insensitive, trailing-space-padded collation.

    Comparisons on the result follow the store's text semantics through ICU.
    Group and join keys use ``fold`` instead, which keeps them plain strings
    that hash-partition and aggregate without a sort.
    """
    return F.collate(as_col(c), STORE_COLLATION)


def fold_literal(value: str) -> str:
    """The same key computed in Python, for parameters."""
    marks = ACCENTED[len(UNACCENTED):]
    out = value.translate(str.maketrans(ACCENTED[:len(UNACCENTED)], UNACCENTED, marks)).lower()
    return out.rstrip(" ")


def folded_eq(c: str | Column, value: str) -> Column:
    """``c = value`` under the store collation."""
    return fold(c) == F.lit(fold_literal(value))


def folded_isin(c: str | Column, values: Iterable[str]) -> Column:
    """``c IN (values)`` under the store collation; null is never in the list."""
    return fold(c).isin([fold_literal(v) for v in values])


def enum_rank(c: str | Column, values: Iterable[str]) -> Column:
    """1-based position of ``c`` in a declared enum list (0 when absent).

    Enums sort by declared position, not alphabetically.
    """
    keys = [fold_literal(v) for v in values]
    return F.array_position(F.array(*[F.lit(k) for k in keys]), fold(c))
