"""Scalar value rules of the store: generated columns, hashing, strict casts and rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import as_col

SUBTOTAL_TYPE = T.DecimalType(12, 2)


def line_amount(quantity: str | Column, unit_price: str | Column) -> Column:
    """Exact ``quantity * unit_price`` (decimal(21,2)); null when either is null."""
    return as_col(quantity).cast("decimal(10,0)") * as_col(unit_price)


def subtotal(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """The stored generated column ``subtotal = quantity * unit_price`` as decimal(12,2).

    A product that does not fit decimal(12,2) gives null (it is a bounds violation).
    """
    return line_amount(quantity, unit_price).try_cast(SUBTOTAL_TYPE)


def sha256_hex(c: str | Column) -> Column:
    """Unsalted SHA-256 of the UTF-8 bytes, lowercase hex; null stays null."""
    return F.sha2(as_col(c), 256)


def hash_column(df, column: str):
    """``df`` with ``column`` replaced by its unsalted SHA-256 hex digest, as the store does at load.

    Kept for compatibility with the store's own hashing; an unsalted digest is
    not a safe way to keep passwords.
    """
    return df.withColumn(column, sha256_hex(column))


# Strict text formats of the exported cells (SQL regular expressions).
# "(?!.)" is the very end of the text, while "$" would also stand before a final line break.
INTEGER_TEXT = "(?s)^ *-?[0-9]+ *(?!.)"
DECIMAL_TEXT = "(?s)^-?[0-9]+([.][0-9]{1,2})?(?!.)"
TIMESTAMP_PATTERN = "(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?!.)"


def strict_cast_sql(expr: str, dtype: T.DataType) -> str:
    """SQL text casting exported text ``expr`` to a store type, null when not in the store format.

    Integers: optional minus and digits, surrounding spaces allowed.  Decimals:
    digits with an optional point and up to two decimals that fit the declared
    precision.  Booleans: exactly ``1`` or ``0``.  Timestamps: exactly
    ``yyyy-MM-dd HH:mm:ss``.  Text passes unchanged.
    """
    if isinstance(dtype, T.StringType):
        return expr
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return f"CASE WHEN {expr} RLIKE '{INTEGER_TEXT}' THEN try_cast(trim({expr}) AS {dtype.simpleString()}) END"
    if isinstance(dtype, T.DecimalType):
        return f"CASE WHEN {expr} RLIKE '{DECIMAL_TEXT}' THEN try_cast({expr} AS {dtype.simpleString()}) END"
    if isinstance(dtype, T.BooleanType):
        return f"CASE {expr} WHEN '1' THEN true WHEN '0' THEN false END"
    if isinstance(dtype, T.TimestampNTZType):
        return f"CASE WHEN {expr} RLIKE '{TIMESTAMP_PATTERN}' THEN try_cast({expr} AS timestamp_ntz) END"
    raise TypeError(f"no export format for {dtype}")


def strict_cast(c: str | Column, dtype: T.DataType) -> Column:
    """Cast exported text to a store type, or null when the text is not in the store format.

    ``c`` is a column name or a Column; see ``strict_cast_sql`` for the formats.
    """
    if isinstance(c, str):
        return F.expr(strict_cast_sql("`" + c + "`", dtype))
    return _strict_cast_col(c, dtype)


def _strict_cast_col(s: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return s
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.when(s.rlike(INTEGER_TEXT), F.trim(s).try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(dtype))
    if isinstance(dtype, T.BooleanType):
        return F.when(s == "1", F.lit(True)).when(s == "0", F.lit(False))
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(s.rlike(TIMESTAMP_PATTERN), s.try_cast(dtype))
    raise TypeError(f"no export format for {dtype}")


def render(c: Column, dtype: T.DataType) -> Column:
    """Render a typed value, nested ones included, in the all-string document form.

    Integers as digits, decimals with exactly their scale (two places), booleans
    ``1``/``0``, timestamps ``yyyy-MM-dd HH:mm:ss`` with fractions dropped, text
    unchanged.  Nulls, null objects and empty arrays keep their shape.
    """
    if isinstance(dtype, T.StructType):
        fields = [render(c.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: render(x, dtype.elementType))
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("string")
    if isinstance(dtype, T.DecimalType):
        return c.cast("string")
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.substring(c.cast("string"), 1, 19)  # formatting would pass through the session's time zone
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    raise TypeError(f"cannot render {dtype}")


def stringify(df):
    """Every column of ``df`` rendered as text: the document store's leaf form."""
    return df.select(*[render(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def string_schema(dtype: T.DataType) -> T.DataType:
    """The all-string shape of a typed schema."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, string_schema(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(string_schema(dtype.elementType), True)
    return T.StringType()
