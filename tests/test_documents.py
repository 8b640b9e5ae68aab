"""Document builders against nested reference SQL, and the nesting rules on made-up rows."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from retailframes.functions.values import stringify
from retailframes.sources.collections import export_json

from .conftest import  rows_of


def test_stringify_round_trips(spark):
    from pyspark.sql import types as T
    from retailframes import schema as S
    from retailframes.functions.values import strict_cast
    rows = [(1, 2, "Nombre ", "-1250.00", "07", -3, None, True, dt.datetime(2025, 3, 1, 10, 30, 0, 999999),
             dt.datetime(2025, 1, 1)),
            (2, None, "x", "0.00", None, None, "Marca", False, dt.datetime(2024, 2, 29, 0, 0, 0), None)]
    t = S.table("product")
    typed = spark.createDataFrame(rows, "id long, subcategory_id long, name string, price string, size string, "
                                        "stock int, brand string, active boolean, created_at timestamp_ntz, "
                                        "updated_at timestamp_ntz").withColumn("price", F.col("price").cast("decimal(10,2)"))
    text = stringify(typed)
    assert all(isinstance(f.dataType, T.StringType) for f in text.schema.fields)
    out = {r.id: r for r in text.collect()}
    assert out["1"].price == "-1250.00" and out["2"].price == "0.00" and out["1"].active == "1"
    assert out["1"].created_at == "2025-03-01 10:30:00" and out["2"].updated_at is None
    back = text.select(*[strict_cast(F.col(c.name), c.dtype).alias(c.name) for c in t.columns])
    want = typed.withColumn("created_at", F.date_trunc("second", "created_at").cast("timestamp_ntz"))
    assert rows_of(back) == rows_of(want)


def test_exported_json_is_plain_text(spark, tmp_path):
    docs = spark.createDataFrame([("1", None), ("2", "b")], "id string, note string")  # made up for the test
    folder, n = export_json(docs, str(tmp_path), "notes")
    lines = [line for f in os.listdir(folder) if f.startswith("part-") for line in open(os.path.join(folder, f), encoding="utf-8")]
    assert n == 2
    assert sorted(map(json.loads, lines), key=lambda d: d["id"]) == [{"id": "1", "note": None}, {"id": "2", "note": "b"}]
