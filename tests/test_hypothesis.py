"""Randomised properties of the collation key and of consecutive id assignment."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailframes.functions.text import fold, fold_literal
from retailframes.operators.writes import assign_ids

from . import brute

LETTERS = "aeiounAEIOUNbcdxyzBCDXYZáéíóúñüÁÉÍÓÚÑÜçÇàèìòùâêîôûãõåÅøß -_.0123456789"
texts = st.lists(st.text(alphabet=LETTERS, max_size=12), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_fold_matches_unicode_folding(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.k for r in df.select("i", fold("v").alias("k")).collect()}
    for i, v in enumerate(values):
        assert got[i] == brute.fold(v) == fold_literal(v)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 50)), min_size=1, max_size=300),
       st.integers(1, 9), st.integers(-5, 100))
def test_assign_ids_is_consecutive(spark, rows, parts, start):
    df = spark.createDataFrame(rows, "f string, n int").repartition(parts, F.rand(1))
    got = sorted((r.f, r.n, r.new_id) for r in assign_ids(df, ["f", "n"], start=start, partitions=parts).collect())
    assert [g[2] for g in got] == list(range(start, start + len(rows)))
    assert [g[:2] for g in got] == sorted(rows)
