import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from retailframes.session import builder

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(name: str) -> str:
    """A store folder of the test data: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = (builder("local[4]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.driver.memory", "4g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        # Tests run on one machine, so a local scratch folder is the shared folder.
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="retailframes-test-"))
    s.conf.set("spark.retailframes.outputDir", tempfile.mkdtemp(prefix="retailframes-out-"))
    return s


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v else v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    out = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(_norm(x) for x in r) for r in out), key=repr)
