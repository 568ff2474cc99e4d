import os
import re

import duckdb
import pytest

# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                                                         os.environ.get("PYTHONPATH")]))

from ledgerflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(master="local[4]", shuffle_partitions=8, spark_driver_memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def tables_dir():
    """Folder holding the sf0.001 tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def duck(tables_dir):
    """The same tables as views of an independent SQL engine."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{tables_dir}/{f}'")
    return con


@pytest.fixture(scope="session")
def shuffled_rows(spark):
    """Function that runs a table's plan and returns the rows that each of its shuffles passed on, to three digits."""
    def run(table):
        table.collect()
        plan = spark._jvm.PythonSQLUtils.explainString(table._jdf.queryExecution(), "formatted")
        final = plan.partition("== Initial Plan ==")[0]
        return [round(float(rows)) for rows in re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", final)]
    return run
