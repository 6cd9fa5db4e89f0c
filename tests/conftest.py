import os

import numpy as np
import pytest

from plaudit import build_session
from tests import odd_tables
from tests.support import run_expected_sql, settings, to_tuples, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        cores=4,
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Directory of tables large enough for model training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Directory of small edge-case tables with nulls, duplicates and malformed values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture(scope="session")
def odd_corpus(odd_dir):
    """Expected (review_id, review, gender, stars) corpus rows for the edge-case tables, computed without Spark."""
    return to_tuples(run_expected_sql("labelled_corpus", odd_dir))


@pytest.fixture(scope="session")
def odd_vectors(odd_dir):
    return {
        word: np.array(vector)
        for word, _, vector in to_tuples(run_expected_sql("load_word_vectors", odd_dir))
    }


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
