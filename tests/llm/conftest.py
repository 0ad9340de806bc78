import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tidecast-text-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidecast-text-ckpt-"))
    return session


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def sample_folder():
    """The smallest folder of tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from texts, or from (text, lang, source); ids count from 0."""

    def build(rows):
        rows = [(r, "en", "a") if r is None or isinstance(r, str) else r for r in rows]
        data = [(i, t, lang, source, len(t or "")) for i, (t, lang, source) in enumerate(rows)]
        return spark.createDataFrame(data, DOCUMENTS)

    return build
