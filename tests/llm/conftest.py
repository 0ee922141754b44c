import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def corpus(spark: SparkSession):
    """Make a frame of documents from ``(doc_id, text)`` rows."""

    def make(rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    return make
