import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCUMENT = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("lang", StringType())])


@pytest.fixture(scope="session")
def table(spark):
    """A table of documents with columns whose names the operators use themselves."""
    def make(rows):
        frame = spark.createDataFrame([(*row, None)[:3] for row in rows], DOCUMENT).repartition(3)
        return frame.selectExpr("*", "'x' as copy", "1 as id", "true as kept", "'y' as digest", "0 as start", "'z' as root")
    return make
