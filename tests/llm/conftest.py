import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from tuples and repartitions it."""

    def create_df(rows, columns="doc_id long, text string", partitions=3):
        schema = StructType.fromDDL(columns)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        )
        return spark.createDataFrame(table, schema).repartition(partitions)

    return create_df


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return a function that reads the selected columns of a sample table as tuples, without Spark."""

    def read_rows(name, *columns):
        return list(
            zip(
                *pq.read_table(f"{sample_dir}/{name}.parquet")
                .select(columns)
                .to_pydict()
                .values()
            )
        )

    return read_rows


@pytest.fixture(scope="session")
def sample_texts(sample_rows):
    return dict(sample_rows("documents", "doc_id", "text"))
