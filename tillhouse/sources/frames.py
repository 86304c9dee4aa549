"""Create small DataFrames from local data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small number of in-memory rows.

    Passing the rows as an Arrow table embeds them in the query plan. Spark then knows their size
    and avoids starting the Python worker that it would need for a list.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), schema.names), schema
    )
