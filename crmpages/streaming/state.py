"""Tables that micro-batches append to, and that are merged when read.

A batch that is replayed after a restart appends its rows again, and one
stopped midway leaves some of them, to be completed by its replay.  Neither
changes the result, as every merge used here takes the newest row of each key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def append_rows(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").parquet(path)


def appended_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows appended so far; none if nothing was ever written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
