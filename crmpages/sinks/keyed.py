"""Tables kept between runs, in which a run replaces all rows of the keys it touches.

Each run adds one folder with the new rows of its keys, and leaves all others
unwritten.  A key's rows are those of the newest run that has it.  A folder counts
once Spark has marked it complete, so a run stopped midway changes nothing, and
running again adds what is missing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was finished."""
    files, folder = _folder(spark, f"{path}/_SUCCESS")
    return files.exists(folder)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    files, folder = _folder(spark, path)
    return [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []


def content_name(*tables: DataFrame, settings: object = None) -> str:
    """A short name for what tables hold, whatever the order of their rows."""
    marks = [
        t.agg(F.lit(i).alias("i"), F.count("*").alias("n"), F.bit_xor(F.xxhash64(*t.columns)).alias("h"))
        for i, t in enumerate(tables)
    ]
    found = marks[0]
    for mark in marks[1:]:
        found = found.union(mark)
    text = repr((sorted(map(tuple, found.collect())), settings))
    return hashlib.sha256(text.encode()).hexdigest()[:16]


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key

    def _numbers(self) -> list[int]:
        return sorted(int(n.removeprefix("run=")) for n in folder_names(self.spark, self.path) if n.startswith("run="))

    def runs(self) -> list[int]:
        """Numbers of the finished runs."""
        return [n for n in self._numbers() if is_complete(self.spark, f"{self.path}/run={n}")]

    def replace(self, rows: DataFrame) -> None:
        """``rows`` take the place of all earlier rows with their keys."""
        number = max(self._numbers(), default=0) + 1
        rows.write.mode("errorifexists").parquet(f"{self.path}/run={number}")

    def read(self) -> DataFrame:
        runs = self.runs()
        if not runs:
            raise FileNotFoundError(f"nothing was published to {self.path}")
        paths = [f"{self.path}/run={n}" for n in runs]
        rows = self.spark.read.option("basePath", self.path).parquet(*paths)
        if len(runs) > 1:
            # The first run holds most keys; only those of later runs are looked up.
            newest = rows.where(F.col("run") > runs[0]).groupBy(self.key).agg(F.max("run").alias("_newest"))
            rows = rows.join(newest, self.key, "left").where(F.col("run") == F.coalesce("_newest", F.lit(runs[0])))
            rows = rows.drop("_newest")
        return rows.drop("run")
