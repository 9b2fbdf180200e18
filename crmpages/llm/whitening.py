"""Whitening of embedding vectors by a covariance weighted with multiplicities.

Each entry c becomes the whole number floor(1024 * c) + 100000, so rows that are
copies, or nearly so, share one vector.  Equal vectors are grouped first.  The
covariance is fitted on the distinct vectors, each weighted by its copies (or by
one), every distinct vector is whitened once, and the results are joined back to
all rows.  Only totals as long as a vector, and one square matrix of that size,
reach the driver.

Vectors that are null, or hold null or non-finite entries, take no part, nor do
entries of 2**20 and more, whose sums could leave 64 bits.  If vectors differ in
length, only those of the most frequent length count (the longer one on a tie).
Repeated rows and ids each count and give their own rows.  A component without
variance cannot be scaled: its ``whitened`` is null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmpages.llm.tables import read_table, stored

SCALE, SHIFT, LARGEST = 1024, 100_000, 2**20
RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the whole-number vector ``x`` of every usable row."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    x = F.transform("embedding", lambda c: F.floor(SCALE * c.cast("double")).cast("long") + SHIFT)
    return vectors.where(usable & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), x.alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def totals(distinct: DataFrame) -> list[int]:
    """Exact weighted sum of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + batch.column(1).to_numpy() @ matrix(batch.column(0))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["d", "total"])

    parts = distinct.select("x", "weight").mapInArrow(run, "d int, total long")
    return [int(r["total"]) for r in parts.groupBy("d").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("d").collect()]


def covariance(distinct: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Weighted covariance with divisor ``n``, centred before multiplying."""
    mean = np.array([s / n for s in sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if batch.num_rows:
                centred = matrix(batch.column(0)) - mean
                products += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        i, j = np.triu_indices(len(mean))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(products[i, j])], ["i", "j", "product"])

    parts = distinct.select("x", "weight").mapInArrow(run, "i long, j long, product double")
    out = np.zeros((len(mean), len(mean)))
    for i, j, product in parts.groupBy("i", "j").agg(F.sum("product")).collect():
        out[i, j] = out[j, i] = product / n
    return out


def exact_deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum of (n * x - S)**2 over the dimensions of each row; null where 64 bits do not hold it.

    With S = n * c + r, this is n*n*sum(y*y) - 2*n*sum(y*r) + sum(r*r) for y = x - c.
    """
    centre, rest = zip(*(divmod(s, n) for s in sums), strict=True)
    y = x - np.array(centre)
    if int(np.abs(y).max(initial=0)) * max(n, int(np.abs(y).max(initial=0))) * len(sums) >= 2**62:
        y = y.astype(object)
    squares, products = (y * y).sum(axis=1).tolist(), (y * np.array(rest, y.dtype)).sum(axis=1).tolist()
    constant = sum(r * r for r in rest)
    exact = (n * n * s - 2 * n * p + constant for s, p in zip(squares, products, strict=True))
    return [v if v < 2**63 else None for v in exact]


def identity_error(whitened: DataFrame, n: int, used: list[int]) -> float | None:
    """Largest absolute entry of the whitened rows' covariance minus the identity."""
    if not used:
        return None
    value = {i: F.get("whitened", F.lit(i)) for i in used}
    means = whitened.agg(*[F.sum(F.col("weight") * value[i]) / n for i in used]).first()
    centred = {i: value[i] - F.lit(m) for i, m in zip(used, means, strict=True)}
    pairs = [(i, j) for i in used for j in used if i <= j]
    found = whitened.agg(*[F.sum(F.col("weight") * centred[i] * centred[j]) / n for i, j in pairs]).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs, strict=True))


def whiten(vectors: DataFrame, components: int, by_copies: bool = True) -> DataFrame:
    """One row for each usable row of ``vectors`` and each of the leading ``components``.

    ``n`` is the weight of all fitted vectors.  With ``by_copies`` off, every distinct vector weighs one.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors)
    weight = F.count("*") if by_copies else F.lit(1).cast("long")
    distinct = stored(rows.groupBy("x").agg(weight.alias("weight")), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("weight").alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if common is None:
        return spark.createDataFrame([], RESULT)
    length, n = common
    distinct = distinct.where(F.size("x") == length)
    sums = totals(distinct)
    cov = covariance(distinct, n, sums)
    values, directions = np.linalg.eigh(cov)
    leading = np.argsort(-values)[: min(components, length)]
    values, directions = values[leading], directions[:, leading]
    # Rounding leaves a little variance even where there is none.
    used = [i for i, v in enumerate(values) if v > length * np.finfo(float).eps * max(values[0], 0)]
    scaled = directions[:, used] / np.sqrt(values[used])
    mean = np.array([s / n for s in sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(0))
                projected = np.full((len(x), len(values)), None)
                projected[:, used] = (x - mean) @ scaled
                deviation = pa.array(exact_deviation(x, n, sums), pa.int64())
                whitened = pa.array(projected.tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, deviation, whitened], ["x", "weight", "deviation", "whitened"])

    schema = "x array<long>, weight long, deviation long, whitened array<double>"
    whitened = stored(distinct.select("x", "weight").mapInArrow(run, schema), "whitened-vectors")
    error, trace = identity_error(whitened, n, used), float(np.trace(cov))
    explained = F.array(*[F.lit(float(v) / trace if trace else None).cast("double") for v in values])
    found = rows.join(whitened.drop("weight"), "x").select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return found.select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("i")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 8 leading whitened components of every vector of ``embeddings``."""
    return whiten(read_table(spark, folder, "embeddings"), 8)
