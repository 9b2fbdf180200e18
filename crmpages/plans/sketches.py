"""Approximate aggregates over the feeds: distinct entities per author
(HyperLogLog++) and quantiles of history length (Greenwald-Khanna sketch)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpages.config import DEFAULT_SETTINGS, ReportSettings
from crmpages.plans.feeds import KEY, contact_feed_internal, opportunity_feed_internal
from crmpages.sources.readers import CrmSources

QUANTILES = (0.5, 0.9, 0.99)


def approx_entities_per_author(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS,
                               rsd: float = 0.01) -> DataFrame:
    """Estimated distinct contacts and opportunities each author touched."""
    c = contact_feed_internal(src, settings).df.select(F.col("author").alias("created_by"), F.col(KEY).alias("e"))
    o = opportunity_feed_internal(src, settings).df.select(F.col("author").alias("created_by"), F.col(KEY).alias("e"))
    return c.unionByName(o).groupBy("created_by").agg(
        F.approx_count_distinct("e", rsd).cast("double").alias("approx_entities")
    )


def _quantiles(feed_df: DataFrame, kind: str, accuracy: int) -> DataFrame:
    sizes = feed_df.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    agg = sizes.agg(
        F.percentile_approx("n", list(QUANTILES), accuracy).alias("qs"),
        F.max("n").alias("mx"),
        F.count(F.lit(1)).alias("entities"),
    )
    entries = F.array(
        *[F.struct(F.lit(q).alias("q"), F.get(F.col("qs"), i).cast("long").alias("value")) for i, q in enumerate(QUANTILES)],
        F.struct(F.lit(1.0).alias("q"), F.col("mx").cast("long").alias("value")),
    )
    return agg.where(F.col("entities") > 0).select(F.lit(kind).alias("entity_kind"), F.explode(entries).alias("e"),
                                                   "entities").select(
        "entity_kind", "e.q", "e.value", "entities"
    )


def approx_history_quantiles(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS,
                             accuracy: int = 10_000) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 (rank error 1 / accuracy) and the exact
    maximum of history length per contact and per opportunity."""
    return _quantiles(contact_feed_internal(src, settings).df, "contact", accuracy).unionByName(
        _quantiles(opportunity_feed_internal(src, settings).df, "opportunity", accuracy)
    )
