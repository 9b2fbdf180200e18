"""Session helpers: a local session for tests and the command line, and the
shared folder used to cut lineage and keep streaming progress."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "crmpages") -> SparkSession:
    """A local session with AQE on and the web UI off.

    A checkpoint folder is only created here, for local runs, when the session
    does not name one already.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress need it.  On a cluster it
    must be a shared file system path, so it is never invented there; a
    local-mode session without one gets a fresh folder of its own machine.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or context.getConf().get(CHECKPOINT_CONF, None)
    path = path or context.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder before running this job"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="crmpages-ckpt-"))
        path = context.getCheckpointDir()
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the shared folder with the SparkContext for ``DataFrame.checkpoint``."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


OUTPUT_CONF = "spark.crmpages.output.dir"


def output_root(spark: SparkSession) -> str:
    """Where jobs publish their tables: ``spark.crmpages.output.dir`` if set,
    else a ``tables`` folder inside the shared checkpoint folder."""
    path = spark.conf.get(OUTPUT_CONF, None)
    return path.rstrip("/") if path else f"{checkpoint_root(spark)}/tables"
