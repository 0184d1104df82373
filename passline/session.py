"""Session helpers: building a local session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "passline",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the library is tuned for.

    Session time zone is UTC so that instants print the same everywhere; every
    local-time computation names its zone explicitly and does not depend on it.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, as the cluster names it.

    This is ``spark.checkpoint.dir`` when the session sets it, or the checkpoint
    directory its context was given. A local session without either uses a folder
    in its warehouse; on a cluster that could be one machine's own disk, so there
    the setting is required.
    """
    conf = spark.conf
    base = conf.get("spark.checkpoint.dir", None)
    if not base:
        jsc = spark.sparkContext._jsc
        current = jsc.sc().getCheckpointDir()
        if current.isDefined():
            base = current.get()
        elif not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        else:
            base = conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_passline_checkpoints"
            spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/passline/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` once to the shared checkpoint folder and returns the stored copy.

    Used where several branches of a plan read the same expensive intermediate:
    they then read the stored rows instead of each repeating the scan and
    shuffle. The lineage is cut, so a lost executor re-reads the stored rows
    rather than recomputing them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
