"""Session construction and shared settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock semantics for timestamps,
# adaptive execution for skew and partition coalescing, Arrow for pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# A task holds a batch several times over, in the JVM's native memory and in its Python worker.
TEXT_BATCH_BYTES = 4 << 20


def build_session(master: str | None = None, app_name: str = "rillet",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Where that is unset, a local
    session takes a folder in its warehouse; on a cluster that folder may lie on one
    machine's disk, so a ``ValueError`` asks for the setting.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register ``spark.checkpoint.dir`` with the context so ``checkpoint()`` works."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def bound_text_batches(spark: SparkSession) -> None:
    """Let texts reach Python in batches of about ``TEXT_BATCH_BYTES`` in this session, unless it names a size itself.

    By default a batch takes up to 10,000 rows, which is tens of megabytes of usual documents.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(TEXT_BATCH_BYTES))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used between chained ordered scans, each of which reads its input twice:
    without a cut, every link doubles the recomputation of everything before
    it. The copy lives in reliable storage, so it survives lost executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
