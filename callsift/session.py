"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write outputs, checkpoints or intermediate tables put them under the folder the cluster
names in `spark.checkpoint.dir`.  Only when that setting is absent (a local session, as in tests)
is a fresh local folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "callsift") -> SparkSession:
    """A local session with AQE on, the UI off and UTC time.

    Whole-stage code generation gives up on a fused method above 8000 bytes of bytecode, which is
    the largest method the HotSpot JIT compiles; larger ones would run interpreted.  The wide
    per-cell projections of the raw scan and the full-row aggregates exceed it, and fall back to
    compiled per-operator code instead, which is about twice as fast for them."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from `spark.checkpoint.dir` (or the context's checkpoint folder).  If neither is set,
    a new local folder is made and registered, which is only right for a local session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        # The setting cannot change in a running session; register the folder with the context.
        root = tempfile.mkdtemp(prefix="callsift-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/callsift-runs/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint under the shared folder.

    Unlike a local checkpoint, the data survives the loss of an executor.  The frame is persisted
    while it is written so the checkpoint does not compute it a second time."""
    checkpoint_root(df.sparkSession)
    staged = df.persist()
    try:
        return staged.checkpoint(eager=True)
    finally:
        staged.unpersist()

