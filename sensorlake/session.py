"""Session settings and the shared work area.

Jobs that write intermediate or result tables (sinks, stores, stream
checkpoints) put them under the folder named by ``spark.checkpoint.dir``,
which on a cluster must be shared storage visible to every executor.  Only
a local-mode session without that setting gets a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ARROW_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20

# Tables that materialize() wrote inside the innermost open temporary_work().
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)

# Settings for large clusters and inputs (tens of terabytes and more).  Many
# initial shuffle partitions that adaptive execution merges down to the
# advisory size, so no stage has to guess a fixed count; splits of skewed
# shuffle partitions; file splits near the advisory size; and a broadcast
# threshold that admits per-device statistics of a large fleet (about 350
# bytes per device) while larger tables fall back to shuffle joins.
LARGE_SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "sensorlake", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no web UI.

    For a cluster, pass ``extra=LARGE_SCALE_SETTINGS`` (and set
    ``spark.checkpoint.dir`` to shared storage).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def limit_arrow_batches(spark: SparkSession) -> None:
    """From now on rows go to Python in batches of about ``ARROW_BATCH_BYTES``; a limit that the session already has stays.

    Without one a batch has up to 10,000 rows.  With whole documents those are
    buffers of tens of megabytes, and an executor's allocator keeps much of
    that memory after they are freed.
    """
    if spark.conf.get(ARROW_BATCH_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_KEY, ARROW_BATCH_BYTES)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Uses ``spark.checkpoint.dir`` when set.  A local-mode session without it
    gets a new local folder, which is then registered as its checkpoint
    folder; a cluster session without it is a configuration error.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="sensorlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path for one run of job ``name`` under the checkpoint root.

    Nothing is created here; Spark's writers and streaming queries create
    the folder when they first write to it.
    """
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    """``path`` with the file system that it belongs to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any storage."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a glob pattern, on any storage."""
    fs, hadoop_path = _hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, the sign that what lies beside it is complete."""
    fs, hadoop_path = _hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run."""
    fs, hadoop_path = _hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables written inside the block when it ends.

    Results have to be written or collected before that, since they may read
    those tables.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in made:
            remove_folder(spark, path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared work area and return it read back.

    Used to cut lineage where a result feeds several later passes (so it is
    computed once, not once per pass) and where the planner should decide a
    join strategy from the table's real size: a written table carries exact
    size statistics, so Spark broadcasts it only while it is under
    ``spark.sql.autoBroadcastJoinThreshold`` and uses a shuffle join beyond.
    The table stays until the enclosing :func:`temporary_work` ends, or for
    good without one.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    made = _temporary.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    # The schema is known, so the read needs no footer inference.
    return spark.read.schema(df.schema).parquet(path)
