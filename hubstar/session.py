"""Session helpers: building a session, and tables in shared working storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every hubstar session wants: adaptive execution re-plans joins and
# shuffle sizes from runtime statistics, UTC keeps date arithmetic on
# timestamps independent of the machine the job runs on, and streams keep their
# state on disk, where it may outgrow an executor's memory.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

#: The tables written within the innermost ``working_tables`` block, if there is one.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def build_session(app_name: str = "hubstar", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with hubstar's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local-mode session without one gets a private temporary folder; on a
    cluster a machine-local folder would be lost with its executor, so a
    missing setting is an error there.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for this job")
        configured = tempfile.mkdtemp(prefix="hubstar-checkpoints-")
    sc.setCheckpointDir(configured)
    found = sc.getCheckpointDir() or configured
    return found.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder.

    Jobs that publish tables, keep stream checkpoints or cut lineage write
    there; nothing in it is ever reused by a later run.
    """
    return f"{checkpoint_dir(spark)}/hubstar/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder of the shared checkpoint folder and read it back.

    This cuts lineage like a checkpoint but computes ``df`` only once (a
    reliable RDD checkpoint recomputes its input to write it), and the result
    survives lost executors because it lives on shared storage. Within a
    ``working_tables`` block the table lasts as long as the block.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialize`` writes within this block when it ends.

    For jobs that have written or collected their results by then: a DataFrame
    that still reads such a table cannot be used afterwards.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a written table that outlives the innermost ``working_tables`` block."""
    token = _made.set(None)
    try:
        return materialize(df, name)
    finally:
        _made.reset(token)


def numbered(df: DataFrame, column: str) -> DataFrame:
    """``df`` as a written table in which ``column`` numbers the rows, so that every read gives the same numbers."""
    return materialize(df.withColumn(column, F.monotonically_increasing_id()), "numbered-rows")
