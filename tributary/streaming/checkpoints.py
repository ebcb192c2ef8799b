"""Checkpoint locations and staged tables.

Lineage is cut either with reliable ``DataFrame.checkpoint()`` or with a
Parquet table, both in the folder the cluster names in
``spark.checkpoint.dir`` (shared storage, so a lost executor does not lose the
data).  Only a session whose executors are threads of this very process
(``local[n]``) may leave the setting out; it then gets a temporary folder.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder: the one already set on the context,
    else ``spark.checkpoint.dir`` (which is then set on the context).  Raises
    ``ValueError`` on a cluster that names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not folder:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the whole cluster shares")
        folder = tempfile.mkdtemp(prefix="tributary-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` checkpointed reliably."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table under the checkpoint folder and read
    back: computed once, with pruned columns and a known size for later
    joins."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def short_lived_shuffles(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Has Spark remove the shuffle files of each query that ``job``, whose
    first argument is a DataFrame, runs to stage its tables.  Otherwise they
    fill the disk until the driver happens to collect its garbage.  The
    session's own setting holds again for the DataFrame that ``job`` returns."""

    @functools.wraps(job)
    def run(df: DataFrame, *args, **kwargs) -> DataFrame:
        conf = df.sparkSession.conf
        before = conf.get(CLEANUP_CONF, "false")
        conf.set(CLEANUP_CONF, "true")
        try:
            return job(df, *args, **kwargs)
        finally:
            conf.set(CLEANUP_CONF, before)

    return run
