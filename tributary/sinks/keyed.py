"""A keyed document store on Parquet.

Each batch writes its rows, reduced to the latest row per key, into its own
``run=R/batch_id=N`` folder (dynamic overwrite, so a replay replaces the
folder).  The store's current state is the latest row per key over all folders:
the highest ``(run, batch_id, order...)``.  Upserts are therefore idempotent and
order-independent, which is what a document store keyed by id gives, and a
row filtered out before the write never replaces a stored document.

:meth:`KeyedStore.compact` folds all batches so far into a snapshot and lists
them.  Reads then take the newest snapshot and only the batches that it lacks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sinks.batch import Sink
from tributary.sinks.runs import RUN, numbered_run, subfolders


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: the row with the highest ``order``.  A
    ``max`` over a struct, combined on the map side, so a hot key never
    gathers its rows in one task."""
    payload = [c for c in df.columns if c != key and c not in order]
    best = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_r")
    )
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in (*order, *payload)]).select(*df.columns)


class KeyedStore:
    """Latest row per key over batches written under ``path``.

    By default a later batch wins, then ``order``.  With ``batch_first`` off
    the winner is decided by ``order`` alone (for example a load time), so
    batches may arrive in any order and replaying them changes nothing.  With
    ``compact_every`` the store compacts itself after so many batches."""

    def __init__(self, path: str, key: str, order: Sequence[str] = (), batch_first: bool = True,
                 compact_every: int | None = None):
        self.path = path.rstrip("/")
        self.key = key
        self.order = tuple(order)
        self.ranking = (RUN, "batch_id", *self.order) if batch_first else (*self.order, RUN, "batch_id")
        self.compact_every = compact_every

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        run = numbered_run(df.sparkSession, f"{self.path}/log")
        rows = df.withColumn(RUN, F.lit(run)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        reduced = latest_per_key(rows, self.key, self.ranking)
        (
            reduced.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(RUN, "batch_id")
            .parquet(f"{self.path}/log")
        )
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(df.sparkSession)

    def _log(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/log").withColumn("batch_id", F.col("batch_id").cast("bigint"))

    def _snapshot(self, spark: SparkSession) -> str | None:
        """The newest complete snapshot, which is the last with a list."""
        return max(subfolders(spark, f"{self.path}/folded"), default=None)

    def read(self, spark: SparkSession) -> DataFrame:
        """Current documents (with the ``run`` and ``batch_id`` that wrote each)."""
        log, newest = self._log(spark), self._snapshot(spark)
        if newest is not None:
            folded = F.broadcast(spark.read.parquet(f"{self.path}/folded/{newest}"))  # a row per run
            log = log.join(folded, RUN, "left").filter("last is null or batch_id > last").drop("last")
            log = log.unionByName(spark.read.parquet(f"{self.path}/snapshots/{newest}"))
        return latest_per_key(log, self.key, self.ranking)

    def compact(self, spark: SparkSession) -> None:
        """Write the current state as a snapshot.  Call it between batches.
        Earlier folders stay, for whoever manages the storage to remove."""
        folded = self._log(spark).groupBy(RUN).agg(F.max("batch_id").alias("last")).collect()
        number = f"{len(subfolders(spark, f'{self.path}/snapshots')):06d}"
        self.read(spark).write.parquet(f"{self.path}/snapshots/{number}")
        spark.createDataFrame(folded, f"{RUN} string, last bigint").coalesce(1).write.parquet(f"{self.path}/folded/{number}")


def upsert_sink(path: str, key: str, order: Sequence[str] = ()) -> Sink:
    """Sink that upserts each batch into a :class:`KeyedStore`."""
    store = KeyedStore(path, key, order)
    return store.write_batch
