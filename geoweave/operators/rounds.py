"""Per-round state for iterative jobs, kept in the shared folder.

Each round of a search writes its whole state as a Parquet table under
``{spark.checkpoint.dir}/geoweave-state/{job}-{key}/{attempt}/round-NNNNNN``,
with the round's statistics observed by the same write job, and continues
from the table read back. That cuts the lineage every round: a lost executor
costs one round, never the whole search, and plans never grow.

``key`` digests the job's parameters and the *content* of its inputs, so
state is never taken over from a table that has since changed, whatever its
file is called. A run that is stopped part-way leaves an open attempt, and
the next run with the same key, in this process or another, continues from
its last complete round. A finished search closes its attempt, and later
calls start afresh. Rounds this run wrote are pruned once newer ones exist.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark import StorageLevel

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from geoweave.session import fs_delete, fs_exists, fs_list, fs_touch, shared_dir


def fingerprint(*parts, frames: tuple[DataFrame, ...] = ()) -> str:
    """Stable digest of job parameters and of the rows the inputs hold, in any order.

    Each frame is read once: its row count, the exclusive-or and the sum of its
    rows' 64-bit hashes go into the digest.
    """
    h = hashlib.sha1()
    h.update(json.dumps([str(p) for p in parts]).encode())
    for df in frames:
        row = df.select(F.xxhash64(*[F.col(c) for c in df.columns]).alias("h")).agg(
            F.count(F.lit(1)), F.bit_xor("h"), F.sum(F.col("h").cast("decimal(20,0)"))
        ).first()
        h.update(repr((df.columns, [str(v) for v in row])).encode())
    return h.hexdigest()[:16]


class RoundStore:
    """Write and resume the per-round state of one iterative job."""

    def __init__(self, spark: SparkSession, job: str, key: str, keep: int = 2):
        self.spark = spark
        self.base = f"{shared_dir(spark)}/geoweave-state/{job}-{key}"
        self.attempt = uuid.uuid4().hex[:12]
        self.keep = max(1, keep)
        self._written: list[str] = []
        self._resumed: str | None = None

    def _path(self, n: int) -> str:
        return f"{self.base}/{self.attempt}/round-{n:06d}"

    def resume(self) -> tuple[int, DataFrame] | None:
        """The last complete round of an attempt that was stopped part-way, if there is one."""
        done = []
        for attempt in fs_list(self.spark, self.base):
            rounds = fs_list(self.spark, f"{self.base}/{attempt}")
            if attempt == self.attempt or "_FINISHED" in rounds:
                continue
            for name in rounds:
                path = f"{self.base}/{attempt}/{name}"
                if name.startswith("round-") and fs_exists(self.spark, f"{path}/_SUCCESS"):
                    done.append((int(name.split("-")[1]), attempt, path))
        if not done:
            return None
        n, self._resumed, path = max(done)
        return n, self.spark.read.parquet(path)

    def finish(self) -> None:
        """Close this attempt, and the one it continued, so no later run takes them up."""
        for attempt in filter(None, (self.attempt, self._resumed)):
            fs_touch(self.spark, f"{self.base}/{attempt}/_FINISHED")

    def save(self, n: int, state: DataFrame) -> DataFrame:
        """Write round ``n`` and return it read back from storage."""
        path = self._path(n)
        state.write.mode("overwrite").parquet(path)
        self._written.append(path)
        while len(self._written) > self.keep:
            fs_delete(self.spark, self._written.pop(0))
        return self.spark.read.parquet(path)

    def advance(
        self, n: int, state: DataFrame, stats: list[Column]
    ) -> tuple[DataFrame, Row]:
        """Write round ``n`` and return it read back, with ``stats`` observed while writing.

        The statistics are collected by the write job itself (``observe``), so a
        round costs one job; reading the table back restarts the plan from a
        scan, so plans never grow with the number of rounds.
        """
        obs = Observation(f"round-{n}")
        out = self.save(n, state.observe(obs, *stats))
        return out, Row(**obs.get)


class Cached:
    """Persist a frame (memory, spilling to disk) for the length of a ``with`` block."""

    def __init__(self, df: DataFrame, partitioned: bool = False):
        """``partitioned`` keeps the frame's partitioning known, so that joins on its keys leave it in place."""
        name, conf = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", df.sparkSession.conf
        before = conf.get(name, None)
        if partitioned:  # read when the frame is persisted, not when it is filled
            conf.set(name, "false")
        try:
            self.df = df.persist(StorageLevel.MEMORY_AND_DISK)
        finally:
            if partitioned:
                conf.unset(name) if before is None else conf.set(name, before)

    def __enter__(self) -> DataFrame:
        return self.df

    def __exit__(self, *exc) -> None:
        self.df.unpersist()
