"""Last-writer-wins merge of keyed rows into a Parquet table that readers always find whole.

Each row carries an ordering column (``__order``, a struct such as the
arrival position).  Merging keeps, per key, the row with the largest order,
so applying a batch twice, or batches in any split, gives the same table.
Deletes are kept as rows marked deleted so an older change replayed later
cannot bring a deleted key back; readers filter them out.

The table is partitioned by a value derived from the key alone (a key range,
a date in the key, or a hash bucket), so a key always stays in its partition
and a merge rewrites only the partitions its batch touches.  Choose a derivation that
follows time where the key does: payment keys rise as payments are made, so ranges of
them keep a batch of recent changes inside a few recent partitions.

A merge writes its partitions to a new folder and then adds one small file to ``commits``
that names the folder of every partition.  That file appears at once, so a merge that is
cut off changes nothing, and whoever reads meanwhile sees the version before.

A table may combine a key's rows by another rule than the last writer, such as the union
of two sets; applying a batch twice must then change nothing either.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BUCKETS = 64
#: Versions before the latest one whose files stay for readers that have begun.
VERSIONS_KEPT = 2


def bucket_of(key: Sequence[str], buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def key_range(column: str, width: int):
    """Partition by ranges of ``width`` consecutive values of an integer key."""
    return F.floor(F.col(column) / F.lit(width)).cast("bigint")


def latest_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key: the one with the largest ``__order`` (a mergeable aggregate)."""
    payload = [c for c in rows.columns if c not in key]
    best = rows.groupBy(*key).agg(F.max_by(F.struct(*payload), F.col("__order")).alias("__row"))
    return best.select(*key, *[F.col(f"__row.{c}").alias(c) for c in payload])


def no_rows(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """An empty table that the optimizer knows to be empty, so that it leaves out joins with it."""
    return spark.createDataFrame([], schema).where(F.lit(False))


def read_keyed_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet folder at ``path``; empty when nothing was written there yet.  Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return no_rows(spark, schema)


class MergedTable:
    """The table at ``path``, keyed by ``key``; one writer at a time.

    ``partition_by`` is a column computed from the key columns only; by default
    a hash bucket of the key.  ``combine`` makes one row per key out of several.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str] = (), partition_by=None,
        combine: Callable[[DataFrame, Sequence[str]], DataFrame] = latest_per_key,
    ) -> None:
        self.spark, self.path, self.key, self.combine = spark, path.rstrip("/"), list(key), combine
        self.partition_by = partition_by if partition_by is not None or not key else bucket_of(self.key)
        self._own: set[str] = set()
        self._replaced: list[list[str]] = []

    def _hadoop(self, path: str):
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    def _names(self, path: str) -> list[str]:
        files, folder = self._hadoop(path)
        return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []

    def _latest(self) -> tuple[int, dict[str, str]]:
        """The latest version's number and the folder of every partition; -1 before the first merge."""
        version = max((int(n[:-5]) for n in self._names(f"{self.path}/commits") if n.endswith(".json")), default=-1)
        if version < 0:
            return version, {}
        files, commit = self._hadoop(f"{self.path}/commits/{version}.json")
        opened = files.open(commit)
        try:
            return version, json.loads(bytes(opened.readAllBytes()))
        finally:
            opened.close()

    def _commit(self, version: int, parts: dict[str, str]) -> None:
        files, unfinished = self._hadoop(f"{self.path}/commits/{uuid.uuid4().hex}.unfinished")
        out = files.create(unfinished)
        out.write(bytearray(json.dumps(parts).encode()))
        out.close()
        if not files.rename(unfinished, self._hadoop(f"{self.path}/commits/{version}.json")[1]):
            raise RuntimeError(f"version {version} of {self.path} exists already: the table has another writer")

    def read(self, schema: T.StructType | str, parts: dict[str, str] | None = None) -> DataFrame:
        """The latest version's rows, or those of ``parts`` that a merge returned; none before the first merge."""
        return self._read(self._latest()[1] if parts is None else parts, schema)

    def _read(self, parts: dict[str, str], schema: T.StructType | str) -> DataFrame:
        if not parts:
            return no_rows(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{folder}/{part}" for part, folder in parts.items()])

    def merge(self, updates: DataFrame) -> dict[str, str]:
        """Merge ``updates`` and return the partitions written.

        They carry ``__order``, and the last writer of a key wins, unless the table combines rows otherwise.
        """
        version, parts = self._latest()
        rows, held = self.combine(updates, self.key), {}
        if parts:
            rows = rows.persist()
            touched = rows.select(self.partition_by.cast("string").alias("p")).distinct().collect()
            names = {f"__part={'__HIVE_DEFAULT_PARTITION__' if r.p is None else r.p}" for r in touched}
            held = {part: folder for part, folder in parts.items() if part in names}
        merged = self.combine(self._read(held, rows.schema).unionByName(rows), self.key) if held else rows
        folder = f"data/{uuid.uuid4().hex}"
        # Gathers a partition's rows into few files, and splits a large partition over several tasks.
        merged.withColumn("__part", self.partition_by).hint("rebalance", "__part").write.partitionBy("__part").parquet(
            f"{self.path}/{folder}"
        )
        if parts:
            rows.unpersist()
        new = {name: folder for name in self._names(f"{self.path}/{folder}") if name.startswith("__part=")}
        if new:
            self._commit(version + 1, parts | new)
            self._own.add(folder)
            self._drop_replaced(held)
        return new

    def _drop_replaced(self, held: dict[str, str]) -> None:
        """Delete partitions that merges of this object wrote and that newer versions have replaced."""
        self._replaced.append([f"{folder}/{part}" for part, folder in held.items() if folder in self._own])
        if len(self._replaced) > VERSIONS_KEPT:
            for part in self._replaced.pop(0):
                files, path = self._hadoop(f"{self.path}/{part}")
                files.delete(path, True)


def read_merged(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The latest version of the merged table at ``path``."""
    return MergedTable(spark, path).read(schema)
