"""A result table that each micro-batch updates only where its rows changed.

The table is cut into parts: hash buckets of the key, or days. A micro-batch
merges its rows into the parts they belong to and writes those parts anew, in a
folder of its own; all others stay as they are. The table is the newest
committed version of each part. So it is right after every micro-batch, a
reader never meets half an update, and the cost of an update follows the parts that
changed, not the history.

A micro-batch reads only what earlier ones left. One that is repeated after a
failure therefore writes the same rows again, and a table may even hold totals
that each micro-batch adds to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgerflow.functions.time import utc_date
from ledgerflow.sources.batches import file_system, remove_own_folder


class MergedTable:
    """The table at ``path`` with one row per ``key``; ``part`` maps a row to its part, an integer.

    ``keep`` is the number of micro-batches for which replaced versions stay
    readable. Later only folders that this object wrote are removed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: list[str], part: Column, keep: int = 5):
        self.spark, self.path, self.schema, self.key, self.part, self.keep = spark, path, schema, key, part, keep
        self._written: list[int] = []

    def _versions(self) -> dict[int, list[int]]:
        """The parts that each committed micro-batch wrote."""
        fs, root = file_system(self.spark, self.path)
        if not fs.exists(root):
            return {}
        found = {}
        for folder in fs.listStatus(root):
            names = [s.getPath().getName() for s in fs.listStatus(folder.getPath())]
            if "_SUCCESS" in names:
                batch_id = int(folder.getPath().getName().partition("=")[2])
                found[batch_id] = [int(n.partition("=")[2]) for n in names if n.startswith("part=")]
        return found

    def _newest(self, before: int | None = None) -> dict[int, int]:
        """For each part, the last micro-batch that wrote it."""
        versions = self._versions()
        return {p: b for b in sorted(versions) if before is None or b < before for p in versions[b]}

    def read(self, before: int | None = None, parts: set[int] | None = None) -> DataFrame:
        """The table now, or as it was before a micro-batch; ``parts`` limits what is read."""
        newest = self._newest(before)
        paths = [f"{self.path}/batch_id={b}/part={p}" for p, b in newest.items() if parts is None or p in parts]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def parts_of(self, rows: DataFrame) -> set[int]:
        """The parts that ``rows`` belong to."""
        return {r[0] for r in rows.select(self.part).distinct().collect()}

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Insert rows with a new key and replace those with a known one."""
        rows = rows.select(*DataType.fromDDL(self.schema).names).persist()
        parts = self.parts_of(rows)
        if parts:
            others = self.read(batch_id, parts).join(rows.select(*self.key), self.key, "left_anti")
            merged = others.select(*rows.columns).unionByName(rows).withColumn("part", self.part)
            merged.repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/batch_id={batch_id}")
            self._written.append(batch_id)
        rows.unpersist()
        current = set(self._newest(batch_id - self.keep + 1).values())
        for old in [b for b in self._written if b <= batch_id - self.keep and b not in current]:
            remove_own_folder(self.spark, f"{self.path}/batch_id={old}")
            self._written.remove(old)


def bucket_of(columns: list[str], buckets: int = 32) -> Column:
    """Parts by hash of the key, for tables whose updates touch keys at random."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def day_part(time: str) -> Column:
    """Parts by UTC day, for tables whose updates mostly touch recent rows; null times are in the part of 1970."""
    return F.coalesce(F.unix_date(utc_date(time)), F.lit(0))
