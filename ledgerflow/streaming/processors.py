"""Code that takes the rows of a key in order, with a state per key between micro-batches.

A micro-batch is shuffled by key and sorted; the state that the one before left
comes first among the rows of its key. A task then passes through its keys one row at
a time, so it holds neither a key nor a partition, and a key costs no call of its
own between Spark and Python.

Each micro-batch writes a folder with the rows put out and the states left. One
that is repeated after a failure reads the folder before it and writes its own
anew, so every row is put out once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ledgerflow.sources.batches import file_system, path_exists

# Rows that a task puts out together.
PUT_OUT = 10_000

# Takes the key, its state (None at first), its new rows in order and the micro-batch's
# latest time. Yields (row, None) for each row to put out and, unless the key is to be
# forgotten, (None, state) at the end.
KeyCode = Callable[[object, tuple | None, Iterator[tuple], int | None], Iterator[tuple[tuple | None, tuple | None]]]


class OrderedKeys:
    """Runs ``code`` over the micro-batches of a stream and keeps its results under ``path``.

    ``key`` declares the key column, ``output`` and ``state`` the columns of rows put
    out and of states. ``columns`` are handed to the code; ``order`` sorts a key's rows. ``clock`` is the
    column whose largest value in the micro-batch the code is told.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, output: str, state: str, code: KeyCode,
                 columns: list[str], order: list[str], clock: str | None = None):
        self.spark, self.path, self.code, self.columns, self.order, self.clock = spark, path, code, columns, order, clock
        self.key = DataType.fromDDL(key).names[0]
        self.schema = StructType([*DataType.fromDDL(key).fields]).add("row", DataType.fromDDL(output)).add("state", DataType.fromDDL(state))

    def step(self, batch: DataFrame, batch_id: int) -> None:
        """Take the next micro-batch; a function for ``foreachBatch``."""
        latest = None
        if self.clock is not None:
            batch = batch.persist()
            latest = batch.agg(F.max(self.clock)).first()[0]
        given = list(dict.fromkeys([*self.columns, *self.order]))
        rows = batch.select(self.key, F.lit(None).cast(self.schema["state"].dataType).alias("state"), *given)
        before = f"{self.path}/batch_id={batch_id - 1}"
        if path_exists(self.spark, before):
            rows = rows.unionByName(self._states(before), allowMissingColumns=True)
        rows = rows.repartition(self.key).sortWithinPartitions(self.key, F.col("state").isNull(), *self.order)
        types = self.spark.createDataFrame([], self.schema).toArrow().schema
        run = _task(self.code, latest, types)
        rows.select(self.key, "state", *self.columns).mapInArrow(run, self.schema).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={batch_id}")
        batch.unpersist()

    def _states(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder).where("state is not null").select(self.key, "state")

    def rows(self) -> DataFrame:
        """All rows put out so far, with their key."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema).select(self.key, "row.*")
        return self.spark.read.schema(self.schema).parquet(self.path).where("row is not null").select(self.key, "row.*")

    def states(self) -> DataFrame:
        """The states that the last micro-batch left, with their key."""
        fs, root = file_system(self.spark, self.path)
        found = [int(f.getPath().getName().partition("=")[2]) for f in (fs.listStatus(root) if fs.exists(root) else [])]
        left = self._states(f"{self.path}/batch_id={max(found)}") if found else self.spark.createDataFrame([], self.schema)
        return left.select(self.key, "state.*")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, read batch by batch."""
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)


def batches_of(rows: Iterator[tuple], types: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Tuples as Arrow batches of bounded size."""
    while part := list(islice(rows, PUT_OUT)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types.types)], schema=types)


def _task(code: KeyCode, latest: int | None, types: pa.Schema):
    """``code`` as a function for ``mapInArrow`` over sorted rows of key, state and the code's columns."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, of_key in groupby(rows_of(batches), itemgetter(0)):
            first = next(of_key)
            state = None if first[1] is None else tuple(first[1].values())
            if state is None:
                of_key = chain([first], of_key)
            for row, left in code(key, state, (r[2:] for r in of_key), latest):
                yield key, row, left

    return lambda batches: batches_of(found(batches), types)
