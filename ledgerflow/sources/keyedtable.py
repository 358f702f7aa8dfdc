"""Keyed tables that grow by their loads.

Each load appends its rows in a folder of its own, so it writes what arrives and nothing else.  Readers take the newest row of
every key over all loads.  :meth:`KeyedTable.fold` now and then writes the current rows together; readers then start from there.
Folders are switched to when their write has finished, and earlier ones stay for readers that still use them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.sources import tablestore

_LOAD = "v"

#: A fold's number is that of its last load times this, plus the failed attempts before it.
_ATTEMPTS = 1000


@dataclass(frozen=True)
class KeyedTable:
    """A table under ``path`` with one current row for each ``key``: the greatest by ``newest``, then the first loaded."""

    path: str
    key: str
    newest: tuple[str, ...]

    def append(self, rows: DataFrame) -> None:
        """Add a load, which holds each key once.  One load at a time may write to a table."""
        tablestore.write_new_version(rows, f"{self.path}/loads")

    def last_load(self, spark: SparkSession) -> int:
        """Number of the newest load, 0 for none."""
        return max((number for number, _ in tablestore.complete_versions(spark, f"{self.path}/loads")), default=0)

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        """The current rows, or those as of load ``upto``; None where there are none yet.

        After a fold, or with a single load, no row needs to move.
        """
        last = self.last_load(spark) if upto is None else upto
        folded = [(number // _ATTEMPTS, path) for number, path in tablestore.complete_versions(spark, f"{self.path}/folds")]
        start, base = max(((number, path) for number, path in folded if number <= last), default=(0, None))
        later = self.loads(spark, start, last)
        if base is None:
            return later if later is None else later.drop(_LOAD) if last == 1 else self.current(later).drop(_LOAD)
        rows = spark.read.parquet(base)
        return rows if later is None else self.current(later.unionByName(rows.withColumn(_LOAD, F.lit(0)))).drop(_LOAD)

    def loads(self, spark: SparkSession, after: int, upto: int) -> DataFrame | None:
        """All rows of the loads after ``after`` and up to ``upto``, with the number of their load in ``v``."""
        paths = [path for number, path in tablestore.complete_versions(spark, f"{self.path}/loads") if after < number <= upto]
        return spark.read.option("basePath", f"{self.path}/loads").parquet(*paths) if paths else None

    def current(self, rows: DataFrame) -> DataFrame:
        """The current row of every key among rows of several loads."""
        order = Window.partitionBy(self.key).orderBy(*(F.desc_nulls_last(name) for name in self.newest), _LOAD)
        return rows.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")

    def fold(self, spark: SparkSession) -> int:
        """Write the current rows together and return the number of the last load among them."""
        last = self.last_load(spark)
        folds = f"{self.path}/folds"
        if last and not any(number // _ATTEMPTS == last for number, _ in tablestore.complete_versions(spark, folds)):
            number = last * _ATTEMPTS
            while tablestore.path_exists(spark, f"{folds}/v={number}"):
                number += 1
            self.read(spark, last).write.parquet(f"{folds}/v={number}")
        return last
