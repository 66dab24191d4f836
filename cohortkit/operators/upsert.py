"""Keyed upserts of batch loads into a current table of plain Parquet.

A merged batch is published beside the last whole version of the table, and readers
keep the newest row of each key over both.  Once such batches have outgrown the
version, the next merge writes a new whole one.  So what all merges write together
grows with the rows merged, however many batches bring them.  A batch that was merged
before is skipped, and merging it again would change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.standardize import latest_per_key
from cohortkit.sources import storage

ADDED_PREFIX = "added="


class CurrentTable:
    """The newest row per ``key`` of all merged batches: of rows of a key the first
    by ``order``.

    Of the whole versions that this object writes, the last two keep their files,
    and so do the batches added since the older one.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, order: Sequence[Column], columns: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.order = list(order)
        self.columns = list(columns)
        self._written: list[str] = []

    def _merges(self) -> list[str]:
        """Folder names of all merges, oldest first: ``version=`` with the whole
        table or ``added=`` with one batch, then the number of the merge and its batch."""
        names = storage.list_dirs(self.spark, self.root, storage.VERSION_PREFIX) + \
            storage.list_dirs(self.spark, self.root, ADDED_PREFIX)
        return sorted(names, key=lambda name: name.split("=", 1)[1])

    def _live(self, merges: list[str]) -> list[str]:
        """Paths of the last whole version and the batches added since."""
        whole = [i for i, name in enumerate(merges) if name.startswith(storage.VERSION_PREFIX)]
        return [f"{self.root}/{name}" for name in merges[whole[-1]:]] if whole else []

    def merged_batches(self) -> list[str]:
        return [name.split("=", 1)[1].split("-", 1)[1] for name in self._merges()]

    def merge(self, batch_id: str, rows: DataFrame) -> bool:
        """Merge one batch; returns False if it was already merged."""
        merges = self._merges()
        if batch_id in self.merged_batches():
            return False
        rows = rows.select(*self.columns)
        live = self._live(merges)
        sizes = [storage.size(self.spark, path) for path in live]
        whole = not live or sum(sizes[1:]) >= sizes[0]
        if live and whole:
            rows = self.spark.read.schema(rows.schema).parquet(*live).select(*self.columns).union(rows)
        newest = latest_per_key(rows, [self.key], self.order)
        self._written.append(storage.publish(self.spark, self.root, f"{len(merges):010d}-{batch_id}", storage.write_parquet(newest),
                                             storage.VERSION_PREFIX if whole else ADDED_PREFIX))
        self._drop_replaced()
        return True

    def _drop_replaced(self) -> None:
        """Empty the folders that this object wrote before its last whole version but one."""
        whole = [i for i, path in enumerate(self._written) if f"/{storage.VERSION_PREFIX}" in path[len(self.root):]]
        if len(whole) > 2:
            for path in self._written[:whole[-2]]:
                storage.remove(self.spark, path, keep_name=True)
            self._written = self._written[whole[-2]:]

    def current(self, schema=None, keys: DataFrame | None = None) -> DataFrame:
        """The newest row per key over everything merged so far, or only of the keys
        in the one column of ``keys``."""
        live = self._live(self._merges())
        if not live:
            if schema is None:
                raise FileNotFoundError(f"nothing merged into {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        rows = reader.parquet(*live).select(*self.columns)
        if keys is not None:
            rows = rows.join(keys, self.key, "left_semi")
        return rows if len(live) == 1 else latest_per_key(rows, [self.key], self.order)


def load_batches(df: DataFrame, loaded_at: str = "loaded_at", period: str = "year") -> list[tuple[str, DataFrame]]:
    """Split a feed into its loads by calendar ``period`` of the load instant
    (``year``, ``quarter`` or ``month``), in load order.

    Each batch is named by its period and last instant and filtered by a range
    of instants, which Parquet scans can use.  Only one row per period reaches
    the driver."""
    if period not in ("year", "quarter", "month"):
        raise ValueError(f"unknown period {period!r}")
    micros = F.unix_micros(loaded_at)
    spans = (df.where(F.col(loaded_at).isNotNull()).groupBy(F.date_trunc(period, loaded_at).alias("_b"))
             .agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).orderBy("_b").collect())
    return [(f"{r['_b']:%Y-%m}-{r['hi']:017d}", df.where(F.col(loaded_at).between(
        F.timestamp_micros(F.lit(r["lo"])), F.timestamp_micros(F.lit(r["hi"]))))) for r in spans]
