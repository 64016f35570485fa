"""Ids that a stream has stored, kept apart by range so that a batch opens few of them.

Record ids grow with arrival, so a batch and the redeliveries in it touch the
newest ranges only, however long the stream has run. Each range is a folder of
ids, with one subfolder per batch, which a repeated batch replaces.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.timecols import floor_div


@dataclass(frozen=True)
class KnownIds:
    """Ids of column ``key`` under ``path``, in ranges of ``width`` numbers."""
    path: str
    key: str
    width: int = 1 << 26

    def _ranged(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.key, floor_div(F.col(self.key), self.width).alias("id_range"))

    def before(self, rows: DataFrame, batch_id: int) -> DataFrame | None:
        """Ids that batches before ``batch_id`` added to the ranges of ``rows``; None if these hold nothing."""
        touched = [r[0] for r in self._ranged(rows).select("id_range").distinct().collect() if r[0] is not None]
        if not touched:
            return None
        folders = f"{self.path}/id_range={{{','.join(map(str, touched))}}}"
        try:  # ranges that hold nothing yet have no folder
            known = rows.sparkSession.read.schema(f"{self.key} bigint, batch_id int").option("basePath", self.path).parquet(folders)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return known.where(F.col("batch_id") < batch_id).select(self.key)

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """One row per id that no batch before ``batch_id`` has added."""
        known, rows = self.before(rows, batch_id), rows.dropDuplicates([self.key])
        return rows if known is None else rows.join(known, self.key, "left_anti")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the ids of a batch; repeating it changes nothing."""
        (self._ranged(rows.where(F.col(self.key).isNotNull())).withColumn("batch_id", F.lit(batch_id))
         .write.partitionBy("id_range", "batch_id").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(self.path))
