"""File outputs: text folders with a chosen number of writers, labelled
results, and record counts gathered while writing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def write_text(df: DataFrame, path: str, writers: int = 1, mode: str = "overwrite") -> None:
    """Write a one-column string frame as text lines into ``path``.

    ``writers`` output tasks each write one file; ``overwrite`` replaces what
    the folder held. Rows are spread over writers by hash so no single task
    receives a hot range.
    """
    if len(df.columns) != 1:
        raise ValueError("write_text expects exactly one string column")
    df.repartition(writers).write.mode(mode).text(path)


def write_text_counted(df: DataFrame, path: str, writers: int = 3,
                       mode: str = "overwrite") -> int:
    """Write text lines and return how many were written.

    The count is an observed metric collected by the write job itself, not a
    second pass over the data or the output.
    """
    observation = Observation("records_written")
    observed = df.observe(observation, F.count(F.lit(1)).alias("records_written"))
    write_text(observed, path, writers, mode)
    return int(observation.get["records_written"])


def with_label(df: DataFrame, label: str | None) -> DataFrame:
    """Prefix a result with a constant ``label`` column (null when no label)."""
    value: Column = F.lit(label).cast("string")
    return df.select(value.alias("label"), *df.columns)


def write_results(df: DataFrame, fmt: str, path: str | None = None, mode: str = "overwrite",
                  **options: str) -> None:
    """Deliver rows to any batch sink: ``console`` prints them, file formats
    write to ``path``, ``noop`` just runs the job.

    Printing fetches one partition at a time, so the driver never holds the
    whole result.
    """
    if fmt == "console":
        print(" | ".join(df.columns))
        for row in df.toLocalIterator():
            print(" | ".join("" if v is None else str(v) for v in row))
        return
    writer = df.write.mode(mode).format(fmt).options(**options)
    writer.save(path) if path else writer.save()
