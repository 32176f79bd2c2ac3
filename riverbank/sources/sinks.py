"""Writing result tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from riverbank.session import ensure_checkpoint_dir


def write_table(df: DataFrame, path: str, columns=None, partition_by=None, mode: str = "errorifexists",
                fmt: str = "parquet") -> None:
    """Write ``df`` (optionally in a fixed column order). An existing table stays unless ``mode`` says otherwise.

    With ``partition_by`` and ``mode='overwrite'`` only the partitions present in
    ``df`` are replaced, so monthly batches can be rewritten one at a time.
    """
    if columns is not None:
        df = df.select(*columns)
    w = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        w = w.option("header", True)
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.save(path)


def stored(df: DataFrame, name: str, partition_by=None, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and return what was written.

    Every call writes a whole table to a folder of its own, under ``out_dir`` or else the
    session's shared checkpoint folder. A job that runs again therefore repeats no rows, and
    readers of an earlier version keep it. ``inputFiles()`` of the result tells where it lies.
    """
    base = (out_dir or ensure_checkpoint_dir(df.sparkSession)).rstrip("/")
    path = f"{base}/{name}/version-{uuid.uuid4().hex}"
    write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
