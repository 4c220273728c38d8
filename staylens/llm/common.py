"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder so that later steps reread them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows a few at a time, so that a task holds only so many texts as Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut a partition that is sorted by ``keys`` into tables of whole groups.

    Yields (table, bounds): group ``i`` is rows ``bounds[i]`` to ``bounds[i + 1]``.
    Keys are integers without nulls. Only the group at the end of a batch is
    held back until the next one arrives.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and all(held[-1][k][-1] == batch[k][0] == batch[k][-1] for k in keys):
            held.append(batch)
            continue
        table = pa.Table.from_batches([*held, batch])
        starts = _starts(table, keys)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts
        rest = table.slice(starts[-1]).combine_chunks()
        held = rest.to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.array([0, table.num_rows])


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for k in keys:
        v = table[k].to_numpy()
        new[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(new)


def crc_of_id(doc_id: str):
    """crc32 of an id written as text, by which rows are dealt into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary"))


def finite_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Rows (vec_id, embedding) whose vector is neither null nor empty and has only finite components."""
    e = F.col(f"`{embedding}`").cast("array<double>")
    ok = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col(f"`{vec_id}`").isNotNull() & (F.size(e) > 0) & ok)
            .select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{embedding}`").alias("embedding")))
