"""Exact top-k search by integer inner product with a three-phase uniform threshold.

A vector's components are cut into parts, and every part is a list of partial
scores. Phase one takes the best entries of each list and scores them in full,
so the k-th best of these is a safe cutoff: no true result scores less. Phase
two collects every entry whose partial score in some list reaches the cutoff's
even share; a row below that share in all lists can't reach the cutoff. Phase
three resolves the collected entries exactly. Queries pass in blocks of a fixed
size, and every block meets all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staylens.llm.common import finite_vectors, stored

SCORES = "query_id long, vec_id long, score long"


def scaled(batch: pa.RecordBatch, scale: float) -> np.ndarray:
    """Rows of ``floor(scale * x)`` as doubles, in which sums of products below 2^53 are exact."""
    flat = batch["embedding"].flatten().to_numpy().astype(np.float64)
    return np.floor(scale * flat).reshape(batch.num_rows, -1)


def _parts(width: int, parts: int) -> list[slice]:
    edges = np.linspace(0, width, min(parts, width) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]


def _rows(block: tuple[np.ndarray, np.ndarray], scale: float, parts: int, step: int = 2048):
    """A function that yields, for chunks of rows, their ids and partial scores [part, query, row]."""
    ids, queries = block

    def partial(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                rows, found = scaled(part, scale), part["vec_id"].to_numpy()
                scores = np.stack([queries[:, p] @ rows[:, p].T for p in _parts(queries.shape[1], parts)])
                yield found, scores, ids[:, None] == found
    return partial


def _local_lists(block, k: int, scale: float, parts: int) -> Callable:
    """Phase one in a partition: full scores of the k best entries of every list."""
    def lists(batches):
        best = np.full((len(block[0]), 0), -np.inf)
        for _, scores, own in _rows(block, scale, parts)(batches):
            total = np.where(own, -np.inf, scores.sum(0))
            lead = np.zeros(total.shape, bool)
            for part in scores:
                top = np.argpartition(-np.where(own, -np.inf, part), min(k, total.shape[1]) - 1, axis=1)[:, :k]
                np.put_along_axis(lead, top, True, axis=1)
            best = -np.partition(np.c_[-best, np.where(lead, -total, np.inf)], range(min(k, total.shape[1])), axis=1)[:, :k]
        which, place = np.nonzero(np.isfinite(best))
        if len(which):
            yield pa.RecordBatch.from_arrays([pa.array(block[0][which]), pa.array(best[which, place].astype(np.int64))],
                                             ["query_id", "score"])
    return lists


def _collect(block, cutoff: np.ndarray, scale: float, parts: int) -> Callable:
    """Phases two and three: entries that reach the cutoff's share in some list, then in full."""
    def collect(batches):
        for found, scores, own in _rows(block, scale, parts)(batches):
            enough = (scores >= (cutoff / len(scores))[None, :, None]).any(0) & ~own
            which, row = np.nonzero(enough)
            total = scores[:, which, row].sum(0)
            keep = total >= cutoff[which]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[0][which[keep]]), pa.array(found[row[keep]]), pa.array(total[keep].astype(np.int64))],
                ["query_id", "vec_id", "score"])
    return collect


def _top_k(rows: DataFrame, asked: DataFrame, k: int, scale: float, parts: int, block_rows: int) -> DataFrame:
    """The best rows for each query, all vectors being of one length."""
    spark = rows.sparkSession
    results = None
    after = None
    while True:
        left = asked if after is None else asked.filter(F.col("vec_id") > after)
        table = left.orderBy("vec_id").limit(block_rows).toArrow()
        if not table.num_rows:
            break
        batch = table.combine_chunks().to_batches()[0]
        ids = batch["vec_id"].to_numpy()
        after = int(ids[-1])
        block = spark.sparkContext.broadcast((ids, scaled(batch, scale)))
        best = W.partitionBy("query_id").orderBy(F.desc("score"))
        firsts = (rows.mapInArrow(lambda b, block=block: _local_lists(block.value, k, scale, parts)(b),
                                  "query_id long, score long")
                  .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k)
                  .groupBy("query_id").agg(F.min("score").alias("score"), F.count("*").alias("n")).toArrow())
        cutoff = np.full(len(ids), -np.inf)
        full = firsts["n"].to_numpy() == k
        cutoff[np.searchsorted(ids, firsts["query_id"].to_numpy()[full])] = firsts["score"].to_numpy()[full]
        safe = spark.sparkContext.broadcast(cutoff)
        order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found = stored(rows.mapInArrow(
            lambda b, block=block, safe=safe: _collect(block.value, safe.value, scale, parts)(b), SCORES)
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
        block.unpersist()
        safe.unpersist()
        results = found if results is None else results.unionByName(found)
    return results


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: float = 1024.0, parts: int = 2,
          block_rows: int = 8_192, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The k rows with the highest inner product for every query row, as query_id, rank, vec_id, score.

    Components become ``floor(scale * x)``; scores are exact below 2^53. A row
    never finds its own id. Ties go to the smaller id, and a query with fewer
    than k others gets them all. Vectors that are null, empty or hold null or
    non-finite components take no part; others meet those of their own length.
    Repeated rows are hits of their own. ``block_rows`` bounds the queries that are sent to
    the tasks at once.
    """
    spark = vectors.sparkSession
    rows = finite_vectors(vectors, vec_id, embedding)
    asked = stored(finite_vectors(queries, vec_id, embedding).repartitionByRange("vec_id"))
    results = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for length in asked.select(F.size("embedding").alias("size")).distinct().collect():
        same = F.size("embedding") == length["size"]
        results = results.unionByName(_top_k(rows.filter(same), asked.filter(same), k, scale, parts, block_rows))
    return results
