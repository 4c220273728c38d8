"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation learnt on a bounded sample turns vectors into balanced binary codes.
Short stretches of the codes are the keys of several tables, and vectors that
share a key in any table are compared in full. Tables are added until a pair
that lies exactly at the threshold is missed with a probability of at most
``MISS``, measured with such pairs around the sample; closer pairs are missed
less. Crowded buckets are cut into blocks, and every two blocks meet. Pairs are
counted where they are found and never leave their task. Equal vectors are one
vector with a number of members in all of this, so that copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import finite_vectors, stored
from staylens.operators.groups import components
from staylens.operators.skew import join_facts_to_dimension

SAMPLE = 10_000
BUCKET = 256
BLOCK = 1000
MISS = 0.003


def learn_rotation(rows: np.ndarray, rng: np.random.Generator, rounds: int = 30) -> np.ndarray:
    """An orthogonal matrix under which centred ``rows`` lie close to the corners of a cube."""
    rotation = np.linalg.qr(rng.normal(size=(rows.shape[1],) * 2))[0]
    for _ in range(rounds):
        corners = np.where(rows @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(corners.T @ rows)
        rotation = right.T @ left.T
    return rotation


class HammingTables:
    """Keys of ``bits`` code bits each, one per table."""

    def __init__(self, sample: np.ndarray, bits: int, cosine: float, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.bits, self.centre = bits, sample.mean(0)
        self.planes = np.empty((sample.shape[1], 0))
        self.tables = 1
        if not bits:
            return
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
        partners = cosine * sample + (1 - cosine ** 2) ** 0.5 * aside
        missed = np.ones(len(sample), bool)
        spare = self.planes
        self.tables = 0
        while missed.mean() > MISS:
            while spare.shape[1] < bits:
                spare = np.c_[spare, learn_rotation(sample - self.centre, rng)]
            self.planes, spare = np.c_[self.planes, spare[:, :bits]], spare[:, bits:]
            self.tables += 1
            missed &= self._key(sample, self.tables - 1) != self._key(partners, self.tables - 1)

    def _key(self, rows: np.ndarray, table: int) -> np.ndarray:
        planes = self.planes[:, table * self.bits:(table + 1) * self.bits]
        return ((rows - self.centre) @ planes >= 0) @ (1 << np.arange(self.bits))

    def keys(self, rows: np.ndarray) -> np.ndarray:
        if not self.bits:
            return np.zeros((len(rows), 1), np.int64)
        return np.stack([self._key(rows, t) for t in range(self.tables)], 1)


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as unit rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def connected(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` places the smallest one that links a-b connect it to."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links of one cell that no earlier table has found: their number and one tie per vector."""
        ids, blocks, nth = (table[c].to_numpy() for c in ("vec_id", "block", "nth"))
        order = np.argsort(ids, kind="stable")
        keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]
        rows, ids, blocks = unit_rows(table["embedding"])[order], ids[order], blocks[order]
        members = table["members"].to_numpy()[order]
        one = blocks == table["i"][0].as_py()
        left, right = np.flatnonzero(one), np.flatnonzero(~one)
        within = table["i"][0].as_py() == table["j"][0].as_py()
        if within:
            right = left
        a, b = np.nonzero(rows[left] @ rows[right].T >= cosine)
        a, b = left[a], right[b]
        new = (a < b) if within else np.ones(len(a), bool)
        new &= ~(keys[a, :nth[0]] == keys[b, :nth[0]]).any(1)
        a, b = a[new], b[new]
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, a, members[b])
        np.add.at(links, b, members[a])
        some = links > 0
        return pa.table({"vec_id": ids[some], "links": links[some], "tie": ids[connected(len(ids), a, b)][some]})
    return compare


def _links(rows: DataFrame, count: int, cosine: float) -> DataFrame:
    """``(vec_id, links, tie)`` for ``count`` different vectors of one length: links found in one cell, and an id they lead to."""
    spark = rows.sparkSession
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    bits = max(0, int(np.ceil(np.log2(count / BUCKET))))
    index = spark.sparkContext.broadcast(HammingTables(unit_rows(sample["embedding"]), bits, cosine))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = index.value.keys(unit_rows(batch["embedding"])).astype(np.int32)
                ends = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))],
                                                 ["vec_id", "members", "embedding", "keys"])

    kind = rows.schema["embedding"].dataType.simpleString()
    coded = stored(rows.mapInArrow(encode, f"vec_id long, members long, embedding {kind}, keys array<int>"))
    entries = coded.select("*", F.posexplode("keys").alias("nth", "key"))
    crowds = (coded.select(F.posexplode("keys").alias("nth", "key")).groupBy("nth", "key").agg(F.count("*").alias("n"))
              .filter(F.col("n") > BLOCK).withColumn("blocks", F.ceil(F.col("n") / BLOCK)).drop("n"))
    cells = (entries.join(crowds, ["nth", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("nth", "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block",
                     "vec_id", "members", "embedding", "keys"))
    return stored(cells.groupBy("nth", "key", "i", "j").applyInArrow(_compare(cosine), "vec_id long, links long, tie long"))


def _content(embedding: str) -> Column:
    """Two hashes of 64 bits, which stand for a vector where equal ones are put together."""
    return F.struct(F.xxhash64(embedding).alias("a"), F.xxhash64(F.lit(1), embedding).alias("b"))


def near_vectors(vectors: DataFrame, cosine: float = 0.95, vec_id: str = "vec_id",
                 embedding: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and group what hangs together.

    Returns per input row: vec_id (long), n_links, component_id (the smallest id
    reachable by links, itself included) and kept (whether that is its own id).
    Vectors that are null, empty or zero or hold null or non-finite components
    link with nothing; others only with vectors of their own length.
    Repeated rows are vectors of their own, linked with each other; different vectors
    under one id share their links. Rows with a null id are left out, and other columns are ignored.
    """
    rows = finite_vectors(vectors, vec_id, embedding).filter(F.exists("embedding", lambda x: x != 0))
    classes = stored(rows.groupBy(_content("embedding").alias("content")).agg(F.min(F.struct("vec_id", "embedding")).alias("first"), F.count("*").alias("members"))
                     .select("content", "first.vec_id", "members", "first.embedding"))
    found = vectors.sparkSession.createDataFrame([], "vec_id long, links long, tie long")
    for length in classes.groupBy(F.size("embedding").alias("size")).count().filter("count > 1").collect():
        same = classes.filter(F.size("embedding") == length["size"]).select("vec_id", "members", "embedding")
        found = found.unionByName(_links(same, length["count"], cosine))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(found, "vec_id", "tie").withColumnRenamed("id", "vec_id")
    results = (classes.select("content", "vec_id", "members").join(links, "vec_id", "left").join(groups, "vec_id", "left")
               .select(F.col("content").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("n_links"),
                       F.coalesce("component", "vec_id").alias("component_id")))
    everyone = (vectors.filter(F.col(f"`{vec_id}`").isNotNull())
                .select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), _content(f"`{embedding}`").alias("content")))
    return (join_facts_to_dimension(everyone, results, "content", "of", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
