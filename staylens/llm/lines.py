"""Removing lines that many documents share, with minimal perfect hashes instead of a join on lines.

Line keys are 64-bit hashes. The keys found in enough documents are dealt into
shards; each shard is a minimal perfect hash that gives every key its slot in a
compact array of fingerprints and one of document counts. Documents send the
hashes of their lines to copies of the shards, which answer from the arrays, so
line text never moves and a line that a third of all documents share is looked
up on every copy of its shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from staylens.llm.common import partitions, slices, stored

SHARD_KEYS = 250_000


def line_key(line: bytes) -> int:
    """Signed 64-bit hash of a lower-cased line without outer white space; 0 stands for an empty key."""
    line = line.strip()
    return (xxhash.xxh3_64_intdigest(line) or 1) - (1 << 63) if line else 0


def _level_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    x = keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys.

    Each level is a bit array in which a key owns its slot if no other key of
    that level falls there; the others go on to the next level. A key's number
    is the count of owned slots before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(bits) - 1 for bits in levels]
        self.bases = np.cumsum([0, *(int(bits.sum()) for bits in levels)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            slots = _level_slots(keys, len(levels), size)
            hits = np.bincount(slots, minlength=size)
            levels.append(hits == 1)
            keys = keys[hits[slots] > 1]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for a key outside the set any number or -1."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            slots = _level_slots(keys[left], level, len(bits))
            own = bits[slots]
            found[left[own]] = self.bases[level] + self.ranks[level][slots[own]]
            left = left[~own]
        return found

    def pack(self) -> list[bytes]:
        return [np.packbits(bits).tobytes() for bits in self.levels]

    @classmethod
    def unpack(cls, levels: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(x, np.uint8)).astype(bool) for x in levels])


INDEX = T.StructType([T.StructField("levels", T.ArrayType(T.BinaryType())),
                      T.StructField("fingerprints", T.BinaryType()), T.StructField("counts", T.BinaryType())])


def line_index(keys: DataFrame, shards: int) -> DataFrame:
    """One row per shard of the rows (key, docs): shard, index."""
    def build(table: pa.Table) -> pa.Table:
        found = table["key"].to_numpy().view(np.uint64)
        hashed = PerfectHash.of(found)
        order = np.argsort(hashed.numbers(found))
        index = {"levels": hashed.pack(), "fingerprints": found[order].tobytes(),
                 "counts": table["docs"].to_numpy()[order].astype(np.int64).tobytes()}
        return pa.table({"shard": table["shard"][:1], "index": pa.array([index], to_arrow_type(INDEX))})

    return (keys.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int"))
            .groupBy("shard").applyInArrow(build, T.StructType([T.StructField("shard", T.IntegerType()),
                                                                T.StructField("index", INDEX)])))


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (slot, rank, id, key, index) sorted by slot and rank: each slot's index, then its questions."""
    hashed = None
    for batch in batches:
        slots = batch["slot"].to_numpy()
        has_index = ~np.asarray(batch["index"].is_null())
        edges = np.unique(np.r_[0, np.flatnonzero(has_index), len(slots)])
        for start, end in zip(edges[:-1], edges[1:]):
            if has_index[start]:
                index = batch["index"][int(start)].as_py()
                hashed = PerfectHash.unpack(index["levels"])
                fingerprints = np.frombuffer(index["fingerprints"], np.uint64)
                counts = np.frombuffer(index["counts"], np.int64)
                start += 1
            if hashed is None or start == end or not len(fingerprints):
                continue
            part = batch.slice(start, end - start)
            keys = part["key"].to_numpy().view(np.uint64)
            numbers = hashed.numbers(keys)
            hit = (numbers >= 0) & (fingerprints[numbers] == keys)
            rows = pa.array(np.flatnonzero(hit))
            yield pa.RecordBatch.from_arrays([part["id"].take(rows), part["key"].take(rows),
                                              pa.array(counts[numbers[hit]])], ["id", "key", "docs"])


def shared_lines(docs: DataFrame, min_docs: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (id, key, docs): the lines of each document that at least ``min_docs`` documents contain."""
    spark = docs.sparkSession
    id_type = docs.schema[doc_id].dataType

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = [list({line_key(x) for x in (t or "").encode().lower().split(b"\n")} - {0})
                    for t in batch[1].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(keys, pa.list_(pa.int64()))], ["id", "keys"])

    schema = T.StructType([T.StructField("id", id_type), T.StructField("keys", T.ArrayType(T.LongType()))])
    lines = stored(docs.select(doc_id, text).mapInArrow(keys_of, schema)).select("id", F.explode("keys").alias("key"))
    common = stored(lines.groupBy("key").agg(F.count("*").alias("docs")).filter(F.col("docs") >= min_docs))
    shards = max(1, -(-common.count() // SHARD_KEYS))
    copies = -(-2 * partitions(spark) // shards)
    index = (line_index(common, shards)
             .select(F.explode(F.sequence(F.col("shard") * copies, F.col("shard") * copies + copies - 1)).alias("slot"),
                     F.lit(0).alias("rank"), F.lit(None).cast(id_type).alias("id"),
                     F.lit(None).cast("long").alias("key"), "index"))
    asked = lines.select((F.pmod("key", F.lit(shards)).cast("int") * copies
                          + F.pmod(F.xxhash64("id"), F.lit(copies)).cast("int")).alias("slot"),
                         F.lit(1).alias("rank"), "id", "key", F.lit(None).cast(INDEX).alias("index"))
    return (asked.unionByName(index).repartitionById(shards * copies, F.col("slot"))
            .sortWithinPartitions("slot", "rank")
            .mapInArrow(_look_up, T.StructType([T.StructField("id", id_type), T.StructField("key", T.LongType()),
                                                T.StructField("docs", T.LongType())])))


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every line whose key at least ``min_docs`` documents contain, in all of them.

    Lines end at \\n. A line's key ignores ASCII case and outer white space;
    lines with an empty key always stay. Returns all columns with the new text,
    plus n_lines and n_dropped. A null text counts as one empty line and comes
    back empty. Each row counts as a document, so ten copies of a row lose all
    their lines. Columns already named like the two new ones are replaced.
    """
    of = max(docs.columns, key=len) + "_"
    drops = (shared_lines(docs, min_docs, doc_id, text).groupBy("id")
             .agg(F.collect_set("key").alias("keys")).select(F.col("id").alias(of), F.col("keys").alias(of + "drop")))
    docs = docs.drop("n_lines", "n_dropped")
    joined = docs.join(drops, F.col(f"`{doc_id}`").eqNullSafe(F.col(f"`{of}`")), "left").drop(of)
    at = docs.columns.index(text)
    names = [*docs.columns, "n_lines", "n_dropped"]

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, n_lines, n_dropped = [], [], []
            for t, keys in zip(batch[at].to_pylist(), batch[-1].to_pylist()):
                t = t or ""
                n_lines.append(t.count("\n") + 1)
                if keys:
                    keys = set(keys)
                    lines = t.split("\n")
                    left = [x for x in lines if line_key(x.encode().lower()) not in keys]
                    n_dropped.append(len(lines) - len(left))
                    t = "\n".join(left)
                else:
                    n_dropped.append(0)
                kept.append(t)
            columns = batch.columns[:-1]
            columns[at] = pa.array(kept, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                                             names)

    schema = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])
    return joined.mapInArrow(strip, schema)
