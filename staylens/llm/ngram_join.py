"""N-gram Jaccard self-join with adaptive multi-match prefixes.

A text is the set of its hashed word shingles, in one order for all texts:
very frequent shingles last. Two sets of similarity t share at least t times
either size, so the first ``n - ceil(t * n) + m`` shingles of both hold at least
m common ones. Documents cost candidates in proportion to the shingles they
post, so m grows with n: a long text posts a longer prefix and must share as many
more shingles of it.

1. One pass names each document's set and counts all shingles in a sketch of
   fixed size, which tells the very frequent ones.
2. Equal sets become one class. Each class posts its prefix, and a class whose
   prefix holds too few shingles that any other class posts as well has no
   partner; that settles most documents without looking at a single pair.
3. The others become candidates when they share enough prefix shingles. Pairs are
   counted over short lists only. A class with many shingles on long lists, as in
   a large family of near copies, is tied to one class of each such list instead.
   A pair goes on only if the outlines of its sets, short bit fields, allow the
   similarity. Without that, chance pairs would chain ever more texts into one group.
4. Candidates that hang together form groups, whose whole sets are compared
   exactly. Once two documents are known to be connected they are not compared
   again, so a family of near copies costs a few passes over it and not all
   pairs. Large groups are cut into blocks, and every two blocks meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staylens.llm.common import stored
from staylens.llm.shingles import shingle_sets
from staylens.operators.groups import components

EXTRA = 0.05
SHORT_LIST = 32
BLOCK_DOCS = 1000
COUNTERS = 1 << 20
COUNTER_CHUNKS = 16
TEXTS = 500


def _key(shingles: np.ndarray) -> int | None:
    """Signed 64-bit name of a set; None for the empty one."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            part = batch.slice(at, TEXTS)
            yield part, shingle_sets(part["text"].to_pylist(), width)


def _outline(shingles: np.ndarray) -> bytes:
    """A bit field with the bit of every shingle set, at least twice as long as the set."""
    size = max(64, 1 << (2 * len(shingles)).bit_length())
    bits = np.zeros(size, bool)
    bits[(shingles & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def may_link(a: bytes, b: bytes, n_a: int, n_b: int, similarity: Fraction) -> bool:
    """False if the outlines prove two sets of these sizes less similar: a bit only one has is a shingle the other lacks."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    size = min(len(x), len(y))
    x, y = (np.bitwise_or.reduce(v.reshape(-1, size), axis=0) for v in (x, y))
    common = -(-(n_a + n_b) * similarity.numerator // (similarity.numerator + similarity.denominator))
    return np.bitwise_count(x & ~y).sum() <= n_a - common and np.bitwise_count(y & ~x).sum() <= n_b - common


def document_classes(docs: DataFrame, width: int) -> DataFrame:
    """Rows (id, key, n, outline): the class, number of distinct shingles and outline of every document.

    Each task adds ``COUNTER_CHUNKS`` rows without n: the number of a chunk as
    key, and in ``counts`` that chunk of its shingle counts.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for part, sets in _sets(batches, width):
            counts += np.bincount(_counter(np.concatenate(sets)), minlength=COUNTERS).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(list(map(_key, sets)), pa.int64()), pa.array(list(map(len, sets)), pa.int64()),
                 pa.array(list(map(_outline, sets)), pa.binary()), pa.nulls(len(sets), pa.binary())],
                ["id", "key", "n", "outline", "counts"])
        if counts.any():
            for i, chunk in enumerate(np.split(counts, COUNTER_CHUNKS)):
                yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.array([i]), pa.nulls(1, pa.int64()),
                                                  pa.nulls(1, pa.binary()), pa.array([chunk.tobytes()])],
                                                 ["id", "key", "n", "outline", "counts"])
    return docs.mapInArrow(describe, "id long, key long, n long, outline binary, counts binary")


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def shingle_counts(described: DataFrame) -> np.ndarray:
    """How far each counter of all documents exceeds what chance explains; 0 for most."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["key"].to_pylist(), batch["counts"]):
                more = np.frombuffer(counts.as_buffer(), np.uint32)
                sums[chunk] = sums.get(chunk, 0) + more.astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()),
                                          pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["key", "counts"])

    sums = (described.filter("counts is not null").select("key", "counts").repartition(COUNTER_CHUNKS, "key")
            .mapInArrow(add, "key long, counts binary").collect())
    counts = np.zeros((COUNTER_CHUNKS, COUNTERS // COUNTER_CHUNKS), np.int64)
    for row in sums:
        counts[row["key"]] = np.frombuffer(row["counts"], np.int64)
    usual = np.median(counts)
    return np.where(counts > usual + 8 * usual ** 0.5 + 16, counts, 0).ravel()


def _least_shared(n: np.ndarray) -> np.ndarray:
    """Common prefix shingles that a set of ``n`` owes a partner of its own size or larger."""
    return 1 + np.floor(EXTRA * n).astype(np.int64)


def _prefix(shingles: np.ndarray, size: int, frequent: np.ndarray) -> np.ndarray:
    """The first ``size`` shingles: those that aren't frequent by hash, then the others by count and hash."""
    counts = frequent[_counter(shingles)]
    rare = shingles[counts == 0]
    if len(rare) >= size:
        return rare[:size]
    often = counts > 0
    order = np.lexsort((shingles[often], counts[often]))
    return np.r_[rare, shingles[often][order][:size - len(rare)]]


def postings(docs: DataFrame, width: int, similarity: Fraction, frequent: np.ndarray) -> DataFrame:
    """Rows (shingle, key, n) for the prefix of each class; copies in one batch post once."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = {_key(s): s for _, sets in _sets([batch], width) for s in sets}
            classes.pop(None, None)
            if not classes:
                continue
            sizes = np.array([len(s) for s in classes.values()])
            needed = -(-sizes * similarity.numerator // similarity.denominator)
            ends = np.minimum(sizes, sizes - needed + _least_shared(sizes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([_prefix(s, e, shared.value) for s, e in zip(classes.values(), ends)]).view(np.int64)),
                 pa.array(np.repeat(np.array(list(classes), np.int64), ends)), pa.array(np.repeat(sizes, ends))],
                ["shingle", "key", "n"])
    return docs.select("text").mapInArrow(post, "shingle long, key long, n long")


def _plausible(pairs: DataFrame, classes: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs (a, b) whose outlines allow the similarity."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [batch[c].to_pylist() for c in ("outline_a", "outline_b", "n_a", "n_b")]
            kept = pa.array([bool(may_link(*row, similarity)) for row in zip(*sets)], pa.bool_())
            yield batch.select(["a", "b"]).filter(kept)

    pairs = stored(pairs)
    paired = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    outlines = stored(classes.join(paired, "key", "left_semi").groupBy("key").agg(
        F.first("outline").alias("outline"), F.first("n").alias("n")))
    return (pairs.join(outlines.toDF("a", "outline_a", "n_a"), "a").join(outlines.toDF("b", "outline_b", "n_b"), "b")
            .mapInArrow(check, "a long, b long"))


def candidates(posted: DataFrame, classes: DataFrame, similarity: Fraction) -> DataFrame:
    """Links (a, b) between classes, through which every pair that is similar enough hangs together."""
    whole = W.partitionBy("shingle")
    shared = (posted.withColumn("first", F.min("key").over(whole)).withColumn("last", F.max("key").over(whole))
              .withColumn("posts", F.count("*").over(whole)).filter("first < last")
              .select("key", "n", "shingle", (F.col("posts") > SHORT_LIST).alias("long")))
    smallest = F.ceil(F.col("n") * similarity.numerator / similarity.denominator)
    owed = 1 + F.floor(smallest * EXTRA)
    left = stored(shared.groupBy("key", "n").agg(F.collect_set(F.struct("shingle", "long")).alias("lists"))
                  .filter(F.size("lists") >= owed)
                  .withColumn("n_long", F.size(F.filter("lists", lambda x: x["long"])))
                  .withColumn("owed", owed))
    lists = left.select("key", "owed", "n_long", F.inline("lists"))
    short = lists.filter("not long").drop("long")
    other = short.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("key", "owed", "n_long")])
    pairs = (short.join(other, "shingle").filter("key < other_key")
             .groupBy(F.col("key").alias("a"), F.col("other_key").alias("b"))
             .agg(F.count("*").alias("common"), F.min(F.least("owed", "other_owed") - F.least("n_long", "other_n_long"))
                  .alias("owed")).filter("common >= owed").select("a", "b"))
    tied = lists.filter("long and n_long >= owed")
    heads = tied.groupBy("shingle").agg(F.min("key").alias("b"))
    return _plausible(pairs, classes, similarity).unionByName(tied.join(heads, "shingle").filter("key > b").select(F.col("key").alias("a"), "b").distinct())


def link_sets(sets: list[np.ndarray], similarity: Fraction) -> np.ndarray:
    """For each set the first one (by place) that it is connected to by links of at least ``similarity``.

    A set is compared with all sets outside its component at once. That goes on
    until every set outside the largest component has been compared, for then no
    link between two components is left to find.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    label = np.arange(len(sets))
    todo = np.ones(len(sets), bool)
    at = 0
    while True:
        common = np.add.reduceat(_contains(sets[at], flat), starts)
        linked = common * similarity.denominator >= similarity.numerator * (sizes + sizes[at] - common)
        todo[at] = False
        joined = np.unique(label[linked])
        label[np.isin(label, joined)] = joined[0]
        outside = todo & (label != np.bincount(label).argmax())
        if not outside.any():
            return label
        at = int(np.flatnonzero(outside)[0])


def _contains(chosen: np.ndarray, flat: np.ndarray) -> np.ndarray:
    places = np.searchsorted(chosen, flat)
    places[places == len(chosen)] = 0
    return (chosen[places] == flat).astype(np.int64)


def _compare(similarity: Fraction):
    def compare(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        label = link_sets([np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()], similarity)
        linked = label != np.arange(len(keys))
        return pa.table({"a": keys[linked], "b": keys[label[linked]]})
    return compare


def _cells(groups: DataFrame) -> DataFrame:
    """Rows (key, cell): every two members of a group meet in a cell of at most about two blocks."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("blocks"))
    block: Column = F.pmod(F.xxhash64("key"), F.col("blocks"))
    return (groups.join(sizes, "component").withColumn("block", block)
            .select("key", "component", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
            .select("key", F.struct("component", F.least("block", "other").alias("i"),
                                    F.greatest("block", "other").alias("j")).alias("cell")))


def ngram_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                     similarity: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns per input row: the id column (long), n_shingles and component_id, the
    smallest id reachable by links, itself included. Null, empty and blank texts
    have no shingles and link with nothing; repeated rows come back each. Rows
    with a null id are left out. Other columns are ignored.
    """
    ratio = Fraction(str(similarity))
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text")).filter(
        F.col("id").isNotNull())
    described = stored(document_classes(rows, width))
    classes = described.filter("n is not null").drop("counts")
    near = stored(candidates(postings(rows, width, ratio, shingle_counts(described)), classes, ratio))
    groups = components(near)
    groups = groups.unionByName(groups.select(F.col("component").alias("id"), "component").distinct())
    cells = _cells(groups.withColumnRenamed("id", "key"))
    firsts = classes.filter("key is not null").groupBy("key").agg(F.min("id").alias("id"))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches, width):
            yield pa.RecordBatch.from_arrays([part["key"], part["cells"], pa.array([s.tobytes() for s in sets], pa.binary())],
                                             ["key", "cells", "shingles"])

    wanted = firsts.join(cells.groupBy("key").agg(F.collect_list("cell").alias("cells")), "key")
    kind = "array<struct<component: long, i: long, j: long>>"
    sets = (rows.join(wanted, "id").select("key", "cells", "text")
            .mapInArrow(whole_sets, f"key long, cells {kind}, shingles binary")
            .select("key", "shingles", F.explode("cells").alias("cell")))
    links = sets.groupBy("cell").applyInArrow(_compare(ratio), "a long, b long")
    found = components(links).withColumnRenamed("id", "key")
    classes = (classes.join(found, "key", "left")
               .select("id", "n", F.coalesce("component", "key").alias("component")))
    least = classes.filter("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return classes.join(least, "component", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
