"""Collocations: phrases whose words stand together more often than their parts suggest.

The texts form a graph. Its nodes are word sequences; an edge from one sequence to the one
that starts a word later is a longer phrase, weighted with its occurrences. Only the longest
phrase from each position is counted. How often a shorter one occurs is the weight of all edges
that leave it plus the places where a piece of text ends with it. Where one edge carries all
occurrences of a phrase, the two are one path and the shorter phrase says nothing new.

Most positions can't start a phrase that is frequent enough. Three tables of hashed counts
of fixed size, of words, of neighbouring pairs and of longer phrases made of frequent
pairs, show where a phrase must stop: a counter is never lower than the count of any
phrase it stands for, so nothing frequent is lost. When a corpus outgrows the tables, more
phrases are counted than needed, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import stored
from staylens.llm.shingles import FACTORS, mix, word_hashes
from staylens.operators.people import top_per_group

# A-Z to lower case, tabs to spaces, and every mark that ends a piece of text to a full stop.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz .........")
SLICE_BYTES = 2_000_000
HELD_BUCKETS = 2_000_000
HELD_PHRASES = 400_000


class Words:
    """The words of some texts one after the other, with a break behind each piece of text.

    ``real`` tells words from breaks. ``hashes`` differ for equal words of two groups.
    """

    def __init__(self, groups: list[str], texts: list[bytes]):
        plain = [t.translate(PLAIN).replace(b".", b" . ").split() + [b"."] for t in texts]
        self.data = b"".join(b" ".join(words) + b" " for words in plain)
        self.groups = sorted(set(groups))
        place = {name: i for i, name in enumerate(self.groups)}
        self.group = np.repeat([place[g] for g in groups], [len(words) for words in plain])
        letters = np.frombuffer(self.data, np.uint8)
        self.ends = np.flatnonzero(letters == ord(" "))
        self.starts = np.r_[0, self.ends[:-1] + 1]
        self.real = letters[self.starts] != ord(".")
        names = [int.from_bytes(blake2b(g.encode(), digest_size=8).digest()) for g in self.groups]
        self.hashes = mix(word_hashes(self.data) ^ np.array(names, np.uint64)[self.group])

    def pairs(self) -> np.ndarray:
        """Hash of every word with the next one."""
        return mix(self.hashes[:-1] * np.uint64(FACTORS[0]) + self.hashes[1:])

    def phrases(self, joined: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(starts, hashes)`` of all phrases of 2 words, of 3 and so on, in which each word is joined to the next."""
        joined = np.r_[joined, np.zeros(most, bool)]
        at = np.flatnonzero(joined)
        key = self.hashes[at]
        for step in range(1, most):
            key = mix(key * np.uint64(FACTORS[1]) + self.hashes[at + step])
            yield at, key
            on = joined[at + step]
            at, key = at[on], key[on]


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The texts of a partition, a few megabytes at a time."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[1]).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES)))
            part = batch.slice(start, end - start)
            yield Words(part[0].to_pylist(), part[1].to_pylist())
            start = end


class Filter:
    """One bit for each of ``2 ** bits`` counters, set where the counter reached a minimum."""

    def __init__(self, flags: np.ndarray, bits: int):
        self.flags, self.bits = flags, bits

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        bucket = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        return (self.flags[bucket >> 5] >> (bucket & 31).astype(np.uint32)) & 1 == 1


def _frequent(texts: DataFrame, least: int, bits: int, hashes: Callable[[Words], np.ndarray]) -> Filter:
    """Count the hashes of all texts on ``2 ** bits`` counters and find those that reach ``least``."""
    def counted(buckets: list[np.ndarray]) -> pa.RecordBatch:
        bucket, n = np.unique(np.concatenate(buckets), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int64)), pa.array(n)], ["bucket", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for words in _words(batches):
            held.append((hashes(words) >> np.uint64(64 - bits)).astype(np.uint32))
            if sum(map(len, held)) > HELD_BUCKETS:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    reached = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    # Thirty-two flags go into each row that the driver reads, so it gets a few megabytes at any size.
    packed = reached.groupBy(F.expr("bucket div 32").alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(bucket % 32 AS INT))")).alias("flags")).toPandas()
    flags = np.zeros(1 << (bits - 5), np.uint32)
    flags[packed["place"].to_numpy(np.int64)] = packed["flags"].to_numpy(np.int64).astype(np.uint32)
    return Filter(flags, bits)


def _edges(texts: DataFrame, start: Callable[[Words], np.ndarray], joined: Callable[[Words], np.ndarray],
           longer: Filter, most: int) -> DataFrame:
    """``(group, phrase, n)``: from each position the longest phrase that may be frequent, counted.

    The empty phrase counts all words of a group.
    """
    def counted(text: Words) -> Iterator[tuple[tuple[str, bytes], int]]:
        last, key = np.arange(len(text.real)), text.hashes.copy()
        for words, (at, found) in enumerate(text.phrases(joined(text), most), 2):
            on = (last[at] == at + words - 2) & (longer(found) if words > 2 else True)
            last[at[on]] += 1
            key[at[on]] = found[on]
        at = np.flatnonzero(start(text))
        _, first, n = np.unique(key[at], return_index=True, return_counts=True)
        at = at[first]
        for g, a, b, times in zip(text.group[at].tolist(), text.starts[at].tolist(), text.ends[last[at]].tolist(), n.tolist()):
            yield (text.groups[g], text.data[a:b]), times
        for g, times in enumerate(np.bincount(text.group[text.real], minlength=len(text.groups)).tolist()):
            yield (text.groups[g], b""), times

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, bytes], int] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            table = pa.table({"group": pa.array([g for g, _ in held], pa.string()), "n": pa.array(held.values(), pa.int64()),
                              "phrase": pa.array([p for _, p in held], pa.binary()).cast(pa.string())})
            yield from table.select(["group", "phrase", "n"]).to_batches(max_chunksize=50_000)

        for text in _words(batches):
            for phrase, n in counted(text):
                held[phrase] = held.get(phrase, 0) + n
            if len(held) > HELD_PHRASES:
                yield from rows()
                held.clear()
        yield from rows()

    return texts.mapInArrow(emit, "group string, phrase string, n long").groupBy("group", "phrase").agg(F.sum("n").alias("n"))


def _part(start, length):
    return F.array_join(F.slice("words", start, length), " ")


def phrase_counts(docs: DataFrame, least: int, most: int = 5, text: str = "text", group: str = "lang",
                  bits: int = 24) -> DataFrame:
    """``(group, phrase, words, n)``: all phrases of 2 to ``most`` words that occur ``least`` times in their group.

    Their single words are there too, and the empty phrase, which counts all words of
    the group. ``words`` is the phrase as an array.
    See ``collocations`` for what a word is. ``2 ** bits`` is the number of counters in each table.
    """
    texts = docs.select(F.coalesce(F.col(f"`{group}`").cast("string"), F.lit("und")).alias("group"),
                        F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text"))
    words = _frequent(texts, least, bits, lambda w: w.hashes[w.real])

    def start(w: Words) -> np.ndarray:
        return w.real & words(w.hashes)

    def neighbours(w: Words) -> np.ndarray:
        known = start(w)
        return known[:-1] & known[1:]

    pairs = _frequent(texts, least, bits, lambda w: w.pairs()[neighbours(w)])

    def joined(w: Words) -> np.ndarray:
        return neighbours(w) & pairs(w.pairs())

    def paired(w: Words) -> np.ndarray:
        beside = joined(w)
        return np.r_[beside, False] | np.r_[False, beside]

    # Words that belong to no frequent pair can't be part of any phrase that matters.
    longer = _frequent(texts, least, bits, lambda w: np.concatenate(
        [w.hashes[paired(w)], *(key for _, key in list(w.phrases(joined(w), most))[1:])]))
    edges = _edges(texts, lambda w: w.real & longer(w.hashes), joined, longer, most)
    # A phrase occurs wherever a counted one starts with it: on an edge that leaves it, or where a piece ends.
    starts = F.transform(F.sequence(F.lit(1), F.size("words")), lambda k: _part(1, k))
    return (edges.select("group", "n", F.split("phrase", " ").alias("words")).select("group", "n", F.explode(starts).alias("phrase"))
            .groupBy("group", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
            .select("group", "phrase", F.split("phrase", " ").alias("words"), "n"))


def collocations(docs: DataFrame, least: int = 100, most: int = 5, k: int = 2000, covered: int = 100,
                 text: str = "text", group: str = "lang", bits: int = 24) -> DataFrame:
    """``(group, rank, phrase, a, l, r, n, score)``: the ``k`` strongest phrases of each group.

    A-Z are lower-cased. Pieces of text end at ``.,;:!?`` and line breaks, words at spaces
    and tabs. Candidates are phrases of 2 to ``most`` words that occur ``a >= least``
    times. Of all ways to cut one in two, with ``l`` and ``r`` occurrences of the parts, the
    one with the lowest score counts: ``1000 * a * n / (l * r)`` rounded down, where
    ``n`` is the number of words of the group; ties go to the shorter first part. A phrase is
    left out if a longer candidate around it has at least ``covered`` percent of its
    occurrences. Ranks go by score, occurrences, then phrase.

    A null group is ``und``; null and empty texts hold no words; repeated rows count again.
    """
    counts = stored(phrase_counts(docs, least, most, text, group, bits))
    size = F.size("words")
    candidates = counts.filter(size > 1)
    # Around a phrase that a longer one covers, there is also one of just one word more that covers it.
    longer = (candidates.filter(size > 2)
              .select("group", "n", F.explode(F.array(_part(1, size - 1), _part(2, size - 1))).alias("phrase"))
              .groupBy("group", "phrase").agg(F.max("n").alias("around")))
    open_ends = (candidates.join(longer, ["group", "phrase"], "left")
                 .filter(F.col("around").isNull() | (100 * F.col("around") < covered * F.col("n"))))
    cuts = open_ends.select("group", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    parts = counts.select("group", "phrase", "n")
    scored = (cuts.select("group", "phrase", "a", "cut", _part(1, F.col("cut")).alias("first"),
                          _part(F.col("cut") + 1, size - F.col("cut")).alias("rest"))
              .join(parts.toDF("group", "first", "l"), ["group", "first"])
              .join(parts.toDF("group", "rest", "r"), ["group", "rest"])
              .join(parts.filter("phrase = ''").select("group", F.col("n").alias("n")), "group")
              .withColumn("score", F.expr("CAST(1000 AS DECIMAL(38,0)) * a * n div (CAST(l AS DECIMAL(38,0)) * r)")))
    best = scored.groupBy("group", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    top = top_per_group(best.select("group", "phrase", "a", "n", "best.*"), ["group"],
                        [F.desc("score"), F.desc("a"), F.asc("phrase")], k, rank="rank")
    return top.select("group", "rank", "phrase", "a", "l", "r", "n", "score")
