"""Best-fit packing of token sequences by hierarchical merging of partly filled bins.

Each partition packs its own pieces best-fit, longest first. That leaves it at most
one bin that is half full or less, and every further joining of two bins needs such
a bin. So only these bins, and as many of the emptiest others to go with them, travel on as
items of the next round. All others are done. Rounds end when one task has packed
all that is left or nothing left fits together.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm.common import stored

CACHED_WORDS = 400_000


def _byte_characters() -> dict[int, int]:
    """The visible character by which byte-level tokenizers write each byte."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}


class WordIds(dict):
    """Token ids, as little-endian unsigned 32-bit bytes, of words that contain no space.

    Words of letters, with or without punctuation behind them, go straight
    to the tokenizer's model, which skips normalising and splitting them. That is
    only done with tokenizers for which it gives the same ids.
    """

    PROBES = ("The", "Größe", "été", "слово", "an")

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.encode, self.model = tokenizer.encode_batch_fast, tokenizer.model
        self.characters = _byte_characters()
        self._learn_all([*self.PROBES, *(w + "?!" for w in self.PROBES), "?!"])
        self.direct = all(self._letters(w.lower()) == self[w] and self[w + "?!"] == self[w] + self["?!"] for w in self.PROBES)

    def _learn_all(self, words: list[str]) -> None:
        for word, found in zip(words, self.encode(words, add_special_tokens=False)):
            self[word] = array("I", found.ids).tobytes()

    def _letters(self, word: str) -> bytes:
        written = word.encode().decode("latin-1").translate(self.characters)
        return array("I", [t.id for t in self.model.tokenize(written)]).tobytes()

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
            new = list(words)
        others = []
        for word in new:
            bare = word.rstrip(punctuation)
            end, plain = word[len(bare):], bare.lower()
            if not (self.direct and plain.isalpha() and bare.isalpha() and is_normalized("NFC", bare) and "\u03a3" not in bare):
                others.append(word)
                continue
            if plain not in self:
                self[plain] = self._letters(plain)
            if end and end not in self:
                self._learn_all([end])
            self[word] = self[plain] + self[end] if end else self[plain]
        self._learn_all(others)


def tokenise(docs: DataFrame, tokenizer_json: str, end_id: int, max_tokens: int,
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, then ``end_id``, cut into pieces of at most ``max_tokens``.

    ``tokenizer_json`` is the content of a ``tokenizers`` file whose words never
    reach across a space or line break, so each distinct word is encoded once
    as long as it stays cached. Returns one row per piece: the id column, piece (from 0), start,
    length and ids (little-endian unsigned 32-bit). A null or empty text has the
    one id ``end_id``; repeated rows give repeated pieces.
    """
    key = docs.schema[doc_id].dataType
    schema = T.StructType([T.StructField(doc_id, key), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = WordIds(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                words = [(t or "").replace("\n", " ").split(" ") for t in part[1].to_pylist()]
                ids_of.learn(set().union(*words))
                rows, pieces, starts, ids = [], [], [], []
                for row, split in enumerate(words):
                    whole = b"".join([ids_of[w] for w in split]) + end
                    for n, start in enumerate(range(0, len(whole), 4 * max_tokens)):
                        rows.append(row)
                        pieces.append(n)
                        starts.append(start // 4)
                        ids.append(whole[start:start + 4 * max_tokens])
                yield pa.RecordBatch.from_arrays(
                    [part[0].take(pa.array(rows, pa.int32())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], schema.names)

    return docs.select(doc_id, text).mapInArrow(encode, schema)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each item: longest items first, each into the fullest bin that still holds it.

    Bins wait in stacks by free room; bit r of ``rooms`` says that a bin with r free exists.
    """
    bins = np.empty(len(sizes), np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = n_bins = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = waiting[room].pop()
            if not waiting[room]:
                rooms ^= 1 << room
        else:
            room, target, n_bins = capacity, n_bins, n_bins + 1
        bins[item] = target
        if room > size:
            waiting[room - size].append(target)
            rooms |= 1 << (room - size)
    return bins


def _merge(capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        fill = table["fill"].to_numpy()
        bins = best_fit(fill, capacity)
        order = np.argsort(bins, kind="stable")
        table, fill, bins = table.take(order).combine_chunks(), fill[order], bins[order]
        first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
        before = np.cumsum(fill) - fill
        shift = before - np.repeat(before[first], np.diff(np.r_[first, len(fill)]))
        items, offsets = table["items"].chunk(0), table["offsets"].chunk(0)
        members = np.diff(np.r_[items.offsets.to_numpy()])
        ends = np.r_[0, np.cumsum(members)][np.r_[first, len(fill)]].astype(np.int32)
        places = offsets.flatten().to_numpy() + np.repeat(shift, members)
        out = pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(ends, items.flatten()), pa.ListArray.from_arrays(ends, pa.array(places)),
             pa.array(np.add.reduceat(fill, first))], ["items", "offsets", "fill"])
        for at in range(0, out.num_rows, 2_000):
            yield out.slice(at, 2_000)
    return merge


def joinable(counts: np.ndarray) -> int:
    """The fill up to which bins go on to the next round; 0 if no two bins fit together.

    ``counts[f]`` is the number of bins filled to ``f``; its last place is the capacity.
    """
    capacity = len(counts) - 1
    half = capacity // 2
    small = counts[:half + 1].sum()
    if not small:
        return 0
    partners = np.cumsum(counts[half + 1:])
    emptiest = half + 1 + min(int(np.searchsorted(partners, small)), len(partners) - 1)
    limit = min(emptiest, capacity - int(np.flatnonzero(counts)[0]))
    return limit if counts[:limit + 1].sum() > 1 else 0


def pack(pieces: DataFrame, capacity: int, length: str = "length", task_rows: int = 10_000) -> DataFrame:
    """Put every row into a sequence of at most ``capacity``, in as few sequences as best fit finds.

    Returns all columns plus sequence_id (any distinct longs) and offset (the
    row's start in its sequence, gapless from 0). Lengths run from 1 to
    ``capacity``. ``task_rows`` is about the number of bins that one task merges after the first round.
    Columns already named like the two new ones are replaced.
    """
    plain = pieces.drop("sequence_id", "offset")
    items = plain.select(F.array(F.struct(*[F.col(f"`{c}`") for c in plain.columns])).alias("items"),
                         F.array(F.lit(0).cast("long")).alias("offsets"),
                         F.col(f"`{length}`").cast("long").alias("fill"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in items.schema])
    merge = _merge(capacity)
    bins = stored(items.mapInArrow(merge, schema))
    done: list[DataFrame] = []
    tasks = 0
    while tasks != 1:
        counts = np.zeros(capacity + 1, np.int64)
        for row in bins.groupBy("fill").agg(F.count("*").alias("n")).collect():
            counts[row.fill] = row.n
        limit = joinable(counts)
        if not limit:
            break
        done.append(bins.filter(F.col("fill") > limit))
        tasks = -(-int(counts[:limit + 1].sum()) // task_rows)
        bins = stored(bins.filter(F.col("fill") <= limit).repartition(tasks).mapInArrow(merge, schema))
    for part in done:
        bins = bins.unionByName(part)
    return (bins.withColumn("sequence_id", F.monotonically_increasing_id())
            .select("sequence_id", F.inline(F.arrays_zip("items", "offsets")))
            .select("items.*", "sequence_id", F.col("offsets").alias("offset")))
