"""Token counts of whole texts, mostly without running the tokenizer's merges.

A tokenizer first splits a text into pre-tokens and then merges the characters
of each into tokens. Which strings of the vocabulary come out of the merges as a
single token is found once, before any text is read. A pre-token among them
counts as one; only the others are merged.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from string import punctuation

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm.common import slices

CACHED_WORDS = 400_000


def whole_tokens(tokenizer_json: str) -> frozenset[str]:
    """The pre-tokens that the tokenizer's merges turn into exactly one token."""
    from tokenizers import Tokenizer
    model = Tokenizer.from_str(tokenizer_json).model
    suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix") or ""
    strings = json.loads(tokenizer_json)["model"]["vocab"]
    endings = (s.removesuffix(suffix) for s in strings if s.endswith(suffix))
    return frozenset(s for s in endings if s and len(model.tokenize(s)) == 1)


class WordCounts(dict):
    """Number of tokens of words that contain no space, worked out when first asked for.

    Words of common Latin letters are one pre-token, with any punctuation behind them
    another, so they needn't be split by the tokenizer. That is only done with
    tokenizers that split a few trial words in this way.
    """

    TRIALS = ("The", "GR\u00d6\u00dfE", "\u00e9t\u00e9")

    def __init__(self, tokenizer_json: str, whole: frozenset[str]):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.whole = Tokenizer.from_str(tokenizer_json), whole
        self.special = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens", [])]
        if len(self._pieces("a b")) != 2 or self._pieces("a b")[1] != self._pieces("b")[0]:
            raise ValueError("the tokenizer joins words with the space before them")
        letters = [c for c in map(chr, range(0x130)) if c.isalpha()]
        self.letters = str.maketrans({c: "".join(self._pieces(c)) for c in letters})
        self.plain = all(self._pieces(w + end) == [w.translate(self.letters), *self._pieces(end)]
                         for w in self.TRIALS for end in ("", ",", "'", "?!"))

    def _pieces(self, word: str) -> list[str]:
        tokenizer = self.tokenizer
        text = tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _merged(self, piece: str) -> int:
        return 1 if piece in self.whole else len(self.tokenizer.model.tokenize(piece))

    def __missing__(self, word: str) -> int:
        bare = word.rstrip(punctuation)
        if self.plain and bare.isalpha() and max(bare) < "\u0130":
            count = self._merged(bare.translate(self.letters)) + (self[word[len(bare):]] if bare != word else 0)
        elif any(s in word for s in self.special):
            count = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        else:
            count = sum(map(self._merged, self._pieces(word)))
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = count
        return count


def count_tokens(docs: DataFrame, tokenizer_json: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """All rows and columns of ``docs`` plus ``count``, the number of tokens of the whole text.

    ``tokenizer_json`` is the content of a ``tokenizers`` file whose words never
    reach across a space or line break; others are refused. No begin or end token
    is added; special tokens written out in a text count as one each. A null or empty
    text has none. Repeated rows stay; a column already named ``count`` is replaced.
    """
    whole = whole_tokens(tokenizer_json)
    kept = docs.drop(count)
    schema = T.StructType([*kept.schema.fields, T.StructField(count, T.LongType())])
    at = kept.columns.index(text)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordCounts(tokenizer_json, whole)
        for part in slices(batches):
            totals = [sum(map(tokens.__getitem__, (t or "").replace("\n", " ").split(" "))) for t in part[at].to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(totals, pa.int64())], schema.names)

    return kept.mapInArrow(counted, schema)


def text_bytes(text: str):
    """Length of a text in UTF-8, 0 where it is null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
