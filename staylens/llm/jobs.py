"""The training-data operators applied to the tables of a data folder.

Each job takes (spark, data_dir) and returns one row per document, piece, vector,
query result or page, with the figures that describe the operator's outcome.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (html_text, lines, mixing, near_vectors, ngram_join, packing, phrases, quality, search,
                          token_counts, toxicity, whitening)
from staylens.llm.common import crc_of_id, finite_vectors, read_table

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1


def tokenizer_json(folder: str | None = None) -> str:
    """Content of the tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return f.read()


def held_out() -> Column:
    """Whether a document belongs to the quarter that is kept from training."""
    return F.pmod(crc_of_id("doc_id"), F.lit(4)) == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 4096 tokens."""
    pieces = packing.tokenise(read_table(spark, data_dir, "documents"), tokenizer_json(), END_ID, SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of at least 0.95."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"), 0.95)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, training_labels(spark, data_dir), "quality", 0.7)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after it has lost the lines that at least 10 documents hold."""
    kept = lines.drop_shared_lines(read_table(spark, data_dir, "documents"), 10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, training_labels(spark, data_dir), "toxic", 0.3)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest inner products of every hundredth vector with all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search.top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0), 10, 1024.0)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are similar by at least 0.8."""
    return ngram_join.ngram_components(read_table(spark, data_dir, "documents"), width=5, similarity=0.8)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document enters a mix with sources weighted 3, 1, 2 in turn."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"), mixing.word_count(F.col("text")))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every text in bytes and tokens, and whether it has more than 2048 tokens."""
    docs = token_counts.count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_json())
    return docs.select("doc_id", token_counts.text_bytes("text").alias("n_bytes"), "n_tokens",
                       (F.col("n_tokens") > 2048).alias("over_limit"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest uncorrelated components of every vector, one row each.

    Entries are first rounded down to 64ths and moved above zero. The exact deviation
    is null where it needs more than 64 bits.
    """
    vectors = finite_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    whole = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    white = whitening.whiten(vectors.select("vec_id", whole.alias("vector")), 32)
    parts = F.posexplode(F.arrays_zip("whitened", "explained"))
    return white.select("*", parts.alias("place", "part")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.expr("try_cast(deviation AS long)").alias("deviation"),
        "part.whitened", "part.explained", "identity_error")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language that occur at least 100 times."""
    found = phrases.collocations(read_table(spark, data_dir, "documents"), least=100, most=5, k=2000)
    return found.withColumnRenamed("group", "lang")
