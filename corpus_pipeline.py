"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept. All but the last return the columns of documents.

Null and repeated ids are allowed: where a stage looks a document up again, it goes by a
hash of the whole row. Null texts count as empty. An empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import jobs, lines, mixing, ngram_join, packing, quality
from staylens.session import checkpoint_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_quality(docs, jobs.training_labels(spark, data_dir), "quality", 0.7)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the lines that at least 10 documents hold, and count the characters again."""
    kept = lines.drop_shared_lines(docs, 10)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a hash of their whole row, and the name of that column. Equal rows share it."""
    key = max(docs.columns, key=len) + "_key"
    return docs.withColumn(key, F.xxhash64(*docs.columns)), key


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of equal rows."""
    keyed, key = with_row_key(docs)
    groups = ngram_join.ngram_components(keyed, doc_id=key, width=5, similarity=0.8)
    first = groups.filter(F.col(key) == F.col("component_id")).select(key)
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    keyed, key = with_row_key(docs)
    mix = mixing.mix_sources(keyed, mixing.word_count(F.col("text")), doc_id=key)
    # Equal rows share a key; each of them is a document with copies of its own.
    copies = mix.groupBy(key).agg(F.max("copies").alias("copies")).filter("copies > 0")
    copies = copies.select(key, F.explode(F.sequence(F.lit(1).cast(copies.schema["copies"].dataType), "copies")).alias("copy"))
    return keyed.join(copies, key).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens, token ids included."""
    pieces = packing.tokenise(docs, jobs.tokenizer_json(), jobs.END_ID, jobs.SEQUENCE_TOKENS)
    return packing.pack(pieces, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_shared_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written and read again."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
