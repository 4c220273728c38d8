"""Each stage of the corpus pipeline with null and repeated ids. All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _row(doc_id, text, source="web"):
    return (doc_id, text, "en", source, len(text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 5000, 60)) for _ in range(12)]
    rows = [_row(i, t, "web" if i % 2 else "books") for i, t in enumerate(texts[:6])]
    rows += [_row(None, t) for t in texts[6:9]] + [_row(50, t) for t in texts[9:]] + [_row(None, None), _row(60, "")]
    return spark.createDataFrame(rows, SCHEMA)


def test_one_document_of_each_group_stays(spark, docs):
    known = [r for r in docs.collect() if r.text]
    near = _row(99, known[0].text + " w1")
    doubled = docs.unionByName(docs.limit(9)).unionByName(spark.createDataFrame([near], SCHEMA))
    kept = [r for r in pipeline.keep_one_of_each_group(spark, doubled, "").collect() if r.text]
    assert Counter(r.text.removesuffix(" w1") for r in kept) == Counter(r.text for r in known)


def test_mix_repeats_each_document_at_most_twice(spark, docs):
    rows = docs.collect()
    mixed = Counter(pipeline.mix_sources(spark, docs, "").collect())
    assert mixed and set(mixed) <= set(rows) and max(mixed.values()) <= 2
    repeated = docs.unionByName(docs.filter("doc_id = 50")).unionByName(docs.filter("doc_id = 50"))
    mixed = Counter(pipeline.mix_sources(spark, repeated, "").collect())
    assert max(mixed.values()) <= 6


def test_other_stages_keep_every_row(spark, docs, sf_dir):
    assert pipeline.remove_shared_lines(spark, docs, sf_dir).count() == docs.count()
    packed = pipeline.pack_sequences(spark, docs, sf_dir)
    assert packed.count() == docs.count() and packed.filter("doc_id is null").count() == 4
    kept = pipeline.keep_good_documents(spark, docs, sf_dir)
    assert kept.columns == docs.columns and kept.count() <= docs.count()


def test_empty_table_stays_empty(spark, docs, sf_dir):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf_dir).count() == 0


def test_whole_pipeline(spark, sf_dir):
    packed = pipeline.run(spark, sf_dir)
    sizes = packed.groupBy("sequence_id").sum("length").collect()
    assert sizes and max(r[1] for r in sizes) <= 4096
