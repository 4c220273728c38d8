"""Phrase mining, token counts and whitening against plain versions. All texts and vectors are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylens.llm import jobs, phrases, token_counts, whitening
from staylens.llm.singular import right_singular_vectors

ODD_TEXTS = [None, "", " \t\n", "one", "The <|endoftext|> end<|endoftext|>'s", "don't we've 'S 12 3½ it'd've", "Σας ΑΣ İ ǅ µ x²",
             "é é ́x", "\x1c\x1fa b\x85c", "漢字 🙂🙂 漢", "a b　c", "GRÖßE, été!? cats' _x_ ...", "word " * 40_000, "x" * 50_000]


def plain_collocations(rows, least, k):
    """Count every phrase at every position, then apply the definition."""
    seen, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            seen.update((lang, tuple(words[i:i + m])) for m in range(1, 6) for i in range(len(words) - m + 1))
    candidates = {key: a for key, a in seen.items() if len(key[1]) > 1 and a >= least}
    covered = {(lang, p[i:i + m]) for (lang, p), a in candidates.items() for m in range(2, len(p))
               for i in range(len(p) - m + 1) if a >= seen[lang, p[i:i + m]]}
    best = {}
    for (lang, p), a in candidates.items():
        if (lang, p) not in covered:
            score, cut = min((1000 * a * total[lang] // (seen[lang, p[:c]] * seen[lang, p[c:]]), c) for c in range(1, len(p)))
            best.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), seen[lang, p[:cut]], seen[lang, p[cut:]]))
    return sorted((lang, rank, p.decode(), -a, left, right, total[lang], -score) for lang, found in best.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(found)[:k], 1))


@pytest.mark.parametrize("bits", [8, 24])
def test_collocations_match_the_definition(spark, bits):
    """Also with tables of counters far too small for the words."""
    rng = np.random.default_rng(5)
    words = [*"abcdefgh", "New", "york", "ö", "\x00", "\xa0z", "{}"] + [f"rare{i}" for i in range(300)]
    weights = np.r_[np.full(14, 5.0), np.full(300, 0.1)]
    rows = []
    for i in range(200):
        text = list(rng.choice(words, rng.integers(0, 90), p=weights / weights.sum()))
        for _ in range(3):
            text.insert(int(rng.integers(len(text) + 1)), str(rng.choice(["New York city hall", "so, it\tgoes on. And on", "\r\n", ";", "a a a a a a a"])))
        rows.append((["en", "de", None, "e n"][i % 4], " ".join(text)))
    rows += [("en", t) for t in ODD_TEXTS[:-2]] + rows[:30] + [("xx", None)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, text string, phrase string").repartition(5)
    got = phrases.collocations(docs, least=8, k=40, bits=bits)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 8, 40)


def test_no_collocations_without_texts(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(empty).count() == 0
    assert phrases.collocations(spark.createDataFrame([(None, None)], "lang string, text string"), least=1).count() == 0


def test_token_counts_equal_the_tokenizer(spark, sf_dir):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").filter("doc_id % 5 = 0").collect()]
    tokenizer = Tokenizer.from_str(jobs.tokenizer_json())
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id long, text string, n_tokens string")
    got = {r.id: r.n_tokens for r in token_counts.count_tokens(docs, jobs.tokenizer_json()).collect()}
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(docs.limit(0), jobs.tokenizer_json()).count() == 0


def test_whole_tokens_survive_the_merges():
    model = Tokenizer.from_str(jobs.tokenizer_json()).model
    whole = token_counts.whole_tokens(jobs.tokenizer_json())
    assert "the" in whole and len(whole) > 10_000 and "thequick" not in whole
    assert all(len(model.tokenize(w)) == 1 for w in sorted(whole)[::50])


@pytest.mark.parametrize("name", ["random", "graded", "equal", "few rows", "repeated columns", "zero", "single", "blocks"])
def test_singular_vectors(name):
    rng = np.random.default_rng(2)
    a = {"random": rng.normal(size=(24, 24)), "graded": rng.normal(size=(24, 24)) * np.logspace(0, -6, 24),
         "equal": np.linalg.qr(rng.normal(size=(24, 24)))[0], "zero": np.zeros((6, 6)), "single": np.array([[-2.0]]),
         "few rows": np.vstack([rng.normal(size=(4, 24)), np.zeros((20, 24))]), "blocks": np.diag([3.0, 3, 1, 0, 3, 1]),
         "repeated columns": np.repeat(rng.normal(size=(24, 8)), 3, axis=1)}[name]
    squares, v = right_singular_vectors(a, 24)
    want = np.linalg.svd(a, compute_uv=False)
    assert np.allclose(np.sqrt(squares), want, atol=1e-14 * max(want[0], 1))
    assert v.shape[1] == np.linalg.matrix_rank(a)
    assert np.allclose(v.T @ v, np.eye(v.shape[1]), atol=1e-9)
    assert np.allclose(a.T @ a @ v, v * squares[:v.shape[1]], atol=1e-12 * max(want[0] ** 2, 1))


def test_whitening(spark):
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(size=(300, 8)) @ rng.normal(size=(8, 8)) * 50).astype(int) + 1_000_000
    x[:, 5] = x[:, 2]
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)] + [(900, None, "b"), (901, [], "b"), (902, [1] * 7 + [None], "b"), (903, [5, 7], "b")]
    got = {r.vec_id: r for r in whitening.whiten(
        spark.createDataFrame(rows, "vec_id long, vector array<long>, n string").repartition(40), 32).collect()}
    assert set(got) == {*range(300), 903} and got[903].whitened == [] and got[903].deviation == 0
    total = x.sum(axis=0)
    assert all(got[i].n == 300 and int(got[i].deviation) == ((300 * v - total) ** 2).sum() for i, v in enumerate(x))
    white = np.array([got[i].whitened for i in range(300)])
    assert white.shape[1] == 7 and np.abs(np.cov(white.T, bias=True) - np.eye(7)).max() < 1e-9
    assert got[0].identity_error < 1e-9 and sum(got[0].explained) == pytest.approx(1)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    plain = (x - total / 300) @ vectors[:, ::-1][:, :7] / np.sqrt(values[::-1][:7])
    assert np.allclose(np.abs(plain), np.abs(white), atol=1e-8)


def test_whitening_keeps_large_numbers_exact(spark):
    rows = [(1, [10 ** 15, 3]), (2, [-10 ** 15, 4]), (3, [7, 4]), (3, [7, 4])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>"), 1)
    total = [14, 15]
    assert sorted((r.vec_id, int(r.deviation)) for r in got.collect()) == sorted(
        (i, sum((4 * c - t) ** 2 for c, t in zip(v, total))) for i, v in rows)
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, vector array<long>")).count() == 0
    assert got.select(F.size("whitened").alias("k")).distinct().collect()[0].k == 1
