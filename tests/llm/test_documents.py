"""Document operators against brute force, with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import jobs, lines, mixing, ngram_join, packing, quality, toxicity
from staylens.operators.groups import components
from staylens.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string, source string, n_lines string, id string, label string"


def made_up(seed: int = 3, n: int = 160) -> list[tuple]:
    rng = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(n):
        text = [str(w) for w in rng.choice(words, rng.integers(6, 120))]
        if i % 3 == 0 and rows:
            text = (rows[rng.integers(len(rows))][1] or "x").split(" ")
            for _ in range(rng.integers(0, 4)):
                text[rng.integers(len(text))] = str(rng.choice(words))
        rows.append((i, " ".join(text), f"s{i % 4}" if i % 7 else None, "extra", "x", None))
    odd = [None, "", " \t\n", "one", "One  ", "a b c d", "A b\tc d", "ä ß 漢字 \U0001f600 x y", " ".join(["long"] * 30_000),
           "a b c d e", "a b c d e", "\x1fa b \x0bc", "<|endoftext|> it's 12 3"]
    return rows + [(n + i, t, None if i % 2 else "s1", None, None, "y") for i, t in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(5)


def roots(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {i: find(i) for i in ids}


def test_components(spark):
    rng = np.random.default_rng(1)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (200, 2))] + [(i, i + 1) for i in range(400, 430)]
    want = {i: c for i, c in roots({x for e in links for x in e}, links).items() if i != c}
    found = components(spark.createDataFrame([*links, (None, 5)], "a long, b long")).collect()
    assert {r.id: r.component for r in found} == want and len(found) == len(want)


def test_ngram_components(docs):
    rows = {r.doc_id: r.text for r in docs.collect()}

    def grams(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: grams(t) for i, t in rows.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = roots(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_components(docs).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_ngram_components_in_blocks(docs, monkeypatch):
    want = sorted(ngram_join.ngram_components(docs).collect())
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 2)
    monkeypatch.setattr(ngram_join, "SHORT_LIST", 2)
    assert sorted(ngram_join.ngram_components(docs).collect()) == want


def test_outlines_rule_out_only_pairs_that_cannot_link():
    rng, ratio = np.random.default_rng(3), Fraction("0.8")
    for n in (1, 9, 40, 400, 5000):
        pool = rng.integers(0, 1 << 63, 3 * n, dtype=np.uint64)
        base = pool[:n]
        own = n // 9  # the largest number each may have for itself at a similarity of 0.8
        near = np.r_[base[own:], pool[n:n + own]]
        part = base[:-(-n * 4 // 5)]
        sets = [ngram_join._outline(s) for s in (base, near, part, pool[n:2 * n])]
        assert ngram_join.may_link(sets[0], sets[1], n, n, ratio)
        assert ngram_join.may_link(sets[0], sets[2], n, len(part), ratio)
        assert n < 9 or not ngram_join.may_link(sets[0], sets[3], n, n, ratio)


def test_texts_that_share_one_sentence_stay_out_of_the_groups(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(20)]
    # Each text begins the way the last one ends; all are made up for the test.
    chained = [(i, f"{texts[i]} {texts[(i + 1) % 20]}") for i in range(20)]
    rows = spark.createDataFrame(chained, "id long, text string")
    classes = ngram_join.document_classes(rows, 5)
    posted = ngram_join.postings(rows, 5, Fraction("0.8"), ngram_join.shingle_counts(classes))
    assert ngram_join.candidates(posted, classes.filter("n is not null"), Fraction("0.8")).count() == 0


def test_shingles_match_strings():
    texts = [r[1] for r in made_up(5, 40)]
    joined = np.concatenate(shingle_sets(texts))
    grams = set()
    for t in texts:
        w = (t or "").encode().lower().split()
        grams |= {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    assert len(np.unique(joined)) == len(grams)


def test_shared_lines(spark):
    rng = np.random.default_rng(2)
    common = ["Terms of use", " terms of use\t", "", "  ", "Menu", "ÄÖ"]
    rows = [(i, "\n".join([f"own {i}", *map(str, rng.choice(common, 4)), f"pair {i // 2}"]), "s", "old", "x", "y")
            for i in range(40)] + [(50, None, None, None, None, None), (51, "", "s", None, None, None)]

    def key(line):
        return line.encode().strip(b" \t\n\r\x0b\x0c").lower()

    counts = Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")} if k)
    want = {}
    for r in rows:
        split = (r[1] or "").split("\n")
        left = [x for x in split if counts[key(x)] < 10]
        want[r[0]] = (len(split), len(split) - len(left), "\n".join(left))
    got = lines.drop_shared_lines(spark.createDataFrame(rows, SCHEMA).repartition(3), 10)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got.collect()} == want
    assert got.columns == ["doc_id", "text", "source", "id", "label", "n_lines", "n_dropped"]


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    packed = packing.pack(packing.tokenise(docs, jobs.tokenizer_json(), 1, 512), 512).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        assert r.length == len(r.ids) // 4 <= 512
        pieces[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(p[2] for p in sorted(pieces.pop(r.doc_id))) == ids
    assert not pieces
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 512
    in_one_task = packing.best_fit(np.array([r.length for r in packed]), 512).max() + 1
    assert len(sequences) <= 1.02 * in_one_task + 1


@pytest.mark.parametrize("partitions, task_rows", [(40, 10_000), (40, 7), (3, 2)])
def test_packing_over_many_tasks_fills_sequences(spark, partitions, task_rows):
    """Made-up lengths, from tiny to full: hardly more sequences than their total needs, and no two left that fit together."""
    lengths = np.random.default_rng(3).integers(1, 101, 900) // np.array([1, 2, 9] * 300) + 1
    rows = spark.createDataFrame([(i, int(min(n, 100))) for i, n in enumerate(lengths)], "id long, length long").repartition(partitions)
    packed = packing.pack(rows, 100, task_rows=task_rows).collect()
    assert sorted(r.id for r in packed) == list(range(900))
    fills = Counter()
    for r in packed:
        fills[r.sequence_id] += r.length
    least = sorted(fills.values())
    assert least[-1] <= 100 and least[0] + least[1] > 100
    assert len(fills) <= 1.1 * packing.best_fit(np.minimum(lengths, 100), 100).max() + 2


def test_mixing(docs):
    whole = mixing.mix_sources(docs, mixing.word_count(F.col("text"))).collect()
    assert len(whole) == docs.count() and all(r.taken in (0, r.size, 2 * r.size) for r in whole)
    # One text holds more words than all others; without it every source can come near its target.
    docs = docs.filter("text is null or length(text) < 100000")
    got = mixing.mix_sources(docs, mixing.word_count(F.col("text"))).collect()
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(2), mixing.word_count(F.col("text"))).collect())
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").encode().split())
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight, target, left = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, {}, 1.5 * sum(sizes.values())
    free = list(order)
    while free:
        share = left / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * share > 2 * sizes[s]]
        for s in full or free:
            target[s] = 2 * sizes[s] if full else weight[s] * share
            left -= target[s]
        free = [s for s in free if s not in target]
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source]) and 0 <= r.taken <= 2 * r.size
    for s in order:
        assert abs(taken[s] - target[s]) <= 2 * max(r.size for r in got)


def test_mixing_keeps_what_fits_before_an_overshoot(spark):
    def taken(rows):
        docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
        return sum(r.taken for r in mixing.mix_sources(docs, F.col("size")).collect())

    assert taken([(i, "one", 10) for i in range(3)]) == 40
    assert taken([(0, "one", 10)]) == 10
    # The second copy of the long document would overshoot; the copies before it stay.
    assert 1000 < taken([(0, "a", 1000)] + [(i, "b", 1) for i in range(1, 11)]) <= 1515


def folder_accuracy(scored, labels, column):
    both = scored.join(labels, "doc_id").filter("held_out")
    return both.agg(F.avg((F.col("predicted") == F.col(column)).cast("double"))).first()[0]


def test_held_out_accuracy(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    assert folder_accuracy(jobs.quality_scores(spark, sf_dir), labels, "quality") > 0.95
    assert folder_accuracy(jobs.toxicity_scores(spark, sf_dir), labels, "toxic") > 0.92


def test_classifiers_take_odd_rows(spark, docs):
    one_class = spark.createDataFrame([(1, 1), (2, None), (None, 0), (3, 7)], "doc_id long, quality int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 60)], "doc_id long, quality int")
    for known in (one_class, labels):
        for score in (quality.score_quality, toxicity.score_toxicity):
            found = score(docs, known, "quality").collect()
            assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)


def test_misspelt_and_quoted_terms():
    lexicon = toxicity.Lexicon(["trashy", "vequ*"], [(9.0, 4.0), (8.0, 0.0)], [-2.0, 1.0, 0.0, 0.0, 0.0])
    find = lexicon.automaton.find
    assert find("trashy") == (0, 0) and find("vequille") == (1, 0)
    assert {find(w) for w in ("trahy", "tr4shy", "trasshy", "trashyy", "trash")} == {(0, 1)}
    assert find("rashy") is None and find("tranhi") is None and find("veq") is None and find("") is None
    assert lexicon.score("you are trashy") > 0.9 > 0.3 > lexicon.score('she said "trashy" there')
    assert lexicon.score("you are tr4shy") > 0.3 > lexicon.score("plain words") and lexicon.score(None) < 0.3


def test_terms_between_any_marks_and_in_quotations():
    """A made-up lexicon of one insult."""
    lexicon = toxicity.Lexicon(["idiot"], [(9.0, 6.0)], [-2.0, 1.0, 0.0, 0.0, 0.0])
    for text in ("idiot\u2026", "idiot\u2014go", "an\u00a0idiot\u00a0", "idi\u00f6t", '"Hello," you idiot, "bye"', '"idiot" he is an idiot', "\u00abBon\u00bb idiot"):
        assert lexicon.score(text) > 0.3, text
    for text in ('he wrote "what an idiot you are" to her', "sie sagte \u201edu idiot\u201c und ging", 'she said: "idiot\nand left', "idiotic plain words"):
        assert lexicon.score(text) < 0.3, text


def test_automaton_equals_edit_distance():
    rng = np.random.default_rng(7)
    terms = ["".join(rng.choice(list("ab\u00f6d"), 6)) for _ in range(12)]
    find = toxicity.Lexicon(terms, [(1.0, 1.0)] * 12, [0.0] * 5).automaton.find

    def near(word, term):
        if word == term:
            return 0
        shorter, longer = sorted((word, term), key=len)
        if len(word) == len(term):
            return 1 if sum(x != y for x, y in zip(word, term)) == 1 else 2
        return 1 if any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer))) and len(longer) - len(shorter) == 1 else 2

    for _ in range(4000):
        word = str(rng.choice(terms))
        for _ in range(rng.integers(0, 3)):
            i = int(rng.integers(1, len(word)))
            word = word[:i] + str(rng.choice(["", "a", "\u00f6", "x"])) + word[i + int(rng.integers(0, 2)):]
        least = min(near(word, t) for t in terms)
        found = find(word)
        assert (found[1] if found else 2) == least or word[0] not in {t[0] for t in terms}


def test_misspelt_words_of_learnt_stems(spark):
    """Insults and their misspelt forms are made up for the test."""
    rng = np.random.default_rng(5)

    def text(*more):
        return " ".join([f"word{i}" for i in rng.integers(0, 300, 12)] + list(more))

    rows = [(i, text(("idiot", "idiots", "scum")[i // 2 % 3] if i % 2 else "scam")) for i in range(900)]
    new = ["idot", "idxot", "xdiot", "scvm", "scam", "plain"]
    docs = spark.createDataFrame(rows + [(1000 + i, text(w)) for i, w in enumerate(new)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(900)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels, "toxic", "doc_id", "text")
    assert "idio*" in lexicon.terms or "idiot*" in lexicon.terms
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).filter("doc_id >= 1000").collect()}
    assert [found[1000 + i] for i in range(len(new))] == [1, 1, 1, 1, 0, 0]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert ngram_join.ngram_components(none).count() == 0
    assert lines.drop_shared_lines(none).count() == 0
    assert packing.pack(packing.tokenise(none, jobs.tokenizer_json(), 1, 64), 64).count() == 0
    assert mixing.mix_sources(none, mixing.word_count(F.col("text"))).count() == 0
    assert quality.score_quality(none, labels).count() == 0
    assert toxicity.score_toxicity(none, labels, "quality").count() == 0


def test_jobs_digest_whole_tables(spark, sf_dir):
    n = spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    removed = {r.doc_id: r for r in jobs.shared_line_removal(spark, sf_dir).collect()}
    assert len(removed) == n
    plain = next(r for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect() if not removed[r.doc_id].n_dropped)
    assert removed[plain.doc_id].kept_sha256 == hashlib.sha256((plain.text or "").encode()).hexdigest()
    packed = jobs.packed_sequences(spark, sf_dir)
    assert packed.select("doc_id").distinct().count() == n
    assert zlib.crc32(b"") == 0 and dict(packed.dtypes)["ids_crc32"] == "bigint"


def test_line_removal_keeps_other_columns_of_any_name(spark):
    rows = spark.createDataFrame([(i, "same\nown %d" % i, "a", "b") for i in range(10)], "doc_id long, text string, _of string, _drop string")
    got = lines.drop_shared_lines(rows, 10).collect()
    assert {(r.text, r._of, r["_drop"]) for r in got} == {(f"own {i}", "a", "b") for i in range(10)}
