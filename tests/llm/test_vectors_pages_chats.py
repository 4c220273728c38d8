"""Vector, page and chat operators against brute force, with odd rows made up for the tests."""

from __future__ import annotations

import html
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import html_text, near_vectors, preferences, search

VECTORS = "vec_id long, embedding array<float>, label string, keys string"


def made_up_vectors(n: int = 700, width: int = 16) -> list[tuple]:
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(n, width))
    for i in range(0, n, 3):
        rows[i] = rows[i // 50] + rng.normal(size=width) * rng.choice([0.02, 0.15, 0.3])
    rows[10] = rows[11]
    rows = [(i, r.astype(np.float32).tolist(), "x", "y") for i, r in enumerate(rows)]
    odd = [None, [], [0.0] * width, [float("nan")] * width, [None] * width, [float("inf")] + [0.0] * (width - 1), [1.0, 2.0]]
    return rows + [(1000 + 100 * i, v, None, None) for i, v in enumerate(odd)]


@pytest.mark.parametrize("bucket, block", [(256, 1000), (16, 20)])
def test_near_vectors(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(near_vectors, "BUCKET", bucket)
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rows = made_up_vectors()
    x = np.array([r[1] for r in rows[:700]], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    label = near_vectors.connected(700, *np.nonzero(linked))
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, VECTORS).repartition(4)).collect()}
    assert len(got) == len(rows)
    counts = np.array([got[i].n_links for i in range(700)])
    assert (counts <= linked.sum(1)).all() and counts.sum() >= 0.97 * linked.sum()
    assert np.mean([got[i].component_id == label[i] for i in range(700)]) > 0.97
    for r in rows[700:]:
        assert (got[r[0]].n_links, got[r[0]].component_id, got[r[0]].kept) == (0, r[0], True)


@pytest.mark.parametrize("k, block_rows", [(10, 8192), (3, 4), (2000, 100)])
def test_top_k(spark, k, block_rows):
    rows = made_up_vectors(300)
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = search.top_k(vectors, vectors.filter("vec_id % 20 = 0"), k, 1024.0, block_rows=block_rows)
    usable = [r for r in rows if r[0] < 300 or r[0] == 1200]  # 1200 is the zero vector, which scores 0
    x = np.floor(np.array([r[1] for r in usable], np.float64) * 1024).astype(np.int64)
    want = []
    for at, (q, *_) in enumerate(usable):
        if q % 20 == 0:
            scores = sorted(((-int(s), r[0]) for s, r in zip(x @ x[at], usable) if r[0] != q))[:k]
            want += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got.collect()) == want


def test_empty_vectors(spark):
    none = spark.createDataFrame([(1, None, None, None)], VECTORS)
    assert near_vectors.near_vectors(none).count() == 1 and near_vectors.near_vectors(none.limit(0)).count() == 0
    assert search.top_k(none, none).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>A &amp; B</title><style>p{x:1}</style><script>var t="</p><article>";</script></head>
<body><nav><ul><li><a href="/x">Home</a></li><li><a href="/y">News</a></li></ul></nav><div class="ad">Buy this now.</div>
<article><h1>Title of it</h1><p><b>First\n  part &lt;1&gt; is he<i>re</i>.<br><p>Second &amp; last part of the text.</p></article>
<footer>&copy; Somebody</footer>"""


def test_html_text(spark):
    rows = [(i, f"u{i}", PAGE.replace("Home", f"Home {i}"), "old") for i in range(12)]
    rows += [(20, "u", None, None), (21, None, "", "old"), (22, "u", "<p", "old"), (23, "u", "<!-- <p>never ends", "old")]
    got = {r.page_id: r for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert {got[i].text for i in range(12)} == {"Title of it First part <1> is here. Second & last part of the text."}
    assert got[20].text == got[21].text == got[23].text == "" and len(got) == 16


def test_ids_made_from_headings_keep_their_text():
    """A made-up article whose ids repeat the words of its headings."""
    field = html_text.learn([PAGE])
    parts = ["Ice", "Ice is frozen water, as everybody knows.", "Search for water", "The search went on for many years.",
             "Notice", "A short history is told here for all readers.", "Form of ice", "Ice has many forms in the mountains."]
    page = PAGE.replace("<article>", """<article><h1>{}</h1><p>{}</p><h2 id="search-for-water">{}</h2><p>{}</p><section id="social-history">
        <h2 id="notice">{}</h2><p>{}</p></section><h3 id="form-of-ice">{}</h3><p>{}</p>""".format(*parts)) + '<div id="cookie-banner">We use cookies.</div>'
    blocks = html_text.leaf_blocks(page)
    kept = [text for (_, text, _), label in zip(blocks, field.decode(blocks)) if label]
    assert kept[:8] == parts and kept[-1] == "Second & last part of the text."


@pytest.mark.parametrize("part", ["<a ", "<script ", "<div>x", '<a href="x ', "<!a ", "<p class=a>x", "<script>", "</div>", "<a =", "<ul><li>x"])
def test_broken_pages_end_soon(part):
    began = time.process_time()
    html_text.leaf_blocks(part * (500_000 // len(part)))
    assert time.process_time() - began < 10


def test_text_of_real_pages_is_their_article(spark, sf_dir):
    """Compared with what lies between the article tags, without any learning."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").withColumn("_page", F.lit(1))
    inline = r"</?(?:b|i|em|a|span|strong|u|code)\b[^>]*>"
    for r in html_text.extract_text(pages).collect():
        found = re.search(r"<article[^>]*>(.*?)</article>", r.html or "", re.S)
        plain = html.unescape(re.sub(r"<[^>]+>", " ", re.sub(inline, "", found[1]))) if found else ""
        assert r.text == " ".join(plain.split())


def test_other_layouts():
    field = html_text.learn([PAGE])
    page = PAGE.replace("<article>", '<div class="content">').replace("</article>", '<div class="comments"><p>I agree with all.</p></div></div>')
    blocks = html_text.leaf_blocks(page)
    kept = [text for (_, text, _), label in zip(blocks, field.decode(blocks)) if label]
    assert kept[0] == "Title of it" and kept[-1] == "Second & last part of the text."


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(0)
    field = html_text.ChainField({f"t{i}": float(x) for i, x in enumerate(rng.normal(size=6))}, rng.normal(size=(2, 2)))
    blocks = [((f"t{i}",), "x", 0.0) for i in rng.integers(0, 6, 9)]
    emitted = [field.weights[b[0][0]] for b in blocks]
    best = max(range(1 << 9), key=lambda n: sum(e * (n >> i & 1) for i, e in enumerate(emitted))
               + sum(field.steps[n >> i & 1, n >> i + 1 & 1] for i in range(8)))
    assert field.decode(blocks) == [best >> i & 1 for i in range(9)]


def test_preferences(spark):
    """Made-up chats: two differ in the last turn, two are equal, two share nothing, one has a side only."""
    turns = [(1, s, t, r, x) for s, end in (("chosen", "good"), ("rejected", "bad"))
             for t, r, x in ((0, "system", "S"), (1, "user", None), (2, "assistant", end))]
    turns += [(1, "chosen", 11, "assistant", "So."), (1, "chosen", 3, "user", "Why?")]
    turns += [(2, s, t, "user", "same") for s in ("chosen", "rejected") for t in (0, 1)]
    turns += [(3, "chosen", 0, "assistant", "a"), (3, "rejected", 0, None, ""), (4, "chosen", 5, "assistant", "x"),
              (None, "chosen", 0, "user", "x"), (5, None, 0, "user", "x"), (5, "chosen", None, "user", "x")]
    rows = spark.createDataFrame([(*t, "z") for t in turns], "pair_id long, side string, turn int, role string, text string, split string")
    got = {r.pair_id: r for r in preferences.format_preferences(rows).collect()}
    user, system = "<|user|>\n{}<|end|>\n", "<|system|>\nS<|end|>\n"
    assistant = "<|assistant|>\n{}<|end|>\n"
    assert {k: (r.prompt, r.chosen, r.rejected) for k, r in got.items()} == {
        1: (system + user.format(""), assistant.format("good") + user.format("Why?") + assistant.format("So."), assistant.format("bad")),
        2: (user.format("same") * 2, "", ""), 3: ("", assistant.format("a"), user.format("")), 4: ("", assistant.format("x"), "")}
    trained = {(k, side): [r[side][s.start:s.end] for s in r[f"{side}_trained"]] for k, r in got.items() for side in ("chosen", "rejected")}
    assert {k: v for k, v in trained.items() if v} == {(1, "chosen"): ["good<|end|>", "So.<|end|>"], (1, "rejected"): ["bad<|end|>"],
                                                      (3, "chosen"): ["a<|end|>"], (4, "chosen"): ["x<|end|>"]}
    plan = preferences.format_preferences(rows)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert preferences.format_preferences(rows.limit(0)).count() == 0 and F.col("x") is not None


def test_copies_of_a_vector(spark):
    """Made-up families of equal vectors: every copy counts, but only different vectors are compared."""
    rng = np.random.default_rng(2)
    first, other = rng.normal(size=(2, 8))
    near = first + 0.01
    rows = [(i, (first, near, other)[0 if i < 600 else 1 if i < 650 else 2].tolist()) for i in range(660)] + [(700, None), (701, [0.0] * 8)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)).collect()}
    assert got == {i: (649, 0) if i < 650 else (9, 650) for i in range(660)} | {700: (0, 700), 701: (0, 701)}


def test_every_vector_length_counts(spark):
    """Made-up vectors of two lengths: each meets those of its own."""
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, [0.0, 1.0, 0.0]), (5, [2.0, 0.0, 0.0]), (6, [1.0])],
                                 "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(rows).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (0, 4), 5: (1, 3), 6: (0, 6)}
    best = search.top_k(rows, rows.filter("vec_id in (1, 3)"), 2, 1.0).collect()
    assert sorted(map(tuple, best)) == [(1, 1, 2, 1), (3, 1, 5, 2), (3, 2, 4, 0)]
