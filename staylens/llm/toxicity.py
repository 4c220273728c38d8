"""Toxicity scores from a learnt lexicon, matched with Levenshtein automata.

The lexicon is learnt from labelled texts: words, and stems that take any
ending, which toxic documents hold far more often than clean ones. Its terms form
a trie, beside the whole words that a stem stands for. Walking a word through the
trie with one edit allowed catches misspelt words as well, unless clean texts show
that it is a word of its own; the sets of trie places that such walks reach become the states of
one automaton, which is built as words need it. Where a term is found, the window
around it tells abuse from quotation.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import stored
from staylens.llm.shingles import shingle_sets

SAMPLE = 20_000
STEMS = range(4, 8)
MISSPELT_FROM = 4
KNOWN_WORDS = 400_000
TEXTS = 200
WORD = re.compile(r"[^\W_]+")
# What stands between two quotation marks on a line, or behind one that a reporting verb announces.
_MARK = "[\"\u201c\u201d\u201e\u00ab\u00bb]"
_PLAIN = _MARK.replace("[", "[^\n")
QUOTED = re.compile(rf"\b(?:said|says|wrote|called|quoted?|dijo|sagte|a dit)\b[\s:,]*{_MARK}{_PLAIN}*{_MARK}?|{_MARK}{_PLAIN}*{_MARK}")


def words_of(text: str | None) -> list[str]:
    """Lower-cased words; everything but letters and digits of any script parts them."""
    return WORD.findall((text or "").lower())


def _terms(word: str) -> list[str]:
    """The word itself and its stems, which end in ``*``."""
    return [word, *(word[:n] + "*" for n in STEMS if n < len(word))]


class TermAutomaton:
    """Finds the lexicon term that a word is, begins with, or misses by one edit.

    ``forms`` are whole words with the number of their stem: stems match only as
    they are, so these tell its misspelt words.
    """

    def __init__(self, terms: list[str], forms: dict[str, int]):
        self.children: list[dict[str, int]] = [{}]
        self.words: dict[int, int] = {}
        self.stems: dict[int, int] = {}
        self.inexact = {0}
        for term, i in [*zip(terms, range(len(terms))), *forms.items()]:
            place, path = 0, []
            for c in term.removesuffix("*"):
                if c not in self.children[place]:
                    self.children[place][c] = len(self.children)
                    self.children.append({})
                place = self.children[place][c]
                path.append(place)
            if term.endswith("*"):
                self.stems[place] = i
            else:
                self.words[place] = i
                if len(term) >= MISSPELT_FROM:
                    self.inexact.update(path)
        self.states: dict[frozenset, int] = {}
        self.places: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """Number of a set of (trie place, edits); a term's letter may be missing after its first."""
        places |= {(child, 1) for place, edits in places if place and not edits
                   for child in self.children[place].values() if child in self.inexact}
        key = frozenset(places)
        if key not in self.states:
            self.states[key] = len(self.steps)
            self.places.append(key)
            self.steps.append({})
        return self.states[key]

    def _step(self, state: int, c: str) -> int:
        found = set()
        for place, edits in self.places[state]:
            if place in self.stems and not edits:
                found.add((place, 0))
            nearby = self.children[place]
            if c in nearby and (not edits or nearby[c] in self.inexact):
                found.add((nearby[c], edits))
            if not edits and place in self.inexact:
                found.add((place, 1))
                found.update((child, 1) for child in nearby.values() if child in self.inexact)
        return self._state(found)

    def find(self, word: str) -> tuple[int, int] | None:
        """(number of the term, edits) or None; fewest edits first."""
        state = self.start
        for c in word:
            following = self.steps[state].get(c)
            if following is None:
                following = self.steps[state][c] = self._step(state, c)
            state = following
            if not self.places[state]:
                return None
        found = [(0, self.stems[p]) for p, e in self.places[state] if not e and p in self.stems]
        found += [(e, self.words[p]) for p, e in self.places[state] if p in self.words and (not e or p in self.inexact)]
        return min(found)[::-1] if found else None


@dataclass
class Lexicon:
    """Terms with the evidence that each gives when spelt right and when misspelt.

    ``scale`` turns the evidence of a text and its length into log odds.
    ``forms`` are the known words of each stem, ``ordinary`` the words that look
    like misspelt terms and aren't.
    """

    terms: list[str]
    weights: list[tuple[float, float]]
    scale: list[float]
    quoted: float = 0.2
    forms: dict[str, int] = field(default_factory=dict)
    ordinary: frozenset[str] = frozenset()
    automaton: TermAutomaton = field(init=False)
    known: dict[str, tuple[int, int] | None] = field(init=False, default_factory=dict)

    def __post_init__(self):
        self.automaton = TermAutomaton(self.terms, self.forms)

    def __reduce__(self):
        return Lexicon, (self.terms, self.weights, self.scale, self.quoted, self.forms, self.ordinary)

    def hits(self, words: set[str]) -> dict[str, tuple[int, int]]:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known, find = self.known, self.automaton.find
        for word in words:
            if word not in known:
                hit = find(word)
                known[word] = None if hit and hit[1] and word in self.ordinary else hit
        return {w: hit for w in words if (hit := known[w])}

    def measure(self, text: str | None) -> tuple[list[float], bool]:
        """What the text's terms weigh, together and for its length, and whether some are only quoted."""
        words = words_of(text)
        hits = self.hits(set(words))
        meant = [hit for w, hit in hits.items() if not only_quoted(text, w)]
        total = sum(self.weights[term][edits] for term, edits in meant)
        return [1.0, min(total, 20.0), log(1 + total), 100 * total / (len(words) + 50), log(1 + len(words))], len(meant) < len(hits)

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; terms that are only quoted leave a doubt."""
        measures, some_quoted = self.measure(text)
        odds = sum(a * b for a, b in zip(self.scale, measures))
        score = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
        return max(score, self.quoted) if some_quoted else score


def fit_scale(rows: np.ndarray, toxic: np.ndarray, start: list[float], ridge: float = 1.0) -> list[float]:
    """Logistic regression by Newton's method, held near ``start`` as far as few rows say little."""
    first = np.array(start)
    scale = first.copy()
    for _ in range(25):
        likely = 1 / (1 + np.exp(-np.clip(rows @ scale, -30, 30)))
        slope = rows.T @ (toxic - likely) - ridge * (scale - first)
        bend = (rows * (likely * (1 - likely))[:, None]).T @ rows + ridge * np.eye(len(scale))
        scale = scale + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return scale.tolist()


def only_quoted(text: str, word: str) -> bool:
    """Whether every place of the whole ``word`` lies within a quotation."""
    text = text.lower()
    quotations = [m.span() for m in QUOTED.finditer(text)]
    places = re.finditer(rf"(?<![^\W_]){re.escape(word)}(?![^\W_])", text)
    return bool(quotations) and all(any(a < m.start() < b for a, b in quotations) for m in places)


def _without_copies(rows: DataFrame) -> DataFrame:
    """One row of each label per smallest word shingle, as near copies would make chance words look telling."""
    def add_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [int(s[0]) >> 1 if len(s) else None for s in shingle_sets(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], ["text", "label", "key"])
    return rows.mapInArrow(add_key, "text string, label int, key long").dropDuplicates(["label", "key"])


def _counted(rows: DataFrame, count: Callable[[str], set]) -> DataFrame:
    """Rows (term, n): in how many texts ``count`` finds a term."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                found.update(count(text))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                         ["term", "n"])
    return rows.select("text").mapInArrow(tally, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _surprise(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Log-likelihood ratio of a term's counts against equal shares."""
    share = (toxic + clean) / (all_toxic + all_clean)
    return 2 * sum(n * log(n / (total * share)) for n, total in ((toxic, all_toxic), (clean, all_clean)) if n)


def choose_terms(toxic: dict[str, int], clean: dict[str, int], all_toxic: int, all_clean: int,
                 times: float = 6.0) -> list[str]:
    """Terms at least ``times`` as common in toxic texts, the most telling first, none within another.

    A term must surprise more than the luckiest of so many candidates would by chance.
    """
    scored, least = [], 2 * log(len(toxic) + 1) + 2
    for term, n in toxic.items():
        other = clean.get(term, 0)
        if n / all_toxic >= times * (other + 0.5) / (all_clean + 1):
            surprise = _surprise(n, other, all_toxic, all_clean)
            if surprise >= least:
                scored.append((-round(surprise, 6), -len(term.removesuffix("*")), term.endswith("*"), term))
    chosen: list[str] = []
    stems: set[str] = set()
    for *_, term in sorted(scored):
        bare = term.removesuffix("*")
        within = any(bare[:n] in stems for n in range(1, len(bare) + 1))
        if not within and not (term.endswith("*") and any(c.startswith(bare) for c in chosen)):
            chosen.append(term)
            if term.endswith("*"):
                stems.add(bare)
    return chosen


def stem_forms(terms: list[str], words: Iterable[str]) -> dict[str, int]:
    """The words that begin with a stem among ``terms``, with the number of that stem."""
    stems = {term[:-1]: i for i, term in enumerate(terms) if term.endswith("*")}
    return {w: stems[w[:n]] for w in words for n in STEMS if n < len(w) and not w.endswith("*") and w[:n] in stems}


def weigh_terms(n_terms: int, clean: dict[str, int], toxic: dict[str, int], all_clean: int,
                all_toxic: int) -> tuple[list[tuple[float, float]], frozenset[str]]:
    """The evidence of each term, spelt right and misspelt, and the ordinary words near terms.

    The counts are of texts by "term edits word". A word near a term is ordinary if
    several clean texts hold it and toxic ones no more often. Few misspelt words
    say little by themselves, so their evidence starts from half of the term's.
    """
    found, ordinary = Counter(), set()
    for key in clean.keys() | toxic.keys():
        term, edits, word = key.split(" ", 2)
        n_clean, n_toxic = clean.get(key, 0), toxic.get(key, 0)
        if edits == "1" and n_clean > 1 and n_clean * all_toxic >= n_toxic * all_clean:
            ordinary.add(word)
        else:
            found[int(term), int(edits), 0] += n_clean
            found[int(term), int(edits), 1] += n_toxic
    weights, odds = [], (all_toxic + 1) / (all_clean + 1)
    for i in range(n_terms):
        right = max(0.0, log((found[i, 0, 1] + 0.5) / (found[i, 0, 0] + 0.5) / odds))
        misspelt = max(0.0, log((found[i, 1, 1] + 0.5 * exp(right / 2) * odds) / (found[i, 1, 0] + 0.5) / odds))
        weights.append((right, misspelt))
    return weights, frozenset(ordinary)


def learn_lexicon(docs: DataFrame, labels: DataFrame, label: str, doc_id: str, text: str) -> Lexicon | None:
    """Learn from ``SAMPLE`` labelled documents at most; None if one of the classes has none.

    Two thirds give the terms and their weights, the rest the scale of the scores.
    """
    chosen = (labels.select(F.col(f"`{doc_id}`").alias("of"), F.col(f"`{label}`").cast("int").alias("label"))
              .filter("of is not null and label in (0, 1)").orderBy(F.xxhash64("of"), "of").limit(SAMPLE))
    rows = stored(_without_copies(docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
                                  .join(F.broadcast(chosen), F.col("id") == F.col("of")).select("text", "label")))
    apart = F.coalesce(F.col("key") % 3 == 0, F.lit(False))
    rest, rows = rows.filter(apart), rows.filter(~apart)
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    toxic, clean = rows.filter("label = 1"), rows.filter("label = 0")

    def all_terms(text: str) -> set[str]:
        return {t for w in set(words_of(text)) for t in _terms(w)}

    seen = (_counted(toxic, all_terms).filter(F.col("n") >= max(2, 0.002 * sizes[1]))
            .collect())
    in_toxic = {r["term"]: r["n"] for r in seen}
    wanted = frozenset(in_toxic)
    in_clean = {r["term"]: r["n"] for r in _counted(clean, lambda t: all_terms(t) & wanted).collect()}
    terms = choose_terms(in_toxic, in_clean, sizes[1], sizes[0])
    start = [log(sizes[1] / sizes[0]), 1.0, 0.0, 0.0, 0.0]
    forms = stem_forms(terms, in_toxic)
    unweighted = Lexicon(terms, [(0.0, 0.0)] * len(terms), start, forms=forms)

    def kinds(text: str) -> set[str]:
        return {f"{hit[0]} {hit[1]} {w if hit[1] else ''}" for w, hit in unweighted.hits(set(words_of(text))).items()}

    counts = [{r["term"]: r["n"] for r in _counted(part, kinds).collect()} for part in (clean, toxic)]
    weights, ordinary = weigh_terms(len(terms), *counts, sizes[0], sizes[1])
    lexicon = Lexicon(terms, weights, start, forms=forms, ordinary=ordinary)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [lexicon.measure(t)[0] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch["label"]], ["found", "label"])

    checked = rest.select("text", "label").mapInArrow(measure, "found array<double>, label int").collect()
    if checked:
        lexicon.scale = fit_scale(np.array([r["found"] for r in checked]), np.array([r["label"] for r in checked]), start)
    return lexicon


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", threshold: float = 0.3,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text for toxicity: the id column, score (0 to 1) and predicted (0 or 1).

    ``labels`` holds the training rows (the id column, ``label`` 0 or 1; other
    labels are ignored), of which up to ``SAMPLE`` are used. Only the text is an
    input of the score. Null and empty texts score as texts without any term.
    Repeated rows are scored each. If a class has no labelled document, every
    score is 0.
    """
    lexicon = learn_lexicon(docs, labels, label, doc_id, text)
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                found = [lexicon.score(t) if lexicon else 0.0 for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(found, pa.float64())], ["id", "score"])

    return (rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")
            .select(F.col("id").alias(doc_id), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
