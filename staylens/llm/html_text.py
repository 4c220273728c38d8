"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A page is the sequence of its leaf blocks: runs of text that no block element
interrupts. Each block is described by the tags and names around it and by its
text. The field weighs these features together with the change from one block to
the next, and the best labelling of the whole page, found by the Viterbi
algorithm, says which blocks are the article.

It learns from pages that mark up their article themselves. As other pages name
the same parts differently, every such page is also seen with the names of its
parts exchanged for other usual ones.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 100
TRAINED_BLOCKS = 40
PAGES = 100

# Every alternative also ends where the page does, so that unfinished markup is read once only.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))|=)*+)(?:>|\Z)""", re.S | re.I)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_SAME = frozenset("p li dt dd tr td th option".split())

# Names of the parts of a page, as elements or as words of class, id and role attributes.
ARTICLE = ("article", "main", "content", "post", "story", "entry", "articlebody", "text")
OTHER = ("nav", "header", "footer", "aside", "form", "menu", "sidebar", "ad", "ads", "advert", "banner", "promo", "sponsored",
         "comment", "comments", "reply", "notice", "cookie", "consent", "popup", "modal", "dialog", "button", "select",
         "share", "social", "related", "recommended", "newsletter", "subscribe", "breadcrumb", "breadcrumbs", "pagination",
         "toolbar", "widget", "copyright", "login", "search", "navigation", "complementary", "contentinfo")
KNOWN_OTHER = frozenset(OTHER)
# Words that ids of page parts add to those names, as in "site-footer" or "left-sidebar".
PLACES = frozenset("site page left right top bottom main box bar wrap wrapper container inner outer area section block "
                   "primary secondary global bottom list item slot panel body".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


def part_names(tag: str, attributes: str) -> list[str]:
    """Words of an element's class and role, and of its id where that names a part of the page.

    Ids are often made from the text of a heading; "search-for-water" is no search form.
    """
    found = []
    for kind, value in NAMES.findall(attributes):
        words = [w for w in re.split(r"[^a-z]+", value.lower()) if w]
        if kind.lower() != "id" or tag not in HEADINGS and all(w in KNOWN_OTHER or w in ARTICLE or w in PLACES for w in words):
            found += words
    return found


def leaf_blocks(page: str | None) -> list[tuple[tuple[str, ...], str, float]]:
    """(names around it, text, share of it in links) of every block with text, in page order.

    Character references are decoded, and white space becomes one space.
    """
    page = page or ""
    # Each open element with all names around its content, and the places of the open elements of each tag.
    stack: list[tuple[str, dict[str, None]]] = []
    opened: dict[str, list[int]] = defaultdict(list)
    blocks, parts, linked, at = [], [], 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((tuple(stack[-1][1]) if stack else (), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if opened["a"]:
                linked += len(text.strip())

    def end(place: int) -> None:
        while len(stack) > place:
            opened[stack.pop()[0]].pop()

    for m in MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            close()
        if m[2]:
            if opened[tag]:
                end(opened[tag][-1])
        elif tag not in EMPTY and not m[4].endswith("/"):
            if tag in CLOSED_BY_SAME and opened[tag] and not any(
                    opened[group] and opened[group][-1] > opened[tag][-1] for group in ("ul", "ol", "table", "dl")):
                end(opened[tag][-1])
            around = stack[-1][1] if stack else {}
            new = [n for n in (tag, *part_names(tag, m[4])) if n not in around]
            opened[tag].append(len(stack))
            stack.append((tag, around | dict.fromkeys(new) if new else around))
    add(page[at:])
    close()
    return blocks


def features(names: tuple[str, ...], text: str, linked: float) -> list[str]:
    """Names around a block, and how its text looks."""
    words = text.count(" ") + 1
    return ["any", *names, "other part" if not KNOWN_OTHER.isdisjoint(names) else "no other part", f"words {min(words.bit_length(), 7)}", f"links {round(2 * linked)}",
            "sentence" if text[-1] in ".!?…:;\"”" else "no sentence", *(["rights"] if "©" in text else [])]


def marked(names: tuple[str, ...]) -> bool:
    """Whether a page's own markup puts a block into its article."""
    return any(n in names for n in ("article", "main")) and KNOWN_OTHER.isdisjoint(names)


def renamed(blocks: list, rng: np.random.Generator) -> tuple[list, list[int]]:
    """A training page with its parts under other names, and with some foreign blocks in the article."""
    article, found, labels = str(rng.choice(ARTICLE)), [], []
    inside: tuple[str, ...] = ()
    for names, text, linked in blocks:
        good = marked(names)
        if good:
            names = inside = tuple(article if n in ARTICLE else n for n in names)
        else:
            names = (*(n for n in names if n not in OTHER), str(rng.choice(OTHER)))
            if inside and rng.random() < 0.5:
                names = (*inside, *names)
        found.append((names, text, linked))
        labels.append(int(good))
        if good and rng.random() < 0.1:
            found.append(((*names, str(rng.choice(OTHER))), text, linked))
            labels.append(0)
    return found, labels


class ChainField:
    """Weights of features, for a block being article, and of the steps between labels 0 and 1."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights, self.steps = weights, steps

    @classmethod
    def train(cls, pages: list[tuple[list, list[int]]], rounds: int = 100, rate: float = 0.2, decay: float = 1e-3) -> ChainField:
        """Maximise the conditional likelihood of the labels, all pages side by side.

        Of a long page the first and last ``TRAINED_BLOCKS / 2`` blocks are used.
        """
        half = TRAINED_BLOCKS // 2
        pages = [(b, y) if len(b) <= 2 * half else (b[:half] + b[-half:], y[:half] + y[-half:]) for b, y in pages]
        names = {f: i for i, f in enumerate(sorted({f for blocks, _ in pages for b in blocks for f in features(*b)}))}
        longest = max(len(y) for _, y in pages)
        x = np.zeros((len(pages), longest, len(names)), np.float32)
        y, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
        for i, (blocks, labels) in enumerate(pages):
            y[i, :len(labels)], real[i, :len(labels)] = labels, True
            for j, block in enumerate(blocks):
                x[i, j, [names[f] for f in features(*block)]] = 1
        flat, n = x.reshape(-1, len(names)), real.sum()
        values = np.zeros(len(names) + 4)
        speed, size = np.zeros_like(values), np.zeros_like(values)
        pairs = real[:, 1:, None, None] & (np.eye(2, dtype=bool)[y[:, :-1], :, None] & np.eye(2, dtype=bool)[y[:, 1:], None, :])
        for t in range(1, rounds + 1):
            steps = values[-4:].reshape(2, 2)
            scores = np.stack([np.zeros(y.shape), (flat @ values[:-4].astype(np.float32)).reshape(y.shape)], 2)
            ahead, back = scores.copy(), np.zeros_like(scores)
            for j in range(1, longest):
                ahead[:, j] += np.where(real[:, j, None], np.logaddexp.reduce(ahead[:, j - 1, :, None] + steps, 1), 0)
            for j in range(longest - 2, -1, -1):
                back[:, j] = np.where(real[:, j + 1, None],
                                      np.logaddexp.reduce(steps + (scores + back)[:, j + 1, None, :], 2), 0)
            both = ahead + back
            total = np.logaddexp.reduce(both, 2, keepdims=True)
            likely = np.exp(both - total)[:, :, 1]
            moves = np.exp(ahead[:, :-1, :, None] + steps + (scores + back)[:, 1:, None, :] - total[:, 1:, :, None])
            slope = np.r_[flat.T @ np.where(real, y - likely, 0).ravel().astype(np.float32),
                          (pairs - np.where(real[:, 1:, None, None], moves, 0)).sum((0, 1)).ravel()] / n - decay * values
            speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
            values += rate * (speed / (1 - 0.9 ** t)) / (np.sqrt(size / (1 - 0.99 ** t)) + 1e-8)
        return cls({f: float(values[i]) for f, i in names.items()}, values[-4:].reshape(2, 2))

    def decode(self, blocks: list) -> list[int]:
        """The most likely labels of a whole page (Viterbi)."""
        (a, b), (c, d) = self.steps.tolist()
        off, on, came = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            score = sum(self.weights.get(f, 0.0) for f in features(*block))
            if i:
                came.append((int(on + c > off + a), int(on + d > off + b)))
                off, on = max(off + a, on + c), max(off + b, on + d)
            on += score
        labels = [int(on > off)] if blocks else []
        for step in reversed(came):
            labels.append(step[labels[-1]])
        return labels[::-1]


# A made-up page, so that there is a labelled one even where no page marks up its article.
EXAMPLE = """<body><header><a href="/">Daily News</a></header><nav><ul><li><a href="/a">World</a></li><li><a href="/b">Sport</a>
</li></ul></nav><article><h1>Rain is expected</h1><p>The weather office expects rain in the north until Friday evening.</p>
<p>Roads may flood, and drivers should leave more time than usual for their way home.</p></article>
<footer>&copy; Daily News</footer></body>"""


def learn(pages: list[str], seed: int = 0) -> ChainField:
    """Train on those pages that mark up their article, as they are and twice renamed."""
    rng = np.random.default_rng(seed)
    labelled = []
    for page in [EXAMPLE, *pages]:
        blocks = leaf_blocks(page)
        labels = [int(marked(names)) for names, _, _ in blocks]
        if any(labels):
            labelled += [(blocks, labels), renamed(blocks, rng), renamed(blocks, rng)]
    return ChainField.train(labelled)


def extract_text(pages: DataFrame, page: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of every page as ``output``, replacing a column of that name.

    The blocks that the field takes for the article are joined in page order by
    one space; nothing else is dropped or cut. Null and empty pages, and pages
    without an article, give an empty text. Repeated rows come back each. The
    field learns from up to ``SAMPLE`` pages, chosen by a hash of their content.
    """
    source = F.col(f"`{page}`")
    sample = pages.filter(source.isNotNull()).select(source.alias("page")).orderBy(F.xxhash64("page")).limit(SAMPLE)
    field = learn([r["page"] for r in sample.collect()])
    others = [c for c in pages.columns if c != output or c == page]
    whole = max(pages.columns, key=len) + "_"
    kept = pages.select(*[F.col(f"`{c}`") for c in others], source.alias(whole))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES):
                part = batch.slice(at, PAGES)
                texts = []
                for content in part.column(part.num_columns - 1).to_pylist():
                    blocks = leaf_blocks(content)
                    texts.append(" ".join(b[1] for b, label in zip(blocks, field.decode(blocks)) if label))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], names)

    left = kept.drop(whole).schema
    if page == output:
        kept, left = kept.drop(page), kept.drop(page, whole).schema
    names = [*left.names, output]
    return kept.mapInArrow(extract, left.add(output, "string"))
