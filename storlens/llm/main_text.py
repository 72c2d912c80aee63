"""The main text of web pages, found by a recurrent network over their blocks.

A bidirectional LSTM reads the blocks of a page in order, each as hashed words
of its tag path and its text, and labels every block as main text or not, so a
block is judged by all that stands before and after it.

The network is trained on pages built from a bounded sample: blocks that lie in
an ``article`` or ``main`` element are main text there. Their text is also set
into other common layouts, with menus, notices, forms, adverts and comments
around and between, so that the network learns the names that sites give to
such parts and not the words of the sample.

Defined results: a null or empty page, or one without main text, gives an empty
text; repeated rows give equal texts; without pages to learn from the layouts
alone are learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .page_blocks import Block, blocks
from .words import as_bytes, word_hashes

#: Size of the hashed tag path and of the hashed text, and of each direction's state.
PATH, WORDS, STATE = 384, 48, 16
NUMBERS = 4
MAIN_PARTS = (
    "article;main;main article;div content;div main content;div post;div post body;div entry content;section article body;div article text;"
    "div story;div page content;div;div container;div blog post;article post;div text;td;section;main content;div container div row div content"
).split(";")
OTHER_PARTS = (
    "nav;nav menu;header;header nav;footer;footer site footer;aside;aside sidebar;div sidebar;div menu;ul menu;div navbar;ul nav;div navigation;div breadcrumbs;"
    "div breadcrumb;div ad;div ads;div advert;div advertisement;div banner;div ad banner;div sponsored;div promo;div promotion;div cookie;div cookie notice;"
    "div cookie banner;div consent;div gdpr;div notice;div alert;div popup;div modal;div newsletter;div subscribe;div signup;form;form search;form login;div form;"
    "div search;div login;div comments;section comments;div comment;ol comment list;div comment body;ul comments;div disqus;div respond;div replies;div reader comments;"
    "div discussion;div related;div related posts;div recommended;div share;div social;div sharing;div widget;div copyright;div legal;div pagination;div tags;div footer;"
    "div header;div top bar;div site header;div masthead;div toolbar;section related;aside related;div feedback;div reviews;dialog;button;div bottom;div links"
).split(";")


def features(page: list[Block]) -> np.ndarray:
    """One row per block: hashed path, shares of hashed words, and its length, links and end."""
    found = np.zeros((len(page), PATH + WORDS + NUMBERS), dtype=np.float32)
    slots = [_slots(block.path) for block in page]
    found[np.repeat(np.arange(len(page)), [len(s) for s in slots]), np.concatenate(slots)] = 1
    sizes = np.array([block.text.count(" ") + 1 for block in page])
    words = word_hashes(as_bytes(" ".join(block.text for block in page))) % np.uint64(WORDS)
    cells = np.repeat(np.arange(len(page)) * WORDS, sizes) + words.astype(np.int64)
    found[:, PATH : PATH + WORDS] = np.bincount(cells, minlength=len(page) * WORDS).reshape(-1, WORDS) / sizes[:, None]
    found[:, -NUMBERS:] = [
        (np.log1p(size) / 8, block.linked / max(size, 1), size > 120, block.text[-1:] in ".!?") for block in page for size in (len(block.text),)
    ]
    return found


@lru_cache(maxsize=100_000)
def _slots(path: tuple[str, ...]) -> np.ndarray:
    return np.array([crc32(word.encode()) % PATH for word in path], dtype=np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        width = PATH + WORDS + NUMBERS
        self.weights = {"out": draw.normal(0, 0.2, 2 * STATE), "bias": np.zeros(1)}
        for way in ("on", "back"):
            self.weights[way + "_in"] = draw.normal(0, 0.1, (width, 4 * STATE))
            self.weights[way + "_state"] = draw.normal(0, 0.2, (STATE, 4 * STATE))
            self.weights[way + "_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], STATE)
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def _read(self, x: np.ndarray, there: np.ndarray, way: str, steps: list[tuple] | None) -> np.ndarray:
        """States of one direction over pages (page, block, feature); ``steps`` collects what training needs."""
        w = self.weights
        inputs = x @ w[way + "_in"] + w[way + "_bias"]
        state, memory = (np.zeros((len(x), STATE), dtype=np.float32) for _ in range(2))
        states = np.zeros((*x.shape[:2], STATE), dtype=np.float32)
        order = range(x.shape[1]) if way == "on" else range(x.shape[1] - 1, -1, -1)
        for t in order:
            gates = inputs[:, t] + state @ w[way + "_state"]
            enter, keep, leave = (_sigmoid(gates[:, k * STATE : (k + 1) * STATE]) for k in range(3))
            new = np.tanh(gates[:, 3 * STATE :])
            here = there[:, t, None]
            after = (keep * memory + enter * new) * here
            shown = np.tanh(after)
            if steps is not None:
                steps.append((t, state, memory, enter, keep, leave, new, shown))
            state, memory = leave * shown * here, after
            states[:, t] = state
        return states

    def probabilities(self, x: np.ndarray, there: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._read(x, there, way, None) for way in ("on", "back")], axis=2)
        return _sigmoid(both @ self.weights["out"] + self.weights["bias"])

    def gradients(self, x: np.ndarray, there: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], float]:
        """Gradients of the mean cross-entropy, and its value."""
        w, steps = self.weights, {"on": [], "back": []}
        both = np.concatenate([self._read(x, there, way, steps[way]) for way in steps], axis=2)
        p = _sigmoid(both @ w["out"] + w["bias"])
        loss = -(there * np.log(np.where(labels > 0, p, 1 - p) + 1e-7)).sum() / there.sum()
        error = (p - labels) * there / there.sum()
        found = {"out": np.einsum("pt,pth->h", error, both), "bias": error.sum(keepdims=True).ravel()}
        for k, way in enumerate(steps):
            from_out = error[:, :, None] * w["out"][k * STATE : (k + 1) * STATE]
            turned = np.zeros((*x.shape[:2], 4 * STATE), dtype=np.float32)
            to_state, to_memory = (np.zeros((len(x), STATE), dtype=np.float32) for _ in range(2))
            weights = np.zeros_like(w[way + "_state"])
            for t, state, memory, enter, keep, leave, new, shown in reversed(steps[way]):
                here = there[:, t, None]
                d_state = (from_out[:, t] + to_state) * here
                d_memory = (d_state * leave * (1 - shown**2) + to_memory) * here
                gates = [d_memory * new * enter * (1 - enter), d_memory * memory * keep * (1 - keep), d_state * shown * leave * (1 - leave), d_memory * enter * (1 - new**2)]
                turned[:, t] = np.concatenate(gates, axis=1)
                weights += state.T @ turned[:, t]
                to_state, to_memory = turned[:, t] @ w[way + "_state"].T, d_memory * keep
            found |= {way + "_in": np.einsum("ptf,ptg->fg", x, turned, optimize=True), way + "_bias": turned.sum(axis=(0, 1)), way + "_state": weights}
        return found, float(loss)

    def train(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int, rate: float = 0.02, together: int = 32, seed: int = 7) -> float:
        """Fit to pages of (features, labels) with Adam; returns the last loss."""
        draw, loss, step = np.random.default_rng(seed), 0.0, 0
        mean, square = ({name: np.zeros_like(w) for name, w in self.weights.items()} for _ in range(2))
        for turn in range(rounds):
            order = draw.permutation(len(pages))
            for start in range(0, len(order), together):
                step += 1
                x, there, labels = padded([pages[i][0] for i in order[start : start + together]], [pages[i][1] for i in order[start : start + together]])
                found, loss = self.gradients(x, there, labels)
                for name, g in found.items():
                    mean[name] += 0.1 * (g - mean[name])
                    square[name] += 0.01 * (g * g - square[name])
                    near = rate * (1 - turn / rounds) * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
                    self.weights[name] = (self.weights[name] - near).astype(np.float32)
        return loss


def padded(pages: list[np.ndarray], labels: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages of different lengths as one array, where they have blocks, and their labels."""
    longest = max(map(len, pages))
    x = np.zeros((len(pages), longest, PATH + WORDS + NUMBERS), dtype=np.float32)
    there, y = (np.zeros((len(pages), longest), dtype=np.float32) for _ in range(2))
    for k, page in enumerate(pages):
        x[k, : len(page)], there[k, : len(page)] = page, 1
        if labels is not None:
            y[k, : len(page)] = labels[k]
    return x, there, y


#: Words of a path that mark a part of its own, also inside an article.
APART = {word for names in OTHER_PARTS for word in names.split()} - {word for names in MAIN_PARTS for word in names.split()} - set("ul ol site top bar list bottom".split())


def in_main_part(block: Block) -> bool:
    """Whether a block lies in the article of a page that marks it as such."""
    return not {"article", "main"}.isdisjoint(block.path) and APART.isdisjoint(block.path)


def layouts(sample: list[list[Block]], number: int, seed: int = 11) -> list[tuple[np.ndarray, np.ndarray]]:
    """The sample's pages, then ``number`` pages of their texts in other layouts, labelled."""
    draw = np.random.default_rng(seed)
    texts = [block.text for page in sample for block in page] or ["Text."]
    pick = lambda options: options[draw.integers(len(options))]
    made = [(page, [in_main_part(b) for b in page]) for page in sample if any(map(in_main_part, page))]

    def part(names: str, outer: tuple[str, ...], leaves: list[str], size: int, label: bool) -> list[tuple[Block, bool]]:
        found = []
        noise = ("div", pick(["wrapper", "inner", "box", "row", "col", "block", "section"])) if draw.random() < 0.3 else ()
        for _ in range(size):
            leaf, text = pick(leaves), pick(texts)
            if "a" in leaf.split() or draw.random() < 0.3:
                text = " ".join(text.split()[: draw.integers(1, 9)])
            found.append((Block((*outer, *names.split(), *noise, *leaf.split()), text, len(text) * ("a" in leaf.split())), label))
        return found

    for _ in range(number):
        body, main = ("html", "body"), pick(MAIN_PARTS)
        extra = lambda outer: part(pick(OTHER_PARTS), outer, pick([["li a"], ["p"], ["p", "a"], [""], ["li"], ["h3", "p"], ["span"], ["div"]]), draw.integers(1, 7), False)
        page = [b for _ in range(draw.integers(0, 4)) for b in extra(body)]
        page += part(main, body, ["h1"], draw.integers(0, 2), True)
        for _ in range(draw.integers(1, 4)):
            page += part(main, body, pick([["p"], ["p"], ["p", "h2", "p", "li"], ["p", "blockquote", "pre"]]), draw.integers(1, 7), True)
            if draw.random() < 0.35:
                page += extra((*body, *main.split()))
        page += [b for _ in range(draw.integers(0, 4)) for b in extra(body)]
        made.append(([b for b, _ in page], [label for _, label in page]))
    return [(features(page[:80]), np.array(labels[:80], dtype=np.float32)) for page, labels in made]


def fit(pages: DataFrame, sample: int = 200, longest: int = 20_000, rounds: int = 6) -> BlockLabeller:
    """Train on at most ``sample`` pages of up to ``longest`` characters, those with the least hash."""
    usable = pages.filter(F.length("html").between(1, longest)).select("html", F.xxhash64("html").alias("draw"))
    taken = [blocks(row["html"]) for row in usable.orderBy("draw").limit(sample).collect()]
    labeller = BlockLabeller()
    labeller.train(layouts(taken, 1_500), rounds)
    return labeller


def main_texts(htmls: list[str | None], labeller: BlockLabeller, together: int = 64) -> list[str]:
    """The main text of each page; pages of like length are read together."""
    pages = [blocks(html) for html in htmls]
    texts = [""] * len(pages)
    order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
    start = 0
    while start < len(order):
        size = max(1, min(together, 20_000 // len(pages[order[min(start + together, len(order)) - 1]])))
        group = order[start : start + size]
        start += size
        x, there, _ = padded([features(pages[i]) for i in group])
        for i, main in zip(group, labeller.probabilities(x, there) > 0.5):
            texts[i] = "\n".join(block.text for block, keep in zip(pages[i], main) if keep)
    return texts


def extract(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": main_texts(list(part["html"]), labeller)})

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInPandas(read, "page_id long, url string, text string")
