"""Extract the main text of web pages with a conditional random field over their text blocks.

A block is a run of text between block-level tags. Whether it belongs to the article is judged from the tags,
classes and ids above it, from its shape, and from its neighbours' verdicts.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from galley.llm.sample_pages import sample_pages

#: Tags that don't end a block, tags without content, and those whose content is never shown.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template head title svg iframe object select textarea button".split())
#: A new one of these ends an open one of the same kind.
SELF_CLOSING = frozenset("p li dt dd td th tr option".split())
PASSES, RATE, DECAY = 150, 0.1, 1e-4
EXTRACTED = "page_id long, url string, text string, n_chars long"


class Blocks(HTMLParser):
    """The text blocks of a page as (text, features), in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, list[str]]] = []
        self.above: list[tuple[str, list[str], bool]] = []
        #: How often each tag and each feature is among those above.
        self.open: Counter[str] = Counter()
        self.features: Counter[str] = Counter()
        #: End tags still to come. An element that none can end hides nothing, or it would hide the rest of the page.
        self.ends = Counter(tag.lower() for tag in re.findall(r"</([a-zA-Z]+)", html))
        self.parts: list[str] = []
        self.hidden = self.linked = self.in_link = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            leaf = self.above[-1][0] if self.above else "body"
            length = min(len(text), 400) // 40 if len(text) > 20 else "short"
            features = {"", f"in {leaf}", f"length {length}", f"stop {text[-1] in '.!?'}", f"links {self.linked * 2 > len(text)}"}
            features.update(self.features)
            self.blocks.append((text, sorted(features)))
        self.parts.clear()
        self.linked = 0

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            self.in_link += tag == "a"
            self.parts.append(" " * (tag == "br"))
            return
        self.end_block()
        self.in_link = 0
        if tag in VOID:
            return
        if tag in SELF_CLOSING and self.above and self.above[-1][0] == tag:
            self.handle_endtag(tag, written=False)
        names = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role"))
        tokens = {token.lower().rstrip("s") for token in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)}
        hides = tag in HIDDEN and self.ends[tag] > 0
        self.above.append((tag, [f"tag {tag}", *(f"name {token}" for token in tokens)], hides))
        self.open[tag] += 1
        self.features.update(self.above[-1][1])
        self.hidden += hides

    def handle_endtag(self, tag, written=True):
        self.ends[tag] -= written
        if tag in INLINE:
            self.in_link = max(0, self.in_link - (tag == "a"))
            return
        self.end_block()
        while self.open[tag]:
            closed, features, hides = self.above.pop()
            self.hidden -= hides
            self.open[closed] -= 1
            self.features -= Counter(features)
            if closed == tag:
                return

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) * (self.in_link > 0)


def _log_sum(a: np.ndarray, axis: int) -> np.ndarray:
    top = a.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(a - top).sum(axis=axis))


class BlockTagger:
    """A linear-chain conditional random field with two labels: boilerplate (0) and main text (1)."""

    def __init__(self, weights: dict[str, tuple[float, float]], moves: list[list[float]]):
        self.weights, self.moves = weights, moves

    @classmethod
    def fit(cls, pages: list[tuple[str, str]]) -> BlockTagger:
        """Maximise the likelihood of labelled pages (html, main text); a block is main text if its text is a line of it."""
        parsed = [(Blocks(html).blocks, set(main.split("\n"))) for html, main in pages]
        parsed = [(blocks, main) for blocks, main in parsed if blocks]
        names = {f: i for i, f in enumerate(sorted({f for blocks, _ in parsed for _, features in blocks for f in features}))}
        size, longest = len(parsed), max(len(blocks) for blocks, _ in parsed)
        x, y = np.zeros((size, longest, len(names))), np.zeros((size, longest), int)
        real = np.zeros((size, longest))
        for p, (blocks, main) in enumerate(parsed):
            for t, (text, features) in enumerate(blocks):
                x[p, t, [names[f] for f in features]] = 1
                y[p, t], real[p, t] = text in main, 1
        truth = np.eye(2)[y] * real[..., None]
        true_moves = np.einsum("pti,ptj->ij", truth[:, :-1], truth[:, 1:])
        w, m = np.zeros((len(names), 2)), np.zeros((2, 2))
        state = [np.zeros_like(v) for v in (w, w, m, m)]
        for step in range(1, PASSES + 1):
            scores = (x.reshape(-1, len(names)) @ w).reshape(size, longest, 2)
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for t in range(1, longest):
                ahead[:, t] = np.where(real[:, t, None] > 0, scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + m, 1), ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                behind[:, t] = np.where(real[:, t + 1, None] > 0, _log_sum(m + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2), 0)
            total = _log_sum(ahead[:, -1], 1)[:, None, None]
            expected = np.exp(ahead + behind - total) * real[..., None]
            pairs = ahead[:, :-1, :, None] + m + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - total[..., None]
            expected_moves = (np.exp(np.minimum(pairs, 0)) * real[:, 1:, None, None]).sum((0, 1))
            slopes = [x.reshape(-1, len(names)).T @ (truth - expected).reshape(-1, 2) / size - DECAY * w, (true_moves - expected_moves) / size - DECAY * m]
            for value, slope, first, second in ((w, slopes[0], state[0], state[1]), (m, slopes[1], state[2], state[3])):
                first += 0.1 * (slope - first)
                second += 0.01 * (slope ** 2 - second)
                value += RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        return cls({f: tuple(w[i].tolist()) for f, i in names.items()}, m.tolist())

    def main_blocks(self, html: str) -> list[str]:
        """The texts of the blocks that the likeliest labelling (Viterbi) takes for main text."""
        blocks = Blocks(html).blocks
        unknown, (m0, m1) = (0.0, 0.0), self.moves
        best, back = (0.0, 0.0), []
        for t, (_, features) in enumerate(blocks):
            found = [self.weights.get(f, unknown) for f in features]
            own = sum(a for a, _ in found), sum(b for _, b in found)
            if t:
                to0, to1 = (best[0] + m0[0], best[1] + m1[0]), (best[0] + m0[1], best[1] + m1[1])
                back.append((to0[1] > to0[0], to1[1] > to1[0]))
                best = max(to0), max(to1)
            best = best[0] + own[0], best[1] + own[1]
        label, kept = best[1] > best[0], []
        for t in range(len(blocks) - 1, -1, -1):
            if label:
                kept.append(blocks[t][0])
            if t:
                label = back[t - 1][label]
        return kept[::-1]


@cache
def sample_tagger() -> BlockTagger:
    """The model for callers without labelled pages; fitting it takes seconds, so a session does it once."""
    return BlockTagger.fit(sample_pages())


def _extracted(tagger: BlockTagger):
    def run(batches):
        for batch in batches:
            texts = ["\n".join(tagger.main_blocks(html)) if html else "" for html in (value.as_py() for value in batch.column("html"))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id").cast(pa.int64()), batch.column("url").cast(pa.string()), pa.array(texts, pa.string()),
                                              pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])
    return run


def extract_main_text(pages: DataFrame, labelled: list[tuple[str, str]] | None = None) -> DataFrame:
    """The article of every page, without menus, notices, adverts, comments and other surroundings.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. ``labelled`` pages (html, main text)
    train the model; without them, invented ones do. Returns one row per row: ``page_id``, ``url``, ``text``
    (blocks in page order, one line each; empty for null or empty pages) and ``n_chars``, its code points.
    """
    tagger = BlockTagger.fit(labelled) if labelled else sample_tagger()
    return pages.select("page_id", "url", "html").mapInArrow(_extracted(tagger), EXTRACTED)
