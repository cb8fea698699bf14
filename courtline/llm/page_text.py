"""The main text of web pages, told from the rest by a recurrent network that reads a page's blocks in order.

A page is cut into blocks of text, each with the path of elements above it.  A bidirectional LSTM
reads a block's path and words and sees the whole page in both directions before it labels the block
as main text or not.  It learns from made-up pages with known labels: a small grammar lays out
articles, menus, notices, adverts, forms, comments and so on under many tags and class names.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from courtline.llm.tables import read_table

#: Inputs that stand for hashed names on the path and hashed words; units of each direction.
PATH_INPUTS, WORD_INPUTS, NUMBERS, UNITS = 96, 32, 5, 20
PAGES, EPOCHS, BATCH = 1200, 12, 40
#: Pages of similar length that are read side by side at most, and their blocks, short pages filled up to the longest.
SIDE_BY_SIDE, BLOCKS_AT_ONCE = 256, 1 << 15

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript title svg math iframe object textarea".split())
#: Elements that end a paragraph, or an open element of their own kind, that was not closed.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
                           "pre section table ul".split())
ENDS_OWN_KIND = frozenset("li dt dd tr td th option".split())
#: Elements of a page's head; any other, and any text, begins the body.
OF_HEAD = frozenset("base head html link meta noscript script style template title".split())


class Blocks(HTMLParser):
    """Collects the blocks of a page: the names on the path, the text, and how much of it is links."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.found: list[tuple[tuple[str, ...], str, float]] = []
        self.parts: list[str] = []
        self.linked = self.hidden = self.links = 0

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                path = tuple(dict.fromkeys(name for _, names in self.open for name in names))
                self.found.append((path, text, min(1.0, self.linked / len(text))))
            self.parts, self.linked = [], 0

    def close_from(self, place: int) -> None:
        for tag, _ in self.open[place:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[place:]

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.close_from(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in OF_HEAD:
            self.end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
            if tag == "body":
                self.close_from(next((i for i, (t, _) in enumerate(self.open) if t in HIDDEN), len(self.open)))
            for i in range(len(self.open) - 1, -1, -1):
                above = self.open[i][0]
                if above == "p" and tag in ENDS_PARAGRAPH or above == tag and tag in ENDS_OWN_KIND:
                    self.close_from(i)
                    break
                if above not in INLINE:
                    break
        if tag not in EMPTY:
            names = [tag, *(w for k, v in attrs if k in ("class", "id", "role") for w in re.findall("[a-z]+", (v or "").lower()))]
            self.open.append((tag, tuple(names) if tag not in INLINE else ()))
            self.hidden += tag in HIDDEN
            self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.close_from(i)
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) * (self.links > 0)


def page_blocks(html: str | None) -> list[tuple[tuple[str, ...], str, float]]:
    """Blocks in page order.  A page that is cut off keeps its text up to there, without an unfinished tag or comment."""
    parser = Blocks()
    parser.feed(html or "")
    if re.match("<[a-zA-Z/!?]", parser.rawdata):
        parser.rawdata = ""
    parser.close()
    parser.end_block()
    return parser.found


@lru_cache(maxsize=200_000)
def _place(word: str, inputs: int) -> int:
    return crc32(word.encode("utf-8", "replace")) % inputs


def inputs_of(blocks: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    """One row for each block: names on its path, its words, and a few numbers."""
    out = np.zeros((len(blocks), PATH_INPUTS + WORD_INPUTS + NUMBERS), dtype=np.float32)
    for row, (path, text, linked) in zip(out, blocks):
        for name in path:
            row[_place(name, PATH_INPUTS)] = 1
        words = text.lower().split()
        places = np.bincount([_place(w, WORD_INPUTS) for w in words], minlength=WORD_INPUTS)
        row[PATH_INPUTS:-NUMBERS] = places / np.linalg.norm(places)
        row[-NUMBERS:] = np.log1p(len(words)) / 4, linked, text[-1] in ".!?…", "©" in text, 1
    return out


class Reader:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        wide = PATH_INPUTS + WORD_INPUTS + NUMBERS
        self.weights = {
            **{f"in{d}": rng.normal(0, 0.1, (wide, 4 * UNITS)).astype(np.float32) for d in "><"},
            **{f"own{d}": rng.normal(0, 0.2, (UNITS, 4 * UNITS)).astype(np.float32) for d in "><"},
            "out": rng.normal(0, 0.2, 2 * UNITS + 1).astype(np.float32),
        }

    @staticmethod
    def _turn(pages: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each page's rows backwards, its padding still at the end."""
        steps = np.arange(pages.shape[1])
        order = np.where(steps < sizes[:, None], sizes[:, None] - 1 - steps, steps)
        return np.take_along_axis(pages, order[:, :, None], axis=1)

    def _read(self, rows: np.ndarray, direction: str, learning: bool) -> tuple[np.ndarray, list]:
        fed = rows @ self.weights[f"in{direction}"]
        state = memory = np.zeros((len(rows), UNITS), dtype=np.float32)
        states, trace = [], []
        for step in range(rows.shape[1]):
            gates = fed[:, step] + state @ self.weights[f"own{direction}"]
            kept, let_in, shown = (1 / (1 + np.exp(-gates[:, k * UNITS:(k + 1) * UNITS])) for k in range(3))
            new = np.tanh(gates[:, 3 * UNITS:])
            before, previous = memory, state
            memory = kept * memory + let_in * new
            seen = np.tanh(memory)
            state = shown * seen
            states.append(state)
            if learning:
                trace.append((kept, let_in, shown, new, before, seen, previous))
        return np.stack(states, axis=1), trace

    def chances(self, pages: np.ndarray, sizes: np.ndarray, learning: bool = False) -> tuple[np.ndarray, tuple]:
        """The probability that each block is main text, and for learning how it came about."""
        ahead, first = self._read(pages, ">", learning)
        turned = self._turn(pages, sizes)
        back, second = self._read(turned, "<", learning)
        both = np.concatenate((ahead, self._turn(back, sizes), np.ones((*ahead.shape[:2], 1), dtype=np.float32)), axis=2)
        return 1 / (1 + np.exp(-(both @ self.weights["out"]))), (both, turned, first, second)

    def _learn(self, rows: np.ndarray, trace: list, slope: np.ndarray, direction: str) -> dict[str, np.ndarray]:
        own = self.weights[f"own{direction}"]
        gates_slope = np.zeros((*rows.shape[:2], 4 * UNITS), dtype=np.float32)
        own_slope = np.zeros_like(own)
        state_slope = memory_slope = np.zeros((len(rows), UNITS), dtype=np.float32)
        for step in range(rows.shape[1] - 1, -1, -1):
            kept, let_in, shown, new, before, seen, previous = trace[step]
            state_slope = state_slope + slope[:, step]
            memory_slope = memory_slope + state_slope * shown * (1 - seen * seen)
            gates_slope[:, step] = np.concatenate((
                memory_slope * before * kept * (1 - kept), memory_slope * new * let_in * (1 - let_in),
                state_slope * seen * shown * (1 - shown), memory_slope * let_in * (1 - new * new)), axis=1)
            own_slope += previous.T @ gates_slope[:, step]
            state_slope, memory_slope = gates_slope[:, step] @ own.T, memory_slope * kept
        wide = rows.shape[2]
        return {f"in{direction}": rows.reshape(-1, wide).T @ gates_slope.reshape(-1, 4 * UNITS), f"own{direction}": own_slope}

    def slopes(self, pages: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """How the log loss of the labels changes with each weight."""
        chances, (both, turned, first, second) = self.chances(pages, sizes, learning=True)
        inside = np.arange(pages.shape[1]) < sizes[:, None]
        error = np.where(inside, chances - labels, 0).astype(np.float32) / inside.sum()
        spread = error[:, :, None] * self.weights["out"][:-1]
        return {
            "out": np.einsum("pb,pbu->u", error, both),
            **self._learn(pages, first, spread[:, :, :UNITS], ">"),
            **self._learn(turned, second, self._turn(spread[:, :, UNITS:], sizes), "<"),
        }


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in pages])
    out = np.zeros((len(pages), max(1, sizes.max(initial=1)), *pages[0].shape[1:]), dtype=np.float32)
    for row, page in zip(out, pages):
        row[:len(page)] = page
    return out, sizes


#: Begins the text of main blocks in made-up pages; no block keeps it.
MAIN = "\x01"
MAIN_PLACES = ["article", "main", "div class=content", "div class=post-body", "div id=main-content", "div class=entry", "section class=story",
               "div role=main", "div class=article-text", "td class=text"]
#: Other parts of pages: their elements, and words that such parts use.
OTHER_PLACES = {
    ("nav", "ul class=menu", "div class=navbar", "div id=menu", "div class=breadcrumbs", "ul class=nav", "div role=navigation"): "home about contact products news shop login",
    ("header", "div class=header", "div id=top", "div class=masthead", "div role=banner"): "welcome home search the daily site",
    ("footer", "div class=footer", "div id=footer", "div class=copyright", "div role=contentinfo"): "© copyright all rights reserved privacy terms imprint",
    ("aside", "div class=sidebar", "div class=widget", "div class=related", "div id=right-column"): "related popular more latest posts archive tags read",
    ("div class=notice", "div class=cookie-banner", "div id=consent", "div class=alert", "div class=popup"): "cookies accept we use your consent privacy browser",
    ("div class=ad", "div class=advert", "div id=ads", "div class=sponsored", "div class=promo", "ins class=adsbygoogle"): "advertisement buy now offer sponsored free sale",
    ("form", "form class=newsletter", "div class=subscribe", "fieldset"): "email name submit subscribe newsletter search password",
    ("div class=comments", "section id=comments", "div class=comment-list", "ol class=commentlist", "div class=replies", "article class=comment"): "reply says comment great thanks agree posted",
    ("div class=share", "div class=social"): "share tweet facebook print email",
}


def made_up_page(pick: random.Random) -> str:
    """A page of invented words with the main blocks marked."""
    def words(least: int, most: int, usual: str = "") -> str:
        own = ["".join(pick.choice("bcdfglmnprst") + pick.choice("aeiouéü") for _ in range(pick.randrange(1, 5))) for _ in range(pick.randint(least, most))]
        return " ".join(pick.choice(usual.split()) if usual and pick.random() < 0.3 else w for w in own)

    def inside(place: str, body: str) -> str:
        return f"<{place}>{body}</{place.split()[0]}>"

    def other() -> str:
        places, usual = pick.choice(list(OTHER_PLACES.items()))
        kind = pick.random()
        if kind < 0.35:
            body = "<ul>" + "".join(f"<li><a href=/>{words(1, 4, usual)}</a></li>" for _ in range(pick.randint(1, 8))) + "</ul>"
        elif kind < 0.65:
            body = words(1, 25, usual) + pick.choice(["", ".", "<br>" + words(1, 9, usual)])
        else:
            body = "".join(f"<{tag}>{words(1, 50, usual)}{pick.choice(['', '.'])}</{tag}>" for tag in pick.choices(["p", "p", "div", "h3", "span"], k=pick.randint(1, 6)))
        return inside(pick.choice(places), body)

    def text() -> str:
        tag = pick.choice(["p"] * 12 + ["h2", "h3", "blockquote", "pre", "div", "li", "td", "figcaption"])
        body = f"<{tag}>{MAIN}{words(1, pick.choice([3, 15, 60, 120]))}{pick.choice(['.', '.', ''])}</{tag}>"
        return {"li": f"<ul>{body}</ul>", "td": f"<table><tr>{body}</tr></table>"}.get(tag, body)

    def as_list(body: str) -> str:
        """Main text may also be a list, a table row or one word again and again."""
        if pick.random() < 0.2:
            return re.sub(r"(?<=[a-zéü]) (?=[a-zéü])", f" {words(1, 1)} " * pick.choice([1, 5]), body)
        return re.sub(r"(?<=[a-zéü]) (?=[a-zéü])", pick.choice([" | ", " | ", ", ", "&&& ", "!! ", " 12 ", " © ", " - "]), body)

    lists = pick.random() < 0.3
    main = [f"<h1>{MAIN}{words(2, 12)}</h1>"] * (pick.random() < 0.8) + [
        as_list(text()) if lists and pick.random() < 0.7 else text() for _ in range(pick.choice([1, 3, 8, 14, 40]))]
    for _ in range(pick.choice([0, 0, 0, 1, 2])):
        main.insert(pick.randint(0, len(main)), other())
    page = inside(pick.choice(MAIN_PLACES) if pick.random() < 0.5 else "article", "".join(main)) if pick.random() < 0.93 else "".join(main)
    parts = [other() for _ in range(pick.randint(0, 4))] + [page] + [other() for _ in range(pick.randint(0, 4))]
    body = "".join(parts)
    for _ in range(pick.choice([0, 0, 1, 2])):
        body = inside(pick.choice(["div", "div class=wrapper", "div id=page", "div class=container", "section"]), body)
    return f"<html><head><title>{words(1, 9)}</title></head><body>{body}</body></html>"


@lru_cache(maxsize=1)
def trained_reader(pages: int = PAGES, epochs: int = EPOCHS, seed: int = 5) -> Reader:
    """Learns from made-up pages, by Adam's rule; the same weights every time."""
    pick, reader = random.Random(seed), Reader(seed)
    examples = []
    for _ in range(pages):
        blocks = page_blocks(made_up_page(pick))
        labels = np.array([text.startswith(MAIN) for _, text, _ in blocks], dtype=np.float32)
        examples.append((inputs_of([(path, text.lstrip(MAIN) or "-", linked) for path, text, linked in blocks]), labels))
    examples.sort(key=lambda e: len(e[1]))
    batches = [examples[i:i + BATCH] for i in range(0, len(examples), BATCH)]
    mean = {k: np.zeros_like(w) for k, w in reader.weights.items()}
    square = {k: np.zeros_like(w) for k, w in reader.weights.items()}
    step = 0
    for epoch in range(epochs):
        for batch in pick.sample(batches, len(batches)):
            step += 1
            rows, sizes = padded([r for r, _ in batch])
            slopes = reader.slopes(rows, sizes, padded([y for _, y in batch])[0])
            for k, slope in slopes.items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope * slope
                speed = 0.01 * (1 - epoch / (epochs + 1))
                reader.weights[k] -= speed * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return reader


def side_by_side(sizes: list[int]) -> Iterator[list[int]]:
    """Places of the pages with blocks, in groups of similar length that fit into memory together."""
    group: list[int] = []
    for i in sorted((i for i, n in enumerate(sizes) if n), key=lambda i: sizes[i]):
        if len(group) == SIDE_BY_SIDE or group and (len(group) + 1) * sizes[i] > BLOCKS_AT_ONCE:
            yield group
            group = []
        group.append(i)
    if group:
        yield group


def main_texts(pages: list[str | None], reader: Reader) -> list[str]:
    """The main blocks of each page, one a line."""
    blocks = [page_blocks(p) for p in pages]
    out = [""] * len(pages)
    for group in side_by_side([len(b) for b in blocks]):
        chances, _ = reader.chances(*padded([inputs_of(blocks[i]) for i in group]))
        for i, row in zip(group, chances):
            out[i] = "\n".join(text for (_, text, _), chance in zip(blocks[i], row) if chance > 0.5)
    return out


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text``: the main text of each page's ``html``, a line for each block.

    Other columns are ignored and repeated rows are read each.  Null and empty pages have empty text.
    Character references are decoded and white space inside a block is one space.
    """
    reader = trained_reader()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = main_texts(batch["html"].to_pylist(), reader)
            yield pa.RecordBatch.from_pydict({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})
    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages and its length."""
    return extract_text(read_table(spark, folder, "pages")).selectExpr("page_id", "url", "text", "cast(length(text) AS long) AS n_chars")
