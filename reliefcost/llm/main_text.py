"""The main text of web pages, by a conditional random field over their text blocks.

A page is read as a sequence of leaf blocks: runs of text between block-level
tags, each with the tags, classes and ids around it.  A linear-chain conditional
random field with two states (main text or not) weighs these and the block's own
text, and Viterbi's algorithm finds the best sequence.  It is trained here, on
labelled pages that :func:`labelled_pages` puts together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html import unescape
from random import Random
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tags inside a block of text; all others begin or end one.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is never read; those in FOREIGN may close themselves, as in ``<svg/>``.
UNREAD = set("script style noscript template svg math textarea title iframe object select".split())
FOREIGN = {"svg", "math"}
#: Without an end tag these run to the end of the page; of others only the tag is left out.
CODE = {"script", "style"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of this kind ends where one of the others begins.
ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Elements inside each other; deeper ones count as siblings, as in browsers.
MOST_DEEP = 512
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTES = re.compile(r"""(?:[^'">]++|"[^"]*+"|'[^']*+')*+>""")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_LABEL = "data-main"


@dataclass
class Block:
    """Text with references decoded and white space made single, and what stands around it."""

    text: str
    around: tuple[str, ...]
    linked: int
    main: bool


class _Tag(NamedTuple):
    """A tag, or other markup without a name, from ``start`` to ``end``."""

    start: int
    end: int
    name: str = ""
    closes: bool = False
    attributes: str = ""


def page_tags(html: str) -> Iterator[_Tag]:
    """The page's markup in order; a ``<`` that begins none is text.

    What is looked for once in vain up to the end of the page is not looked
    for again, so that broken markup takes no longer than other markup.
    """
    at, quotes, unended = 0, True, set()
    while (start := html.find("<", at)) >= 0 and (close := html.find(">", start)) >= 0:
        tag = _TAG.match(html, start)
        if html.startswith("<!--", start):
            close = html.find("-->", start + 4)
            at = len(html) if close < 0 else close + 3
            yield _Tag(start, at)
        elif tag:
            name = tag[2].lower()
            whole = _ATTRIBUTES.match(html, tag.end()) if quotes else None
            quotes = whole is not None  # after a quote that never ends, quotes hide no more tags
            at = whole.end() if whole else close + 1
            attributes = html[tag.end() : at - 1]
            hidden = name in UNREAD and not tag[1] and not (name in FOREIGN and attributes.endswith("/"))
            if hidden and name not in unended:
                end = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.IGNORECASE).search(html, at)
                if end:
                    at = end.end()
                elif name in CODE:
                    at = len(html)
                else:
                    unended.add(name)
            yield _Tag(start, at, "" if name in UNREAD else name, bool(tag[1]), attributes)
        elif html[start + 1] in "!?/":
            at = close + 1
            yield _Tag(start, at)
        else:
            at = start + 1


class _Open(NamedTuple):
    """An open element: its tag, the names of it and all elements around it, and whether one of them is main."""

    tag: str
    around: tuple[str, ...]
    main: bool


def page_blocks(html: str | None) -> list[Block]:
    """The leaf blocks of a page in order; broken markup is read as far as it goes."""
    blocks: list[Block] = []
    stack: list[_Open] = [_Open("", (), False)]
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    linked, link_depth = 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split()) if pieces else ""
        if text:
            inner = stack[-1]
            blocks.append(Block(text, inner.around + ((f"in:{inner.tag}",) if inner.tag else ()), linked, inner.main))
        pieces.clear()
        linked = 0

    def leave() -> None:
        opened[stack.pop().tag] -= 1

    html, at = html or "", 0
    for token in page_tags(html):
        if token.start > at:
            pieces.append(html[at : token.start])
            linked += (token.start - at) * (link_depth > 0)
        at, tag = token.end, token.name
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                link_depth = 0 if token.closes else 1
            if tag == "br":
                pieces.append(" ")
            continue
        close_block()
        link_depth = 0
        if token.closes:
            if opened[tag] > 0:
                while stack[-1].tag != tag:
                    leave()
                leave()
        elif tag not in VOID:
            ended = ENDED_BY.get(stack[-1].tag, ())
            if ended is None or tag in ended or len(stack) > MOST_DEEP:
                leave()
            names = [w for found in _NAMED.findall(token.attributes) for w in re.findall(r"[a-z]+", "".join(found).lower())]
            around = stack[-1].around
            new = dict.fromkeys(n for n in (f"<{tag}>", *(f".{n}" for n in names)) if n not in around)
            stack.append(_Open(tag, (*around, *new) if new else around, stack[-1].main or _LABEL in token.attributes))
            opened[tag] += 1
    pieces.append(html[at:])
    close_block()
    return blocks


def block_features(blocks: Sequence[Block]) -> list[list[str]]:
    """Names of what holds for each block: what is around it, and the look of its text."""
    rows = []
    for i, block in enumerate(blocks):
        words = block.text.count(" ") + 1
        rows.append([
            "any", *block.around, f"words:{min(words.bit_length(), 6)}",
            f"linked:{min(3, 4 * block.linked // max(len(block.text), 1))}",
            "stops" if block.text[-1] in ".!?:;\"'" else "open",
            *(["first"] if i == 0 else []), *(["last"] if i == len(blocks) - 1 else []),
            *(["rights"] if "©" in block.text else []),
        ])
    return rows


@dataclass
class BlockModel:
    """How much each feature speaks for main text, and each change of state (from other or main, to other or main)."""

    features: dict[str, float] = field(default_factory=dict)
    moves: tuple[tuple[float, float], tuple[float, float]] = ((0.0, 0.0), (0.0, 0.0))

    def main_blocks(self, blocks: Sequence[Block]) -> list[bool]:
        """Viterbi's best sequence of states; on a tie a block is not main."""
        other, main, back = 0.0, 0.0, []
        for i, row in enumerate(block_features(blocks)):
            score = sum(self.features.get(name, 0.0) for name in row)
            if i == 0:
                main = score
                continue
            (oo, om), (mo, mm) = self.moves
            back.append((main + mo > other + oo, main + mm > other + om))
            other, main = max(other + oo, main + mo), max(other + om, main + mm) + score
        states = [main > other] if blocks else []
        for from_other, from_main in reversed(back):
            states.append(from_main if states[-1] else from_other)
        return states[::-1]

    def main_text(self, html: str | None) -> str:
        """The main blocks, one on each line."""
        blocks = page_blocks(html)
        return "\n".join(b.text for b, main in zip(blocks, self.main_blocks(blocks), strict=True) if main)


def fit_blocks(pages: Sequence[str], steps: int = 250, decay: float = 0.003) -> BlockModel:
    """Trains on pages whose main elements have the attribute ``data-main``: gradient ascent on the labels' likelihood."""
    read = [page_blocks(page) for page in pages]
    rows = [block_features(blocks) for blocks in read]
    names = {name: i for i, name in enumerate(dict.fromkeys(n for page in rows for row in page for n in row))}
    length = max(map(len, read))
    given = np.zeros((len(read), length, len(names)))
    truth = np.zeros((len(read), length), dtype=int)
    there = np.arange(length) < np.array([len(b) for b in read])[:, None]
    for p, (blocks, page) in enumerate(zip(read, rows, strict=True)):
        for b, (block, row) in enumerate(zip(blocks, page, strict=True)):
            given[p, b, [names[n] for n in row]] = 1
            truth[p, b] = block.main
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    square_w, square_m = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    pairs = there[:, 1:]
    for _ in range(steps):
        score = np.stack([np.zeros_like(truth, dtype=float), given @ weights], axis=2)
        score[~there] = 0
        move = np.where(there[:, :, None, None], moves, 0.0)
        ahead, behind = score.copy(), np.zeros_like(score)
        for b in range(1, length):
            ahead[:, b] += np.logaddexp.reduce(ahead[:, b - 1, :, None] + move[:, b], axis=1)
        for b in range(length - 2, -1, -1):
            behind[:, b] = np.logaddexp.reduce(move[:, b + 1] + (score[:, b + 1] + behind[:, b + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        main = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None])
        both = np.exp(ahead[:, :-1, :, None] + move[:, 1:] + (score + behind)[:, 1:, None, :] - total[:, None, None, None])
        slope_w = np.einsum("pb,pbf->f", (truth - main) * there, given) - decay * len(read) * weights
        seen = np.zeros((2, 2))
        np.add.at(seen, (truth[:, :-1][pairs], truth[:, 1:][pairs]), 1)
        slope_m = seen - both[pairs].sum(axis=0) - decay * len(read) * moves
        square_w += slope_w**2
        square_m += slope_m**2
        weights += 0.5 * slope_w / np.sqrt(square_w)
        moves += 0.5 * slope_m / np.sqrt(square_m)
    return BlockModel(dict(zip(names, weights.tolist(), strict=True)), tuple(map(tuple, moves.tolist())))


# Parts of made-up pages for training. {t} is a few words, {s} a sentence, {l} a list of links.
BEFORE = """
<header><a href="/">{t}</a></header>|<header class="site-header"><h2>{t}</h2><p>{s}</p></header>|<div id="header"><h1>{t}</h1></div>|<div class="masthead">{t}</div>
<nav><ul>{l}</ul></nav>|<div class="menu"><ul>{l}</ul></div>|<ul class="navigation">{l}</ul>|<div id="nav" role="navigation">{l}</div>|<div class="breadcrumb"><a href="/">{t}</a> {t}</div>
<div class="ad">{s}</div>|<div class="ads banner">{t}</div>|<div class="advert">{s} {s}</div>|<div class="advertisement"><p>{s}</p></div>|<div class="sponsored promo"><p>{s}</p></div>|<ins class="adsbygoogle">{s}</ins>
<div class="cookie-notice"><p>{s}</p><button>{t}</button></div>|<div class="notice">{s}</div>|<div id="cookie-banner" role="dialog">{s} {s}</div>|<div class="alert consent"><p>{s}</p></div>|<div class="popup modal">{s}</div>
<form class="search"><input name="q"><button>{t}</button></form>|<form action="/login"><p>{s}</p><label>{t}</label><input></form>
""".strip().splitlines()
AFTER = """
<aside><h3>{t}</h3><ul>{l}</ul></aside>|<div class="sidebar"><h3>{t}</h3><p>{s} {s}</p></div>|<aside class="widget"><p>{s}</p></aside>|<div id="sidebar">{s}</div>|<div class="related"><h4>{t}</h4><ul>{l}</ul></div>
<section class="comments"><h3>{t}</h3><p>{s} {s}</p><p>{s}</p></section>|<div id="comments"><div class="comment"><p>{s}</p></div><div class="comment"><p>{s} {s} {s}</p></div></div>|<ol class="comment-list"><li><p>{s} {s}</p></li><li><p>{s}</p></li></ol>|<div class="comment reply"><b>{t}</b><p>{s}</p></div>
<form class="newsletter subscribe"><p>{s}</p><input><button>{t}</button></form>|<form><label>{t}</label><p>{s}</p></form>|<div class="share social"><ul>{l}</ul></div>
<footer>&copy; {t} &middot; {s}</footer>|<footer><p>{s}</p><ul>{l}</ul></footer>|<div id="footer"><p>&copy; {t}</p></div>|<div class="footer copyright">{s}</div>|<footer>{s} {s}</footer>
""".strip().splitlines()
AROUND_MAIN = "<article>|<article class='post'>|<main>|<main><article>|<div id='content'>|<div class='content'>|<div class='post-body'>|<div class='entry-content'>|<section class='story'>|<div class='article-body'>|<div role='main'>|<div>|<div id='main'>|<td class='text'>".split("|")
MAIN = "<p data-main>{s} {s} {s} {s}</p>|<p data-main>{s} {s}</p>|<p data-main>{s}</p>|<p data-main>{t}.</p>|<p data-main><b>{s}<br><p data-main>{s} {s}</p>|<h2 data-main>{t}</h2>|<ul><li data-main>{s}</li><li data-main>{t}</li></ul>|<blockquote data-main>{s}</blockquote>|<p data-main>{s} <a href='/x'>{t}</a> {s}</p>|<pre data-main>{s}</pre>|<table><tr><td data-main>{t}</td><td data-main>{s}</td></tr></table>|<div data-main>{s} {s}</div>|<p data-main>{t}</p>".split("|")


def labelled_pages(count: int = 300, seed: int = 1) -> list[str]:
    """Made-up pages of many layouts with their main elements marked; other parts also stand inside the main element."""
    random = Random(seed)

    def filled(part: str) -> str:
        def text(found: re.Match[str]) -> str:
            def words(least: int, most: int) -> str:
                return " ".join("".join(random.choices("aeioulnrst", k=random.randint(2, 9))) for _ in range(random.randint(least, most)))

            if found[1] == "l":
                return "".join(f"<li><a href='/{i}'>{words(1, 3)}</a></li>" for i in range(random.randint(1, 5)))
            return words(1, 5) if found[1] == "t" else words(3, 25).capitalize() + "."

        return re.sub(r"\{(\w)\}", text, part)

    def some(rows: list[str], share: float) -> list[str]:
        return [random.choice(row.split("|")) for row in rows if random.random() < share]

    pages = []
    for _ in range(count):
        main = random.choices(MAIN, weights=[6, 6, 6, 3, 2] + [1] * (len(MAIN) - 5), k=random.randint(1, 9))
        if random.random() < 0.8:
            main.insert(0, "<h1 data-main>{t}</h1>")
        for other in some(BEFORE[2:] + AFTER[:3], 0.1):
            main.insert(random.randint(1, len(main)), other)
        around = random.choice(AROUND_MAIN)
        ends = "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", around)))
        share = random.choice((0.0, 0.3, 0.6, 0.6))
        body = some(BEFORE, share) + [around, *main, ends] + some(AFTER, share)
        pages.append("<html><body>" + "".join(map(filled, body)) + "</body></html>")
    return pages


def extract_main_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """``pages`` with the main text of ``html`` in the column ``text`` (replaced if it exists); empty if there is none."""
    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([model.main_text(html) for html in batch], dtype=object)

    return pages.withColumn("text", main_text("html"))
