"""Main text of web pages from a linear-chain conditional random field over their blocks.

A page is cut into leaf blocks: stretches of text between tags that start or end
a paragraph, heading, list item or other box. Features of a block are the tags,
classes and ids around it and the shape of its text. The model learns from
labelled example pages; Viterbi decoding labels all blocks of a page together.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html import unescape
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barledger.llm.crf import ChainModel, FeatureLists, fit
from barledger.llm.page_layouts import labelled_pages
from barledger.llm.words import blocks

#: So many that the numbers of unknown class names hardly ever meet those of learned ones.
FEATURES = 1 << 18

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^<>]*\Z""", re.S)
_NAMES = re.compile(r"""(?:\bclass|\bid|\brole)\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""", re.I)
_WORD = re.compile(r"[a-z]+")
#: Elements whose content is no text of the page.
_SKIPPED = frozenset("script style title textarea select noscript template iframe svg annotation annotation-xml object button head".split())
#: Of these, the ones that ``/>`` closes.
_SELF_CLOSING = frozenset("svg annotation annotation-xml".split())
#: Elements that do not interrupt a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr"
    # Formulas are part of the sentence around them.
    " math maction menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms"
    " mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_OPENING = {"p": frozenset(["p"]), "li": frozenset(["li"]), "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]), "tr": frozenset(["tr", "td", "th"])}


def _number(name: str) -> int:
    return zlib.crc32(name.encode()) % FEATURES


def page_blocks(html: str) -> list[tuple[str, list[int], bool]]:
    """(text, feature numbers, whether marked ``data-main``) of every block with text."""
    found: list[tuple[str, list[int], bool]] = []
    around: list[tuple[str, list[int], bool]] = []  # open boxes: tag, features, marked
    pieces: list[str] = []
    linked = in_link = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            size = len(text)
            shape = [
                f"size {min(size.bit_length(), 12)}",
                f"end {text[-1] in '.!?'}",
                f"links {min(4 * linked // size, 4)}",
                f"sign {'©' in text}",
                f"tag {around[-1][0] if around else ''}",
                "any",
            ]
            near = dict.fromkeys(f for _, features, _ in around for f in features)
            numbers = [*map(_number, shape), *near]
            found.append((text, numbers, any(marked for _, _, marked in around)))
        linked = 0

    at = 0
    while True:
        tag = _TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            pieces.append(text)
            if in_link:
                linked += len(text)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _SKIPPED:
            if not tag[1] and not (name in _SELF_CLOSING and tag[3].endswith("/")):
                # Up to the end tag. A head may lack one; it ends where the body begins.
                stop = r"</head\b[^>]*>|(?=<body\b)" if name == "head" else rf"</{re.escape(name)}\b[^>]*>"
                end = re.compile(stop, re.I).search(html, at)
                at = end.end() if end else at if name == "head" else len(html)
        elif name in _INLINE:
            if name == "a":
                in_link = not tag[1]
            elif name in ("br", "mtd", "mspace"):
                pieces.append(" ")
        else:
            close_block()
            if tag[1]:
                if any(t == name for t, _, _ in around):
                    while around.pop()[0] != name:
                        pass
            elif name not in _EMPTY:
                closes = _CLOSED_BY_OPENING.get(name, frozenset(["p"]))
                while around and around[-1][0] in closes:
                    around.pop()
                names = [w for m in _NAMES.findall(tag[3]) for w in _WORD.findall(m.lower())]
                around.append((name, [_number(f"in {w}") for w in (name, *names)], "data-main" in tag[3]))
            in_link = 0
    close_block()
    return found


def _arrays(pages: list[list[tuple[str, list[int], bool]]]) -> tuple[FeatureLists, np.ndarray]:
    """Feature numbers of all blocks, and the first block of every page that has any."""
    lists = [numbers for page in pages for _, numbers, _ in page]
    bounds = np.cumsum([0, *map(len, lists)])
    features = FeatureLists(np.fromiter(chain.from_iterable(lists), np.int64, bounds[-1]), bounds)
    sizes = np.array([len(page) for page in pages if page], np.int64)
    return features, np.cumsum(sizes) - sizes


def fit_page_model() -> ChainModel:
    """Fit on the labelled example pages."""
    pages = [page_blocks(html) for html in labelled_pages()]
    features, starts = _arrays(pages)
    return fit(features, starts, np.array([marked for page in pages for _, _, marked in page]), FEATURES, rounds=150, rate=0.1)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars.

    White space inside a block becomes one space; blocks are joined by an empty
    line. A page without main text, or with null html, has an empty text. Other
    columns are ignored; an empty table gives an empty result.
    """
    shared = pages.sparkSession.sparkContext.broadcast(fit_page_model())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "html"):
            found = [page_blocks(html or "") for html in batch.column("html").to_pylist()]
            main = iter(shared.value.best_path(*_arrays(found)).tolist())
            texts = ["\n\n".join([text for text, _, _ in page if next(main)]) for page in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), batch.column("url").cast(pa.string()), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
