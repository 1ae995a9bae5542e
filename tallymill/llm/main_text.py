"""Extract the main text of web pages using line-block text density.

Markup is stripped so that each block element becomes a line and layout elements between blocks
become blank lines. Line breaks come from tags rather than source newlines, so minified pages work
too. Text lengths are then summed over a sliding window of lines. The sum rises sharply where an
article begins and drops to zero where it ends, and the lines in between are kept.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallymill.llm.arrays import find_true_runs
from tallymill.llm.rows import map_texts, valid_text

# HTML tags grouped by role.
_LAYOUT_TAGS = frozenset(
    "article aside body center div footer form header html main nav section".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _LAYOUT_TAGS
    | _HEADING_TAGS
    | frozenset(
        "address blockquote caption dd details dialog dl dt fieldset figcaption figure hr li menu ol p "
        "pre summary table td th tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)

# Words in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
             (?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
           | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*)
             (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as "has-sidebar" or "tag-ads" describe the article, not boilerplate.
_MODIFIER_CLASSES = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
# Numeric references this long are invalid code points and can exceed Python's int conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{64,};?")


class Line(NamedTuple):
    """A block's text, its length excluding links, and the number of preceding blank lines.

    ``scope`` is 2 inside an element marked as the article, 1 inside the main content, otherwise 0.
    """

    text: str
    length: int
    blanks: int
    scope: int


class _Element(NamedTuple):
    """An open element and its classification, including state inherited from its ancestors."""

    tag: str = ""
    scope: int = 0
    is_furniture: bool = False
    is_header: bool = False


def extract_main_text(
    pages: DataFrame, window: int = 2, min_peak_chars: int = 80
) -> DataFrame:
    """Add ``text``, the article extracted from ``html``. See ``main_text`` for the parameters.

    Null, empty and boilerplate-only pages produce an empty string. Malformed markup is parsed much
    as a browser would, in linear time. Rows are processed independently, without a shuffle.
    """
    if window < 1:
        raise ValueError("the window must hold at least one line")
    text = map_texts(
        valid_text("html"),
        lambda chunk: [main_text(page, window, min_peak_chars) for page in chunk],
        "string",
    )
    return pages.withColumn("text", text)


def main_text(page: str, window: int = 2, min_peak_chars: int = 80) -> str:
    """Return a page's article blocks in order, one per line, with whitespace collapsed.

    A candidate span is a run where the rolling sum over ``window`` lines is nonzero. It is kept if
    the sum reaches ``min_peak_chars``, or the page's maximum if that is lower. If the markup
    identifies the article, only that region is searched. Otherwise a span must also have at least
    a third as much text as the largest one, which filters out unlabelled comments and sidebars.
    """
    lines = _HtmlLineParser().read(page)
    scope = _select_article_scope(lines)
    texts, lengths = [], []
    for line in lines:
        if line.scope >= scope:
            n_blanks = 0 if scope else min(line.blanks, window)
            texts += [""] * n_blanks + [line.text]
            lengths += [0] * n_blanks + [line.length]
    if not any(lengths):
        return ""

    window_sums = np.convolve(lengths, np.ones(window, np.int64))
    threshold = min(min_peak_chars, window_sums.max())
    spans = [
        slice(start, end - window + 1)
        for start, end in zip(*find_true_runs(window_sums > 0))
        if window_sums[start:end].max() >= threshold
    ]
    min_length = 0 if scope else max(sum(lengths[span]) for span in spans) / 3
    sections = (texts[span] for span in spans if sum(lengths[span]) >= min_length)
    return "\n".join(text for section in sections for text in section if text)


def _select_article_scope(lines: list[Line]) -> int:
    """Return the narrowest scope with over 10% of the text; smaller ones are likely teasers."""
    total = sum(line.length for line in lines)
    for scope in (2, 1):
        if 10 * sum(line.length for line in lines if line.scope >= scope) > total:
            return scope
    return 0


class _HtmlLineParser:
    """Parses one page into lines of text, stripping markup and boilerplate elements."""

    def __init__(self):
        self._lines: list[Line] = []
        self._stack = [_Element()]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._length = self._blanks = 0

    def read(self, page: str) -> list[Line]:
        position = 1 if page.startswith("\ufeff") else 0
        for markup in _MARKUP.finditer(page):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            if markup["closes"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._open(markup["tag"].lower(), markup["attributes"])
        self._add_text(page[position:])
        self._end_line()
        return self._lines

    def _add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not text or element.is_furniture:
            return
        in_header_or_link = element.is_header or self._n_open["a"]
        is_content = not in_header_or_link or any(
            self._n_open[tag] for tag in _HEADING_TAGS
        )
        if is_content or not element.is_header:
            text = html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
            self._pieces.append(text)
            self._length += len(text.strip()) if is_content else 0

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_line()
        if tag in _BLOCK_TAGS and self._n_open["p"]:
            self._close("p")
        if (
            tag == "a"
            or tag in ("li", "dd", "dt", "td", "th")
            and self._stack[-1].tag == tag
        ):
            self._close(tag)
        if (
            tag in _VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        element = _classify_element(tag, attributes, self._stack[-1])
        self._stack.append(element)
        self._n_open[tag] += 1
        self._blanks += tag in _LAYOUT_TAGS and not element.is_furniture

    def _close(self, tag: str) -> None:
        emitted_line = tag in _BLOCK_TAGS and self._end_line()
        while self._n_open[tag]:
            element = self._stack.pop()
            self._n_open[element.tag] -= 1
            if element.tag == tag:
                self._blanks += (
                    tag in _LAYOUT_TAGS
                    and not element.is_furniture
                    and not emitted_line
                )
                break

    def _end_line(self) -> bool:
        """Flush the buffered text and return whether a line was emitted.

        A layout element that directly contains the text acts as a paragraph and adds no blank line.
        """
        text = " ".join("".join(self._pieces).split())
        element = self._stack[-1]
        if text:
            n_blanks = max(0, self._blanks - (element.tag in _LAYOUT_TAGS))
            self._lines.append(
                Line(text, min(self._length, len(text)), n_blanks, element.scope)
            )
            self._blanks = 0
        self._pieces, self._length = [], 0
        return bool(text)


def _classify_element(tag: str, attributes: str, parent: _Element) -> _Element:
    """Classify an element by its tag, attributes and parent."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    if tag in ("html", "body"):
        return _Element(tag)
    if tag == "main" or attrs.get("role") == "main":
        return _Element(tag, scope=max(parent.scope, 1))
    labels = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    tokens = (
        set(re.findall("[a-z]+", _MODIFIER_CLASSES.sub("", labels))) if attrs else set()
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or not tokens.isdisjoint(_BOILERPLATE_NAMES)
    )
    # Drop the page header entirely, but keep the headings in the article's own header.
    is_header = tag == "header" or "header" in tokens
    is_article = tag == "article" or attrs.get("itemprop") == "articlebody"
    return _Element(
        tag,
        scope=2 if is_article else parent.scope,
        is_furniture=parent.is_furniture
        or is_boilerplate
        or (is_header and not parent.scope),
        is_header=parent.is_header or is_header,
    )
