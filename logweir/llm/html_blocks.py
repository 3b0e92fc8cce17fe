"""Parse HTML into leaf blocks: text segments between block-level tags, annotated with context from their ancestors."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# Standard HTML elements, grouped by how their text is handled.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer form menu nav".split())
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords commonly found in class, id and role attributes.
BOILERPLATE_HINTS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply
    respond responses search share side sidebar signup social sponsor sponsored subscribe toolbar topbar trending
    widget""".split()
)
ARTICLE_HINTS = frozenset("article entry post story".split())
MAIN_HINTS = frozenset("content main".split())

# Matches a hint with an optional position prefix and container suffix, e.g. mainnav or commentlist.
_COMPOUND_HINT_PATTERN = re.compile(
    "(?:bottom|global|left|main|page|reader|right|site|sub|top|user)?"
    f"({'|'.join(sorted(BOILERPLATE_HINTS | ARTICLE_HINTS | MAIN_HINTS | {'header'}))})"
    "(?:area|bar|block|body|box|container|item|links|list|section|slot|text|unit|wrap|wrapper)?"
)
# Ignore names that describe page state or topic (has-sidebar, comments-open) and auto-generated names (x3ad9).
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|is|no|tag|with)[-_]\S*|\S*[-_](?:closed|disabled|enabled|free|open)(?!\S))"
    r"|\b\w*\d[A-Za-z]\w*"
)
# English headings that introduce comments or related links after an article.
_POST_ARTICLE_PATTERN = re.compile(
    r"(\d+ |readers?'? |user )?(comments?|replies|responses)( \(\d+\))?:?|leave a (comment|reply)"
    r"|related( articles| posts| stories)?|you (may|might) (also )?like",
    re.IGNORECASE,
)
_HINT_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Unterminated markup extends to the end of the page, as in a browser. No match fails late, so parsing is linear-time.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)[\s>].*?(?:</(?P=raw)\b[^>]*>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Truncates long numeric references: eight digits is already out of range, and int() rejects thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Zone(IntEnum):
    """Page region inferred from markup, ordered from boilerplate (``FURNITURE``) to article content."""

    FURNITURE = 0
    HEADER = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


class Block(NamedTuple):
    """A leaf block. ``tag`` is its nearest block-level ancestor.

    ``in_densest`` is true if the block is inside the element with the most body text.
    """

    text: str
    tag: str
    ancestors: frozenset[str]
    zone: Zone
    link_share: float
    in_densest: bool = False


@dataclass(eq=False)
class _Element:
    tag: str
    ancestors: frozenset[str]
    zone: Zone
    outer_block: "_Element | None"
    first_block: int
    attributes: str = ""
    # Start offsets of the nearest article element and of the element that caused this one to be marked as boilerplate.
    article: int | None = None
    blamed: int | None = None
    end_block: int | None = None

    @property
    def block(self) -> "_Element":
        return self if self.tag in BLOCK_TAGS else self.outer_block


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = (
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _extract_hints(attributes: dict[str, str]) -> set[str]:
    names = [
        attributes[name]
        for name in ("class", "id", "itemprop", "role")
        if name in attributes
    ]
    # Skip multi-word labels, which are prose and may be the article's title.
    if (label := attributes.get("aria-label", "")).isalpha():
        names.append(label)
    words = map(
        str.lower,
        _HINT_WORD_PATTERN.findall(_IGNORED_NAME_PATTERN.sub("", " ".join(names))),
    )
    return {match[1] for match in map(_COMPOUND_HINT_PATTERN.fullmatch, words) if match}


def _classify_zone(tag: str, raw_attributes: str, parent_zone: Zone) -> Zone:
    hints = set()
    if raw_attributes and tag not in ("html", "body"):
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if _is_hidden(attributes):
            return Zone.FURNITURE
        hints = _extract_hints(attributes)
    if tag == "main":
        return Zone.ARTICLE if hints & ARTICLE_HINTS else max(parent_zone, Zone.MAIN)
    if tag in BOILERPLATE_TAGS or hints & BOILERPLATE_HINTS:
        return Zone.FURNITURE
    if parent_zone < Zone.UNMARKED:
        return parent_zone
    if tag == "header" or ("header" in hints and tag not in HEADINGS):
        return (
            Zone.HEADER
            if parent_zone > Zone.UNMARKED or hints & ARTICLE_HINTS
            else Zone.FURNITURE
        )
    if tag == "article" or hints & ARTICLE_HINTS:
        return Zone.ARTICLE
    return max(parent_zone, Zone.MAIN) if hints & MAIN_HINTS else parent_zone


class _BlockParser:
    def __init__(self, html: str, wrapper_offset: int | None = None):
        """Parse a full page, skipping zone classification for the element that starts at ``wrapper_offset``."""
        self.blocks: list[Block] = []
        self._elements: list[_Element] = []
        self._open = [_Element("html", frozenset(), Zone.UNMARKED, None, 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holder: _Element | None = None
        self._linked = 0
        self._is_after_break = False
        self._is_titled = False
        self._wrapper = wrapper_offset
        self._read(html)
        self._demote_other_articles()

    def _read(self, html: str) -> None:
        offset = 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[offset : match.start()])
            offset = match.end()
            if match["end"]:
                self._close(match["tag"].lower())
            elif match["tag"]:
                self._begin(match["tag"].lower(), match["attributes"], match.start())
        self._add_text(html[offset:])
        self._end_block()

    def _begin(self, tag: str, attributes: str, offset: int) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                current_tag := self._open[-1].block.tag
            ) == "p" or current_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(current_tag)
        if tag == "br":
            if self._is_after_break:
                self._end_block()
            self._pieces.append(" ")
            self._is_after_break = True
        if tag in VOID_TAGS or (tag in IGNORED_TAGS and attributes.endswith("/")):
            return
        parent = self._open[-1]
        is_tracked = tag in BLOCK_TAGS or tag in IGNORED_TAGS or tag == "a"
        ancestors = parent.ancestors | {tag} if is_tracked else parent.ancestors
        zone = (
            parent.zone
            if offset == self._wrapper
            else _classify_zone(tag, attributes, parent.zone)
        )
        article = offset if tag == "article" else parent.article
        boilerplate = offset if zone == Zone.FURNITURE != parent.zone else parent.blamed
        self._open.append(
            _Element(
                tag,
                ancestors,
                zone,
                parent.block,
                len(self.blocks),
                attributes,
                article,
                boilerplate,
            )
        )
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        closes_blocks = tag in BLOCK_TAGS or tag in IGNORED_TAGS
        while self._open_tags[tag] and (
            closes_blocks or self._open[-1].tag not in BLOCK_TAGS
        ):
            closed = self._open.pop()
            closed.end_block = len(self.blocks)
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if not text or not element.ancestors.isdisjoint(IGNORED_TAGS):
            return
        # Drop inline boilerplate. Links and highlighted code are exempt: they use classes like "related" and "comment".
        if (
            element.zone == Zone.FURNITURE != element.block.zone
            and element.ancestors.isdisjoint(("a", "pre"))
        ):
            return
        if "&" in text:
            text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._pieces.append(text)
        if not text.isspace():
            self._is_after_break = False
            self._holder = element if self._holder in (None, element) else element.block
            self._linked += len(text.strip()) if "a" in element.ancestors else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._holder.block
            link_chars = min(self._linked, len(text))
            if element.tag == "h1":
                self._is_titled |= element.zone != Zone.FURNITURE
            elif (
                self._is_titled
                and element.tag in HEADINGS
                and _POST_ARTICLE_PATTERN.fullmatch(text)
            ):
                element.zone = element.outer_block.zone = Zone.FURNITURE
            zone = min(self._holder.zone, element.zone)
            self.blocks.append(
                Block(
                    text, element.tag, element.ancestors, zone, link_chars / len(text)
                )
            )
            self._elements.append(element)
        self._pieces, self._holder, self._linked = [], None, 0

    def _demote_other_articles(self) -> None:
        """Find the longest article element with an h1 and mark all others (teasers, comments) as boilerplate."""
        lengths, titled_articles = Counter(), set()
        for block, element in zip(self.blocks, self._elements):
            if element.article is not None and block.tag == "h1":
                titled_articles.add(element.article)
            elif block.zone == Zone.ARTICLE and block.tag not in HEADINGS:
                lengths[element.article] += len(block.text)
        main_article = max(
            (article for article in lengths if article in titled_articles),
            key=lengths.get,
            default=None,
        )
        for index, element in enumerate(self._elements):
            if main_article is not None and element.article not in (None, main_article):
                self.blocks[index] = self.blocks[index]._replace(zone=Zone.FURNITURE)

    def _running_text(self) -> Counter[_Element]:
        """Count body text characters in each element's children, excluding links, headers and boilerplate."""
        lengths = Counter()
        for block, element in zip(self.blocks, self._elements):
            if block.zone >= Zone.UNMARKED:
                lengths[element.outer_block or element] += len(block.text) * (
                    1 - block.link_share
                )
        return lengths

    def _runs(self, elements: Iterable[_Element]) -> list[list[_Element]]:
        """Group consecutive siblings with the same tag and attributes, such as sections or content split by an ad."""
        runs, latest_runs = [], {}
        for element in elements:
            key = element.outer_block, element.tag, element.attributes
            if key not in latest_runs or not self._continues(
                latest_runs[key][-1], element
            ):
                latest_runs[key] = []
                runs.append(latest_runs[key])
            latest_runs[key].append(element)
        return runs

    def _continues(self, previous: _Element, current: _Element) -> bool:
        gap = range(previous.end_block, current.first_block)
        is_nested_gap = bool(gap) and current.outer_block.tag not in ("html", "body")
        is_adjacent = all(self.blocks[index].zone == Zone.FURNITURE for index in gap)
        return is_adjacent and (is_nested_gap or current.tag == "section")

    def densest(self) -> slice:
        """Return the slice of blocks for the element whose children contain the most body text.

        Containing the title doubles an element's score. A run of siblings is scored as one element, and a single-block
        element contributes to its parent's score.
        """
        title_index = next(
            (index for index, block in enumerate(self.blocks) if block.tag == "h1"), -1
        )
        block_indices = range(len(self.blocks))
        scores = Counter()
        lengths = self._running_text()
        for run in self._runs(lengths):
            first = run[0]
            last = run[-1]
            length = sum(map(lengths.get, run))
            while (
                len(span := block_indices[first.first_block : last.end_block]) < 2
                and first.outer_block
            ):
                first = last = first.outer_block
            scores[span] += 2 * length if title_index in span else length
        best_span = max(scores, key=scores.get, default=range(0))
        return slice(best_span.start, best_span.stop)

    def page_wrapper(self) -> int | None:
        """Return the start offset of a page wrapper misclassified as boilerplate, or None.

        The wrapper must contain the title and most paragraphs, with no main or article content outside it.
        """
        paragraph_counts = Counter()
        for block, element in zip(self.blocks, self._elements):
            if block.zone > Zone.UNMARKED:
                return None
            paragraph_counts[element.blamed] += block.tag == "p"
        offsets = (
            element.blamed
            for block, element in zip(self.blocks, self._elements)
            if block.tag == "h1"
        )
        return next(
            (
                offset
                for offset in offsets
                if 2 * paragraph_counts[offset] > max(paragraph_counts.total(), 2)
            ),
            None,
        )


def leaf_blocks(html: str) -> list[Block]:
    """Return the page's leaf blocks in document order, with character references decoded and whitespace collapsed.

    A single ``<br>`` counts as whitespace, and two in a row end the block. Scripts, styles, comments, form controls
    and inline boilerplate are skipped. Unclosed tags and duplicate end tags are tolerated.
    """
    parser = _BlockParser(html)
    if (wrapper_offset := parser.page_wrapper()) is not None:
        parser = _BlockParser(html, wrapper_offset)
    blocks = parser.blocks
    densest_span = parser.densest()
    blocks[densest_span] = [
        block._replace(in_densest=True) for block in blocks[densest_span]
    ]
    return blocks
