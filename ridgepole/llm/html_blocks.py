"""Split an HTML page into text blocks with features derived from the markup."""

import re
from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass
from html import unescape

from ridgepole.llm.html_hints import (
    ADVERT_LABEL,
    COOKIE_NOTICE,
    TRAILER_HEADING,
    Hint,
    content_hint,
    classify_element,
    is_text_hidden,
)

# Block schema: text, link character count, whether it is an h1, strength of the content markup (`FURNITURE` means
# boilerplate), block index, and the first and last block index of its parent element.
BLOCK_TYPE = "struct<text: string, link_chars: int, headline: boolean, mark: int, place: int, first: int, last: int>"
FURNITURE, UNMARKED, MAIN, ARTICLE = range(-1, 3)

# Minimum length, and ratio to all other content, for apparent boilerplate with the headline to count as a page wrapper.
_WRAPPED_CHARS, _WRAPPED_RATIO = 100, 4

# Unterminated markup matches to the end of the page, so no input makes this pattern fail or backtrack.
_MARKUP = re.compile(
    r"""<(?: !-- .*? (?:-->|\Z)
           | (?P<raw>script|style|textarea|title) (?=[\s>]) .*? (?:</(?P=raw)[^>]*>?|\Z)
           | (?P<closing>/?) (?P<tag>[a-z][^\s/>]*) (?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+) >?
           | [!?/] [^>]* >? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+|/\Z)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")

# HTML tag groups: headings, block-level elements, and void elements (no end tag).
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hr html legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


@dataclass(slots=True)
class _Region:
    """The page root or an element with a hint, with statistics on its text excluding nested regions."""

    number: int
    hint: Hint
    mark: int
    outer: "_Region | None"
    id_as_text: str = ""
    closed: bool = False
    plain_chars: int = 0
    has_headline: bool = False
    has_linked_heading: bool = False
    named_after_heading: bool = False

    def outwards(self) -> Iterator["_Region"]:
        region = self
        while region.outer:
            yield region
            region = region.outer


@dataclass(slots=True)
class _Element:
    tag: str
    number: int
    region: _Region
    silent: bool
    # The block-level element containing this element's text, and that container's block-level parent.
    holder: "_Element | None"
    around: "_Element | None"
    first: int
    last: int = 0


def cut_blocks(html: str) -> list[tuple]:
    """Split a page into ordered `BLOCK_TYPE` tuples, decoding character references and collapsing whitespace.

    An empty sentinel block is emitted at each boundary of an element marked up as content. Malformed markup is parsed
    best-effort: unmatched end tags are ignored, and open elements are closed at the end of the page. If the overall
    page structure contradicts some element hints, the page is parsed again with those hints overridden.
    """
    parser = _BlockParser(html, overruled=frozenset())
    if (
        misclassified := _find_content_wrappers(parser.regions)
        | _find_secondary_articles(parser.regions)
        | _find_content_sections(parser.regions)
    ):
        parser = _BlockParser(html, overruled=misclassified)
    return [
        (*features, index, parent.first, parent.last)
        for index, (*features, parent) in enumerate(parser.blocks)
    ]


def _find_content_wrappers(regions: list[_Region]) -> set[int]:
    """Find doubtful or unclosed boilerplate wrapping the main content, if the rest has no headline and little text."""
    content = [region for region in regions if region.mark != FURNITURE]
    main_region = _find_main_content(regions)
    if not main_region or any(region.has_headline for region in content):
        return set()
    if main_region.plain_chars < max(
        _WRAPPED_CHARS, _WRAPPED_RATIO * sum(region.plain_chars for region in content)
    ):
        return set()
    wrappers = [
        region
        for region in main_region.outwards()
        if region.hint not in (Hint.MAIN, Hint.ARTICLE)
    ]
    is_boilerplate = any(
        region.closed and region.hint is not Hint.DOUBTFUL for region in wrappers
    )
    return set() if is_boilerplate else {region.number for region in wrappers}


def _find_secondary_articles(regions: list[_Region]) -> set[int]:
    """Find articles without a headline: comments next to the main article, or short teasers that link elsewhere."""
    main_region = _find_main_content(
        [region for region in regions if region.mark != FURNITURE]
    )
    return {
        region.number
        for region in regions
        if main_region
        and region.hint is Hint.ARTICLE
        and not region.has_headline
        and region.outer.mark != ARTICLE
        if region is not main_region.outer
        if main_region.mark == ARTICLE
        or region.has_linked_heading
        and region.plain_chars < main_region.plain_chars
    }


def _find_content_sections(regions: list[_Region]) -> set[int]:
    """Find sections of marked content whose id merely repeats their heading, such as "related-work"."""
    candidates = (region for region in regions if region.hint is Hint.DOUBTFUL)
    return {
        region.number
        for region in candidates
        if region.named_after_heading and region.outer.mark > UNMARKED
    }


def _find_main_content(regions: list[_Region]) -> _Region | None:
    candidates = (region for region in regions if region.has_headline)
    return max(candidates, key=lambda region: region.plain_chars, default=None)


class _BlockParser:
    """Parses a page on construction. Elements are identified by the offset of their start tags."""

    def __init__(self, html: str, overruled: Set[int]):
        self.regions = [_Region(-1, Hint.NONE, UNMARKED, None)]
        self.blocks: list[tuple[str, int, bool, int, _Element]] = []
        root = _Element("", -1, self.regions[0], False, None, None, 0)
        root.holder = root.around = root
        self._overruled = overruled
        self._stack = [root]
        self._open = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False
        self._after_content = False
        self._trailer_heading: _Element | None = None
        self._read(html)

    def _read(self, html: str) -> None:
        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["closing"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"], position)
        self._add_text(html[position:])
        while self._stack:
            self._pop()

    def _start(self, tag: str, raw_attributes: str, offset: int) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or tag == "br" and self._after_break:
            self._end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag == "a":
            self._end(tag)
        while is_block and (open_tag := self._stack[-1].holder.tag) in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._end(open_tag)
        if tag not in _VOID_TAGS:
            attributes = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(raw_attributes)
            }
            if "href" in attributes if tag == "a" else "/" not in attributes:
                self._push(tag, attributes, offset)

    def _end(self, tag: str) -> None:
        if self._open[tag]:
            while (element := self._pop()).tag != tag:
                pass
            element.region.closed |= element.region.number == element.number

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].silent:
            text = unescape(
                _OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", raw_text)
            )
            self._pieces.append(text)
            self._after_break = self._after_break and text.isspace()
            if self._open["a"]:
                self._link_chars += len(" ".join(text.split()))

    def _push(self, tag: str, attributes: dict[str, str], offset: int) -> None:
        parent = self._stack[-1]
        is_block = tag in _BLOCK_TAGS
        region = self._region(tag, attributes, offset, parent.region)
        is_inline_boilerplate = (
            not is_block and region.mark == FURNITURE != parent.region.mark
        )
        skip_text = (
            parent.silent or is_inline_boilerplate or is_text_hidden(tag, attributes)
        )
        element = _Element(
            tag,
            offset,
            region,
            skip_text,
            parent.holder,
            parent.around,
            len(self.blocks),
        )
        if is_block:
            element.holder, element.around = element, parent.holder
        self._stack.append(element)
        self._open[tag] += 1
        self._note_edge(element)

    def _pop(self) -> _Element:
        element = self._stack[-1]
        if element.holder is element:
            self._end_block()
        if self._trailer_heading and self._trailer_heading.around is element:
            self._trailer_heading = None
        self._note_edge(element)
        element.last = len(self.blocks) - 1
        self._open[element.tag] -= 1
        return self._stack.pop()

    def _region(
        self, tag: str, attributes: dict[str, str], offset: int, parent: _Region
    ) -> _Region:
        hint = classify_element(
            tag, attributes, in_code=bool(self._open["pre"] or self._open["code"])
        )
        if offset in self._overruled:
            hint = (
                Hint.FURNITURE
                if hint is Hint.ARTICLE
                else content_hint(tag, attributes)
            )
        if tag == "h1" and parent.hint is Hint.HEADER and parent.outer.outer:
            # An h1 in the header of a nested region is that region's headline, not the site name.
            return parent.outer
        if hint is Hint.NONE:
            return parent
        if tag == "article" and self._open["article"] and hint is Hint.ARTICLE:
            hint = Hint.FURNITURE
        # Some sites wrap the whole page in one form.
        is_article = hint is Hint.ARTICLE and (
            parent.mark != FURNITURE or self._open["form"]
        )
        mark = (
            max(MAIN, parent.mark)
            if hint is Hint.MAIN
            else ARTICLE if is_article else FURNITURE
        )
        self.regions.append(
            _Region(
                offset,
                hint,
                mark,
                parent,
                re.sub("[-_]", " ", attributes.get("id", "").lower()),
            )
        )
        return self.regions[-1]

    def _note_edge(self, element: _Element) -> None:
        if element.holder is element and element.region.mark > max(
            UNMARKED, element.around.region.mark
        ):
            self.blocks.append(("", 0, False, element.region.mark, element))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            container = self._stack[-1].holder
            region = container.region
            if container.tag in _HEADINGS:
                self._note_heading(container, text)
            is_notice = (
                ADVERT_LABEL.fullmatch(text)
                or region.mark == UNMARKED
                and COOKIE_NOTICE.match(text)
            )
            mark = FURNITURE if is_notice or self._trailer_heading else region.mark
            region.plain_chars += len(text) - self._link_chars
            self._after_content |= mark != FURNITURE and not self._link_chars
            self.blocks.append(
                (text, self._link_chars, container.tag == "h1", mark, container.around)
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _note_heading(self, heading: _Element, text: str) -> None:
        """Update the region's heading flags and track trailing sections, such as comments.

        A trailing section ends with its parent element, at an h1, or at a sibling heading of equal or higher rank.
        """
        region = heading.region
        trailer = self._trailer_heading
        region.has_headline |= heading.tag == "h1"
        region.has_linked_heading |= self._link_chars == len(text)
        region.named_after_heading |= region.id_as_text == text.lower()
        if (
            not trailer
            or heading.tag == "h1"
            or heading.tag <= trailer.tag
            and heading.around is trailer.around
        ):
            starts_trailer = (
                self._after_content
                and heading.tag != "h1"
                and TRAILER_HEADING.fullmatch(text)
            )
            self._trailer_heading = heading if starts_trailer else None
