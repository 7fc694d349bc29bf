"""Heuristics for identifying content and boilerplate from an element's markup or a block's text."""

import re
from collections.abc import Mapping
from enum import Enum, auto

# Tags that display no prose, and the tags and ARIA roles that indicate boilerplate.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Class and id tokens that indicate boilerplate.
_HEADER_NAMES = frozenset("banner header masthead".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent cookie cookies footer menu "
    "nav navbar navigation newsletter notice pagination popup promo related replies share sidebar social sponsor "
    "sponsored subscribe widget".split()
)
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|is|no|with|tag|category)[-_]\S*")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Boilerplate phrases in English, German, French and Spanish: post-article headings, ad labels and cookie notices.
TRAILER_HEADING = re.compile(
    r"""(?: (?:\d+\s|no\s|reader\s|user\s)? (?:comments|kommentare|commentaires|comentarios)
          | \d+\s (?:comment|repl(?:y|ies)|responses?)
          | leave\sa\s (?:comment|reply)
          | related\s (?:articles|posts|stories)
        ) (?:\s\(\d+\))? :?""",
    re.IGNORECASE | re.VERBOSE,
)
ADVERT_LABEL = re.compile(
    r"advertisement|sponsored|anzeige|publicité|publicidad", re.IGNORECASE
)
COOKIE_NOTICE = re.compile(
    r"(?:we use|this (?:web)?site uses|wir verwenden|nous utilisons des|utilizamos) cookies",
    re.IGNORECASE,
)


class Hint(Enum):
    """An element's role, inferred from its markup.

    `FURNITURE` is boilerplate. `DOUBTFUL` is likely boilerplate, based on a signal that also occurs on page wrappers.
    """

    NONE = auto()
    MAIN = auto()
    ARTICLE = auto()
    HEADER = auto()
    FURNITURE = auto()
    DOUBTFUL = auto()


def classify_element(tag: str, attributes: Mapping[str, str], in_code: bool) -> Hint:
    """Classify an element by its tag and attributes.

    Classes and ids are ignored inside code, where they denote syntax highlighting, and on `html` and `body`, where
    they describe the whole page.
    """
    base_hint = content_hint(tag, attributes)
    if base_hint is Hint.MAIN:
        return base_hint
    if tag == "header":
        return Hint.HEADER
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return Hint.FURNITURE
    if attributes and not in_code and tag not in ("html", "body"):
        class_and_id = _STATE_CLASS.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        tokens = set(map(str.lower, _NAME.findall(class_and_id)))
        if tokens & _BOILERPLATE_NAMES:
            return (
                Hint.FURNITURE
                if tokens <= _BOILERPLATE_NAMES or tokens & _HEADER_NAMES
                else Hint.DOUBTFUL
            )
        if tokens & _HEADER_NAMES:
            return Hint.HEADER
    return Hint.DOUBTFUL if tag == "form" else base_hint


def content_hint(tag: str, attributes: Mapping[str, str]) -> Hint:
    """Return an element's hint, ignoring all boilerplate signals."""
    if "main" in (tag, attributes.get("role")):
        return Hint.MAIN
    is_article = (
        "article" in (tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
    )
    return Hint.ARTICLE if is_article else Hint.NONE


def is_text_hidden(tag: str, attributes: Mapping[str, str]) -> bool:
    """Return whether an element is hidden or displays no prose."""
    return (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
