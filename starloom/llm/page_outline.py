"""Parse a page's DOM into branches and text blocks. This is the per-page step of building the style tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh64_intdigest

# Groups of HTML elements.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_CONTAINER_TAGS = set(
    "article aside body center dialog div footer form header main menu nav section".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_FLOW_TAGS = set(
    "address blockquote caption dd details dl dt fieldset figcaption figure hr li ol p pre summary".split()
)
_CELL_TAGS = {"td", "th"}
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | _FLOW_TAGS
    | _CELL_TAGS
    | set("table tbody tfoot thead tr ul".split())
)

# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = dict(
    li={"li"},
    dd={"dd", "dt"},
    dt={"dd", "dt"},
    td=_CELL_TAGS,
    th=_CELL_TAGS,
    tr={"tr", *_CELL_TAGS},
)

# Tags, ARIA roles and class or id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies discussion footer gdpr menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply respond share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
_HEADER_WORDS = {"header", "masthead", "topbar"}

# Classes such as "has-sidebar" or "tag-cookies" describe an element's context or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\S*\b(?:category|has|no|tag|with|without)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d+|\d{3,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Maximum length of a byline at the start of a branch, such as a comment author's name.
_BYLINE_CHARS = 40

PLAIN, CELL, MAIN, ARTICLE, ASIDE = range(5)
NO_HEADING = 7


@dataclass(slots=True)
class Branch:
    """A container, table cell or block with a class or id. Plain paragraphs and lists belong to the enclosing branch.

    ``node`` identifies its node in the site's style tree, and ``style`` hashes its sequence of direct child blocks.
    Branches are stored in document order, so its descendants follow it up to index ``end`` (exclusive). ``heading``
    is the lowest level number among its own headings, and ``byline_chars`` is the length of its leading byline, if any.
    """

    node: int
    role: int
    style: int = 0
    end: int = 0
    chars: int = 0
    link_chars: int = 0
    heading: int = NO_HEADING
    byline_chars: int = 0
    phrases: list[tuple[int, int]] = field(default_factory=list)


@dataclass(slots=True)
class _OpenElement:
    tag: str
    branch: int
    owns_branch: bool
    block: int
    unseen: bool
    in_link: bool
    in_article: bool
    heading: int


def parse_outline(site: str, html: str) -> tuple[list[Branch], list[tuple[int, str]]]:
    """Parse a page into its branches and its ``(branch index, text)`` blocks, in document order."""
    parser = _OutlineParser(site)
    parser.feed(html)
    parser.close()
    return parser.branches, parser.blocks


def _hash(text: str, seed: int = 0) -> int:
    return xxh64_intdigest(text.encode(errors="replace"), seed) >> 1


def _classify_element(
    tag: str, attributes: dict[str, str | None], class_and_id: str, in_article: bool
) -> int:
    aria_role = (attributes.get("role") or "").lower()
    if tag == "main" or aria_role == "main":
        return MAIN
    tokens = (
        {
            token.lower()
            for token in _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", class_and_id)
            )
        }
        if class_and_id
        else set()
    )
    is_header = tag == "header" or not tokens.isdisjoint(_HEADER_WORDS)
    belongs_to_article = in_article or not tokens.isdisjoint(
        ("article", "entry", "post", "story")
    )
    if (
        tag in _BOILERPLATE_TAGS
        or aria_role in _BOILERPLATE_ROLES
        or not tokens.isdisjoint(_BOILERPLATE_WORDS)
        or is_header
        and not belongs_to_article
    ):
        return ASIDE
    if "article" in (tag, aria_role):
        return ARTICLE
    return CELL if tag in _CELL_TAGS else PLAIN


class _OutlineParser(HTMLParser):
    def __init__(self, site: str):
        super().__init__()
        self.branches = [Branch(_hash(site), PLAIN)]
        self.blocks: list[tuple[int, str]] = []
        self._stack = [_OpenElement("", 0, True, 0, False, False, False, NO_HEADING)]
        self._open_tags: Counter[str] = Counter()
        self._siblings: Counter[tuple[int, str]] = Counter()
        self._text: list[str] = []
        self._still_empty: list[Branch] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._close_implied(tag)
        parent = self._stack[-1]
        if (is_block or tag == "br") and not parent.unseen:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        attributes = {} if tag in ("html", "body") else dict(attrs)
        class_and_id = " ".join(
            filter(None, (attributes.get("class"), attributes.get("id")))
        )[:500]
        role = (
            _classify_element(tag, attributes, class_and_id, parent.in_article)
            if class_and_id or is_block
            else PLAIN
        )
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
        )
        is_inline_boilerplate = role == ASIDE and not (
            is_block or self._open_tags["code"] or self._open_tags["pre"]
        )
        is_ignored = (
            parent.unseen
            or tag in _NON_CONTENT_TAGS
            or is_hidden
            or is_inline_boilerplate
        )
        is_structural = (
            tag in _CONTAINER_TAGS
            or role != PLAIN
            or (bool(class_and_id) and tag not in _HEADING_TAGS)
        )
        is_branch = is_block and is_structural and not is_ignored
        if is_block and not is_ignored:
            self._add_child(
                parent.branch,
                f"{tag} {_SERIAL_NUMBER_PATTERN.sub('', class_and_id)}",
                role if is_branch else None,
            )
        self._open_tags[tag] += 1
        self._stack.append(
            _OpenElement(
                tag,
                len(self.branches) - 1 if is_branch else parent.branch,
                is_branch,
                (
                    len(self._stack)
                    if is_block or tag in _NON_CONTENT_TAGS
                    else parent.block
                ),
                is_ignored,
                parent.in_link and not is_block or tag == "a" and "href" in attributes,
                parent.in_article or role in (MAIN, ARTICLE),
                int(tag[1]) if tag in _HEADING_TAGS else parent.heading,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.unseen:
            return
        self._text.append(data)
        if phrase := data.strip():
            branch = self.branches[element.branch]
            branch.phrases.append((_hash(phrase), len(phrase)))
            branch.chars += len(phrase)
            branch.link_chars += len(phrase) * (element.in_link and element.heading > 1)
            branch.heading = min(branch.heading, element.heading)
            is_branch_or_inline = element.owns_branch or element.tag not in _BLOCK_TAGS
            if (
                len(phrase) <= _BYLINE_CHARS
                and is_branch_or_inline
                and element.heading == NO_HEADING
            ):
                for empty_branch in self._still_empty:
                    empty_branch.byline_chars = len(phrase)
            self._still_empty.clear()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do, instead of failing on an unknown keyword."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        while self._stack:
            self._close_innermost()

    def _add_child(self, parent_index: int, signature: str, role: int | None) -> None:
        branch = self.branches[parent_index]
        branch.style = _hash(signature, branch.style)
        if role is not None:
            self._siblings[parent_index, signature] += 1
            self.branches.append(
                Branch(
                    _hash(
                        f"{signature} {self._siblings[parent_index, signature]}",
                        branch.node,
                    ),
                    role,
                )
            )
            self._still_empty.append(self.branches[-1])

    def _close_implied(self, tag: str) -> None:
        while True:
            block_tag = self._stack[self._stack[-1].block].tag
            if (
                block_tag != "p"
                and block_tag not in _HEADING_TAGS
                and block_tag not in _IMPLIED_END_TAGS.get(tag, ())
            ):
                return
            self.handle_endtag(block_tag)

    def _close_innermost(self) -> str:
        element = self._stack[-1]
        if (element.owns_branch or element.tag in _BLOCK_TAGS) and not element.unseen:
            self._end_block()
        if element.owns_branch:
            self.branches[element.branch].end = len(self.branches)
        self._open_tags[element.tag] -= 1
        return self._stack.pop().tag

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append((self._stack[-1].branch, text))
            self._text.clear()
