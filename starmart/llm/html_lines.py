"""Strip HTML markup and extract a page's text as one line per block.

Most pages are minified, so their original line breaks carry no information. Instead, blank lines
are inserted at the boundaries between layout containers.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

BLANK_LINES_PER_CONTAINER = 2
# Minimum fraction of its parent's prose for a titled container to count as more than a heading.
_BODY_SHARE = 0.1

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    header hgroup hr li ol p pre summary table th tr ul""".split()
)
_NON_ARTICLE_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe label menu nav noscript object script select
    style svg template textarea title video""".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog foot footer login masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sharing sidebar signup social sponsor sponsored subscribe topbar widget""".split()
)
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S*")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class Line(NamedTuple):
    """A block's text and its prose length (the number of characters outside links).

    `box` is the id of its container. `story` is the id of the innermost enclosing container that
    is an article or has a title, or -1 if there is none.
    """

    text: str = ""
    prose: int = 0
    box: int = -1
    is_title: bool = False
    in_article: bool = False
    story: int = -1


def extract_page_lines(html: str) -> list[Line]:
    """Return the lines of a page, excluding elements whose markup indicates boilerplate."""
    parser = _LineParser()
    # Browsers treat marked sections as comments, while Python's parser may fail on them.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    page_length = parser.elements[0].length
    for element in parser.elements[1:]:
        # A form, or a class like "sidebar-layout", may wrap the whole page.
        wraps_page = element.has_title and element.length > _BODY_SHARE * page_length
        element.dropped |= element.parent.dropped or (
            element.suspect and not wraps_page
        )

    lines = []
    indexer = _ContainerIndexer(parser.elements)
    prev_container = 0
    titles = (
        elem
        for elem, _, prose_length in parser.blocks
        if elem.in_title and prose_length
    )
    story_ids = indexer.stories({title.box for title in titles if not title.dropped})
    for element, text, prose_length in parser.blocks:
        if not element.dropped:
            lines += [Line()] * (
                BLANK_LINES_PER_CONTAINER * indexer.steps(prev_container, element.box)
            )
            flags = element.in_title, element.in_article
            lines.append(
                Line(text, prose_length, element.box, *flags, story_ids[element.box])
            )
            prev_container = element.box
    return lines


@dataclass(slots=True)
class _Element:
    tag: str
    parent: _Element | None = None
    kind: str = ""
    dropped: bool = False
    suspect: bool = False
    in_link: bool = False
    in_title: bool = False
    in_article: bool = False
    has_title: bool = False
    has_blocks: bool = False
    holds_title_itself: bool = False
    lines: int = 0
    length: int = 0
    box: int = 0

    def opens_box(self) -> bool:
        """Return whether this is a layout container, not a data cell or a paragraph wrapper."""
        is_data_cell = self.tag == "td" and not self.has_blocks
        is_wrapper = self.lines == 1 and self.parent.holds_title_itself
        return self.tag in _CONTAINER_TAGS and not (
            self.parent.in_article or is_data_cell or is_wrapper
        )

    def look(self) -> tuple | None:
        """Return the key for grouping this element with similar siblings, or None if ineligible."""
        is_paragraph = not self.has_blocks or (self.lines == 1 and not self.has_title)
        can_group = self.tag != "article" and (
            self.kind or self.tag == "section" or is_paragraph
        )
        return (self.tag, self.kind, self.has_blocks) if can_group else None


class _ContainerIndexer:
    """Assigns ids to layout containers. An article or a group of similar siblings gets one id."""

    def __init__(self, elements: list[_Element]):
        self._parents = [0]
        self._articles = set()
        self._headings = set()
        ids_by_key = {}
        self._tags = ["body"]
        for i, element in enumerate(elements[1:]):
            element.box = parent_id = element.parent.box
            if not element.opens_box():
                continue
            key = element.look()
            element.box = ids_by_key.setdefault(
                (parent_id, key) if key else i, len(self._parents)
            )
            if element.box == len(self._parents):
                self._parents.append(parent_id)
                self._tags.append(element.tag)
            has_body = element.length >= _BODY_SHARE * element.parent.length
            if element.tag == "article" or (element.has_title and has_body):
                self._articles.add(element.box)
            elif element.has_title:
                self._headings.add(element.box)

    def stories(self, title_containers: set[int]) -> list[int]:
        """Map each container to its innermost enclosing article or titled container, or -1.

        A heading-only container propagates its title to its parent, unless the parent is the
        page body, where the title could just as well be the site name.
        """
        story_roots = {
            container for container, tag in enumerate(self._tags) if tag == "article"
        }
        heading_only = self._headings - self._articles
        for container in title_containers:
            while (
                container in heading_only
                and self._tags[self._parents[container]] != "body"
            ):
                container = self._parents[container]
            story_roots.add(container)
        story_ids = [-1] * len(self._parents)
        for container, parent in enumerate(self._parents):
            story_ids[container] = (
                container if container in story_roots else story_ids[parent]
            )
        return story_ids

    def steps(self, prev_id: int, next_id: int) -> int:
        """Return the distance between two containers: 0, 1 or 2.

        A container with both a title and body text is at distance 2 from its surroundings. A
        heading-only container counts as adjacent to the next container.
        """
        outer, inner = sorted([prev_id, next_id])
        if outer == inner:
            return 0
        is_adjacent = self._parents[inner] == outer or prev_id in self._headings
        return 1 if is_adjacent and inner not in self._articles else 2


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [_Element("")]
        self.blocks: list[tuple[_Element, str, int]] = []
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._runs: list[tuple[_Element, str]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag != "br" and self._open_tags["p"]:
                self.handle_endtag("p")
        if tag in _VOID_TAGS:
            return
        if tag == self._current.tag and tag in ("a", "li", "td"):
            self.handle_endtag(tag)
        parent = self._current
        attr_map = {name: value or "" for name, value in attrs}
        names = " ".join(attr_map.get(name, "") for name in ("class", "role"))
        # Only check container ids, as ids of headings and similar tags are derived from their text.
        names = _STATE_CLASS.sub(
            "", f"{names} {attr_map.get('id', '') if tag in _CONTAINER_TAGS else ''}"
        )
        is_boilerplate = not _BOILERPLATE_KEYWORDS.isdisjoint(
            map(str.lower, _NAME_PART.findall(names))
        )
        is_hidden = "hidden" in attr_map or bool(
            _INVISIBLE.search(attr_map.get("style", ""))
        )
        is_page_header = tag == "header" and not (
            parent.in_article or self._open_tags["main"]
        )
        is_boilerplate &= tag in _BLOCK_TAGS and tag not in ("body", "main")
        # Per the HTML standard, a nested article is a comment or other related content.
        is_boilerplate |= tag == "article" and parent.in_article
        self._current = _Element(
            tag,
            parent,
            kind=attr_map.get("class", ""),
            dropped=parent.dropped
            or is_hidden
            or is_page_header
            or tag in _NON_ARTICLE_TAGS,
            suspect=is_boilerplate or tag == "form",
            in_link=parent.in_link or (tag == "a" and "href" in attr_map),
            in_title=parent.in_title or tag == "h1",
            in_article=parent.in_article or tag == "article",
            has_title=tag in ("h1", "main"),
        )
        self.elements.append(self._current)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        still_open = self._open_tags[tag] > 0
        while still_open:
            still_open = self._leave().tag != tag

    def handle_data(self, data: str) -> None:
        if not self._current.dropped and (self._runs or not data.isspace()):
            self._runs.append((self._current, data))

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._current.parent:
            self._leave()

    def _leave(self) -> _Element:
        child, self._current = self._current, self._current.parent
        self._open_tags[child.tag] -= 1
        self._current.length += child.length
        self._current.lines += child.lines
        self._current.has_title |= child.has_title
        self._current.holds_title_itself |= (
            child.tag == "h1" and self._current.tag != "body"
        )
        self._current.has_blocks |= child.has_blocks or child.tag in _BLOCK_TAGS
        return child

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        if text := " ".join("".join(data for _, data in runs).split()):
            link_length = sum(
                len(data.strip()) for element, data in runs if element.in_link
            )
            owner = runs[0][0]
            # In link-dense blocks such as menus, the text between links is not prose either.
            is_prose = 3 * link_length < 2 * len(text) or (
                owner.in_title and owner.in_article
            )
            prose_length = max(len(text) - link_length, 1) if is_prose else 0
            owner.lines += 1
            owner.length += 0 if owner.in_title else prose_length
            self.blocks.append((owner, text, prose_length))
