"""A lenient HTML parser that builds a document tree and infers omitted optional tags."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

# Element categories from the HTML standard's parsing and rendering rules.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav p plaintext pre search section summary table xmp""".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_WRAPPER_TAGS = frozenset("html head body colgroup".split())
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption"}
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_FORMATTING_TAGS = frozenset(
    "a b big code em font i label nobr s small span strike strong tt u".split()
)
_SCOPE_TAGS = ("table", "template", "object")

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": (("li",), (*LIST_TAGS, *_SCOPE_TAGS)),
    "a": (("a",), (*BLOCK_TAGS, *_SCOPE_TAGS)),
    "option": (("option",), ("select", "datalist")),
    "optgroup": (("optgroup",), ("select",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl", *_SCOPE_TAGS))),
    **dict.fromkeys(("rt", "rp"), (("rt", "rp"), ("ruby",))),
}

# Matches a tag, comment or declaration. Unterminated markup consumes the rest of the page, as in a browser,
# so no text is scanned twice.
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}

# Inline end tags misnested by more levels than this are ignored; the HTML standard also stops recovery here.
_MAX_MISNESTED = 8

# Python limits the length of integer strings it will parse. Eight digits already exceed the Unicode range.
_NUMERIC_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []


def parse_html(html: str) -> tuple[Element, list[Element]]:
    """Parse a page into its body and its ``style`` and ``title`` elements. Any input string produces a tree."""
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\ufeff")
    )
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(_decode_entities(html[position : markup.start()]))
        (slash, name, attribute_text), position = markup.groups(), markup.end()
        if slash:
            builder.end(name.lower())
        elif name:
            builder.start(
                tag := name.lower(),
                _parse_attributes(attribute_text) if attribute_text else {},
            )
            if (
                attribute_text.endswith("/")
                and tag not in _VOID_TAGS
                and tag not in BLOCK_TAGS
            ):
                builder.end(tag)
            elif tag in _RAW_TEXT_TAGS:
                text = html[
                    position : _RAW_TEXT_END[tag].search(html, position).start()
                ]
                position += len(text)
                builder.add_text(
                    _decode_entities(text) if tag in ("textarea", "title") else text
                )
    builder.add_text(_decode_entities(html[position:]))
    return builder.stack[0], builder.metadata


def _decode_entities(text: str) -> str:
    return unescape(_NUMERIC_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of a duplicate name."""
    return {
        name.lower(): _decode_entities("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(text))
    }


class _TreeBuilder:
    def __init__(self):
        self.stack = [Element("body", {})]
        self.metadata: list[Element] = []
        # Stack depths of the open elements by tag, so lookups never scan the stack, even on deeply nested pages.
        self._depths: dict[str, list[int]] = defaultdict(list)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "body":
            for name, value in attributes.items():
                self.stack[0].attributes.setdefault(name, value)
        if (
            tag in _WRAPPER_TAGS
            or tag in _TABLE_PART_TAGS
            and not self._depths["table"]
        ):
            return
        if tag in _TABLE_PART_TAGS:
            self._prepare_table_part(tag)
        elif tag in _IMPLIED_END_TAGS:
            self._close_within(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close_within(("p",), ("button", *_SCOPE_TAGS))
            current_tag = self.stack[-1].tag
            if tag in HEADING_TAGS and current_tag in HEADING_TAGS:
                self._close_from(len(self.stack) - 1)
            elif tag == "table" and current_tag in _TABLE_STRUCTURE_TAGS:
                self._close_within(("table",), ())
        self._open(Element(tag, attributes))

    def end(self, tag: str) -> None:
        if tag in _WRAPPER_TAGS:
            return
        if tag == self.stack[-1].tag:
            self._close_from(len(self.stack) - 1)
        elif tag == "br":
            self.start("br", {})
        elif tag == "p":
            if not self._close_within(("p",), ("button", *_SCOPE_TAGS)):
                self.stack[-1].children.append(Element("p", {}))
        elif tag in _FORMATTING_TAGS:
            self._close_formatting(tag)
        else:
            self._close_within(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                () if tag in _SCOPE_TAGS else _SCOPE_TAGS,
            )

    def add_text(self, text: str) -> None:
        if text:
            self.stack[-1].children.append(text)

    def _open(self, element: Element) -> None:
        self.stack[-1].children.append(element)
        if element.tag in ("style", "title") and not self._innermost(
            ("svg", "template", "noscript")
        ):
            self.metadata.append(element)
        if element.tag not in _VOID_TAGS:
            self._depths[element.tag].append(len(self.stack))
            self.stack.append(element)

    def _prepare_table_part(self, tag: str) -> None:
        """Close open elements below the table part's parent, and insert an implied row for a cell without one."""
        parent_tags = (
            _TABLE_STRUCTURE_TAGS
            if tag in CELL_TAGS
            else (*ROW_GROUP_TAGS, "table") if tag == "tr" else ("table",)
        )
        self._close_from(self._innermost((*parent_tags, "template")) + 1)
        if tag in CELL_TAGS and self.stack[-1].tag != "tr":
            self._open(Element("tr", {}))

    def _close_formatting(self, tag: str) -> None:
        """Close an inline element. Blocks still open inside it are reparented outside it and remain open."""
        depth = self._innermost((tag,))
        if (
            depth <= self._innermost(_SCOPE_TAGS)
            or len(self.stack) - depth > _MAX_MISNESTED
        ):
            return
        inline = self.stack[depth]
        open_descendants = self.stack[depth + 1 :]
        parents = [inline, *open_descendants]
        self._close_from(depth)
        for parent, element in zip(parents, open_descendants):
            if element.tag in BLOCK_TAGS:
                parent.children.pop()
        for element in open_descendants:
            if element.tag in BLOCK_TAGS:
                inline_clone = Element(tag, inline.attributes)
                inline_clone.children, element.children = element.children, [
                    inline_clone
                ]
                self._open(element)

    def _close_within(self, tags: Iterable[str], scope: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope):
            self._close_from(depth)
            return True
        return False

    def _close_from(self, depth: int) -> None:
        while len(self.stack) > depth:
            self._depths[self.stack.pop().tag].pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )
