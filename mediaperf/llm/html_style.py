"""The subset of CSS that controls text visibility and line breaks.

Supports type, class, ID and attribute selectors, with child and descendant combinators.
Rules that depend on anything else, such as a pseudo-class or a media query, are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from mediaperf.llm.html_tree import Element

_PROPERTIES = frozenset("display opacity visibility white-space".split())
_COMMENT = re.compile(r"/\*.*?(?:\*/|$)", re.DOTALL)
_SELECTOR_PART = re.compile(
    r"""(?P<name>[.#]?[\w-]++|\*)"""
    r"""|\[\s*+(?P<attribute>[\w-]++)\s*+(?:=\s*+(?P<value>"[^"]*+"|'[^']*+'|[\w-]++)\s*+)?\]"""
    r"""|(?P<combinator>\s*+>\s*+|\s++)"""
)


@dataclass(eq=False)
class _SelectorStep:
    """A compound selector for one element, linked to the ``previous`` step that an ancestor must match."""

    traits: frozenset[str]
    previous: _SelectorStep | None
    is_child: bool
    specificity: tuple[int, ...]
    # Maps each property to (is_important, rule index, value).
    declared: dict[str, tuple[bool, int, str]] = field(default_factory=dict)


class AncestorMatches(NamedTuple):
    """Selector steps matched by an element's parent and by any ancestor, tracked to avoid walking up the tree."""

    parent: frozenset[_SelectorStep] = frozenset()
    anyone: frozenset[_SelectorStep] = frozenset()


class StyleSheet:
    """A page's unconditional style rules. Selectors with a common prefix share their steps."""

    def __init__(self, sheets: Iterable[str]):
        self._steps: dict[tuple, _SelectorStep] = {}
        self._by_trait: dict[str, list[_SelectorStep]] = defaultdict(list)
        for rule_index, (selectors, body) in enumerate(_parse_rules("\n".join(sheets))):
            if declarations := _parse_declarations(body):
                for step in filter(None, map(self._last_step, selectors.split(","))):
                    for name, (is_important, value) in declarations.items():
                        step.declared[name] = max(
                            (is_important, rule_index, value),
                            step.declared.get(name, ()),
                        )

    def style_of(
        self, element: Element, ancestor_matches: AncestorMatches
    ) -> tuple[dict[str, str], AncestorMatches]:
        """Return an element's cascaded style and the ancestor matches to pass to its children.

        Precedence is ``!important`` first, then the ``style`` attribute, higher specificity and the later rule.
        """
        matched_steps = (
            self._steps_met(element, ancestor_matches) if self._steps else []
        )
        if matched_steps or ancestor_matches.parent:
            ancestor_matches = AncestorMatches(
                frozenset(matched_steps), ancestor_matches.anyone.union(matched_steps)
            )
        cascade = [
            (is_important, False, step.specificity, rule_index, name, value)
            for step in matched_steps
            for name, (is_important, rule_index, value) in step.declared.items()
        ]
        if inline := element.attributes.get("style"):
            cascade += [
                (is_important, True, (), 0, name, value)
                for name, (is_important, value) in _parse_declarations(inline).items()
            ]
        return {name: value for *_, name, value in sorted(cascade)}, ancestor_matches

    def _steps_met(
        self, element: Element, ancestor_matches: AncestorMatches
    ) -> list[_SelectorStep]:
        simple_selectors = _get_simple_selectors(element)
        return [
            step
            for simple_selector in simple_selectors
            for step in self._by_trait.get(simple_selector, ())
            if step.previous is None
            or step.previous
            in (ancestor_matches.parent if step.is_child else ancestor_matches.anyone)
            if step.traits <= simple_selectors
        ]

    def _last_step(self, selector: str) -> _SelectorStep | None:
        step, counts = None, {"#": 0, ".": 0, "[": 0, "*": 0, "tag": 0}
        for is_child, simple_selectors in _parse_selector(selector):
            for simple_selector in simple_selectors:
                counts[
                    simple_selector[0] if simple_selector[0] in counts else "tag"
                ] += 1
            key = (frozenset(simple_selectors), step, is_child)
            if key not in self._steps:
                self._steps[key] = _SelectorStep(
                    *key, (counts["#"], counts["."] + counts["["], counts["tag"])
                )
                self._by_trait[simple_selectors[-1]].append(self._steps[key])
            step = self._steps[key]
        return step


def _parse_rules(css: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and body of each top-level rule, with pseudo-class arguments stripped."""
    parts = re.split(r"([{}])", _COMMENT.sub("", css))
    depth = 0
    selectors = ""
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            selectors = text.rpartition(";")[2] if depth == 0 else ""
            depth = depth + 1
        else:
            if selectors and not selectors.lstrip().startswith("@"):
                yield re.sub(r"\([^)]*+\)?", "()", selectors), text
            selectors, depth = "", max(depth - 1, 0)


def _parse_selector(selector: str) -> list[tuple[bool, list[str]]]:
    """Return ``(is_child, simple_selectors)`` for each compound selector, or an empty list if unsupported."""
    selector = selector.strip()
    position = 0
    compounds = [(False, [])]
    while part := _SELECTOR_PART.match(selector, position):
        position = part.end()
        if part["combinator"]:
            compounds.append((">" in part[0], []))
        elif name := part["name"]:
            compounds[-1][1].append(name if name[0] in ".#" else name.lower())
        else:
            value = "=" + part["value"].strip("\"'") if part["value"] else ""
            compounds[-1][1].append(f"[{part['attribute'].lower()}{value}]")
    return (
        compounds
        if position == len(selector)
        and all(simple_selectors for _, simple_selectors in compounds)
        else []
    )


def _get_simple_selectors(element: Element) -> set[str]:
    simple_selectors = {"*", element.tag}
    for name, value in element.attributes.items():
        simple_selectors.update((f"[{name}]", f"[{name}={value}]"))
        if name == "class":
            simple_selectors.update(f".{class_name}" for class_name in value.split())
        elif name == "id":
            simple_selectors.add(f"#{value}")
    return simple_selectors


def _parse_declarations(text: str) -> dict[str, tuple[bool, str]]:
    """Parse a declaration block into ``(is_important, value)`` for each supported property."""
    declarations: dict[str, tuple[bool, str]] = {}
    for declaration in text.lower().split(";"):
        name, _, value = map(str.strip, declaration.partition(":"))
        if name in _PROPERTIES:
            value, _, flag = map(str.strip, value.partition("!"))
            if (
                flag == "important"
                or name not in declarations
                or not declarations[name][0]
            ):
                declarations[name] = (flag == "important", value)
    return declarations
