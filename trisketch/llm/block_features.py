"""Leaf block features for content extraction: DOM ancestors, text and location in the page."""

import re
from collections import Counter
from typing import NamedTuple

from trisketch.llm.html_blocks import Block, Element, Page

# Page section types and the keywords that usually identify them in classes, ids and roles.
PART_WORDS = {
    "advert": "ad ads adsense advert advertisement advertising banner promo sponsor sponsored",
    "article": "article articlebody entry hentry post story",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
    "footer": "colophon contentinfo copyright foot footer legal",
    "form": "form login newsletter search signup subscribe",
    "header": "header logo masthead topbar",
    "main": "content main",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "notice": "alert consent cookie cookies dialog gdpr modal notice popup",
    "related": "byline meta recommended related share sharing social tags trending",
    "sidebar": "aside complementary rail side sidebar widget",
}
# Semantic tags that identify a section type directly.
PART_TAGS = {
    "article": "article",
    "aside": "sidebar",
    "button": "form",
    "dialog": "notice",
    "footer": "footer",
    "form": "form",
    "header": "header",
    "label": "form",
    "main": "main",
    "menu": "menu",
    "nav": "menu",
}
_PART_OF_WORD = {
    word: part for part, words in PART_WORDS.items() for word in words.split()
}
_CONTENT = frozenset({"article", "main"})
# Tags that provide structure within a text and so are not treated as content containers.
_TEXT_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)

_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
# Modifiers such as "has-sidebar" or "tag-cookies" do not indicate the element's section type.
_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with)-\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""\shidden(?![\w-])|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I
)


class _Ancestry(NamedTuple):
    tags: frozenset[str]
    parts: frozenset[str]
    container: Element

    @property
    def plain(self) -> bool:
        """True if no ancestor is classified as a non-content section."""
        return self.parts <= _CONTENT

    @property
    def focus(self) -> int:
        """Content priority: 2 inside an article, 1 inside the main section, otherwise 0."""
        return 2 if "article" in self.parts else int("main" in self.parts)


def block_features(page: Page) -> list[list[str]]:
    """Return the names of the active features for each block."""
    ancestries = _build_ancestries(page)
    candidates = [block for block in page.blocks if ancestries[block.element].plain]
    max_focus = max(
        (ancestries[block.element].focus for block in candidates), default=0
    )
    main_content = _find_main_content(
        page,
        [b for b in candidates if ancestries[b.element].focus == max_focus],
        ancestries,
    )
    features = []
    for block in page.blocks:
        ancestry, tag = ancestries[block.element], block.element.tag
        zone = f"{ancestry.focus}/{max_focus}" if ancestry.plain else "named"
        if tag == "h1" and ancestry.focus and ancestry.parts - _CONTENT == {"header"}:
            zone = "title"
        length_bin = min(block.text.count(" ").bit_length(), 6)
        link_density_bin = round(2 * block.link_share)
        features.append(
            [
                "bias",
                f"tag:{tag}",
                *(f"in:{ancestor}" for ancestor in ancestry.tags),
                *(f"part:{part}" for part in ancestry.parts),
                f"zone:{zone}",
                f"zone:{zone}:core:{block.element in main_content}",
                f"zone:{zone}:headline:{tag == 'h1'}",
                f"words:{length_bin}",
                f"links:{link_density_bin}",
                f"links:{link_density_bin}:tag:{tag}",
                f"sentence:{block.text[-1] in '.!?'}",
                f"copyright:{'©' in block.text}",
            ]
        )
    return features


def _build_ancestries(page: Page) -> dict[Element, _Ancestry]:
    wrappers = _find_wrappers(page)
    root = page.elements[0]
    ancestries = {root: _Ancestry(frozenset(), frozenset(), root)}
    for element in page.elements[1:]:
        parent_ancestry = ancestries[element.parent]
        parts = _classify_element(element)
        if element in wrappers:
            parts &= _CONTENT
        if not (parent_ancestry.plain and parts <= _CONTENT):
            parts -= _CONTENT  # Ignore content labels inside boilerplate, such as a comment body
        is_custom = "-" in element.tag
        ancestries[element] = _Ancestry(
            parent_ancestry.tags | {"custom" if is_custom else element.tag},
            parent_ancestry.parts | parts,
            parent_ancestry.container if element.tag in _TEXT_TAGS else element,
        )
    return ancestries


def _classify_element(element: Element) -> set[str]:
    parts = {PART_TAGS.get(element.tag)}
    if element.attributes and element.tag != "body":
        names = _MODIFIER.sub(
            "", " ".join(_NAME_ATTRIBUTES.findall(element.attributes))
        )
        parts.update(_PART_OF_WORD.get(word.lower()) for word in _WORD.findall(names))
        parts.add("hidden" if _HIDDEN.search(element.attributes) else None)
    return parts - {None}


def _find_wrappers(page: Page) -> set[Element]:
    """Find generic elements wrapping the headline and most of the text, ignoring class and id."""
    char_counts = Counter()
    for block in page.blocks:
        char_counts[block.element] += len(block.text)
    candidates = {element for element in page.elements if element.tag in ("h1", "main")}
    for element in reversed(page.elements):
        char_counts[element.parent] += char_counts[element]
        if element in candidates:
            candidates.add(element.parent)
    return {
        element
        for element in candidates - {None}
        if 2 * char_counts[element] > char_counts[None]
        and element.tag not in ("aside", "footer", "header")
    }


def _find_main_content(
    page: Page, blocks: list[Block], ancestries: dict[Element, _Ancestry]
) -> set[Element]:
    """Return the subtree of the container with the most body text from ``blocks``."""
    scores = Counter()
    for block in blocks:
        container = ancestries[block.element].container
        weight = len(block.text) * (1 - block.link_share) + 200 * (
            block.element.tag == "h1"
        )
        scores[container] += weight / 2 if container is block.element else weight
        scores[container.parent] += (
            weight / 2 if container is block.element else weight / 3
        )
    scores.pop(None, None)
    main_content = {element for element, _ in scores.most_common(1)}
    for element in page.elements:
        if element.parent in main_content:
            main_content.add(element)
    return main_content
