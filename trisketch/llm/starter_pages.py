"""Synthetic labelled pages for bootstrapping an extractor until labelled crawl data is available.

Each page puts placeholder text into a random combination of common layouts: semantic elements,
``div`` elements with class names, or plain markup. The extractor uses structure and length features
but no vocabulary, so a model trained on these pages transfers to any language.
"""

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trisketch.llm.block_features import PART_TAGS, PART_WORDS


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 1_000, seed: int = 0
) -> DataFrame:
    """Generate ``n_pages`` synthetic pages as ``(html, main_text)`` rows."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [
                _PageBuilder(f"{seed}/{page_id}").page()
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(pages)

    return spark.range(n_pages).mapInArrow(
        generate_batches, "html string, main_text string"
    )


class _PageBuilder:
    """Builds one HTML page and records its article blocks as the main-text label."""

    def __init__(self, seed: str):
        self._random = random.Random(seed)
        self._style = self._random.choice(
            ["semantic", "semantic", "named", "named", "bare"]
        )
        self._main: list[str] = []
        self._unnamed = 0.0

    def page(self) -> dict[str, str]:
        """Build the page and return its HTML and main text."""
        body = (
            self._marked("article", self._article())
            if self._chance(0.7)
            else self._article()
        )
        body += self._some("related", "comments", "advert", "form", chance=0.2)
        body = self._marked("main", body) if self._chance(0.6) else f"<div>{body}</div>"
        body = (
            self._some("notice", "header", "menu", "advert", "sidebar", chance=0.55)
            + body
            + self._some(
                "comments", "sidebar", "advert", "form", "footer", "notice", chance=0.45
            )
        )
        if self._chance(0.3):
            tag = self._random.choice(["div", "div", "div", "form", "section"])
            body = f"<{tag}>{body}</{tag}>"
        return {
            "html": f"<html><body>{body}</body></html>",
            "main_text": "\n\n".join(self._main),
        }

    def _article(self) -> str:
        html = self._kept("h1", 1, 14) if self._chance(0.9) else ""
        if self._style != "bare":
            html += self._some("related", chance=0.3)
            html = self._part("header", html) if self._chance(0.3) else html
            html += self._some("advert", "notice", chance=0.1)
        for _ in range(self._random.choice([1, 1, 2, 3, 5, 8, 14])):
            html += self._passage()
            if self._style != "bare":
                html += self._some(
                    "advert", "related", "sidebar", "form", "notice", chance=0.03
                )
        if self._style != "bare":
            html += self._some("hidden", "menu", "footer", "comments", chance=0.12)
        return html

    def _passage(self) -> str:
        block_type = self._random.choice(
            ["p"] * 9 + ["short", "heading", "list", "table", "other"] * 2
        )
        if block_type == "p":
            return self._kept("p", 8, 110)
        if block_type == "short":
            return self._kept("p", 1, 7, linked=self._chance(0.25))
        if block_type == "heading":
            heading = self._kept(self._random.choice(["h2", "h2", "h3", "h4"]), 1, 8)
            wrapper_tag = self._random.choice(["section", "div", "span"])
            return f"<{wrapper_tag}>{heading}{self._kept('p', 5, 90)}</{wrapper_tag}>"
        if block_type == "list":
            outer_tag, inner_tag = self._random.choice(
                [("ul", "li"), ("ol", "li"), ("dl", "dd")]
            )
            return f"<{outer_tag}>{self._several(lambda: self._kept(inner_tag, 1, 20))}</{outer_tag}>"
        if block_type == "table":
            cell_tag = self._random.choice(["td", "td", "th"])
            return f"<table><tr>{self._several(lambda: self._kept(cell_tag, 1, 6))}</tr></table>"
        outer_tag, inner_tag = self._random.choice(
            [
                ("blockquote", "p"),
                ("figure", "figcaption"),
                ("div", "pre"),
                ("span", "div"),
            ]
        )
        return f"<{outer_tag}>{self._kept(inner_tag, 2, 50)}</{outer_tag}>"

    def _boilerplate(self, part: str) -> str:
        if part == "hidden":
            return f'<div style="display: none">{self._prose(3, 40)}</div>'
        if part == "comments":
            tag = self._random.choice(
                ["div", "li", "article"][: 2 if self._style == "bare" else 3]
            )
            content = self._several(
                lambda: f"<{tag}><div>{self._link(2)}</div><p>{self._prose(3, 80)}</p></{tag}>"
            )
        elif part == "form":
            content = f"<label>{self._prose(1, 12)}</label><button>{self._prose(1, 2)}</button>"
        elif part == "menu" or self._chance(0.4):
            outer_tag, item_tag = self._random.choice(
                [("ul", "li"), ("div", "span"), ("div", "div")]
            )
            items = self._several(lambda: f"<{item_tag}>{self._link(5)}</{item_tag}> ")
            content = f"<{outer_tag}>{items}</{outer_tag}>"
        else:
            text = "© " * (part == "footer") + self._prose(
                2, 20 if self._style == "bare" else 70
            )
            content = f"<p>{text}</p>" if self._chance(0.5) else text
        if self._chance(0.3):
            level = 1 if part == "header" else self._random.choice([2, 3, 4])
            content = f"<h{level}>{self._prose(1, 4)}</h{level}>{content}"
        return self._part(part, content)

    def _marked(self, part: str, content: str) -> str:
        """Mark up the main content. Such pages often use generic markup for the surrounding parts."""
        html, self._unnamed = self._part(part, content), 0.3
        return html

    def _part(self, part: str, content: str) -> str:
        """Wrap ``content`` in an element that matches the page's markup style."""
        if self._style == "bare" or self._chance(self._unnamed):
            as_cell = self._chance(0.3)
            return (
                f"<table><tr><td>{content}</td></tr></table>"
                if as_cell
                else f"<div>{content}</div>"
            )
        tags = [tag for tag, tag_part in PART_TAGS.items() if tag_part == part]
        if self._style == "semantic" and tags:
            tag = self._random.choice(tags)
            return f"<{tag}>{content}</{tag}>"
        return f'<div class="{self._random.choice(PART_WORDS[part].split())}">{content}</div>'

    def _kept(
        self, tag: str, min_words: int, max_words: int, linked: bool = False
    ) -> str:
        self._main.append(text := self._prose(min_words, max_words))
        return (
            f'<{tag}><a href="/">{text}</a></{tag}>'
            if linked
            else f"<{tag}>{text}</{tag}>"
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._prose(1, max_words)}</a>'

    def _prose(self, min_words: int, max_words: int) -> str:
        n_words = self._random.randint(min_words, max_words)
        return " ".join(["word"] * n_words) + "." * self._chance(
            0.8 if n_words > 7 else 0.35
        )

    def _some(self, *parts: str, chance: float) -> str:
        return "".join(
            self._boilerplate(part) for part in parts if self._chance(chance)
        )

    def _several(self, render) -> str:
        return "".join(render() for _ in range(self._random.randint(1, 5)))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
