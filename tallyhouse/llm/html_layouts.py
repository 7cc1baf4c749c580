"""Generate synthetic labelled training pages by rendering paragraphs into randomized layouts.

Crawled pages are unlabelled, and those with clean semantic markup do not generalize to pages without it. Articles are
therefore re-rendered with labelled boilerplate (menus, ads, notices, comments) using semantic tags, class and id names,
or plain divs and table cells. Boilerplate reuses the article's vocabulary, forcing the model to rely on structure.
"""

import html
import random
from collections.abc import Sequence

from tallyhouse.llm.html_blocks import LABEL_ATTRIBUTE, REGION_KEYWORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_MAIN = f'{LABEL_ATTRIBUTE}="yes"'
_NOT_MAIN = f'{LABEL_ATTRIBUTE}="no"'
_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor incididunt ut labore".split()


class _LayoutGenerator:
    def __init__(self, paragraphs: Sequence[str], seed: int):
        self._chance = random.Random(seed)
        self._style = self._chance.choice(
            ["semantic", "semantic", "named", "named", "bare"]
        )
        self._box = (
            self._chance.choice(["div", "div", "td"])
            if self._style == "bare"
            else "div"
        )
        self._words = html.escape(" ".join(paragraphs)).split() or _FILLER_WORDS
        self._paragraphs = [html.escape(paragraph) for paragraph in paragraphs] or [
            self._phrase(3, 90) + "." for _ in range(self._chance.randint(1, 10))
        ]

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._chance.choices(
                self._words, k=self._chance.randint(min_words, max_words)
            )
        ).rstrip(".")

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._phrase(1, max_words)}</a>'
            for _ in range(self._chance.randint(1, 6))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._maybe(0.7)
            else " | ".join(links)
        )

    def _sentence(self, max_words: int = 20) -> str:
        sentence = self._phrase(2, max_words) + self._chance.choice([".", ".", ""])
        return f"<p>{sentence}</p>" if self._maybe(0.5) else sentence

    def _comments(self) -> str:
        tag = self._chance.choice(["div", "li", "article", "blockquote"])
        byline = f"<div><a>{self._phrase(1, 2)}</a></div>" * self._maybe(0.5)
        return "".join(
            f"<{tag}>{byline}{self._sentence(80)}</{tag}>"
            for _ in range(self._chance.randint(1, 4))
        )

    def _furniture(self, region: str) -> str:
        if region == "menu":
            body = self._links(2)
        elif region == "header":
            body = f"<h1>{self._phrase(1, 4)}</h1>" * self._maybe(0.5) + self._sentence(
                8
            )
        else:
            level = self._chance.randint(2, 4)
            body = f"<h{level}>{self._phrase(1, 3)}</h{level}>" * self._maybe(0.3)
            if region == "comments":
                body += self._comments()
            else:
                body += (
                    self._links(8)
                    if self._maybe(0.3)
                    else self._sentence(20 if self._style == "bare" else 70)
                )
        if self._style == "semantic" and region in _SEMANTIC_TAGS and self._maybe(0.8):
            return f"<{_SEMANTIC_TAGS[region]} {_NOT_MAIN}>{body}</{_SEMANTIC_TAGS[region]}>"
        if self._style == "bare" and region != "comments":
            return f"<{self._box} {_NOT_MAIN}>{body}</{self._box}>"
        tag = self._chance.choice(["div", "div", "section"])
        return f'<{tag} class="{self._chance.choice(REGION_KEYWORDS[region].split())}" {_NOT_MAIN}>{body}</{tag}>'

    def _some_of(self, probability: float, *regions: str) -> str:
        return "".join(
            self._furniture(region) for region in regions if self._maybe(probability)
        )

    def _body(self) -> str:
        """Render the paragraphs, occasionally as lists, quotes or tables, interleaved with headings and boilerplate."""
        default_template = self._chance.choice(
            ["<p>{}</p>"] * 5 + ["<div>{}</div>"] * (self._style != "bare")
        )
        alt_templates = [
            "<ul><li>{}</li></ul>",
            "<ol><li>{}</li></ol>",
            "<blockquote>{}</blockquote>",
            "<pre>{}</pre>",
            "<table><tr><td>{}</td></tr></table>",
            "<section><p>{}</p></section>",
            "<dl><dd>{}</dd></dl>",
            "<figure><figcaption>{}</figcaption></figure>",
        ]
        parts = []
        for paragraph in self._paragraphs:
            if self._maybe(0.1):
                paragraph = f'<a href="/">{self._phrase(1, 6)}</a> {paragraph}'
            parts.append(
                (
                    self._chance.choice(alt_templates)
                    if self._maybe(0.12)
                    else default_template
                ).format(paragraph)
            )
            if self._maybe(0.15):
                phrase_template = self._chance.choice(
                    ["<h2>{}</h2>", "<h3>{}</h3>"] * 3 + alt_templates
                )
                parts.append(phrase_template.format(self._phrase(1, 6)))
            if self._style != "bare":
                parts.append(
                    self._some_of(0.02, "advert", "sidebar", "form", "notice", "menu")
                )
        if len(parts) > 3 and self._maybe(0.15):
            return "".join(
                f"<section>{''.join(parts[i : i + 3])}</section>"
                for i in range(0, len(parts), 3)
            )
        return "".join(parts)

    def _article(self) -> str:
        headline = f"<h1>{self._phrase(1, 12)}</h1>" * self._maybe(0.85)
        body = self._body()
        if self._style == "bare" or self._maybe(0.15):
            return f"<{self._box} {_MAIN}>{headline}{body}</{self._box}>"
        if self._maybe(0.1):
            return f'<div {_MAIN}>{headline}<div class="content">{body}</div></div>'
        if self._maybe(0.25):
            headline = f"<header>{headline}</header>"
        if self._maybe(0.3):
            body = self._chance.choice(
                ["<div>{}</div>", '<div class="content">{}</div>']
            ).format(body)
        inner_html = (
            headline + body + self._some_of(0.12, "sidebar", "footer", "comments")
        )
        if self._style == "named":
            teasers = (
                f"<article><h3><a>{self._phrase(1, 6)}</a></h3>{self._sentence(8)}</article>"
                * 2
            )
            element_id = self._chance.choice(REGION_KEYWORDS["content"].split())
            return f'<div id="{element_id}" {_MAIN}>{inner_html}</div>' + teasers * (
                len(body) > 900 and self._maybe(0.3)
            )
        tag = self._chance.choice(["article", "article", "main"])
        return (
            f"<{tag} {_MAIN}>{inner_html}</{tag}>"
            + f"<div>{self._sentence(40)}</div>" * self._maybe(0.3)
        )

    def page(self) -> str:
        middle = (
            self._some_of(0.2, "sidebar")
            + self._article()
            + self._some_of(0.3, "form", "comments", "sidebar")
        )
        if self._maybe(0.3):
            middle = (
                f"<main>{middle}</main>"
                if "<article " in middle
                else f"<div>{middle}</div>"
            )
        top = (
            self._some_of(0.3, "notice")
            + self._some_of(0.7, "header", "menu")
            + self._some_of(0.4, "advert")
        )
        bottom = (
            self._some_of(0.2, "advert", "menu")
            + self._some_of(0.8, "footer")
            + self._some_of(0.15, "notice")
        )
        if self._box == "td":
            top = f"<table><tr>{top}"
            bottom = f"{bottom}</tr></table>"
        return (
            f"<html><body>{top}{middle}{bottom}</body></html>"
            if self._maybe(0.9)
            else middle
        )


def labelled_page(paragraphs: Sequence[str], seed: int) -> str:
    """Render the paragraphs (or filler if empty) as a page with labelled main text. ``seed`` determines the layout."""
    return _LayoutGenerator(paragraphs, seed).page()
