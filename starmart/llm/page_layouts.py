"""Synthetic labeled training pages: real text in random layouts, so the main text is known.

Each page component is marked up in one of three ways: with its semantic tag, with a descriptive
class name, or with neither. The same text fills articles, comments and ads, so a model has to learn
from structure, context and boilerplate phrases rather than from topics.
"""

from __future__ import annotations

import html
import random
from collections.abc import Callable, Sequence

import numpy as np

from starmart.llm.html_blocks import Block, extract_leaf_blocks

# A private-use character that flags main text until the page has been split into blocks.
MAIN_TEXT_MARKER = ""

# Maps each page component to its semantic tag, common class names and boilerplate phrases.
PAGE_COMPONENTS = {
    "article": (
        "article",
        "content post entry-content article-body story main text",
        "",
    ),
    "menu": (
        "nav",
        "nav menu main-nav breadcrumbs pager",
        "Home|About us|Contact|News|Log in",
    ),
    "header": (
        "header",
        "header masthead site-header topbar",
        "Welcome|Skip to content|Menu",
    ),
    "footer": (
        "footer",
        "footer site-footer legal bottom post-footer",
        "© 2020 Example. All rights reserved.|Privacy policy|Terms of use|Powered by|Copyright",
    ),
    "sidebar": (
        "aside",
        "sidebar widget side-content rail",
        "Popular posts|Archives|Categories",
    ),
    "notice": (
        "dialog",
        "cookie-banner notice consent alert modal cookie-text",
        "We use cookies to improve your experience. By continuing you agree to our privacy policy."
        "|This site uses cookies.|Accept all|Please enable JavaScript in your browser.",
    ),
    "advert": (
        "",
        "ad advert sponsored promo banner ad-text sponsored-content article-ad",
        "Advertisement|Sponsored|Buy now and save!|Special offer: click here",
    ),
    "form": (
        "form",
        "newsletter search login comment-form",
        "Subscribe to our newsletter|Your email address|Sign up|Search|Submit|Leave a reply",
    ),
    "comments": (
        "",
        "comments discussion replies post-comments",
        "Comments|3 responses",
    ),
    "comment": (
        "article",
        "comment reply comment-body comment-content",
        "says:|wrote:|Reply",
    ),
    "related": (
        "aside",
        "related share more-stories post-tags",
        "Related articles|Share this",
    ),
    "byline": (
        "",
        "byline post-meta author",
        "Posted on 1 May 2020 by|Written by|5 min read",
    ),
}
BOILERPLATE_PHRASES = [
    text
    for *_, phrases in PAGE_COMPONENTS.values()
    for text in phrases.split("|")
    if text
]
NEUTRAL_CLASSES = "wrapper container row col box inner x1".split()
# Class names for page-level wrappers that are named after a component they contain.
MISLEADING_CLASSES = "has-sidebar with-ads menu-open top".split()


class SyntheticPageGenerator:
    """Generates random HTML pages with text sampled from ``paragraphs``."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        self._prose = [text.replace(MAIN_TEXT_MARKER, "") for text in paragraphs] or [
            " ".join(BOILERPLATE_PHRASES)
        ]
        self._random = random.Random(seed)
        self._style_weights = (1.0, 1.0, 1.0)

    def labelled_page(self) -> tuple[list[Block], np.ndarray]:
        """Generate a page and return its blocks with a boolean mask of the main-text blocks."""
        blocks = extract_leaf_blocks(self.page())
        is_main = np.array([MAIN_TEXT_MARKER in block.text for block in blocks])
        for block in blocks:
            block.text = block.text.replace(MAIN_TEXT_MARKER, "") or "."
        return blocks, is_main

    def page(self) -> str:
        self._style_weights = self._random.choice(
            [(8, 2, 0), (1, 8, 0.5), (4, 4, 1), (0, 1, 6)]
        )
        article = self._article() if self._chance(0.95) else ""
        content = self._some(0.12, self._menu, self._advert, self._notice) + article
        content += self._some(
            0.3, self._comments, self._related, self._advert, self._form
        )
        if self._chance(0.4):
            content = self._random.choice(
                ["<main>{}</main>", '<div id="content">{}</div>', "<div>{}</div>"]
            ).format(content)
        body = self._some(0.7, self._header, self._menu)
        body += (
            self._some(0.25, self._notice, self._advert, self._sidebar, self._form)
            + content
        )
        body += self._some(0.3, self._sidebar, self._advert) + self._some(
            0.85, self._footer
        )
        body += self._some(0.12, self._notice, self._menu)
        wrapper = self._random.choices(
            [
                "{}",
                f'<div class="{self._random.choice(NEUTRAL_CLASSES)}">{{}}</div>',
                f'<div class="{self._random.choice(MISLEADING_CLASSES)}">{{}}</div>',
                "<table><tr><td>{}</td></tr></table>",
                "<form>{}</form>",
            ],
            [12, 6, 1, 1, 0.5],
        )[0]
        return wrapper.format(article if self._chance(0.04) else body)

    def _article(self) -> str:
        tag = self._random.choices(["p", "div"], [8, 1])[0]
        headline = f"<h1>{self._main(12)}</h1>" if self._chance(0.85) else ""
        headline += self._some(0.2, self._byline)
        if self._chance(0.15):
            headline = self._part("header", headline)
        num_items = self._random.choice([0, 1, 1, 2, 3, 4, 6, 9, 14, 24])
        items = [
            self._article_item(tag) + self._interruption() for _ in range(num_items)
        ]
        if self._chance(0.1):
            items = [f"<section>{item}</section>" for item in items]
        body = (
            self._part("article", "".join(items))
            if self._chance(0.2)
            else "".join(items)
        )
        footer = self._some(
            0.07, self._comments, self._footer, self._related, self._form
        )
        article = headline + body + footer
        return article if self._chance(0.08) else self._part("article", article)

    def _article_item(self, tag: str) -> str:
        if self._chance(0.75):
            link = (
                f" <a>{self._words(4)}</a> {self._words(30)}"
                if self._chance(0.2)
                else ""
            )
            return f"<{tag}>{self._main(self._random.choice([4, 30, 0, 0, 0]))}{link}</{tag}>"
        return self._random.choice(
            [
                lambda: f"<h2>{self._main(8)}</h2><{tag}>{self._main()}</{tag}>",
                lambda: f"<h3>{self._main(8)}</h3><{tag}>{self._main()}</{tag}>",
                lambda: f"<ul>{self._repeat(5, lambda: f'<li>{self._main(16)}</li>')}</ul>",
                lambda: f"<table><tr>{self._repeat(8, lambda: f'<td>{self._main(4)}')}</table>",
                lambda: f"<blockquote><p>{self._main()}</p></blockquote>",
                lambda: f"<blockquote>{self._main()}</blockquote>",
                lambda: f"<pre>{self._main(30)}</pre>",
                lambda: f"<figure><figcaption>{self._main(12)}</figcaption></figure>",
                lambda: f"{self._main()}<hr>",
            ]
        )()

    def _interruption(self) -> str:
        return self._some(
            0.02, self._advert, self._advert, self._related, self._form, self._notice
        )

    def _menu(self) -> str:
        return self._part("menu", self._links("menu", 2))

    def _header(self) -> str:
        title_template = self._random.choice(
            ["<h1>{}</h1>", "<a>{}</a>", "<div>{}</div>", "{}"]
        )
        inner_html = title_template.format(self._words(4)) + self._some(
            0.4, lambda: self._line("header")
        )
        return self._part("header", inner_html + self._some(0.4, self._menu))

    def _footer(self) -> str:
        links = self._some(0.4, lambda: self._links("footer", 3))
        return self._part(
            "footer", links + self._repeat(2, lambda: self._line("footer"))
        )

    def _sidebar(self) -> str:
        renderers = [
            lambda: self._links("sidebar", 8),
            lambda: self._line("sidebar"),
            self._advert,
        ]
        inner_html = self._repeat(3, lambda: self._random.choice(renderers)())
        return self._part("sidebar", self._heading("sidebar") + inner_html)

    def _notice(self) -> str:
        button = f"<button>{self._words(2)}</button>" if self._chance(0.5) else ""
        return self._part("notice", self._line("notice") + button)

    def _advert(self) -> str:
        line = self._repeat(2, lambda: self._line("advert"))
        return self._part("advert", f"<a>{line}</a>" if self._chance(0.3) else line)

    def _form(self) -> str:
        fields = self._repeat(
            2, lambda: f"<label>{self._phrase('form')}</label><input>"
        )
        intro = self._some(0.6, lambda: self._line("form"))
        return self._part("form", f"{intro}{fields}<button>{self._words(2)}</button>")

    def _comments(self) -> str:
        def render_comment() -> str:
            author = (
                f"<div>{self._words(2)} {self._phrase('comment')}</div>"
                if has_author
                else ""
            )
            text = self._repeat(
                2, lambda: f"<p>{self._words(self._random.choice([30, 0]))}</p>"
            )
            return (
                self._part("comment", author + text) if has_wrapper else author + text
            )

        has_author = self._chance(0.6)
        has_wrapper = self._chance(0.85)
        return self._part(
            "comments", self._heading("comments") + self._repeat(6, render_comment)
        )

    def _related(self) -> str:
        teaser = self._some(0.3, lambda: self._line("related"))
        return self._part(
            "related", self._heading("related") + self._links("related", 9) + teaser
        )

    def _byline(self) -> str:
        return self._part("byline", f"{self._phrase('byline')} {self._words(2)}")

    def _part(self, component: str, inner_html: str) -> str:
        tag, classes, _ = PAGE_COMPONENTS[component]
        style = self._random.choices(
            ["semantic", "named", "plain"], self._style_weights
        )[0]
        class_name = self._random.choice(
            NEUTRAL_CLASSES if style == "plain" else classes.split()
        )
        if style == "semantic" and tag:
            return (
                f'<{tag} class="{class_name * self._chance(0.25)}">{inner_html}</{tag}>'
            )
        tag = self._random.choices(
            ["div", "section", "p"], [8, 1, "<" not in inner_html]
        )[0]
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _links(self, component: str, max_words: int) -> str:
        list_template, item_template = self._random.choice(
            [("<ul>{}</ul>", "<li><a>{}</a></li>")] * 3
            + [
                ("<div>{}</div>", "<a>{}</a> | "),
                ("{}", "<p><a>{}</a></p>"),
                ("{}", "<a>{}</a> "),
            ]
        )

        def render_link() -> str:
            return item_template.format(
                self._phrase(component) if self._chance(0.3) else self._words(max_words)
            )

        return list_template.format(self._repeat(7, render_link))

    def _line(self, component: str) -> str:
        excerpt = self._words(self._random.choice([8, 20, 40, 0]))
        phrase = self._phrase(component)
        text = self._random.choice([phrase, excerpt, f"{phrase} {excerpt}"])
        return self._random.choice(["{} ", "<p>{}</p>"]).format(text)

    def _heading(self, component: str) -> str:
        text = self._phrase(component) if self._chance(0.7) else self._words(3)
        return self._random.choice(["", "<h2>{}</h2>", "<h3>{}</h3>"]).format(text)

    def _phrase(self, component: str) -> str:
        return self._random.choice(PAGE_COMPONENTS[component][2].split("|"))

    def _main(self, max_words: int = 0) -> str:
        # Boilerplate phrases can also appear in articles, so a model must not rely on words alone.
        use_boilerplate = self._chance(0.06)
        return MAIN_TEXT_MARKER + (
            self._random.choice(BOILERPLATE_PHRASES)
            if use_boilerplate
            else self._words(max_words)
        )

    def _words(self, max_words: int) -> str:
        """Sample a paragraph, keeping up to ``max_words`` words from either end (0 keeps all)."""
        text = self._random.choice(self._prose)
        if max_words:
            words = text.split()
            count = self._random.randint(1, max_words)
            text = " ".join(words[:count] if self._chance(0.5) else words[-count:])
        return html.escape(text)

    def _some(self, probability: float, *renderers: Callable[[], str]) -> str:
        shuffled = self._random.sample(renderers, len(renderers))
        return "".join(render() for render in shuffled if self._chance(probability))

    def _repeat(self, max_count: int, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self._random.randint(1, max_count)))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
