"""Synthetic labelled pages for bootstrapping the extractor when no annotated data is available.

Each page is a generated article in a random layout of menus, notices, adverts, forms and comments.
Sites vary in whether sections are identified by semantic tags, class names or neither. All sections
use the same synthetic vocabulary, so a model can only learn from structure.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import Batches

# The semantic tag and common class names for each page section.
PAGE_SECTIONS = {
    "header": ("header", "header site-header masthead topbar top"),
    "menu": ("nav", "nav main-menu navbar breadcrumbs pagination tags share-links"),
    "notice": ("div", "cookie-banner consent notice alert-bar modal"),
    "advert": ("div", "ad ad-slot advert sponsored promo banner"),
    "form": ("form", "newsletter signup-box search subscribe"),
    "sidebar": ("aside", "sidebar side-col widget-area right-rail"),
    "related": ("aside", "related related-posts more-stories trending"),
    "comments": ("section", "comments comment-list discussion responses"),
    "comment": ("article", "comment comment-body reply item"),
    "byline": ("div", "byline post-meta author"),
    "footer": ("footer", "footer site-footer legal bottom"),
    "main": ("main", "main content main-content primary"),
    "article": (
        "article",
        "article post story entry content hentry post-content author-post",
    ),
    "title": ("header", "entry-header title heading"),
    "body": ("div", "article-body entry-content text prose"),
    "wrapper": ("div", "wrapper container page row layout inner col sidebar-layout"),
}

SECTION_TEMPLATES = (
    "<section>{}</section>",
    "<div>{}</div>",
    "<div class=row><div>{}</div></div>",
)

# Real articles contain these phrases too, so the model must not reject a block on them alone.
BOILERPLATE_PHRASES = (
    "All rights reserved.",
    "We use cookies.",
    "Related work",
    "Comments",
    "© 2020",
)

SYLLABLES = [consonant + vowel for consonant in ("", *"bdklmnrst") for vowel in "aeiou"]
WORDS = ["".join(random.Random(n).choices(SYLLABLES, k=1 + n % 5)) for n in range(2000)]


def generate_synthetic_pages(spark: SparkSession, n_pages: int = 6000) -> DataFrame:
    """Generate synthetic pages with the `html` and `main_text` columns `fit_extractor` expects."""

    def generate_batches(batches: Batches) -> Batches:
        for batch in batches:
            pages = map(example_page, batch["id"].to_pylist())
            yield pa.record_batch(list(map(list, zip(*pages))), ["html", "main_text"])

    return spark.range(n_pages).mapInArrow(
        generate_batches, "html string, main_text string"
    )


def example_page(seed: int) -> tuple[str, str]:
    generator = _SiteGenerator(seed)
    return generator.page(), "\n".join(generator.main_blocks)


class _SiteGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.main_blocks: list[str] = []
        tag_prob = self.choice([0, 0.6, 1])
        class_prob = self.choice([0, 0.6, 1, 1])
        self.busy = self.choice([0.3, 0.6, 1])
        self.paragraph_tag = self.choices(["p", "div", "br"], [12, 2, 1])[0]
        self.paragraph_depth = self.choices([0, 1, 2, 3], [40, 2, 2, 1])[0]
        self.looks = {}
        for section, (tag, classes) in PAGE_SECTIONS.items():
            css_class = (
                self.choice(classes.split())
                if self.chance(class_prob)
                else f"x{self.words(1)}"
            )
            self.looks[section] = tag if self.chance(tag_prob) else "div", css_class

    def page(self) -> str:
        before = self.some(self.advert, self.menu, self.notice)
        after = self.some(
            self.comments, self.related, self.advert, self.form, self.menu
        )
        after, below_columns = self.sample([after, ""], 2)
        content = before + (self.article() if self.chance(0.97) else "") + after
        content = self.box("main", content) if self.chance(0.5) else content
        columns = self.sample([content, self.some(self.sidebar, odds=0.8)], 2)
        top = self.some(self.header, self.menu, self.notice, odds=0.9)
        footer = self.some(lambda: self.footer(boxed=self.chance(0.85)), odds=2)
        bottom = below_columns + footer + self.some(self.notice, odds=0.2)
        if self.chance(0.08):
            return f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        return f"<body>{self.wrapped(top + self.wrapped(''.join(columns)) + bottom)}</body>"

    def article(self) -> str:
        tag = self.choices(["h1", "h2", "div", None], [14, 3, 1, 2])[0]
        title = self.main(tag, self.words(self.randint(1, 12))) if tag else ""
        title = f"<a href=/>{title}</a>" if tag == "h1" and self.chance(0.1) else title
        title = self.wrapped(title) if self.chance(0.3) else title
        if tag and self.chance(0.12):
            title += self.wrapped(self.main("p", self.prose(self.choice([8, 30, 50]))))
        if self.chance(0.25):
            title += self.box("byline", f"By {self.link(2)} {self.words(2)}")
        title = self.box("title", title) if self.chance(0.3) else title

        if self.chance(0.2):
            template = self.choice(SECTION_TEMPLATES)
            sections = (
                template.format(self.blocks(3)) for _ in range(self.randint(2, 4))
            )
            body = self.some(self.advert).join(sections)
        else:
            body = self.blocks(30 if self.chance(0.03) else 5)
        body = self.box("body", body) if self.chance(0.35) else body
        body += self.some(
            self.menu, self.related, self.form, self.comments, self.footer, odds=0.15
        )
        if self.chance(0.1):
            return title + self.box("article", body)
        return self.box("article", title + body) if self.chance(0.93) else title + body

    def blocks(self, median_count: int) -> str:
        builders = {
            self.paragraph: 40,
            lambda: self.main(
                self.choice(["h2", "h3"]), self.words(self.randint(1, 8))
            ): 4,
            lambda: f"<ul>{self.several(lambda: self.main('li', self.prose(8)), 2, 5)}</ul>": 2,
            lambda: self.tagged(
                ["blockquote", "blockquote", "section"], self.paragraph()
            ): 1.5,
            lambda: self.main(self.choice(["blockquote", "pre"]), self.prose(20)): 1,
            lambda: f"<figure><img>{self.main('figcaption', self.prose(8))}</figure>": 1,
            lambda: f"<table>{self.several(self.table_row, 2, 3)}</table>": 0.7,
            self.advert: 1.5 * self.busy,
            self.interjection: 0.75 * self.busy,
            self.related: 0.75 * self.busy,
            self.form: 0.75 * self.busy,
        }
        sampled = self.choices(
            list(builders), list(builders.values()), k=self.length(median_count) - 1
        )
        return self.paragraph() + "".join(build() for build in sampled)

    def paragraph(self) -> str:
        paragraph = self.main(
            self.paragraph_tag, self.prose(self.choice([2, 8, 30, 40, 60]))
        )
        return (
            "<div>" * self.paragraph_depth + paragraph + "</div>" * self.paragraph_depth
        )

    def table_row(self) -> str:
        return f"<tr>{self.several(lambda: self.main('td', self.words(self.length(2))), 2, 3)}"

    def main(self, tag: str, text: str) -> str:
        if self.chance(0.05):
            text = self.choice(BOILERPLATE_PHRASES) + self.choice(["", f" {text}"])
        self.main_blocks.append(text)
        words = text.split()
        if self.chance(0.25) and len(words) > 2:
            start = self.randrange(len(words) - 1)
            stop = start + self.randint(1, min(8, len(words) - 1))
            words[start:stop] = [f"<a href=/>{' '.join(words[start:stop])}</a>"]
        return (
            f"{' '.join(words)}<br>"
            if tag == "br"
            else f"<{tag}>{' '.join(words)}</{tag}>"
        )

    def header(self) -> str:
        site_name = self.tagged(
            ["h1", "div", "div"], self.choice([self.link(2), self.words(2)])
        )
        return self.box(
            "header", site_name + self.some(self.remark, self.menu, self.form, odds=0.7)
        )

    def menu(self) -> str:
        return self.box("menu", self.links())

    def links(self) -> str:
        links = [self.link(self.length(1)) for _ in range(self.randint(1, 7))]
        if self.chance(0.6):
            return f"<ul><li>{'<li>'.join(links)}</ul>"
        return self.choice([" ", " | ", " &gt; "]).join(links)

    def notice(self) -> str:
        text = self.choice(["We use cookies. ", ""]) + self.prose(18)
        action = self.choice(["<button>OK</button>", self.link(2), ""])
        return self.box("notice", self.tagged(["p", "span"], text) + action)

    def advert(self) -> str:
        label = self.choice(["", "", "<span>Advertisement</span> "])
        body = self.choice([self.prose(12), self.remark(), self.link(8)])
        return self.box("advert", label + body + self.choice(["", self.link(2)]))

    def interjection(self) -> str:
        """Generate an advert or notice distinguishable from nearby paragraphs only by its class."""
        tag = self.choice(["p", "span", "ins"])
        _, classes = PAGE_SECTIONS[self.choice(["advert", "notice"])]
        is_plain = tag == "p" or self.chance(0.5)
        body = self.prose(14) if is_plain else self.several(self.remark, 1, 2)
        return f'<{tag} class="{self.choice(classes.split())}">{body}</{tag}><br>'

    def form(self) -> str:
        fields = (
            f"<label>{self.words(2)}</label><input><button>{self.words(1)}</button>"
        )
        return self.box("form", self.some(self.heading, self.remark, odds=1) + fields)

    def related(self) -> str:
        has_summaries = self.chance(0.5)

        def build_teaser() -> str:
            link = self.link(self.randint(3, 9))
            return (
                f"<div><h4>{link}</h4>{self.remark()}</div>"
                if has_summaries
                else f"<li>{link}</li>"
            )

        teasers = self.several(build_teaser, 2, 4)
        return self.box(
            "related",
            self.heading() + (teasers if has_summaries else f"<ul>{teasers}</ul>"),
        )

    def sidebar(self) -> str:
        widgets = self.some(self.related, self.menu, self.advert, self.form, odds=0.4)
        return self.box("sidebar", self.several(self.widget, 1, 2) + widgets)

    def widget(self) -> str:
        builders = self.sample(
            [self.remark, self.remark, self.links], self.randint(1, 2)
        )
        content = self.some(self.heading, odds=1) + "".join(
            build() for build in builders
        )
        return self.wrapped(
            f"<div class=panel-body>{content}</div>" if self.chance(0.1) else content
        )

    def comments(self) -> str:
        has_author, has_reply_link, is_list, wrap_body = map(
            self.chance, (0.7, 0.3, 0.2, 0.2)
        )
        median_words = self.choice([10, 20, 20, 60])
        author_tag = self.choice(["div", "b", "h4", "p"])

        def build_comment() -> str:
            author = self.choice(
                [self.link(2), self.words(2), f"{self.words(1)} says:"]
            )
            body = self.several(
                lambda: self.remark(median_words), 1, self.choice([1, 1, 3])
            )
            body = self.box("body", body) if wrap_body else body
            reply = "<a href=#>Reply</a>" * has_reply_link
            content = self.wrapped(
                self.tagged([author_tag], author) * has_author + body + reply
            )
            return f"<li>{content}</li>" if is_list else self.box("comment", content)

        thread = self.several(build_comment, 1, 24 if self.chance(0.1) else 5)
        thread = f"<ol>{thread}</ol>" if is_list else thread
        heading = self.choice(["", self.heading(), "<h3>Comments</h3>"])
        parts = self.sample([thread, self.some(self.form)], 2)
        if has_author and not is_list and self.chance(0.15):
            return "".join(parts)
        return self.box("comments", heading + "".join(parts))

    def footer(self, boxed: bool = True) -> str:
        legal_text = self.tagged(
            ["p", "span"], self.choice(["&copy; ", ""]) + self.prose(10)
        )
        footer = self.some(self.links, self.widget) + legal_text
        return self.box("footer", footer) if boxed else footer

    def heading(self) -> str:
        return self.tagged(["h2", "h3", "h4"], self.words(self.randint(1, 4)))

    def remark(self, median_words: int = 16) -> str:
        return self.tagged(["p", "p", "p", "div", "span"], self.prose(median_words))

    def link(self, n_words: int) -> str:
        return f"<a href=/>{self.words(n_words)}</a>"

    def box(self, section: str, content: str) -> str:
        tag, css_class = self.looks[section]
        return f'<{tag} class="{css_class}">{content}</{tag}>'

    def wrapped(self, content: str) -> str:
        return (
            self.wrapped(self.box("wrapper", content)) if self.chance(0.35) else content
        )

    def tagged(self, tags: list[str], content: str) -> str:
        tag = self.choice(tags)
        return f"<{tag}>{content}</{tag}>"

    def some(self, *builders, odds: float = 0.5) -> str:
        return "".join(build() for build in builders if self.chance(odds * self.busy))

    def several(self, build, min_count: int, max_count: int) -> str:
        return "".join(build() for _ in range(self.randint(min_count, max_count)))

    def prose(self, median_words: int) -> str:
        return f"{self.words(self.length(median_words)).capitalize()}."

    def words(self, count: int) -> str:
        return " ".join(self.choices(WORDS, k=count))

    def length(self, median: int) -> int:
        return max(1, round(median * self.lognormvariate(0, 0.8)))

    def chance(self, odds: float) -> bool:
        return self.random() < odds
