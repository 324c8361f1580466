"""Synthetic labelled pages in common layouts, used to bootstrap an extractor when no labelled data exists.

The words are random because the model only sees page structure. Sites vary in how informative their markup is:
some use semantic elements, some use descriptive class names, and some use neither.
"""

from collections.abc import Callable, Iterator
from random import Random
from string import ascii_lowercase

# Maps each page section to its semantic element and common class names.
_PAGE_SECTIONS = {
    "header": ("header", ["header", "site-header", "masthead", "top"]),
    "menu": ("nav", ["nav", "main-menu", "navbar", "breadcrumbs"]),
    "notice": ("div", ["cookie-notice", "consent", "notice", "alert", "popup"]),
    "advert": (
        "div",
        ["ad", "ad-slot", "advert", "sponsored-content", "promo", "banner"],
    ),
    "sidebar": ("aside", ["sidebar", "side", "widget-area", "rail"]),
    "links": ("div", ["related-posts", "share", "social", "tags", "pagination"]),
    "byline": ("div", ["byline", "post-meta", "meta"]),
    "comments": ("section", ["comments", "comment-list", "discussion", "responses"]),
    "comment": ("article", ["comment", "comment-body", "reply"]),
    "footer": ("footer", ["footer", "site-footer", "copyright", "legal"]),
    "main": ("main", ["main", "content", "container", "page has-sidebar", "wrapper"]),
    "article": ("article", ["post", "article", "story", "entry", "main-content"]),
    "title": ("header", ["entry-header", "post-title", "headline"]),
    "body": ("div", ["entry-content", "article-body", "text", "prose"]),
    "section": ("section", ["section", "block", "chapter"]),
}


def generate_example_pages(
    count: int = 1_000, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield synthetic (page HTML, main text) pairs."""
    rng = Random(seed)
    for _ in range(count):
        generator = _PageGenerator(rng)
        yield generator.page(), "\n".join(generator.content)


class _PageGenerator:
    """Generates one page in a single markup style and records its article's text blocks in order."""

    def __init__(self, rng: Random):
        self._random = rng
        self._style = rng.choice(["semantic", "semantic", "named", "named", "opaque"])
        self._paragraph_tag = rng.choice(["p"] * 8 + ["div", "br"])
        self._boxes_around_blocks = rng.choice([0] * 8 + [1, 2])
        self._typical_words = rng.choice([8, 25, 60])
        self.content: list[str] = []

    def page(self) -> str:
        density = self._random.choice([0.3, 0.7, 1.0])

        def sample_boilerplate(probability: float, *builders: Callable[[], str]) -> str:
            return self._some(probability * density, *builders)

        top = (
            sample_boilerplate(0.8, self._header)
            + sample_boilerplate(0.7, self._menu)
            + sample_boilerplate(0.4, self._notice, self._advert)
        )
        left = sample_boilerplate(0.25, self._sidebar)
        centre = sample_boilerplate(0.25, self._menu, self._advert)
        centre += self._some(1 if self._style == "opaque" else 0.96, self._article)
        centre += sample_boilerplate(0.6, self._comments) + sample_boilerplate(
            0.3, self._link_box, self._form
        )
        right = sample_boilerplate(0.5, self._sidebar)
        if self._chance(0.1):
            middle = f"<table><tr><td>{left}</td><td>{centre}</td><td>{right}</td></tr></table>"
        else:
            middle = (
                left
                + (self._part("main", centre) if self._chance(0.5) else centre)
                + right
            )
        bottom = (
            sample_boilerplate(0.2, self._comments, self._advert)
            + self._some(0.8, self._footer)
            + sample_boilerplate(0.2, self._notice)
        )
        body = self._wrapped(top + self._wrapped(middle) + bottom)
        return (
            f"<body><form>{body}</form></body>"
            if self._chance(0.04)
            else f"<body>{body}</body>"
        )

    def _article(self) -> str:
        heading_tag = "h1" if self._chance(0.8) else "h2"
        title = self._some(
            0.8, lambda: f"<{heading_tag}>{self._kept(2, 12, '')}</{heading_tag}>"
        )
        title += self._some(
            0.3 * (self._style != "opaque"),
            lambda: self._part("byline", self._words(3, 8)),
        )
        if "<h1>" in title and self._chance(0.25):
            title = self._part("title", title)
        if self._chance(0.2):
            body = self._times(2, 4, self._section)
        else:
            body = self._blocks(self._random.choice([1, 4, 12]))
        if self._chance(0.3):
            title, body = ("", title + body) if self._chance(0.3) else (title, body)
            body = self._part("body", body)
            if self._chance(0.4):
                opening_tag = body[: body.index(">") + 1]
                body += f"{self._intrusion()}{opening_tag}{self._blocks(4)}</div>"
        article = (
            title
            + body
            + self._some(0.15, self._link_box, self._comments, self._footer)
        )
        can_omit_wrapper = self._style != "opaque" and body.startswith("<p>")
        return (
            article
            if can_omit_wrapper and self._chance(0.25)
            else self._part("article", article)
        )

    def _section(self) -> str:
        return self._part(
            "section",
            self._wrapped(self._wrapped(self._blocks(4)))
            + self._some(0.25, self._section),
        )

    def _blocks(self, max_extra_blocks: int) -> str:
        builders = [self._paragraph] * 10 + [
            self._subheading,
            self._list,
            self._quote,
            self._table,
            self._intrusion,
        ]
        return self._paragraph() + "".join(
            self._random.choice(builders)()
            for _ in range(self._random.randint(0, max_extra_blocks))
        )

    def _paragraph(self) -> str:
        words = self._kept(
            1, 2 * self._typical_words, self._random.choice([".", ".", ".", "?", ""])
        ).split()
        if len(words) > 4 and self._chance(0.25):
            words[1:3] = [f'<a href="/x">{words[1]} {words[2]}</a>']
        text, tag = " ".join(words), self._paragraph_tag
        block = f"{text}<br><br>" if tag == "br" else f"<{tag}>{text}</{tag}>"
        return (
            "<div>" * self._boxes_around_blocks
            + block
            + "</div>" * self._boxes_around_blocks
        )

    def _subheading(self) -> str:
        return f"<h2>{self._kept(1, 7, '')}</h2>{self._paragraph()}"

    def _list(self) -> str:
        return (
            f"<ul>{self._times(2, 5, lambda: f'<li>{self._kept(1, 14, "")}</li>')}</ul>"
        )

    def _quote(self) -> str:
        templates = [
            "<blockquote><p>{}</p></blockquote>",
            "<blockquote>{}</blockquote>",
            "<pre>{}</pre>",
        ]
        return self._random.choice(
            [*templates, "<figure><figcaption>{}</figcaption></figure>"]
        ).format(self._kept(3, 40))

    def _table(self) -> str:
        def build_row() -> str:
            return f"<tr><td>{self._kept(1, 4, '')}</td><td>{self._kept(1, 4, '')}</td></tr>"

        return f"<table>{self._times(2, 4, build_row)}</table>"

    def _intrusion(self) -> str:
        markup_dependent = (
            [self._advert, self._advert, self._sidebar, self._notice]
            if self._style != "opaque"
            else []
        )
        return self._random.choice([self._link_box, self._form, *markup_dependent])()

    def _header(self) -> str:
        templates = [
            '<h1><a href="/">{}</a></h1>',
            "<h1>{}</h1>",
            "<div>{}</div>",
            '<a href="/">{}</a>',
        ]
        template = self._random.choice(templates)
        tagline = self._some(0.4, lambda: f"<p>{self._words(3, 14)}</p>")
        return self._part(
            "header",
            template.format(self._words(1, 3)) + tagline + self._some(0.6, self._menu),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _link_box(self) -> str:
        return self._part("links", self._some(0.5, self._label) + self._links(9))

    def _notice(self) -> str:
        text = self._prose(8, 50)
        return self._part(
            "notice",
            text + self._some(0.5, lambda: f'<a href="/ok">{self._words(1, 2)}</a>'),
        )

    def _advert(self) -> str:
        text = (
            f'<a href="/go">{self._words(3, 12)}</a>'
            if self._chance(0.4)
            else self._prose(3, 40)
        )
        return self._part("advert", text)

    def _sidebar(self) -> str:
        def build_widget() -> str:
            return self._some(0.7, self._label) + (
                self._links(8) if self._chance(0.6) else self._prose(10, 80)
            )

        return self._part(
            "sidebar", self._times(1, 3, lambda: self._wrapped(build_widget()))
        )

    def _form(self) -> str:
        return f"<form>{self._prose(3, 30)}<label>{self._words(1, 3)}</label><input><button>go</button></form>"

    def _comments(self) -> str:
        def build_comment() -> str:
            author_template = self._random.choice(
                ["<b>{}</b>", '<div><a href="/user">{}</a></div>', "<h4>{}</h4>", ""]
            )
            comment_html = author_template.format(self._words(1, 4)) + self._prose(
                4, 100
            )
            return (
                self._part("comment", comment_html)
                if use_comment_markup
                else f"<div>{comment_html}</div>"
            )

        use_comment_markup = self._chance(0.6)
        thread = self._some(0.7, self._label) + self._times(1, 6, build_comment)
        return self._part("comments", thread + self._some(0.3, self._form))

    def _footer(self) -> str:
        text = (
            f"&copy; {self._words(2, 12)}" if self._chance(0.4) else self._prose(3, 40)
        )
        return self._part("footer", self._some(0.5, lambda: self._links(2)) + text)

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/x">{self._words(1, max_words)}</a>'
            for _ in range(self._random.randint(2, 7))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _label(self) -> str:
        return f"<h3>{self._words(1, 3)}</h3>"

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._random.choice(
            ["<p>{}.</p>", "<p>{}.</p>", "<p>{}</p>", "{}. "]
        ).format(self._words(min_words, max_words))

    def _part(self, section: str, inner_html: str) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        if self._style == "opaque":
            return f"<div>{inner_html}</div>"
        if self._style == "named":
            tag = "div"
        omit_class_name = (
            tag != "div" and not section.startswith("comment") and self._chance(0.7)
        )
        if tag == "div" and "<" not in inner_html:
            tag = self._random.choice(["div", "div", "p", "span"])
        return f'<{tag} class="{"" if omit_class_name else self._random.choice(class_names)}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        return f"<div>{inner_html}</div>" if self._chance(0.3) else inner_html

    def _kept(self, min_words: int, max_words: int, suffix: str = ".") -> str:
        self.content.append(self._words(min_words, max_words) + suffix)
        return self.content[-1]

    def _words(self, min_words: int, max_words: int) -> str:
        letters = self._random.choices(
            ascii_lowercase, k=6 * self._random.randint(min_words, max_words)
        )
        letters[::6] = " " * (len(letters) // 6)
        return "".join(letters[1:])

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _times(self, min_count: int, max_count: int, build: Callable[[], str]) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )
