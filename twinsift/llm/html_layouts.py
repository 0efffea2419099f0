"""Synthetic labelled pages in common layouts, used to train the default extractor.

Articles and boilerplate use similar placeholder text, so the model learns from structure and markup rather than
from a particular language.
"""

from random import Random

from twinsift.llm.html_tree import HINT_GROUPS

# Typical phrases for each kind of boilerplate.
BOILERPLATE_PHRASES = {
    "footer": ("©", "Copyright", "All rights reserved.", "Privacy policy"),
    "notice": (
        "We use cookies.",
        "Privacy policy",
        "Please enable JavaScript.",
        "Subscribe",
    ),
    "advert": ("Advertisement", "Sponsored"),
    "form": ("Subscribe", "Sign up", "Newsletter", "Log in"),
    "comment": ("Reply", "Comments", "says:", "wrote:"),
    "sidebar": ("Related", "Read more"),
    "meta": ("Share", "Posted by"),
}


class _PageGenerator:
    """Generates one random page, with its own probabilities of using semantic tags and descriptive class names."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.semantic, self.named = self.pick(
            (1, 0.1), (1, 0.9), (0.5, 0.7), (0, 1), (0, 1), (0.3, 0.3), (0, 0)
        )
        self.scale = self.pick(4, 15, 40, 40, 90)
        self.blocks: list[str] = []

    def pick(self, *options):
        return self.random.choice(options)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, generate, min_count: int, max_count: int) -> str:
        return "".join(
            generate() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, median_words: int, kind: str = "") -> str:
        n_words = max(1, int(median_words * self.random.lognormvariate(0, 0.7)))
        text = f"{self.random.getrandbits(self.pick(16, 32)):x}" + " words" * (
            n_words - 1
        )
        if kind in BOILERPLATE_PHRASES and self.chance(0.4):
            text += " " + self.pick(*BOILERPLATE_PHRASES[kind])
        return text + "." * self.chance(0.8 if median_words > 5 else 0.2)

    def box(
        self,
        kind: str,
        inner_html: str,
        semantic_tag: str = "div",
        marked: bool = False,
    ) -> str:
        """Wrap ``inner_html`` in a container. If ``marked``, the tag or class name always identifies its ``kind``."""
        tag = (
            semantic_tag
            if self.chance(self.semantic)
            else self.pick("div", "div", "div", "section")
        )
        class_name = self.pick("", "x7", "box")
        if self.chance(self.named) or (marked and tag in ("div", "section", "p")):
            class_name = self.pick(*HINT_GROUPS[f"{kind}_hint"].split())
            class_name += self.pick(
                *[""] * 9, "-wrapper", "-inner", "-content", "-text", "-main"
            )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def misnamed(self, inner_html: str) -> str:
        """Wrap ``inner_html`` in a div with misleading boilerplate class names, such as ``post comments-open``."""
        class_names = (
            self.pick(*HINT_GROUPS[f"{kind}_hint"].split())
            for kind in self.random.sample([*BOILERPLATE_PHRASES], 2)
        )
        return f'<div class="{self.pick("post", "has", "layout")} {next(class_names)} {self.pick("", *class_names)}">{inner_html}</div>'

    def link(self, median_words: int = 1, kind: str = "") -> str:
        return f'<a href="/">{self.words(median_words, kind)}</a> '

    def links(self, median_words: int = 1) -> str:
        list_templates = ("<ul>{}</ul>", "<li>{}</li>")
        outer_template, item_template = self.pick(
            list_templates,
            list_templates,
            list_templates,
            ("{}", "{}"),
            ("{}", "{}|"),
            ("{}", "<p>{}</p>"),
        )
        return outer_template.format(
            self.some(lambda: item_template.format(self.link(median_words)), 1, 9)
        )

    def prose(self, median_words: int, kind: str) -> str:
        template = self.pick("<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{} ")
        return template.format(
            self.words(median_words, kind) + " " + self.link(2) * self.chance(0.25)
        )

    def caption(self, kind: str) -> str:
        return "<{0}>{1}</{0}>".format(
            self.pick("h2", "h3", "div"), self.words(2, kind)
        ) * self.chance(0.5)

    def menu(self) -> str:
        return self.box("menu", self.links(), "nav")

    def masthead(self, marked: bool = False) -> str:
        site_name = self.pick("<h1>{}</h1>", "<div>{}</div>", "{}").format(
            self.pick(self.link(2), self.words(2))
        )
        inner_html = self.pick(
            site_name, site_name, site_name + self.prose(6, ""), self.prose(6, "")
        ) + self.menu() * self.chance(0.6)
        return self.box("header", inner_html, "header", marked)

    def footer(self, marked: bool = False) -> str:
        inner_html = self.some(
            lambda: self.prose(self.pick(3, 12, 30), "footer"), 1, 2
        ) + self.links() * self.chance(0.4)
        return self.box("footer", inner_html, "footer", marked)

    def notice(self, marked: bool = False) -> str:
        inner_html = self.some(
            lambda: self.prose(22, "notice"), 1, 2
        ) + "<button>OK</button>" * self.chance(0.4)
        return self.box("notice", inner_html, self.pick("div", "div", "aside"), marked)

    def advert(self, marked: bool = False) -> str:
        if self.chance(0.3):
            return self.box(
                "advert",
                self.pick("{}", "<p>{}</p>").format(self.link(8, "advert")),
                "aside",
            )
        if self.chance(0.4):
            return self.box(
                "advert", self.words(10, "advert"), self.pick("div", "p"), marked
            )
        return self.box(
            "advert",
            self.prose(self.pick(10, 30), "advert"),
            self.pick("div", "aside"),
            marked,
        )

    def form(self, marked: bool = False) -> str:
        fields = self.some(lambda: f"<label>{self.words(2)}</label><input>", 1, 3)
        call_to_action = self.caption("form") + self.prose(14, "form") * self.chance(
            0.6
        )
        return self.box("form", call_to_action + fields, "form", marked)

    def sharing(self, marked: bool = False) -> str:
        if self.chance(0.5):
            return self.box("meta", self.links())
        return self.box(
            "meta",
            self.words(4, "meta") + " " + self.link(2) * self.chance(0.5),
            "p",
            marked,
        )

    def sidebar(self, marked: bool = False) -> str:
        def make_teaser() -> str:
            return self.box(
                self.pick("content", "sidebar"),
                f"<h3>{self.link(5)}</h3>{self.prose(20, '')}",
                "article",
            )

        def make_widget() -> str:
            about_html = self.some(lambda: self.prose(35, "sidebar"), 1, 2)
            return self.caption("sidebar") + self.pick(
                self.links(4), self.links(4), self.some(make_teaser, 1, 4), about_html
            )

        if self.chance(0.3):
            return self.box("sidebar", self.caption("sidebar") + self.links(5), "aside")
        return self.box("sidebar", self.some(make_widget, 1, 2), "aside", marked)

    def comments(self, marked: bool = False) -> str:
        tag = self.pick("div", "article", "li")
        byline_template = self.pick("<div>{}</div>", "<b>{}</b>", "<h4>{}</h4>", "")
        make_author = self.pick(self.link, self.words)
        median_words = self.pick(10, 30, 70)
        body_template = self.pick(
            "{}", "{}", "<div>{}</div>", '<div class="content">{}</div>'
        )

        def make_comment() -> str:
            body = body_template.format(
                self.some(lambda: f"<p>{self.words(median_words)}</p>", 1, 2)
            )
            inner_html = byline_template.format(make_author(2, "comment")) + body
            return (
                self.box("comment", inner_html, tag)
                if byline_template or tag != "div"
                else inner_html
            )

        inner_html = (
            self.caption("comment")
            + self.some(make_comment, 1, 6)
            + self.form() * self.chance(0.3)
        )
        return self.box("comment", inner_html, "section", marked or not byline_template)

    def block(self, tag: str, median_words: int, kind: str = "") -> str:
        """Generate an article block and record it as main text. It may include links or boilerplate phrases."""
        kind = kind or self.pick(*BOILERPLATE_PHRASES) * self.chance(0.05)
        fragments = [
            self.words(median_words, kind),
            *(self.words(2) for _ in range(self.pick(0, 0, 0, 1, 2))),
        ]
        self.blocks.append(" ".join(fragments))
        inline_elements = (
            self.pick('<a href="/">{}</a>', "<em>{}</em>").format(fragment)
            for fragment in fragments[1:]
        )
        inner_html = " ".join([fragments[0], *inline_elements])
        if tag == "h1" and self.chance(0.1):
            inner_html = f'<a href="/">{inner_html}</a>'
        class_name = self.pick("title", "lead", "text", "post-title") * self.chance(
            0.15 * self.named
        )
        return (
            f'<{tag} class="{class_name}">{inner_html}</{tag}>'
            if tag
            else f"{inner_html}<hr>"
        )

    def passage(self, paragraph_tag: str) -> str:
        def make_table_row() -> str:
            return f"<tr>{self.some(lambda: self.block('td', 2), 2, 3)}</tr>"

        if self.chance(0.7):
            return self.block(
                paragraph_tag, self.pick(self.scale, self.scale, self.scale, 3)
            )
        return self.pick(
            lambda: self.block("h2", 4) + self.block(paragraph_tag, self.scale),
            lambda: f"<ul>{self.some(lambda: self.block('li', self.pick(2, 10)), 2, 5)}</ul>",
            lambda: f"<table>{self.some(make_table_row, 1, 3)}</table>",
            lambda: f"<blockquote>{self.block('p', 20)}</blockquote>",
            lambda: self.block(self.pick("pre", "blockquote"), 15),
            lambda: f"<figure><img>{self.block('figcaption', 8)}</figure>",
            lambda: "<{0}>{1}{2}</{0}>".format(
                self.pick("section", "div"),
                self.some(lambda: self.block("h2", 4), 0, 1),
                self.some(lambda: self.block("p", self.scale), 1, 4),
            ),
            lambda: self.advert(marked=True),
            lambda: self.pick(
                self.advert, self.sidebar, self.form, self.notice, self.sharing
            )(marked=True),
        )()

    def story(self) -> str:
        """Generate the article content, interleaved with typical in-article boilerplate."""
        title = (
            self.block(self.pick("h1", "h1", "h1", "h2"), 7)
            if self.chance(0.85)
            else ""
        )
        title += self.sharing(marked=True) * self.chance(0.2)
        if title and self.chance(0.3):
            title = self.pick(
                "<header>{}</header>", '<div class="entry-header">{}</div>'
            ).format(title)
        tag = self.pick(*["p"] * 8, "div", "")
        body = self.block(tag, self.scale) + self.some(
            lambda: self.passage(tag), 0, self.pick(0, 0, 3, 8, 8, 24)
        )
        if self.chance(0.1):
            body += self.block(tag, 2, "footer")
        if self.chance(0.25):
            wrap_section = self.pick(
                "<section>{}</section>", "<div>{}</div>", '<div class="text">{}</div>'
            ).format
            max_blocks = self.pick(1, 1, 4)
            body = wrap_section(body) + self.some(
                lambda: wrap_section(
                    self.some(lambda: self.block(tag, self.scale), 1, max_blocks)
                ),
                0,
                9,
            )
        if self.chance(0.3):
            body = self.box("content", body)
        trailing_generators = (self.sharing, self.sidebar, self.comments, self.footer)
        return (
            title
            + body
            + "".join(
                generate(marked=True)
                for generate in trailing_generators
                if self.chance(0.12)
            )
        )

    def html(self) -> str:
        boilerplate_density = self.pick(0, 0.4, 1, 1, 1.4)
        article_layout = self.pick(*["boxed"] * 12, "bare", "bare", "absent")

        def sample_boilerplate(*options) -> str:
            elements = [
                generate()
                for generate, probability in options
                if self.chance(probability * boilerplate_density)
            ]
            return "".join(self.random.sample(elements, len(elements)))

        def mark_unless_boxed(generate):
            return lambda: generate(marked=article_layout != "boxed")

        advert, notice, sidebar, comments = map(
            mark_unless_boxed, (self.advert, self.notice, self.sidebar, self.comments)
        )
        page = "" if article_layout == "absent" else self.story()
        if article_layout == "boxed" and "<h1" in page and self.chance(0.08):
            page = self.misnamed(page)
        elif article_layout == "boxed":
            page = self.box("content", page, self.pick("article", "article", "main"))
        page = (
            sample_boilerplate((self.menu, 0.15), (advert, 0.3))
            + page
            + sample_boilerplate((comments, 0.45), (advert, 0.2))
        )
        if self.chance(0.35):
            page = self.box("content", page, "main")
        left = sample_boilerplate((sidebar, 0.2))
        right = sample_boilerplate((sidebar, 0.45), (self.form, 0.15))
        top, bottom = (
            f"<tr><td>{self.words(5, kind)}" * self.chance(0.5)
            for kind in ("", "footer")
        )
        table_layout = (
            f"<table>{top}<tr><td>{left}<td>{page}<td>{right}{bottom}</table>"
        )
        page = left + page + right
        page = self.pick(
            *[page] * 5,
            *[self.box("layout", page), table_layout] * 2,
            self.misnamed(page),
        )
        page = (
            sample_boilerplate(
                (mark_unless_boxed(self.masthead), 0.55),
                (self.menu, 0.6),
                (notice, 0.25),
                (advert, 0.15),
            )
            + page
        )
        page += sample_boilerplate(
            (mark_unless_boxed(self.footer), 0.8)
        ) + sample_boilerplate((notice, 0.15))
        return self.pick(
            *[page] * 8,
            self.box("layout", page),
            self.box("layout", page),
            f"<form><input>{page}</form>",
        )


def generate_labelled_pages(seeds: range) -> list[tuple[str, str]]:
    """Generate one (HTML, main text) pair per seed."""
    return [
        (generator.html(), "\n\n".join(generator.blocks))
        for generator in map(_PageGenerator, seeds)
    ]
