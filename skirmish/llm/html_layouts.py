"""Generate labelled synthetic training pages by rendering crawl text into random HTML layouts.

Crawl data is unlabelled, and a sample may contain only one template. Articles and boilerplate are
generated from the same source texts, using common markup styles: semantic tags, class names, bare
containers or table layouts, sometimes nested in wrappers with misleading names.
"""

import random
from html import escape

from skirmish.llm.html_pages import LANDMARK_KEYWORDS, Landmark

BOILERPLATE_TAGS = {
    Landmark.NAVIGATION: ["nav", "div role='navigation'"],
    Landmark.HEADER: ["header", "div role='banner'"],
    Landmark.FOOTER: ["footer", "div role='contentinfo'"],
    Landmark.SIDEBAR: ["aside", "div role='complementary'"],
    Landmark.NOTICE: ["dialog", "div role='alert'"],
    Landmark.FORM: ["form"],
}
# Phrases that identify boilerplate when the markup does not.
BOILERPLATE_PHRASES = {
    Landmark.FOOTER: [
        "© {year} {name}",
        "Copyright {year} {name}. All rights reserved.",
        "Copyright © {year} {name}",
        "(c) {year} {name} | Privacy policy | Terms of use",
        "Powered by {name}",
        "All rights reserved.",
        "All rights reserved. Contact the webmaster.",
    ],
    Landmark.NOTICE: [
        "We use cookies to improve your experience.",
        "This site uses cookies. Accept",
    ],
    Landmark.ADVERT: ["Advertisement", "Sponsored", "Sponsored links"],
    Landmark.FORM: [
        "Subscribe to our newsletter",
        "Login or register",
        "Sign up for our newsletter.",
    ],
}
# Boilerplate keywords. Excluded from sampled text so that they remain a reliable signal.
BOILERPLATE_WORDS = """
    © (c) copyright rights reserved privacy powered webmaster cookies advertisement sponsored
    subscribe newsletter login register impressum
""".split()
NEUTRAL_NAMES = (
    "wrap container row col inner box page site layout block grid text".split()
)
INNER_BOILERPLATE = [
    Landmark.ADVERT,
    Landmark.RELATED,
    Landmark.FORM,
    Landmark.NOTICE,
    Landmark.SIDEBAR,
    Landmark.NAVIGATION,
]


def render_element(start_tag: str, *children: str) -> str:
    """Render an HTML element from a tag with attributes, e.g. "div class='row'", and children."""
    return f"<{start_tag}>{''.join(children)}</{start_tag.split()[0]}>"


class LayoutGenerator:
    """Generates random pages with ground-truth article text. ``texts`` must not be empty."""

    def __init__(self, texts: list[str], seed: int):
        words = (word for text in texts for word in text.split())
        self.words = [
            word for word in words if word.lower().strip(".,") not in BOILERPLATE_WORDS
        ]
        self.rng = random.Random(seed)
        self.article = []
        self.style = "semantic"

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability

    def pick(self, *options):
        return self.rng.choice(options)

    def text(self, min_words: int, max_words: int, is_sentence: bool = False) -> str:
        start = self.rng.randrange(len(self.words))
        count = self.rng.randint(min_words, max_words)
        words = [self.words[(start + k) % len(self.words)][:20] for k in range(count)]
        return " ".join(words).rstrip(".!?") + "." * is_sentence or "-"

    def sentences(self) -> str:
        return self.text(
            *self.pick((1, 12), (10, 40), (10, 40), (30, 200)), self.chance(0.75)
        )

    def stock_phrase(self, landmark: Landmark) -> str:
        phrase = self.rng.choice(BOILERPLATE_PHRASES[landmark])
        return phrase.format(year=self.rng.randint(1995, 2030), name=self.text(1, 2))

    def named(
        self, keyword: str, tags: tuple[str, ...] = ("div", "div", "section")
    ) -> str:
        neutral = self.rng.choice(NEUTRAL_NAMES)
        name = self.pick(
            keyword, keyword, f"{keyword}-{neutral}", f"{neutral} {keyword}"
        )
        return f"{self.rng.choice(tags)} {self.pick('class', 'id')}='{name}'"

    def word_for(self, *landmarks: Landmark) -> str:
        return self.rng.choice(LANDMARK_KEYWORDS[self.rng.choice(landmarks)].split())

    def links(self) -> str:
        items = [
            f"<a href='/'>{escape(self.text(1, 3))}</a>"
            for _ in range(self.rng.randint(1, 7))
        ]
        if self.chance(0.5):
            return render_element("ul", *(render_element("li", item) for item in items))
        if self.chance(0.3):
            return "".join(
                render_element(self.pick("p", "div"), item) for item in items
            )
        return self.pick(" | ", " ", "<br>", " > ").join(items)

    def kept(self, start_tag: str, text: str, link_probability: float = 0.15) -> str:
        """Render a block and label its text as article content. May add a link or inline advert."""
        words = text.split()
        start, end = sorted(self.rng.randint(0, len(words)) for _ in range(2))
        before, link_text, after = map(
            " ".join, (words[:start], words[start:end], words[end:])
        )
        if self.chance(0.04) and before and words[start:]:
            rest = " ".join(words[start:])
            self.article += [before, rest]
            inline_tag = self.rng.choice(
                [self.named(self.word_for(*INNER_BOILERPLATE[:2]), ("span",)), "button"]
            )
            inner = f"{escape(before)} {render_element(inline_tag, escape(self.text(1, 8)))} {escape(rest)}"
            return render_element(start_tag, inner)
        self.article.append(text)
        if self.chance(link_probability):
            link = render_element("a href='/'", escape(link_text))
            return render_element(start_tag, f"{escape(before)} {link} {escape(after)}")
        return render_element(start_tag, escape(text))

    def article_part(self, paragraph_tag: str, has_landmark: bool) -> str:
        """Generate a random article block, such as a paragraph, heading, list, quote or table."""
        item_range = range(self.rng.randint(1, 4))
        match self.rng.choice(
            [*["paragraph"] * 9, "heading", "list", "quote", "table", "other"]
        ):
            case "heading":
                heading = self.kept(
                    self.pick("h2", "h2", "h3", "h4"), self.text(1, 8), 0.05
                )
                return heading + self.kept(paragraph_tag, self.sentences())
            case "list":
                items = [
                    self.kept("li", self.text(1, 14, self.chance(0.3)))
                    for _ in item_range
                ]
                return render_element(self.pick("ul", "ol"), *items)
            case "quote":
                if self.chance(0.5):
                    return self.kept("blockquote", self.sentences())
                return render_element("blockquote", self.kept("p", self.sentences()))
            case "table":
                rows = [
                    [self.kept(tag, self.text(1, 4), 0) for _ in item_range]
                    for tag in ("th", "td")
                ]
                rows = "".join(render_element("tr", *cells) for cells in rows)
                return render_element(
                    "table", render_element("tbody", rows) if self.chance(0.5) else rows
                )
            case "other":
                outer_tag, inner_tag = self.pick(
                    ("figure", "figcaption"), ("dl", "dd"), ("div", "pre")
                )
                return render_element(
                    outer_tag, self.kept(inner_tag, self.text(2, 25, self.chance(0.5)))
                )
        if has_landmark and self.chance(0.06):
            # Inside an article landmark, even a bare link or a boilerplate phrase is content.
            text = self.pick(
                self.text(1, 8),
                self.stock_phrase(self.rng.choice(list(BOILERPLATE_PHRASES))),
            )
            self.article.append(text)
            return render_element(
                paragraph_tag,
                self.pick("<a href='/'>{}</a>", "{}").format(escape(text)),
            )
        return self.kept(paragraph_tag, self.sentences())

    def furniture(self, landmark: Landmark, may_be_bare: bool = True) -> str:
        """Generate a boilerplate block of the given landmark type."""
        is_bare = may_be_bare and self.chance(
            0.85 if self.style in ("bare", "table") else 0.1
        )
        heading = render_element(self.pick("h2", "h3", "h4"), escape(self.text(1, 3)))
        if is_bare and landmark != Landmark.COMMENT:
            if landmark in BOILERPLATE_PHRASES:
                inner = escape(self.stock_phrase(landmark))
                inner = render_element("p", inner) if self.chance(0.4) else inner
                if inner.startswith("<p>") and self.chance(0.5):
                    return inner
                inner += (
                    " " + self.links()
                    if landmark == Landmark.FOOTER and self.chance(0.3)
                    else ""
                )
            elif landmark == Landmark.HEADER:
                inner = render_element(
                    self.pick("div", "h2", "b"), escape(self.text(1, 4))
                )
            else:
                inner = (
                    heading * (landmark != Landmark.NAVIGATION and self.chance(0.5))
                    + self.links()
                )
                if landmark == Landmark.SIDEBAR and self.chance(0.5):
                    blurb = render_element("p", escape(self.text(4, 20, True)))
                    inner = heading + blurb + self.links() * self.chance(0.7)
            return render_element("div", inner)

        def generate_paragraphs() -> str:
            texts = [escape(self.sentences()) for _ in range(self.rng.randint(1, 3))]
            return (
                "".join(render_element("p", text) for text in texts)
                if self.chance(0.8)
                else texts[0]
            )

        if landmark == Landmark.COMMENT:
            start_tag = self.pick(
                "article", "div", "li", "div class='comment'", "div class='post'"
            )
            replies = [
                render_element(start_tag, generate_paragraphs())
                for _ in range(self.rng.randint(1, 4))
            ]
            inner = heading * self.chance(0.6) + "".join(replies)
        elif landmark == Landmark.HEADER:
            inner = (
                render_element(self.pick("h1", "div"), escape(self.text(1, 4)))
                + self.links()
            )
        elif landmark == Landmark.FORM:
            inner = heading * self.chance(0.3) + generate_paragraphs() * self.chance(
                0.4
            )
            inner += render_element(
                self.pick("label", "button"), escape(self.text(1, 3))
            )
        else:
            teaser = render_element(
                self.pick("article", "div class='content'"),
                heading,
                generate_paragraphs(),
            )
            inner = self.pick(
                generate_paragraphs(),
                generate_paragraphs(),
                self.links(),
                heading + self.links(),
                teaser,
            )
        if landmark in BOILERPLATE_TAGS and self.chance(
            0.8 if self.style == "semantic" else 0.15
        ):
            return render_element(self.rng.choice(BOILERPLATE_TAGS[landmark]), inner)
        if self.chance(0.05):
            return render_element(
                self.pick("div class='hidden'", "div aria-hidden='true'"), inner
            )
        return render_element(self.named(self.word_for(landmark)), inner)

    def some_furniture(
        self, probabilities: dict[Landmark, float], may_be_bare: bool = True
    ) -> str:
        selected = [landmark for landmark, p in probabilities.items() if self.chance(p)]
        return "".join(self.furniture(landmark, may_be_bare) for landmark in selected)

    def teasers(self) -> list[str]:
        """Generate previews of other articles, identifiable as boilerplate only by position."""
        parts = [render_element("h2", escape(self.text(1, 3)))] * self.chance(0.6)
        for _ in range(self.rng.randint(1, 4)):
            heading = render_element(
                "h3",
                render_element(self.pick("a href='/'", "b"), escape(self.text(2, 9))),
            )
            parts.append(
                render_element(
                    "article",
                    heading,
                    render_element("p", escape(self.text(3, 30, True))),
                )
            )
        return parts

    def main_column(self) -> str:
        """Generate the article along with its embedded and trailing boilerplate."""
        tags_by_style = {
            "semantic": ["article", "article", "main", "div role='main'"],
            "named": [
                self.named(
                    self.word_for(
                        Landmark.ARTICLE,
                        Landmark.ARTICLE,
                        Landmark.MAIN,
                        Landmark.CONTENT,
                    )
                )
            ],
        }
        start_tag = self.rng.choice(tags_by_style.get(self.style, ["div"]))
        has_landmark = start_tag != "div"
        paragraph_tag = self.rng.choice(["p"] * 6 + ["div"])
        title = ""
        if self.chance(0.75):
            title = self.kept(
                self.rng.choice(["h1"] * 5 + ["h2"]),
                self.text(1, 12, self.chance(0.2)),
                0.05,
            )
            if start_tag == "article" and self.chance(0.3):
                subtitle = self.kept("p", self.text(2, 20)) if self.chance(0.4) else ""
                title = render_element("header", title, subtitle)
        parts = []
        for _ in range(
            self.pick(1, 1, 1, 2, 2, 3, 4, 6, 12) - (has_landmark and self.chance(0.1))
        ):
            parts.append(self.article_part(paragraph_tag, has_landmark))
            if self.chance(0.12):
                parts.append(
                    self.furniture(
                        self.rng.choice(INNER_BOILERPLATE), may_be_bare=False
                    )
                )
        if has_landmark and self.chance(0.25):
            # A trailing copyright notice is content if it is inside the article landmark.
            parts.append(
                self.kept(paragraph_tag, self.stock_phrase(Landmark.FOOTER), 0)
            )
        if not has_landmark:
            parts.insert(
                self.rng.randint(0, len(parts)),
                self.kept(paragraph_tag, self.text(20, 60, True)),
            )
        if len(parts) > 2 and self.chance(0.2):
            split_index = self.rng.randrange(1, len(parts))
            tag = self.pick("section", "div")
            parts = [
                render_element(tag, *parts[:split_index]),
                render_element(tag, *parts[split_index:]),
            ]
        body = "".join(parts)
        if self.chance(0.3):
            content_tags = [
                "div class='entry-content'",
                "div class='post-body'",
            ] * has_landmark
            body = render_element(self.pick("div", *content_tags), body)

        trailing_probabilities = {
            Landmark.RELATED: 0.2,
            Landmark.FOOTER: 0.08,
            Landmark.COMMENT: 0.3,
            Landmark.FORM: 0.1,
        }
        inside, after = (
            self.some_furniture(trailing_probabilities, False) * self.chance(p)
            for p in (0.4, 0.8)
        )
        if start_tag == "article" and "<h1" in title and self.chance(0.3):
            after += render_element(self.pick("section", "div"), *self.teasers())
        if self.style == "named" and title.startswith("<h1") and self.chance(0.25):
            return render_element(
                "div", title, render_element(start_tag, body, inside), after
            )
        if not has_landmark and self.chance(0.4):
            legal_notice = render_element(
                paragraph_tag, escape(self.stock_phrase(Landmark.FOOTER))
            )
            return title + body + after + legal_notice * self.chance(0.7)
        return render_element(start_tag, title, body, inside) + after

    def wrapped(self, inner: str) -> str:
        """Wrap HTML in up to three containers, some with misleading boilerplate-like names."""
        for _ in range(self.pick(0, 0, 1, 1, 2, 3)):
            misleading_name = self.word_for(
                Landmark.SIDEBAR,
                Landmark.HEADER,
                Landmark.NAVIGATION,
                Landmark.ADVERT,
                Landmark.FOOTER,
            )
            start_tags = ["div", self.named(self.rng.choice(NEUTRAL_NAMES))]
            if self.style in ("semantic", "named"):
                start_tags.append(
                    self.named(self.word_for(Landmark.MAIN, Landmark.CONTENT))
                )
            if "<h1" in inner and self.chance(0.3):
                start_tags = [
                    self.named(misleading_name),
                    f"div class='content-{misleading_name}-wrap'",
                    "form",
                ]
            inner = render_element(self.rng.choice(start_tags), inner)
        return inner

    def plain_page(self) -> str:
        """Generate a page of plain paragraphs with an optional container, navigation and footer."""
        self.style, max_words = "semantic", self.pick(2, 10, 60, 300)
        count = self.pick(1, 1, 1, 2, 3, 30 if max_words < 60 else 5)
        parts = [
            self.kept("p", self.text(1, max_words, self.chance(0.5)), 0)
            for _ in range(count)
        ]
        body = "".join(parts)
        if count == 1 and self.chance(0.3):
            body = body.removeprefix("<p>").removesuffix("</p>")
        if self.chance(0.7):
            body = render_element(
                self.pick("article", "article", "main", "div", "body"), body
            )
        before, after = (
            {landmark: 0.3} for landmark in (Landmark.NAVIGATION, Landmark.FOOTER)
        )
        return (
            self.some_furniture(before, False)
            + body
            + self.some_furniture(after, False)
        )

    def page(self) -> tuple[str, set[str]]:
        """Generate a page and return its HTML and the texts of its article's leaf nodes."""
        self.article = []
        self.style = self.rng.choice(["semantic", "named", "bare"] * 2 + ["table"])
        top = self.some_furniture(
            {
                Landmark.NOTICE: 0.2,
                Landmark.HEADER: 0.5,
                Landmark.NAVIGATION: 0.7,
                Landmark.ADVERT: 0.25,
            }
        )
        left, right = (
            self.some_furniture({Landmark.SIDEBAR: 0.3, Landmark.NAVIGATION: 0.15})
            for _ in "lr"
        )
        bottom = self.some_furniture(
            {Landmark.ADVERT: 0.15, Landmark.FOOTER: 0.8, Landmark.NOTICE: 0.1}
        )
        if self.chance(0.03):
            landmarks = [
                Landmark.NOTICE,
                Landmark.NAVIGATION,
                Landmark.ADVERT,
                Landmark.FOOTER,
            ]
            self.style = "semantic"
            boilerplate_html = self.some_furniture(dict.fromkeys(landmarks, 0.5), False)
            return boilerplate_html.replace("article", "div"), set()

        if self.chance(0.12):
            return self.plain_page(), set(self.article)

        column = self.main_column()
        if self.style == "table":

            def render_row(*cells: str) -> str:
                unwrapped = [
                    cell.removeprefix("<div>") if self.chance(0.7) else cell
                    for cell in cells
                ]
                return render_element(
                    "tr", *(render_element("td", cell) for cell in unwrapped if cell)
                )

            body = render_element(
                "table",
                render_row(top),
                render_row(left, column, right),
                render_row(bottom),
            )
        else:
            body = top + self.wrapped(left + self.wrapped(column) + right) + bottom
        # Text outside the article landmark is boilerplate even without any other signal.
        if self.style == "semantic" and self.chance(0.3):
            distractor = render_element(
                self.pick("div", "p"), escape(self.text(2, 30, self.chance(0.6)))
            )
            distractor = (
                render_element("div", distractor) if self.chance(0.5) else distractor
            )
            body = self.pick(distractor + body, body + distractor)
        body = (
            self.wrapped(body) if self.chance(0.3) and self.style != "named" else body
        )
        return render_element("body", body) if self.chance(0.7) else body, set(
            self.article
        )
