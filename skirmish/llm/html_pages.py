"""Parse a web page into a sequence of text leaves with structural features from the DOM tree.

Tag and class names are unreliable on their own: 'sidebar' also appears in 'content-sidebar-wrap',
and some sites wrap the whole page in a form. Each leaf's features therefore combine its nearest
tags and landmarks, ordered by depth, with text statistics of its ancestors relative to the rest of
the page. These are the inputs to the network that classifies leaves as article or boilerplate.
"""

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np

# The tags that start a new block of text. Every other tag is inline, as it is in a browser.
BLOCK_TAGS = """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu
    nav ol p pre search section summary table tbody td tfoot th thead tr ul
""".split()
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Tags that structure text content, as opposed to layout containers.
PROSE_TAGS = HEADINGS | set("blockquote dd dl dt figure li ol p pre ul".split())
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = set(
    """annotation audio canvas datalist iframe noembed noframes noscript object rp script style svg
    template title video""".split()
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"(?<![\w-])(display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)
# Maps each tag with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": set(BLOCK_TAGS),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "head": set(BLOCK_TAGS),
}


class Landmark(IntEnum):
    """Landmark types: article landmarks from strongest to weakest signal, then boilerplate."""

    ARTICLE_TAG = 0
    ARTICLE = 1
    MAIN = 2
    CONTENT = 3
    NAVIGATION = 4
    HEADER = 5
    FOOTER = 6
    SIDEBAR = 7
    NOTICE = 8
    ADVERT = 9
    RELATED = 10
    FORM = 11
    CONTROL = 12
    COMMENT = 13
    HIDDEN = 14
    # Set alongside another landmark that comes from a tag or role rather than a keyword match.
    DECLARED = 15


# The tags and roles that declare a landmark.
DECLARED_LANDMARKS = {
    Landmark.ARTICLE_TAG: "article articlebody",
    Landmark.MAIN: "main",
    Landmark.NAVIGATION: "nav menu navigation menubar",
    Landmark.HEADER: "header banner",
    Landmark.FOOTER: "footer contentinfo",
    Landmark.SIDEBAR: "aside complementary",
    Landmark.NOTICE: "dialog alert alertdialog",
    Landmark.FORM: "form search",
    Landmark.CONTROL: "button fieldset label option select textarea",
    Landmark.COMMENT: "comment",
}
# The keywords in a class, id or custom tag name that suggest a landmark.
LANDMARK_KEYWORDS = {
    Landmark.ARTICLE: "article story post entry hentry",
    Landmark.MAIN: "main",
    Landmark.CONTENT: "content contents prose",
    Landmark.NAVIGATION: "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc skip",
    Landmark.HEADER: "header masthead topbar logo",
    Landmark.FOOTER: "footer foot colophon copyright legal",
    Landmark.SIDEBAR: "sidebar sidebars aside rail widget widgets",
    Landmark.NOTICE: "notice alert cookie cookies consent gdpr modal popup overlay paywall disclaimer",
    Landmark.ADVERT: "ad ads adv advert adverts advertisement advertising adsbygoogle adsense adslot "
    "banner promo promoted sponsor sponsored outbrain taboola",
    Landmark.RELATED: "related recommended popular trending share sharing social",
    Landmark.FORM: "form search login signup newsletter subscribe subscription",
    Landmark.COMMENT: "comment comments commentlist replies reply respond responses disqus discussion",
}
CONTROL_TAGS = set(DECLARED_LANDMARKS[Landmark.CONTROL].split())
# The id of a heading or section is often a slug of its title, so it only counts as a landmark if
# it consists entirely of landmark keywords and these layout words.
LAYOUT_WORDS = (
    "area bar block box container list section site top bottom wrap wrapper".split()
)
KNOWN_WORDS = {*LAYOUT_WORDS, *" ".join(LANDMARK_KEYWORDS.values()).split()}
HIDDEN_CLASSES = {
    "hidden",
    "hide",
    "d-none",
    "sr-only",
    "visually-hidden",
    "screen-reader-text",
}
# Classes such as 'has-sidebar' or 'comments-open' describe a state or topic, not an element type.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|without|no|tag|category|author)[-_]\S*"
    r"|\S*[-_](?:open|closed|enabled|disabled|free)(?!\S))"
)


def to_bitmask(*landmarks: int) -> int:
    """Encode the given landmarks as a bitmask."""
    return sum(1 << landmark for landmark in set(landmarks))


ARTICLE_MASK = to_bitmask(*range(Landmark.NAVIGATION))
BOILERPLATE_MASK = to_bitmask(*range(Landmark.NAVIGATION, Landmark.DECLARED))
# On inline elements, 'comment' or 'header' usually refers to a style rather than a page region.
INLINE_MASK = to_bitmask(
    Landmark.ADVERT,
    Landmark.NOTICE,
    Landmark.RELATED,
    Landmark.CONTROL,
    Landmark.HIDDEN,
)
# Score adjustments on a natural-log scale, relative to plain markup: penalties for elements less
# likely to contain the article, and bonuses for those with the main heading or an article landmark.
LANDMARK_PENALTIES = {
    Landmark.COMMENT: 5.0,
    Landmark.CONTROL: 9.0,
    Landmark.HIDDEN: 3.0,
    Landmark.RELATED: 3.0,
}
NAMED_DOUBT = 2.0
DECLARED_DOUBT = 4.0
TITLE_CREDIT = 2.0
LANDMARK_CREDIT = 2.0

TAG_CODES = {tag: code for code, tag in enumerate(BLOCK_TAGS, start=1)}
# The bit width of each depth-aware path feature: three tags, three landmarks and the zone.
PATH_WIDTHS = [len(TAG_CODES) + 1] * 3 + [len(Landmark)] * 4
MEASURE_COUNT = 25


def _split_identifiers(identifiers: str) -> set[str]:
    return {
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", identifiers)
    }


@lru_cache(4096)
def _detect_landmarks(tag: str, role: str, classes: str, html_id: str) -> int:
    """Return the landmark bitmask for an element's tag, role, class and id."""
    is_title_slug = (tag in PROSE_TAGS or tag == "section") and not _split_identifiers(
        html_id
    ) <= KNOWN_WORDS
    identifiers = classes if is_title_slug else f"{classes} {html_id}"
    roles = {tag, *role.lower().split()}
    declared = [
        landmark
        for landmark, tags in DECLARED_LANDMARKS.items()
        if roles.intersection(tags.split())
    ]
    if to_bitmask(*declared) & BOILERPLATE_MASK & ~to_bitmask(Landmark.FORM):
        declared.append(Landmark.DECLARED)
    words = _split_identifiers(
        MODIFIER_CLASS_PATTERN.sub(
            "", f"{identifiers} {tag}" if "-" in tag else identifiers
        )
    )
    inferred = [
        landmark
        for landmark, keywords in LANDMARK_KEYWORDS.items()
        if words.intersection(keywords.split())
    ]
    if HIDDEN_CLASSES.intersection(identifiers.lower().split()):
        inferred.append(Landmark.HIDDEN)
    return to_bitmask(*declared, *inferred)


class Page(HTMLParser):
    """Parser that collects a page's visible leaves in order, tolerating missing or extra end tags.

    A *leaf* is the text of a block, or the part of it before, inside or after an inline landmark.
    Leaves from the same block share an index in ``blocks``. Elements are indexed in document order,
    and only blocks and landmarks count as elements.
    """

    def __init__(self, html: str | None):
        super().__init__()
        self.parents = array("i", [0])
        self.tags = array("B", [0])
        self.marks = array("i", [0])
        self.texts, self.owners, self.blocks, self.link_chars = [], *(
            array("i") for _ in range(3)
        )
        # Stack of open tags: (tag, element index, depth of the nearest block, is hidden).
        self._open = [("", 0, 0, False)]
        self._open_counts = Counter()
        self._pieces = []
        self._block = 0
        self._linked = 0
        self._in_link = False
        self._has_space = False
        self.feed(html or "")
        self.close()
        self._end_leaf(ends_block=True)

    def _end_leaf(self, ends_block: bool) -> None:
        if self._pieces:
            raw = "".join(self._pieces)
            if text := " ".join(raw.split()):
                is_same_block = bool(self.blocks) and self.blocks[-1] == self._block
                if is_same_block and (self._has_space or raw[0].isspace()):
                    self.texts[-1] += " "
                    text = " " + text
                self.texts.append(text)
                self.owners.append(self._open[-1][1])
                self.blocks.append(self._block)
                self.link_chars.append(min(self._linked, len(text)))
            self._pieces, self._linked, self._has_space = [], 0, raw[-1:].isspace()
        self._block += ends_block

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, element, _, is_hidden = self._open[-1]
            if not is_hidden and element != self._open[-2][1]:
                self._end_leaf(ends_block=tag in TAG_CODES)
            self._open.pop()
            self._open_counts[tag] -= 1
            self._in_link &= tag != "a"

    def handle_starttag(self, tag, attrs):
        is_block = tag in TAG_CODES
        while is_block and tag in IMPLICITLY_CLOSED_BY.get(
            self._open[self._open[-1][2]][0], ()
        ):
            self._close_from(self._open[-1][2])
        _, element, block_depth, is_hidden = self._open[-1]
        if tag in VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif is_block and not is_hidden:
                self._end_leaf(ends_block=True)
            return

        # Ignore <html> and <body> attributes: they describe layout or only apply until a script runs.
        attributes = (
            {}
            if tag in ("html", "body")
            else {key: value or "" for key, value in attrs}
        )
        is_hidden = is_hidden or tag in NON_RENDERED_TAGS
        landmarks = 0
        if attributes or is_block or tag in CONTROL_TAGS or "-" in tag:
            is_hidden |= attributes.get("hidden", "until-found") != "until-found"
            is_hidden |= (
                "style" in attributes
                and HIDDEN_STYLE_PATTERN.search(attributes["style"]) is not None
            )
            role = f"{attributes.get('role', '')} {attributes.get('itemprop', '')}"
            landmarks = _detect_landmarks(
                tag, role, attributes.get("class", ""), attributes.get("id", "")
            )
            if attributes.get("aria-hidden") == "true":
                landmarks |= to_bitmask(Landmark.HIDDEN)
        if not is_block and "-" not in tag:
            in_code = self._open_counts["pre"] or self._open_counts["code"]
            landmarks = landmarks if landmarks & INLINE_MASK and not in_code else 0

        if not is_hidden and (is_block or landmarks):
            self._end_leaf(ends_block=is_block)
            self.parents.append(element)
            self.tags.append(TAG_CODES.get(tag, 0))
            self.marks.append(landmarks)
            element = len(self.parents) - 1
        # A start tag inside a non-rendered element must not implicitly close anything outside it.
        is_scope_boundary = is_block or tag in NON_RENDERED_TAGS
        self._open.append(
            (
                tag,
                element,
                len(self._open) if is_scope_boundary else block_depth,
                is_hidden,
            )
        )
        self._open_counts[tag] += 1
        self._in_link |= tag == "a" and "href" in attributes

    def handle_endtag(self, tag):
        self._in_link &= tag != "a"
        if not self._open_counts[tag] or tag in ("html", "body"):
            return
        # An inline end tag only matches within its own block, unless it closes a custom element.
        can_cross_blocks = tag in TAG_CODES or tag in NON_RENDERED_TAGS or "-" in tag
        for depth in range(
            len(self._open) - 1, 0 if can_cross_blocks else self._open[-1][2], -1
        ):
            if self._open[depth][0] == tag:
                self._close_from(depth)
                return

    def handle_data(self, data):
        if not self._open[-1][3]:
            self._pieces.append(data)
            self._linked += len(data) * self._in_link

    def parse_marked_section(self, i, report=1):
        """Skip '<![...>' as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def text_of(self, keep_mask: np.ndarray) -> str:
        """Concatenate the leaves selected by ``keep_mask``, separating blocks with a blank line."""
        parts, last_block = [], None
        for leaf in np.flatnonzero(keep_mask).tolist():
            text = self.texts[leaf]
            if self.blocks[leaf] == last_block:
                parts[-1] += text.lstrip() if parts[-1].endswith(" ") else text
            else:
                parts.append(text)
            last_block = self.blocks[leaf]
        return "\n\n".join(part.strip() for part in parts)


class PageOutline:
    """Statistics on how a page's text is distributed across its elements.

    A leaf's *zone* is its nearest enclosing boilerplate landmark, or the root. The *leading* zone is
    the one most likely to contain the article, scored by non-link text, main heading and article
    landmarks. The *core* is the smallest container holding most of that zone's text, and the *frame*
    is the lowest common ancestor of the core and the heading.
    """

    def __init__(self, page: Page):
        self.page = page
        self.marks = array("i", page.marks)
        parents = page.parents
        self.chars = self._totals(map(len, page.texts))
        self.linked = self._totals(page.link_chars)
        self.leaf_counts = self._totals(1 for _ in page.texts)
        self._find_zones()
        self.leader = ancestor = self._leading_zone()
        if body_zone := self._misnamed_body():
            self.marks[body_zone] &= ~BOILERPLATE_MASK
            self._find_zones()
        # Boilerplate landmarks on the leading zone and its ancestors only describe the page layout.
        while ancestor:
            self.marks[ancestor] &= ~BOILERPLATE_MASK
            ancestor = parents[ancestor]
        self.free = self._totals(
            (len(text) - link_chars) * (self.zones[owner] == self.leader)
            for text, link_chars, owner in zip(page.texts, page.link_chars, page.owners)
        )
        self.best_marks = self._best_marks()
        self.title_leaf = self._title_leaf()
        self.core = self._core()
        self.main_article = self._main_article()
        self.frame = self.core
        if self.title_leaf is not None:
            self.frame = self._common_ancestor(self.core, page.owners[self.title_leaf])

    def _find_zones(self) -> None:
        """Compute each element's zone and enclosing article landmarks, page-wide and in its zone."""
        page = self.page
        self.zones, self.around, self.inner = (array("i", [0]) for _ in range(3))
        for element in range(1, len(page.parents)):
            parent = page.parents[element]
            landmarks = self.marks[element]
            article_landmarks = landmarks & ARTICLE_MASK
            enclosing_landmarks = self.around[parent] | article_landmarks
            # An article's own header is content, not boilerplate.
            in_article = enclosing_landmarks & to_bitmask(
                Landmark.ARTICLE_TAG, Landmark.ARTICLE
            ) or (
                landmarks & to_bitmask(Landmark.DECLARED)
                and page.tags[parent] == TAG_CODES["main"]
            )
            if in_article and landmarks & BOILERPLATE_MASK == to_bitmask(
                Landmark.HEADER
            ):
                landmarks = self.marks[element] = article_landmarks
            self.zones.append(
                element if landmarks & BOILERPLATE_MASK else self.zones[parent]
            )
            self.around.append(enclosing_landmarks)
            self.inner.append(
                article_landmarks
                if landmarks & BOILERPLATE_MASK
                else article_landmarks | self.inner[parent]
            )

    def _misnamed_body(self) -> int | None:
        """Find an article body whose markup makes it look like boilerplate.

        If the leading zone contains only headings, return the largest prose zone nested in its
        article landmarks, if there is one.
        """
        page = self.page
        heading_codes = {TAG_CODES[tag] for tag in HEADINGS}
        if any(
            page.tags[owner] not in heading_codes for _, owner in self._leading_leaves()
        ):
            return None
        candidates = [
            zone
            for zone in set(self.zones) - {self.leader, 0}
            if self.zones[page.parents[zone]] == self.leader
            and self.inner[page.parents[zone]]
            and self.leaf_counts[zone] > 1
            and self.linked[zone] < self.chars[zone] / 4
            and not self.marks[zone]
            & to_bitmask(
                Landmark.DECLARED, Landmark.COMMENT, Landmark.HIDDEN, Landmark.FORM
            )
        ]
        return max(candidates, key=self.chars.__getitem__, default=None)

    def _totals(self, leaf_values) -> array:
        """Sum per-leaf values over each element's subtree."""
        parents = self.page.parents
        totals = array("q", bytes(8 * len(parents)))
        for owner, value in zip(self.page.owners, leaf_values):
            totals[owner] += value
        for element in range(len(parents) - 1, 0, -1):
            totals[parents[element]] += totals[element]
        return totals

    def _leading_zone(self) -> int:
        page = self.page
        non_link_chars = Counter({0: 0})
        title_zones = set()
        landmark_zones = set()
        strong_landmarks = to_bitmask(
            Landmark.ARTICLE_TAG, Landmark.ARTICLE, Landmark.MAIN
        )
        for text, link_chars, owner in zip(page.texts, page.link_chars, page.owners):
            zone = self.zones[owner]
            non_link_chars[zone] += len(text) - link_chars
            if page.tags[owner] == TAG_CODES["h1"]:
                title_zones.add(zone)
            # Ignore article keywords in the zone's own name: 'related-post' is still boilerplate.
            if self.inner[owner] & (
                strong_landmarks & ~self.marks[zone] | to_bitmask(Landmark.ARTICLE_TAG)
            ):
                landmark_zones.add(zone)

        def score_zone(zone: int) -> float:
            penalty, ancestor = 0.0, zone
            # Nested zones inherit the penalty of enclosing zones, such as a comment section.
            for _ in range(4):
                landmarks = self.marks[ancestor]
                penalty = max(
                    [
                        penalty,
                        *(
                            p
                            for landmark, p in LANDMARK_PENALTIES.items()
                            if landmarks >> landmark & 1
                        ),
                    ]
                )
                penalty = max(
                    penalty, DECLARED_DOUBT * (landmarks >> Landmark.DECLARED & 1)
                )
                ancestor = self.zones[page.parents[ancestor]]
            if zone:
                is_whole_page = self.chars[zone] > 0.8 * self.chars[0]
                is_whole_page &= self.leaf_counts[zone] > 1
                has_article_signal = zone in title_zones or zone in landmark_zones
                if not (has_article_signal or is_whole_page and not penalty):
                    return -math.inf
                penalty = max(
                    penalty, NAMED_DOUBT * (not (is_whole_page and has_article_signal))
                )
            bonus = TITLE_CREDIT * (zone in title_zones) + LANDMARK_CREDIT * (
                zone in landmark_zones
            )
            return math.log1p(non_link_chars[zone]) + bonus - penalty

        return max(non_link_chars, key=score_zone)

    def _leading_leaves(self) -> Iterator[tuple[int, int]]:
        zones, leading_zone = self.zones, self.leader
        return (
            (leaf, owner)
            for leaf, owner in enumerate(self.page.owners)
            if zones[owner] == leading_zone
        )

    def _best_marks(self) -> int:
        """Return the strongest landmarks covering the leading zone's title or a third of its text."""
        chars_by_mask, title_in_article = Counter(), 0
        for leaf, owner in self._leading_leaves():
            chars_by_mask[self.inner[owner]] += (
                len(self.page.texts[leaf]) - self.page.link_chars[leaf]
            )
            if self.page.tags[owner] == TAG_CODES["h1"]:
                title_in_article |= self.inner[owner] & to_bitmask(Landmark.ARTICLE_TAG)
        for count in range(1, Landmark.NAVIGATION + 1):
            landmarks = to_bitmask(*range(count))
            covered_chars = sum(
                chars for mask, chars in chars_by_mask.items() if mask & landmarks
            )
            if title_in_article or 3 * covered_chars > self.free[0]:
                return landmarks
        return 0

    def _title_leaf(self) -> int | None:
        """Return the last <h1> leaf in the first half of the leading zone's text, if any.

        The search stops early at an <h1> inside one of the ``best_marks`` landmarks.
        """
        page, title_leaf, chars_seen = self.page, None, 0
        for leaf, owner in self._leading_leaves():
            if page.tags[owner] == TAG_CODES["h1"]:
                if (
                    title_leaf is not None
                    and self.inner[page.owners[title_leaf]] & self.best_marks
                ):
                    break
                title_leaf = leaf
            chars_seen += len(page.texts[leaf]) - page.link_chars[leaf]
            if chars_seen > self.free[0] / 2:
                break
        return title_leaf

    def _core(self) -> int:
        core = 0
        prose_codes = {TAG_CODES[tag] for tag in PROSE_TAGS}
        for element in range(1, len(self.free)):
            if (
                self.page.parents[element] == core
                and self.free[element] > 0.6 * self.free[0]
            ):
                if (
                    self.page.tags[element] in prose_codes
                    or self.leaf_counts[element] < 2
                ):
                    break
                core = element
        return core

    def _main_article(self) -> int:
        """Return the outermost article element enclosing the title (the core if untitled), or 0."""
        element = (
            self.core if self.title_leaf is None else self.page.owners[self.title_leaf]
        )
        outermost = 0
        while element:
            outermost = (
                element
                if self.marks[element] & to_bitmask(Landmark.ARTICLE_TAG)
                else outermost
            )
            element = self.page.parents[element]
        return outermost

    def _common_ancestor(self, left: int, right: int) -> int:
        while left != right:
            left, right = min(left, right), self.page.parents[max(left, right)]
        return left

    def describe(self) -> Iterator[tuple[tuple[int, ...], tuple[float, ...]]]:
        """Yield each leaf's path bitmasks (``PATH_WIDTHS``) and ``MEASURE_COUNT`` features in [0, 1]."""
        page, landmarks = self.page, self.marks
        parents = page.parents
        tags = page.tags
        blocks = page.blocks
        # Per element: its nearest landmark element, the landmarks above that one, and its lowest
        # common ancestor (LCA) with the core.
        nearest, outer_landmarks, core_lcas = (array("i", [0]) for _ in range(3))
        core_path = {0}
        element = self.core
        in_main_article = array("B", [not self.main_article])
        while element:
            core_path.add(element)
            element = parents[element]
        for element in range(1, len(parents)):
            parent = parents[element]
            nearest.append(element if landmarks[element] else nearest[parent])
            outer_landmarks.append(
                outer_landmarks[parent]
                | landmarks[nearest[parent]] * bool(landmarks[element])
            )
            in_main_article.append(
                in_main_article[parent] or element == self.main_article
            )
            core_lcas.append(element if element in core_path else core_lcas[parent])

        total_non_link_chars = max(self.free[0], 1)
        title_leaf = self.title_leaf
        for leaf, (text, link_chars, owner) in enumerate(
            zip(page.texts, page.link_chars, page.owners)
        ):
            parent = parents[owner]
            zone = self.zones[owner]
            core_lca = core_lcas[owner]
            second_nearest = nearest[parents[nearest[owner]]]
            path = (
                1 << tags[owner],
                1 << tags[parent],
                1 << tags[parents[parent]],
                landmarks[nearest[owner]],
                landmarks[second_nearest],
                outer_landmarks[second_nearest],
                landmarks[zone],
            )
            # Siblings are more informative for a list item or table cell than for a paragraph.
            group = owner if parent in core_path else parent
            in_best_landmark = bool(
                self.inner[owner] & self.best_marks and in_main_article[owner]
            )
            yield path, (
                zone == self.leader,
                zone != self.leader,
                zone == 0,
                in_best_landmark and zone == self.leader,
                bool(self.best_marks) and not in_best_landmark,
                not self.best_marks,
                not in_main_article[owner],
                core_lca == self.core,
                core_lca >= self.frame,
                core_lca < self.frame,
                leaf == title_leaf,
                title_leaf is not None and leaf < title_leaf,
                title_leaf is None,
                self.free[core_lca] / total_non_link_chars,
                self.free[group] / total_non_link_chars,
                link_chars / len(text),
                self.linked[group] / self.chars[group],
                min(math.log1p(len(text)) / 7, 1),
                min(math.log(total_non_link_chars) / 7, 1),
                min(math.log1p(self.chars[group]) / 9, 1),
                text.rstrip()[-1] in ".!?。",
                leaf == 0,
                leaf == len(blocks) - 1,
                leaf > 0 and blocks[leaf - 1] == blocks[leaf],
                leaf > 0 and parents[page.owners[leaf - 1]] == parent,
            )
