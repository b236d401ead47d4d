"""Maps a page onto its site style tree and uses the tree's statistics to remove boilerplate."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import groupby, pairwise

from xxhash import xxh3_64_intdigest

from forumlex.llm.dom import Element, Page

NOISE_THRESHOLD = 0.35
# Weight of a subtree's content relative to its presentation; decays with each additional style.
ATTENUATION = 0.9
# Paragraphs and list items vary in number, so siblings with the same label share a style tree node.
_FLOW_TEXT_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre".split())
_STRUCTURED_TEXT_TAGS = _FLOW_TEXT_TAGS | {
    "dl",
    "ol",
    "ul",
    "table",
    "tbody",
    "thead",
    "tr",
    "td",
    "th",
}
# Tags and names that commonly mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"""(?<![a-z])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|commentlist|complementary
    |consent|contentinfo|cookies?|dialog|disqus|footer|header|hidden|masthead|menu|menubar|modal
    |nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|related|replies|search
    |share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|topbar|widget)(?![a-z])""",
    re.VERBOSE,
)
# False positives: names that only mention a boilerplate term or refer to the article's own header.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with)-\S+|(?:article|entry|post|story)[-_]+header"
)
# Minimum share of the page's content score for an <article> or <main> element to be trusted.
_MIN_ARTICLE_SHARE = 0.25
# Maximum lengths for bare text to count as a caption, and for text under a title to count as a lead.
_CAPTION_CHARACTERS = 20
_LEAD_CHARACTERS = 400
_DOMINANT_SHARE = 0.8

# Style tree node -> (presentation importance, number of styles, content importance).
SiteStyleTree = Mapping[int, tuple[float, int, float]]
_DEFAULT_NODE_STATS = (1.0, 1, 1.0)


def hash_text(text: str, seed: int = 0) -> int:
    """Return a hash of the text that fits in a signed 64-bit column."""
    return xxh3_64_intdigest(text, seed) >> 1


class Layout:
    """A parsed page that maps each element to a style tree node: the hash of its DOM path."""

    def __init__(self, html: str):
        self._page = page = Page(html)
        self._elements = page.elements
        self._root = page.elements[0]
        self._nodes = {self._root: 0}
        for parent in (element for element in self._elements if element.children):
            label_counts = {}
            for child in parent.children:
                label = _label(child)
                ordinal = label_counts[label] = (
                    0
                    if child.tag in _FLOW_TEXT_TAGS
                    else label_counts.get(label, 0) + 1
                )
                self._nodes[child] = hash_text(label, self._nodes[parent] + ordinal)

    def nodes(self) -> set[int]:
        """Return the style tree nodes that occur on this page."""
        return set(self._nodes.values())

    def features(self) -> set[tuple[int, int, int]]:
        """Return (node, feature, weight) tuples: one per node style (weight 0) and per text block."""
        element_by_node = {node: element for element, node in self._nodes.items()}
        style_features = {
            (node, _hash_style(element), 0) for node, element in element_by_node.items()
        }
        blocks = self._page.blocks
        return style_features | {
            (self._nodes[b.element], hash_text(b.text), len(b.text)) for b in blocks
        }

    def main_text(
        self, style_tree: SiteStyleTree, threshold: float = NOISE_THRESHOLD
    ) -> str:
        """Return the text of the main content subtree, with low-importance subtrees pruned."""
        boilerplate = self._furniture()
        sizes = self._sums(
            len(b.text) * (b.element not in boilerplate) for b in self._page.blocks
        )
        importance = self._importance(style_tree, sizes)
        main = self._main_branch(style_tree, importance, sizes)
        # Use a relative cutoff so an article duplicated across the site is not pruned as noise.
        cutoff = threshold * importance[main]
        link_sizes = self._sums(
            b.linked * (b.element not in boilerplate) for b in self._page.blocks
        )
        retained = {main}
        for element in self._elements:
            if element.parent in retained and sizes[element]:
                is_text = element.tag in _STRUCTURED_TEXT_TAGS and not element.names
                is_noise = importance[element] < cutoff and not (
                    is_text and main.tag == "article"
                )
                is_menu = (
                    element.tag not in _FLOW_TEXT_TAGS
                    and link_sizes[element] > 0.8 * sizes[element]
                )
                if not is_noise and not (is_menu and not self._holds_title(element)):
                    retained.add(element)
        return "\n\n".join(
            block.text for block in self._page.blocks if block.element in retained
        )

    def _sums(self, block_values: Iterator[float]) -> dict[Element, float]:
        """Sum the per-block values over each element's subtree."""
        totals = dict.fromkeys(self._elements, 0)
        for block, value in zip(self._page.blocks, block_values):
            totals[block.element] += value
        for element in self._elements[:0:-1]:
            totals[element.parent] += totals[element]
        return totals

    def _furniture(self) -> set[Element]:
        """Return the elements that the markup identifies as boilerplate, regardless of entropy.

        Wrappers around the article and the article's own header are exempt.
        """
        non_link_sizes = self._sums(
            len(block.text) - block.linked for block in self._page.blocks
        )
        landmarks = (self._first(tag) for tag in ("main", "h1", "article"))
        landmark_ancestors = set(_iter_ancestors(next(filter(None, landmarks), None)))
        boilerplate, in_article = set(), set()
        for element in self._elements[1:]:
            if element.tag == "article" or element.parent in in_article:
                in_article.add(element)
            if element.parent in boilerplate:
                boilerplate.add(element)
            elif _is_boilerplate(element.tag, element.names):
                is_wrapper = (
                    element in landmark_ancestors
                    and 2 * non_link_sizes[element] > non_link_sizes[self._root]
                )
                is_wrapper = is_wrapper and element.tag != "header"
                if not is_wrapper and not (
                    element in in_article and self._holds_title(element)
                ):
                    boilerplate.add(element)
        return boilerplate

    def _importance(
        self, style_tree: SiteStyleTree, sizes: dict[Element, float]
    ) -> dict[Element, float]:
        """Compute each subtree's composite importance. Nodes not in the style tree default to 1."""
        own_sizes, importance = Counter(), {}
        for block in self._page.blocks:
            own_sizes[block.element] += len(block.text)
        child_totals = Counter()
        for element in reversed(self._elements):
            presentation, n_styles, content = style_tree.get(
                self._nodes[element], _DEFAULT_NODE_STATS
            )
            score = (
                sizes[element]
                and (content * own_sizes[element] + child_totals[element])
                / sizes[element]
            )
            if score and element.children:
                weight = ATTENUATION ** (n_styles - 1)
                score = max(score, weight * score + (1 - weight) * presentation)
            importance[element] = score
            child_totals[element.parent] += score * sizes[element]
        return importance

    def _main_branch(
        self, style_tree: SiteStyleTree, importance: dict, sizes: dict
    ) -> Element:
        """Select the ``<article>``, falling back to the title's container, then the dominant subtree."""
        blocks = self._page.blocks
        scores = self._sums(
            (len(b.text) - b.linked)
            * (importance[b.element] + 0.01)
            * bool(sizes[b.element])
            for b in blocks
        )
        titles = [
            element
            for element in self._elements
            if element.tag == "h1" and sizes[element]
        ]
        title = max(titles, key=importance.get, default=None)
        title_ancestors = list(_iter_ancestors(title))[1:]
        min_score = _MIN_ARTICLE_SHARE * scores[self._root]
        title_article = next(
            (element for element in title_ancestors if element.tag == "article"), None
        )
        if title_article and scores[title_article] > scores[title]:
            return title_article
        if title and importance[title] >= NOISE_THRESHOLD:
            return self._around_title(title, style_tree, importance, scores)
        articles = [
            e for e in self._elements if e.tag == "article" and scores[e] >= min_score
        ]
        subtree = articles[0] if len(articles) == 1 else self._root
        while (
            subtree.children
            and scores[subtree]
            and subtree.tag not in ("article", "main")
        ):
            best = max(subtree.children, key=scores.get)
            text_children = (
                child for child in subtree.children if child.tag in _FLOW_TEXT_TAGS
            )
            has_prose = any(
                importance[child] >= NOISE_THRESHOLD for child in text_children
            )
            # Only siblings with the same label can be additional sections of the article.
            labels = [
                _label(c) for c in subtree.children if importance[c] >= NOISE_THRESHOLD
            ]
            is_section = labels.count(_label(best)) > 1 and bool(
                best.names or best.tag == "section"
            )
            min_share = 0.5 if best.names else _DOMINANT_SHARE
            if (
                has_prose
                or is_section
                or best.tag in _FLOW_TEXT_TAGS
                or scores[best] < min_share * scores[subtree]
            ):
                break
            subtree = best
        return subtree

    def _around_title(
        self, title: Element, style_tree: SiteStyleTree, importance: dict, scores: dict
    ) -> Element:
        """Return the title's ``<main>``, or else the ancestor containing all important nearby text.

        Template text, captions and comment threads on an article do not expand the selection.
        """
        main = next(
            (element for element in _iter_ancestors(title) if element.tag == "main"),
            None,
        )
        if (
            main
            and scores[main] - scores[title] >= _MIN_ARTICLE_SHARE * scores[self._root]
        ):
            return main
        text_elements = {
            block.element
            for block in self._page.blocks
            if len(block.text) > block.linked
        }
        text_elements = {
            e
            for e in text_elements
            if style_tree.get(self._nodes[e], _DEFAULT_NODE_STATS)[2] >= NOISE_THRESHOLD
        }

        def is_content(element: Element) -> bool:
            is_caption = element.tag == "div" and not element.children
            is_caption = is_caption and scores[element] <= _CAPTION_CHARACTERS
            return importance[element] >= NOISE_THRESHOLD and not is_caption

        subtree = main or title.parent
        for inner, outer in pairwise(_iter_ancestors(subtree)):
            body_score = scores[subtree] - scores[title]
            siblings = [
                child
                for child in outer.children
                if child is not inner and scores[child]
            ]
            if body_score > _LEAD_CHARACTERS:
                siblings = [child for child in siblings if not _is_thread(child)]
            if (
                outer in text_elements
                or any(map(is_content, siblings))
                or sum(map(scores.get, siblings)) > body_score
            ):
                subtree = outer
        return subtree

    def _first(self, tag: str) -> Element | None:
        return next((element for element in self._elements if element.tag == tag), None)

    @staticmethod
    def _holds_title(element: Element) -> bool:
        candidates = [element, *element.children]
        return any(
            e.tag == "h1" for child in candidates for e in (child, *child.children)
        )


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _label(element: Element) -> str:
    return f"{element.tag} {element.names}"


def _is_thread(element: Element) -> bool:
    """Detect a comment thread: an unnamed div of three or more unnamed, paragraph-only divs."""
    posts = element.children
    all_unnamed_divs = all(e.tag == "div" and not e.names for e in (element, *posts))
    only_paragraphs = all(
        {child.tag for child in post.children} == {"p"} for post in posts
    )
    return len(posts) > 2 and all_unnamed_divs and only_paragraphs


def _hash_style(element: Element) -> int:
    if not element.children:
        return 0
    labels = groupby(map(_label, element.children))
    return hash_text(">".join(label for label, _ in labels))


@lru_cache(maxsize=4096)
def _is_boilerplate(tag: str, names: str) -> bool:
    return tag in _BOILERPLATE_TAGS or bool(
        _BOILERPLATE_NAME_PATTERN.search(_IGNORED_NAME_PATTERN.sub("", names))
    )
