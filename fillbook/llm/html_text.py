"""Extract a page's main text using tag-path ratios (based on Wu et al., "Web News Extraction via Path Ratios", 2013).

Article paragraphs share a tag path from the root and contain long, punctuated text, whereas menus and notices spread
short text over many paths. For each page:

1. Sum text length and punctuation per path, and normalize by its node and container counts.
2. Combine these features into one score per path.
3. Smooth the scores over the tree so that headings, lists and quotes inherit from the surrounding paragraphs.
4. Keep the blocks whose path scores at least a given fraction of the page's maximum.

Paths that the markup identifies as boilerplate are excluded from scoring.
"""

import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from fillbook.llm.html_blocks import HEADING_TAGS, TextBlock, Element, parse_page

# Tags and class/id/role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment commentlist "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond responses search share sharing side sidebar signup social sponsor sponsored subscribe "
    "teaser toolbar topbar widget widgets".split()
)
_PUNCTUATION = ".,;:!?。，、；：！？،؟।"
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CONTENT_NAME_PATTERN = re.compile(
    r"(?i)(?<!\S)(?:(?:article|body|content|entry|main|post|story|text)[-_]*)+(?!\S)"
)
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_]\d+\b")
_LAYOUT_TAGS = frozenset("article body div form main section td".split())
_STRUCTURE_TAGS = frozenset("blockquote dl figure ol pre table ul".split())

# Score multiplier, applied once inside the detected article element and again inside <article> or <main>.
_BONUS = 3.0
# Fraction of a score that propagates from a layout element to its parent.
_DECAY = 0.25
_MAX_LINK_SHARE = 0.6
_MIN_LEAD_CHARS = 80


@dataclass(eq=False, slots=True)
class _Path:
    """A root-to-leaf tag path with aggregate statistics for the text blocks at its leaf."""

    parent: "_Path | None"
    tag: str
    has_class: bool = False
    in_story: bool = False
    in_article: bool = False
    nodes: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0
    elements: set = field(default_factory=set)

    def add(self, block: TextBlock) -> None:
        self.nodes += 1
        self.chars += len(block.text)
        self.link_chars += block.link_chars
        self.punctuation += sum(map(block.text.count, _PUNCTUATION))
        self.elements.add(block.element)

    def has_prose(self) -> bool:
        is_linked_title = (
            self.tag in HEADING_TAGS and self.in_article and self.nodes == 1
        )
        return is_linked_title or self.link_chars < _MAX_LINK_SHARE * self.chars

    def fused_score(self) -> float:
        """Score the path by the geometric mean of its non-link text length and punctuation count.

        The score is normalized by the node and container counts, with containers weighted twice as heavily.
        """
        text_score = (
            (self.chars - self.link_chars + 1) * (self.punctuation + 1)
        ) ** 0.5
        n_containers = len({element.parent for element in self.elements})
        return (
            text_score
            / (self.nodes * n_containers**2) ** (1 / 3)
            * _BONUS ** (self.in_story + self.in_article)
        )

    def container(self) -> "_Path":
        """Return the path credited with this score: itself for text in a single layout element, else its parent."""
        return (
            self
            if self.tag in _LAYOUT_TAGS and len(self.elements) == 1
            else self.parent
        )


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace ``html`` with a ``text`` column of the main content blocks, in document order, joined by blank lines.

    A path is content if its smoothed score is at least ``threshold`` times the page's maximum; tied paths are all
    kept. Each page is parsed in full and independently, without a shuffle. Null, empty and boilerplate-only pages
    produce an empty string. Duplicate rows and all other columns are preserved, except that an existing ``text``
    column is overwritten. Empty input returns an empty DataFrame.
    """

    @arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py() or "", threshold) for html in batch),
            pa.string(),
            size=len(batch),
        )

    return pages.withColumn("text", extract(col("html").cast("string"))).drop("html")


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Extract the main text from a single HTML page."""
    elements, blocks = parse_page(html)
    boilerplate = _find_boilerplate(elements, blocks)
    blocks = [block for block in blocks if block.element not in boilerplate]
    path_by_element = _build_tag_paths(elements, _find_article_element(blocks))
    for block in blocks:
        path_by_element[block.element].add(block)
    scores = _smooth_scores(list(dict.fromkeys(path_by_element.values())))
    min_score = threshold * max(scores.values())
    content = []
    body_started = False
    for block in blocks:
        path = path_by_element[block.element]
        # The headline and lead are too short to score well, so keep them when they precede the article body.
        is_intro = (
            not body_started
            and path.in_story
            and (path.tag in HEADING_TAGS or len(block.text) >= _MIN_LEAD_CHARS)
        )
        if path.has_prose() and (scores[path] >= min_score or is_intro):
            content.append(block.text)
            body_started |= scores[path] >= min_score and path.tag not in HEADING_TAGS
    return "\n\n".join(content)


def _build_tag_paths(
    elements: list[Element], article: Element | None
) -> dict[Element, _Path]:
    """Map each element to its tag path. Steps are keyed by tag and first class; ``article`` gets its own path."""
    path_by_element = {elements[0]: _Path(None, "body")}
    path_by_key = {}
    for element in elements[1:]:
        parent = path_by_element[element.parent]
        first_class = (
            _NUMERIC_SUFFIX_PATTERN.sub("", element.classes).split()[:1]
            if element.classes and element.tag != "p"
            else ()
        )
        key = (parent, element.tag, element is article, *first_class)
        if key not in path_by_key:
            in_article = parent.in_article or element.tag in ("article", "main")
            path_by_key[key] = _Path(
                parent,
                element.tag,
                bool(first_class),
                parent.in_story or element is article,
                in_article,
            )
        path_by_element[element] = path_by_key[key]
    return path_by_element


def _smooth_scores(paths: list[_Path]) -> dict[_Path, float]:
    """Propagate scores through the tree and return the maximum that reaches each path.

    A score applies to its whole container and decays with each step up out of a layout element. A nested ``<div>``
    with a class and only plain text is typically an insert, so its score depends partly on its own text.
    """
    scores = dict.fromkeys(paths, 0.0)
    structured_paths = set()
    for path in filter(_Path.has_prose, paths):
        scores[path.container()] = max(scores[path.container()], path.fused_score())
    for path in reversed(paths[1:]):
        is_region = (
            path.tag in _LAYOUT_TAGS
            and path.tag != "section"
            and path.parent.tag != "article"
        )
        should_decay = (
            is_region
            or path.in_story != path.parent.in_story
            or path.parent.tag == "body"
        )
        scores[path.parent] = max(
            scores[path.parent], scores[path] * (_DECAY if should_decay else 1)
        )
        if path.tag in _STRUCTURE_TAGS:
            structured_paths.add(path.parent)
    for path in paths[1:]:
        own_score = scores[path]
        parent_score = scores[path.parent]
        is_insert = (
            path.tag == "div" and path.has_class and path not in structured_paths
        )
        scores[path] = max(
            own_score, (own_score * parent_score) ** 0.5 if is_insert else parent_score
        )
    return scores


def _find_article_element(blocks: list[TextBlock]) -> Element | None:
    """Find the lowest common ancestor of the most likely headline and its body text.

    The body is the container with the most non-link text, weighted 2x after an ``<h2>`` and 4x after an ``<h1>``.
    """
    prose_chars = Counter()
    for block in blocks:
        prose_chars[_get_container(block)] += len(block.text) - block.link_chars
    min_chars = max(prose_chars.values(), default=0) / _BONUS**2
    heading = None
    candidates = []
    for block in blocks:
        if block.element.tag in HEADING_TAGS:
            is_subtitle = (
                heading is not None
                and heading.tag < block.element.tag
                and heading.parent is _get_container(block)
            )
            heading = heading if is_subtitle else block.element
        elif prose_chars[_get_container(block)] >= min_chars and (
            heading or not candidates
        ):
            weight = {"h1": 4, "h2": 2}.get(heading and heading.tag, 1)
            candidates.append(
                (
                    weight * prose_chars[_get_container(block)],
                    heading or _get_container(block),
                    _get_container(block),
                )
            )
            heading = None
    if not candidates:
        return None
    _, heading, container = max(candidates, key=lambda candidate: candidate[0])
    heading_ancestors = set(heading.lineage())
    common_ancestor = next(
        element for element in container.lineage() if element in heading_ancestors
    )
    return common_ancestor if common_ancestor.parent else container


def _get_container(block: TextBlock) -> Element:
    return block.element if block.element.tag in _LAYOUT_TAGS else block.element.parent


def _find_boilerplate(elements: list[Element], blocks: list[TextBlock]) -> set[Element]:
    """Return elements with boilerplate markup, link lists, and the descendants of both.

    To avoid false positives such as ``<div class="has-sidebar">`` or a form wrapping the whole page, the markup check
    skips elements that contain ``<main>``, or have most of the text and either an ``<h1>`` or a content class/id/role.
    """
    chars = Counter()
    link_chars = Counter()
    containers_by_tag = {"main": set(), "h1": set()}
    for block in blocks:
        chars[block.element] += len(block.text)
        link_chars[block.element] += block.link_chars
    for element in reversed(elements[1:]):
        chars[element.parent] += chars[element]
        link_chars[element.parent] += link_chars[element]
        for tag, containers in containers_by_tag.items():
            if element.tag == tag or element in containers:
                containers.update((element, element.parent))

    boilerplate, article_elements = set(), set()
    for element in elements[1:]:
        if element.tag in ("article", "main") or element.parent in article_elements:
            article_elements.add(element)
        is_large = (
            element.tag in _LAYOUT_TAGS and 2 * chars[element] > chars[elements[0]]
        )
        wraps_article = is_large and (
            element in containers_by_tag["h1"]
            or _CONTENT_NAME_PATTERN.search(element.names)
        )
        is_flagged = not (
            wraps_article or element in containers_by_tag["main"]
        ) and _has_boilerplate_markup(element, element in article_elements)
        is_link_list = (
            element.tag in ("ul", "ol")
            and link_chars[element] > _MAX_LINK_SHARE * chars[element]
        )
        if is_flagged or is_link_list or element.parent in boilerplate:
            boilerplate.add(element)
    return boilerplate


def _has_boilerplate_markup(element: Element, in_article: bool) -> bool:
    words = (
        {word.lower() for word in _NAME_TOKEN_PATTERN.findall(element.names)}
        if element.names
        else set()
    )
    if element.tag in _BOILERPLATE_TAGS or not words.isdisjoint(_BOILERPLATE_WORDS):
        return True
    is_article_header = in_article or not words.isdisjoint(
        ("article", "entry", "post", "story")
    )
    return (element.tag == "header" or "header" in words) and not is_article_header
