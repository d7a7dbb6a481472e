"""Extract the main article from a web page using the text and punctuation ratios of its tag paths.

An article's paragraphs share a tag path from the root, and that path has long, punctuated text, unlike menus and
notices. See Wu, Li, Hu and Wu, "Web News Extraction via Path Ratios" (2013). Pages are processed independently, so
there is no shuffle and hosts with many pages cause no skew.
"""

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import DataFrame

from textscore.llm.html_blocks import Block, Element, Page
from textscore.llm.tasks import with_text_columns

# (character ratio, punctuation ratio)
type Ratios = tuple[float, float]

# Sentence punctuation of Latin, Chinese, Japanese, Arabic and Indic scripts.
_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؛؟।]")
# Elements that divide a page into regions.
_CONTAINER_TAGS = frozenset("article body div form html main section".split())
_ROOT_TAGS = frozenset({"", "body", "html"})
# Weight multipliers for text inside these elements, and inside a headline's parent element.
_SEMANTIC_TAG_WEIGHTS = {"main": 16.0, "article": 16.0}
_HEADLINE_WEIGHT = 8.0
_MAX_WEIGHT = 2.0**20
_MAX_LINK_DENSITY = 0.6
_MAX_BYLINE_CHARS = 50


def extract_main_text(
    pages: DataFrame, html_col: str = "html", threshold: float = 0.6
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks, whitespace-normalized and joined by newlines.

    Every path scoring at least ``threshold`` times the page's top score is content, including ties. Pages are parsed
    in full, even if long or malformed. Null pages, empty pages and pages without an article yield an empty string. All
    rows are preserved, including duplicates and rows with other nulls. An existing ``text`` column is replaced.
    """

    def extract_batch(html_batch) -> dict:
        return {
            "text": [
                extract_article_text(html, threshold) for html in html_batch.to_pylist()
            ]
        }

    return with_text_columns(pages, html_col, extract_batch, "text string")


def extract_article_text(html: str, threshold: float = 0.6) -> str:
    """Extract the article text from a single page."""
    page = Page(html)
    thread_paths = _find_thread_paths(page)
    weights = _compute_element_weights(page, thread_paths)
    blocks_by_path = defaultdict(list)
    for block in page.blocks:
        if weights[block.element]:
            blocks_by_path[block.element.path].append(block)
    ratios = {
        path: _compute_path_ratios(group, weights[group[0].element])
        for path, group in blocks_by_path.items()
        if not _has_high_link_density(group)
    }
    scores = {
        path: math.sqrt(char_ratio * punct_ratio)
        for path, (char_ratio, punct_ratio) in _smooth_ratios(
            ratios, page, thread_paths
        ).items()
    }
    blocks = [
        block
        for block in page.blocks
        if weights[block.element] and block.element.path in scores
    ]
    min_score = threshold * max(scores.values(), default=0)
    content = [block for block in blocks if scores[block.element.path] >= min_score]
    return (
        "\n".join(
            block.text
            for block in [*_find_headline_and_lead(blocks, content[0]), *content]
        )
        if content
        else ""
    )


def _find_headline_and_lead(blocks: list[Block], first_block: Block) -> list[Block]:
    """Return the headline and lead of an article whose body starts at ``first_block`` in a separate region."""
    preceding = (
        [] if first_block.element.tag == "h1" else blocks[: blocks.index(first_block)]
    )
    start = max(
        (i for i, block in enumerate(preceding) if block.element.tag == "h1"),
        default=None,
    )
    if start is None:
        return []
    ancestor = first_block.element
    headline_parent = preceding[start].element.parent
    while ancestor not in (None, headline_parent):
        ancestor = ancestor.parent
    return (
        preceding[start:]
        if ancestor
        and (headline_parent.tag not in _ROOT_TAGS or start == len(preceding) - 1)
        else []
    )


def _find_thread_paths(page: Page) -> set[int]:
    """Return the paths of posts, such as comments, and of elements that contain only posts.

    Posts are siblings with the same path, each of which is an ``article`` element or starts with a short byline.
    """
    siblings = defaultdict(list)
    for element in page.elements:
        if (
            element.tag in ("article", "div")
            and element.first_block
            and not element.holds_article
        ):
            siblings[element.parent, element.path].append(element)

    def is_post(element: Element) -> bool:
        text, first_element, _ = element.first_block
        has_byline = (
            element.n_blocks > 1
            and len(text) <= _MAX_BYLINE_CHARS
            and first_element.tag not in ("h2", "h3")
        )
        return element.tag == "article" or has_byline

    paths = set()
    for (parent, path), group in siblings.items():
        if len(group) > 1 and all(map(is_post, group)):
            has_only_posts = (
                sum(post.n_chars for post in group) == parent.n_chars
                and not parent.holds_article
            )
            paths |= {path, parent.path} if has_only_posts else {path}
    return paths


def _compute_element_weights(
    page: Page, thread_paths: set[int]
) -> dict[Element, float]:
    """Compute each element's text weight: zero inside boilerplate, and higher inside explicit article markup.

    An element flagged as boilerplate that contains the headline and most of the text is treated as a page wrapper.
    """
    root, *descendants = page.elements
    weights = {root: 1.0}
    for element in descendants:
        is_wrapper = (
            element.holds_article
            and element.tag != "header"
            and 2 * element.n_chars > root.n_chars
        )
        factor = _SEMANTIC_TAG_WEIGHTS.get(element.tag, 1.0) * (
            _HEADLINE_WEIGHT if element.is_headlined else 1.0
        )
        max_weight = (
            0.0
            if element.is_furniture and not is_wrapper
            else 1.0 if element.path in thread_paths else _MAX_WEIGHT
        )
        weights[element] = min(weights[element.parent] * factor, max_weight)
    return weights


def _has_high_link_density(blocks: list[Block]) -> bool:
    return sum(block.n_linked for block in blocks) > _MAX_LINK_DENSITY * sum(
        len(block.text) for block in blocks
    )


def _compute_path_ratios(blocks: list[Block], weight: float) -> Ratios:
    """Compute a path's weighted character and punctuation counts per distinct parent element.

    An article's paragraphs share one parent, whereas comments and teasers each have their own.
    """
    n_parents = len({block.element.parent for block in blocks})
    n_chars = sum(len(block.text) - block.n_linked for block in blocks)
    n_punct = sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    return weight * n_chars / n_parents, weight * (1 + n_punct / n_parents)


def _smooth_ratios(
    ratios: dict[int, Ratios], page: Page, thread_paths: set[int]
) -> dict[int, Ratios]:
    """Raise each path's ratios to its region's maximum so that an article's headings, lists and tables are retained.

    Ratios propagate to nested regions, unless the nested region is a thread or the outer region is the whole page.
    """
    root, *descendants = page.elements
    sibling_counts = Counter((element.parent, element.path) for element in descendants)
    regions, parent_paths = {root.path: root}, {}
    for element in descendants:
        outer = regions[element.parent.path]
        is_thread = element.path in thread_paths
        is_paragraph = (
            element.n_blocks <= 1 and sibling_counts[element.parent, element.path] > 1
        )
        is_container = element.tag in _CONTAINER_TAGS or (
            element.tag == "td" and outer.tag in _ROOT_TAGS
        )
        starts_region = (
            is_container
            and outer.tag != "article"
            and (outer.tag in _ROOT_TAGS or not is_paragraph)
        )
        region = regions.setdefault(
            element.path, element if starts_region or is_thread else outer
        )
        if region is element and not is_thread and outer.tag not in _ROOT_TAGS:
            parent_paths[element.path] = outer.path
    max_ratios = defaultdict(lambda: (0.0, 0.0))
    for path, path_ratios in ratios.items():
        max_ratios[regions[path].path] = tuple(
            map(max, max_ratios[regions[path].path], path_ratios)
        )
    for path, outer in parent_paths.items():
        max_ratios[path] = tuple(map(max, max_ratios[path], max_ratios[outer]))
    return {path: max_ratios[regions[path].path] for path in ratios}
