"""Main-text extraction from web pages using text-to-tag ratios (Weninger et al. 2010).

Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and a threshold splits the
smoothed ratios into two clusters. Lines in the upper cluster are content. The container with the
most content and its similar siblings form the content regions, so an article keeps its heading and
short paragraphs. Elements marked up as navigation, adverts or comments get zero weight.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame

from tabulark.functions.columns import ColumnOrName
from tabulark.llm.execution import apply_to_text
from tabulark.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    LineReader,
)

SIGMA_LINES = 1.0

_MIN_NON_LINK_RATIO = 0.3
_WEIGHT_UNDER_HEADLINE = 5.0
_WEIGHT_IN_ARTICLE = 50.0
_MIN_EDGE_CONTENT_RATIO = 0.25
_MAX_HEADLINE_DISTANCE = 4
_TITLE_TAGS = frozenset({"h1", "h2"})
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(\d+ |reader )?(comments?|replies)( \(\d+\))?|leave a (comment|reply)|advertisement"
    r"|related (articles|posts|stories)",
    re.IGNORECASE,
)


def main_text(html: ColumnOrName, sigma: float = SIGMA_LINES) -> Column:
    """Extract a page's main text in document order, one block per line, with whitespace collapsed.

    Null, empty and textless pages return an empty string. Malformed HTML is parsed on a
    best-effort basis, and plain text is treated as a single block.
    """
    return apply_to_text(
        lambda pages: [extract_page_text(page, sigma) for page in pages.to_pylist()],
        "string",
        html,
    )


def extract_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Replace the HTML column with its :func:`main_text`, keeping all rows, including duplicates.

    An existing ``text_col`` column is overwritten. No shuffle is required.
    """
    extracted = pages.withColumn(text_col, main_text(html_col))
    return extracted if html_col == text_col else extracted.drop(html_col)


def extract_page_text(html: str, sigma: float = SIGMA_LINES) -> str:
    """Extract the main text of a single page. See :func:`main_text`."""
    page = LineReader(html)
    containers = _find_containers(page.blocks)
    weights = _line_weights(page.lines, page.blocks, containers)
    if not weights.any():
        return ""
    weighted_chars = weights * [max(line.plain_chars, 1) for line in page.lines]
    ratios = gaussian_smooth(
        weighted_chars / [max(line.tags, 1) for line in page.lines], sigma
    )
    is_content = (ratios >= cluster_threshold(ratios[weights > 0])) & (weights > 0)
    mask = _main_content_mask(
        page.lines, containers, weighted_chars * is_content, weights > 0
    )
    return "\n".join(line.text for line, keep in zip(page.lines, mask) if keep)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def cluster_threshold(ratios: np.ndarray) -> float:
    """Return the threshold between two clusters of ratios, with the lower centroid fixed at zero.

    Uses the two-means split with the least squared error, on a square-root scale so that one
    very long paragraph does not form a cluster of its own.
    """
    descending = np.sort(ratios)[::-1]
    explained_sum_sq = np.cumsum(np.sqrt(descending)) ** 2 / np.arange(
        1, len(ratios) + 1
    )
    return descending[explained_sum_sq.argmax()]


def _find_containers(blocks: list[Element]) -> dict[Element, Element]:
    """Map each block to its nearest container. An article and its descendants share one container.

    Cells of a table next to paragraphs are treated as data; other cells are layout containers.
    """
    containers = {}
    paragraph_parents = {block.parent for block in blocks if block.tag == "p"}
    parents = {block.parent for block in blocks}
    for block in blocks:
        outer = containers.get(block.parent)
        is_data_cell = (
            block.tag == "td" and block not in parents and outer in paragraph_parents
        )
        is_container = outer is None or (
            block.tag in CONTAINER_TAGS and outer.tag != "article"
        )
        containers[block] = block if is_container and not is_data_cell else outer
    return containers


def _find_boilerplate(
    lines: list[Line], blocks: list[Element], containers: dict[Element, Element]
) -> dict[Element, Element]:
    """Map each block within boilerplate to its outermost boilerplate element."""
    char_offsets = np.cumsum([0, *(line.plain_chars for line in lines)])
    # Tags in each block's subtree: all of them, and only those outside nested boilerplate.
    all_tags = defaultdict(set)
    own_tags = defaultdict(set)
    for block in reversed(blocks[1:]):
        all_tags[block].add(block.tag)
        own_tags[block].add(block.tag)
        all_tags[block.parent] |= all_tags[block]
        own_tags[block.parent] |= (
            {"furniture"} if block.is_furniture else own_tags[block]
        )
    has_main_article = any(
        block.tag == "article" and {"h1", "p"} <= all_tags[block] for block in blocks
    )

    def has_most_text(block: Element) -> bool:
        return (
            char_offsets[block.end] - char_offsets[block.first] > char_offsets[-1] / 2
        )

    def is_wrapper(block: Element) -> bool:
        """Detect main-content wrappers, whose boilerplate markers only describe the page layout."""
        is_titled_text = {"h1", "p"} <= all_tags[block] and block.tag != "header"
        is_layout = (
            block.tag in ("div", "form") and {"p", "furniture"} <= own_tags[block]
        )
        is_only_text = (
            is_layout
            and "p" not in own_tags[blocks[0]]
            and bool(own_tags[block] & _TITLE_TAGS)
        )
        return "main" in all_tags[block] or (
            has_most_text(block) and (is_titled_text or is_only_text)
        )

    def is_secondary_content(block: Element) -> bool:
        """Detect comments and teasers: secondary articles and blocks with a boilerplate heading."""
        if block.tag == "article":
            is_nested = containers[block.parent].tag == "article"
            return (
                not has_most_text(block)
                if is_nested
                else has_main_article and "h1" not in all_tags[block]
            )
        if (
            block.tag not in ("div", "section")
            or block.first == block.end
            or "h1" in all_tags[block]
        ):
            return False
        first_line = lines[block.first]
        is_own_heading = (
            first_line.block.tag in HEADING_TAGS and first_line.block.parent is block
        )
        return is_own_heading and bool(
            _BOILERPLATE_HEADING_PATTERN.fullmatch(first_line.text)
        )

    boilerplate = {}
    for block in blocks[1:]:
        if block.parent in boilerplate:
            boilerplate[block] = boilerplate[block.parent]
        elif is_secondary_content(block) or (
            block.is_furniture and not is_wrapper(block)
        ):
            boilerplate[block] = block
    return boilerplate


def _line_weights(
    lines: list[Line], blocks: list[Element], containers: dict[Element, Element]
) -> np.ndarray:
    """Return each line's weight, boosted inside an article or a container with a headline.

    Boilerplate and link lists get zero weight. Headings in an article's own header are kept,
    as are sentences in the article regardless of their link density.
    """
    boilerplate = _find_boilerplate(lines, blocks, containers)
    article_blocks = set()
    for block in blocks:
        if block.tag in ("article", "main") or block.parent in article_blocks:
            article_blocks.add(block)
    h1_containers = {
        containers[block]
        for block in blocks
        if block.tag == "h1" and block not in boilerplate
    }

    def compute_weight(line: Line) -> float:
        is_heading = line.block.tag in HEADING_TAGS
        if root := boilerplate.get(line.block):
            is_header = root in article_blocks and "header" in root.tag + root.classes
            return float(is_heading and is_header)
        weight = _WEIGHT_IN_ARTICLE if line.block in article_blocks else 1.0
        weight *= (
            _WEIGHT_UNDER_HEADLINE if containers[line.block] in h1_containers else 1.0
        )
        is_sentence = weight > 1 and line.block.tag == "p" and line.has_plain_words
        is_link_heavy = line.plain_chars < _MIN_NON_LINK_RATIO * len(line.text)
        return 0.0 if is_link_heavy and not (is_heading or is_sentence) else weight

    return np.array([compute_weight(line) for line in lines])


def _main_content_mask(
    lines: list[Line],
    containers: dict[Element, Element],
    line_scores: np.ndarray,
    is_text: np.ndarray,
) -> np.ndarray:
    """Return a mask of the lines in the main content containers and the headline above them.

    Leading and trailing nested containers with little content are excluded.
    """
    scores = Counter()
    for line_idx in np.flatnonzero(line_scores):
        scores[containers[lines[line_idx].block]] += line_scores[line_idx]
    best = max(scores, key=scores.get)

    def is_similar_sibling(other: Element) -> bool:
        has_same_markup = (other.tag, other.classes) == (best.tag, best.classes)
        is_sibling = has_same_markup and other.parent is best.parent
        are_paragraphs = other.end - other.first == best.end - best.first == 1
        is_named = bool(best.classes) or best.tag == "section"
        return is_sibling and (is_named or (are_paragraphs and other in scores))

    regions = (
        [best, *filter(is_similar_sibling, containers)]
        if best.tag != "article"
        else [best]
    )
    first, end = min(region.first for region in regions), max(
        region.end for region in regions
    )
    significant = {
        *regions,
        *(c for c in scores if scores[c] >= _MIN_EDGE_CONTENT_RATIO * scores[best]),
    }
    content_indices = [
        n
        for n in range(first, end)
        if is_text[n] and containers[lines[n].block] in significant
    ]
    first, end = content_indices[0], content_indices[-1] + 1
    mask = np.zeros(len(lines), bool)
    mask[first:end] = True
    if all(line.block.tag != "h1" for line in lines[first:end]):
        search_range = range(max(0, first - _MAX_HEADLINE_DISTANCE), first)
        h1_indices = [n for n in search_range if lines[n].block.tag == "h1"]
        if h1_indices:
            include_intro = containers[lines[h1_indices[-1]].block] is containers.get(
                best.parent
            )
            mask[h1_indices[-1] : first if include_intro else h1_indices[-1] + 1] = True
    return mask & is_text
