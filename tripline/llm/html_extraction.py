"""Extract the main text of web pages using text-to-tag ratios, without a shuffle.

See Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Per-line text-to-tag
ratios are smoothed with a Gaussian kernel, then clustered to find a threshold for dense lines. The
article consists of runs of dense lines, which may span multiple containers. Each run is extended
to its element's boundaries to retain headings and short paragraphs.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import compress, groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripline.llm.corpus import text_or_empty
from tripline.llm.html_lines import HEADING_TAGS, PAGE_TAGS, Element, Line, parse_lines
from tripline.llm.tasks import apply_arrow_udf

# Score multiplier applied for each signal that a container is the article. Sparse text has a low
# weight, but enough for a short article with these signals to outscore a long comment.
_LANDMARK_BONUS = 8
_SPARSE_WEIGHT = 0.25
# A line below this ratio of non-link text counts as a link; _MENU_LINES in a row count as a menu.
_MIN_NON_LINK_RATIO = 0.3
_MENU_LINES = 3
# Non-paragraph text shorter than this is treated as a label or credit.
_SMALL_PRINT_CHARACTERS = 80


class _ScoredLine(NamedTuple):
    """A non-boilerplate line and its index. ``is_solid`` means it is dense before smoothing."""

    place: int
    line: Line
    is_dense: bool
    is_solid: bool


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add a ``text`` column with the article extracted from ``html``, one block per line.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed.
    Character references are decoded, whitespace within a block is collapsed to a single space, and
    ``<br>`` ends a block. ``sigma`` is the standard deviation of the smoothing kernel, in lines.

    Null, empty and boilerplate-only pages produce an empty string. Ties between containers go to
    the first one. Returns one row per input row and overwrites any existing ``text`` column.
    """
    extract = partial(main_text, sigma=sigma)

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                (extract(html.as_py()) for html in batch), pa.string(), size=len(batch)
            )

    text = apply_arrow_udf(
        pages.sparkSession, extract_batches, "string", text_or_empty("html")
    )
    return pages.withColumn("text", text)


def main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single page."""
    lines = parse_lines(html)
    eligible = _non_boilerplate_mask(lines)
    # Like markup, link text and boilerplate do not count as text.
    ratios = (
        np.array([line.plain_characters / max(line.tags, 1) for line in lines])
        * eligible
    )
    if not ratios.any():
        return ""
    # Take the square root so that one huge paragraph does not make all the others look sparse.
    densities = np.sqrt(ratios)
    smoothed = gaussian_smooth(densities, sigma)
    threshold = cluster_threshold(smoothed[ratios > 0])
    is_dense = (smoothed >= threshold) & (ratios > 0)
    is_solid = densities >= threshold
    indices = np.flatnonzero(eligible).tolist()
    scored = [_ScoredLine(i, lines[i], is_dense[i], is_solid[i]) for i in indices]
    return "\n".join(_drop_menus([item.line for item in _content_regions(scored)]))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve the values with a Gaussian kernel, zero-padding both ends."""
    radius = ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Split the values into two optimal clusters and return the minimum of the upper cluster.

    The lower centroid is fixed at zero so that a page containing only content need not be split.
    """
    descending = np.sort(values)[::-1]
    explained_sum_squares = np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1)
    return descending[explained_sum_squares.argmax()]


def _non_boilerplate_mask(lines: list[Line]) -> np.ndarray:
    """Return a mask of the lines that are outside all boilerplate elements.

    An element wrapping the landmarks and most of the text is not treated as boilerplate, because
    entire pages can be wrapped in a form, a "sidebar layout" or an unclosed menu.
    """
    half_page_chars = sum(line.plain_characters for line in lines) / 2
    cache: dict[Element | None, bool] = {None: True}

    def is_wrapper(element: Element) -> bool:
        tags = element.landmarks
        has_article = "h1" in tags and (
            "article" in tags or element.tag in ("div", "form")
        )
        return element.plain_characters > half_page_chars and (
            has_article or "main" in tags
        )

    def is_outside_boilerplate(element: Element | None) -> bool:
        wrappers = []
        while element not in cache and is_wrapper(element):
            wrappers.append(element)
            element = element.parent.furniture
        cache.update(dict.fromkeys(wrappers, cache.setdefault(element, False)))
        return cache[element]

    return np.array(
        [is_outside_boilerplate(line.block.furniture) for line in lines], bool
    )


def _content_regions(scored: list[_ScoredLine]) -> list[_ScoredLine]:
    """Return the article's lines: its dense runs and their associated sparse lines."""
    main = _best_container(scored)
    title_idx, article = _find_title_and_article(scored, main)
    dense = list(_select_dense_content(scored, article))
    indices = {title_idx, *(item.place for item in dense)}
    content_containers = {item.line.block.container for item in dense if item.is_solid}
    article_parents = {
        item.line.block.article.parent for item in dense if item.line.block.article
    }
    # A line that is dense before smoothing marks its whole container as content. A title does the
    # same for the element that starts with it.
    parent = (main.parent or main).container
    has_title = parent.tag not in PAGE_TAGS and any(
        item.place == parent.lines.start and item.line.block.tag == "h1"
        for item in scored
    )
    outer_container = (article.parent or article).container
    root = article if outer_container.tag in PAGE_TAGS else outer_container

    # Merge parts with matching structure or a common root into one region, including the gaps.
    regions: dict[Element, list[int]] = defaultdict(list)
    for i, item in enumerate(scored):
        block = item.line.block
        in_articles = (
            block.article is not None and block.article.parent in article_parents
        )
        is_content = (
            item.place in indices
            or block.container in content_containers
            or in_articles
        )
        if _is_article_part(block.container, main, has_title) or (
            is_content and item.place in root.lines
        ):
            regions[root].append(i)
        elif is_content:
            regions[block.container].append(i)

    keep_mask = np.zeros(len(scored), bool)
    for region_indices in regions.values():
        start = region_indices[0]
        while (
            start > 0
            and not keep_mask[start - 1]
            and scored[start].line.block.tag != "h1"
        ):
            if scored[start - 1].line.block.tag not in HEADING_TAGS:
                break
            start -= 1
        keep_mask[start : region_indices[-1] + 1] = True
    return list(compress(scored, keep_mask))


def _best_container(scored: list[_ScoredLine]) -> Element:
    """Return the container most likely to hold part of the article."""
    weights = Counter()
    for item in scored:
        weight = 1 if item.is_dense else _SPARSE_WEIGHT
        weights[item.line.block.container] += item.line.plain_characters * weight

    def score_container(container: Element) -> float:
        has_title = "h1" in (container.article or container).landmarks
        n_signals = bool(container.article) + container.in_main + has_title
        return weights[container] * _LANDMARK_BONUS**n_signals

    return max(weights, key=score_container)


def _find_title_and_article(
    scored: list[_ScoredLine], main: Element
) -> tuple[int | None, Element]:
    """Return the line index of the nearest title in or before ``main``, and their common ancestor.

    If there is no title, fall back to the enclosing article or main element, then the whole page.
    """
    article, title_idx = main.article or main, None
    for item in scored:
        # A link-only heading above the article is the site logo, not a title.
        is_above = item.place < article.lines.start and item.line.plain_characters > 0
        if item.line.block.tag == "h1" and (is_above or item.place in article.lines):
            title_idx = item.place

    def is_article_root(element: Element) -> bool:
        if title_idx is not None:
            return title_idx in element.lines
        return bool(element.article) or (
            element.in_main and not element.parent.container.in_main
        )

    while article.parent and not is_article_root(article):
        article = article.parent.container
    return title_idx, article


def _select_dense_content(
    scored: list[_ScoredLine], article: Element
) -> Iterator[_ScoredLine]:
    """Select lines that are dense before or after smoothing, dropping boilerplate by position.

    This drops lines outside the article's main element, single paragraphs in unnamed containers
    beside the article, and bare small print that is dense only because it adjoins the article.
    """
    solid_counts = Counter(
        item.line.block.container for item in scored if item.is_solid
    )

    def is_content(item: _ScoredLine) -> bool:
        block = item.line.block
        is_bare_text = block is block.container and not solid_counts[block]
        is_small_print = (
            is_bare_text and item.line.plain_characters < _SMALL_PRINT_CHARACTERS
        )
        if item.place in article.lines:
            return block.is_named or not (is_small_print and article.tag in PAGE_TAGS)
        if is_small_print or (article.in_main and not block.in_main):
            return False
        return block.is_named or solid_counts[block.container] > 1

    return (
        item for item in scored if (item.is_dense or item.is_solid) and is_content(item)
    )


def _is_article_part(container: Element, main: Element, parent_has_title: bool) -> bool:
    """Check whether a container is part of the article, regardless of its text density.

    It must be in the same article element as ``main`` or a sibling one, or have the same tag and
    class path. If there is no class or section tag to identify it, it must also be a sibling of
    ``main`` and share a title located outside both.
    """
    if main.article and container.article:
        return container.article.parent is main.article.parent
    if container is main or container.path != main.path:
        return container is main
    if main.classes or main.tag == "section":
        return True
    is_sibling = container.parent.container is main.parent.container
    return is_sibling and parent_has_title and "h1" not in main.landmarks


def _drop_menus(lines: list[Line]) -> Iterator[str]:
    """Yield line text, dropping link lists and nav bars but not isolated links in paragraphs."""

    def is_link(line: Line) -> bool:
        return line.plain_characters < _MIN_NON_LINK_RATIO * len(line.text)

    for is_link_run, group in groupby(lines, is_link):
        run = list(group)
        for line in run:
            if not is_link_run or (len(run) < _MENU_LINES and line.block.tag != "div"):
                yield line.text
