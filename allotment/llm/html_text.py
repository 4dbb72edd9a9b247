"""Extract the main text of web pages using composite text density.

Articles have many characters per tag and few links; menus and teasers are the opposite. Every element gets a density
that combines both signals, and the article is the element whose children's densities have the highest sum (Sun, Song
and Liao, "DOM Based Content Extraction via Text Density", 2011). Densities are computed over the whole page. Markup
that suggests a title, an article or boilerplate only scales the sums, so the best subtree is never pruned up front.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from allotment.llm.batches import map_rows
from allotment.llm.corpus import text_or_empty
from allotment.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    parse_page,
)

# Density sum multipliers. User comments can be as dense as an article, but are nested in containers and have no title.
_TITLED = 4
_ARTICLE_TAG = 8
_IN_BOXES = 1 / 8
_FURNITURE = 1 / 32

# A prose sibling of the best container is included if it reaches this fraction of its density sum or is styled the same.
_PART_SHARE = 0.5

# A block is a menu if it has multiple links that make up at least this fraction of its text.
_MENU_SHARE = 0.7

# Code, tables, lists, figures and quotes have few characters per tag even when they are part of the article.
_SET_OFF = PROSE_TAGS - HEADING_TAGS - {"p"}


def composite_density(element: Element, body: Element) -> float:
    """Return characters per tag, scaled up when few characters or tags belong to links and down to 0 when all do."""
    if not element.chars:
        return 0.0
    chars = element.chars
    tags = max(element.tags, 1)
    link_chars = max(element.link_chars, 1)
    weighted_link_chars = chars / max(chars - element.link_chars, 1) * link_chars
    expected_link_chars = body.link_chars / body.chars * chars
    inverse_link_ratio = chars / link_chars * tags / max(element.links, 1)
    return (
        chars
        / tags
        * math.log(
            inverse_link_ratio,
            math.log(weighted_link_chars + expected_link_chars + math.e),
        )
    )


def compute_text_densities(
    elements: list[Element],
) -> tuple[dict[Element, float], dict[Element, float]]:
    """Return each element's density and each container's density sum. A container's direct text counts as one child."""
    body = elements[0]
    density = {element: composite_density(element, body) for element in elements}

    def density_sum(element: Element) -> float:
        child_densities = (
            density[child] * (_FURNITURE if child.is_furniture else 1)
            for child in element.elements()
        )
        return composite_density(Element("p", chars=element.loose_chars()), body) + sum(
            child_densities
        )

    return density, {
        element: density_sum(element)
        for element in elements
        if element.tag in CONTAINER_TAGS
    }


def _has_title(element: Element) -> bool:
    candidates = [child for child in element.elements() if not child.is_furniture]
    candidates += [
        grandchild
        for child in candidates
        if child.tag == "header"
        for grandchild in child.elements()
    ]
    return any(child.tag in ("h1", "h2") for child in candidates)


def find_best_container(elements: list[Element], sums: dict[Element, float]) -> Element:
    """Return the container with the highest markup-weighted density sum.

    A container in boilerplate scores 0 unless it has a title, has multiple paragraphs or is an ``<article>``.
    """
    boilerplate = set()
    for element in elements:
        if element.is_furniture or (
            element.parent in boilerplate and element.parent.tag != "form"
        ):
            boilerplate.add(element)

    def score(element: Element) -> float:
        has_title = _has_title(element)
        is_article = element.tag == "article"
        factor = (_TITLED if has_title else 1) * (_ARTICLE_TAG if is_article else 1)
        if element in boilerplate:
            is_eligible = (
                has_title
                or is_article
                or sum(child.tag == "p" for child in element.elements()) > 1
            )
            factor *= _FURNITURE * is_eligible
        return sums[element] * factor * (1 if element.is_prose() else _IN_BOXES)

    return max(sums, key=score)


def _find_low_density_containers(
    part: Element, path: list[Element], density: dict[Element, float], threshold: float
) -> set[Element]:
    """Return the containers in the subtree ``part`` that fall below the threshold, such as teasers, ads and comments.

    Article content can have low density too, so the following are exempt: headings, code, tables and similar blocks,
    plain paragraph wrappers, and containers that are styled like a dense one or hold a block as dense as the best
    container.
    """
    elements = [part]
    for element in elements:
        elements.extend(element.elements())
    best, on_path = path[0], set(path)
    dense = set(on_path)
    titled = set()
    structured_chars = {}
    for element in reversed(elements):
        if element not in on_path and element.is_furniture:
            structured_chars[element] = 0
            continue
        if element in dense or (
            element.tag in BLOCK_TAGS and density[element] >= density[best]
        ):
            dense.update((element, element.parent))
        if element in titled or element.tag == "h1":
            titled.update((element, element.parent))
        child_total = sum(structured_chars[child] for child in element.elements())
        structured_chars[element] = (
            element.chars - element.link_chars
            if element.tag in _SET_OFF
            else child_total
        )
    dense.update(element for element in elements if density[element] >= threshold)
    dense_styles = {
        (element.tag, element.classes) for element in elements if element in dense
    }

    def is_article_content(container: Element) -> bool:
        child_tags = {child.tag for child in container.elements() if child.chars}
        is_heading = container.chars == sum(
            child.chars for child in container.elements() if child.tag in HEADING_TAGS
        )
        is_plain_wrapper = (
            not container.classes and child_tags & BLOCK_TAGS <= PROSE_TAGS
        )
        matches_style = (container.tag, container.classes) in dense_styles and (
            container.classes or container.tag == "section"
        )
        return (
            bool(matches_style)
            or 2 * structured_chars[container] > container.chars
            or (not container.link_chars and (is_heading or is_plain_wrapper))
        )

    low_density, stack = set(), [part]
    while stack:
        element = stack.pop()
        if element.tag not in CONTAINER_TAGS or element in dense or element in titled:
            stack.extend(
                child for child in element.elements() if child.tag not in PROSE_TAGS
            )
        elif not is_article_content(element):
            low_density.add(element)
    return low_density


def _find_article_subtrees(
    best: Element,
    density: dict[Element, float],
    sums: dict[Element, float],
    threshold: float,
) -> set[Element]:
    """Return the best container's outermost ``<article>``, or else the container, its title and similar prose subtrees.

    The search for additional subtrees only descends into elements whose density meets the threshold.
    """
    path = best.path()
    if articles := [element for element in path if element.tag == "article"]:
        return {articles[-1]}

    def is_article_content(element: Element) -> bool:
        is_sibling = element.parent is best.parent
        if element.tag in PROSE_TAGS:
            return is_sibling and element.parent is not path[-1]
        matches_style = (element.tag, element.classes) == (best.tag, best.classes) and (
            best.classes or best.tag == "section"
        )
        return bool(matches_style) or (
            is_sibling
            and element.is_prose()
            and sums.get(element, 0) >= _PART_SHARE * sums[best]
        )

    titles = (
        [child for child in ancestor.elements() if child.tag == "h1"]
        for ancestor in path[:3]
    )
    subtrees = {best, *next(filter(None, titles), [])}
    on_path, stack = set(path), path[-1:]
    while stack:
        element = stack.pop()
        if element not in on_path and element.is_furniture:
            continue
        if element not in on_path and is_article_content(element):
            subtrees.add(element)
        elif element is not best:
            stack.extend(
                child for child in element.elements() if density[child] >= threshold
            )
    return subtrees


def _find_menus(element: Element) -> Iterator[Element]:
    """Yield children that are mostly links, except lists introduced by a heading or a colon, such as references."""
    follows_intro = False
    for child in element.elements():
        is_group = (
            child.tag in BLOCK_TAGS
            and child.tag not in HEADING_TAGS
            and child.tag != "p"
        )
        is_mostly_links = (
            child.links > 1 and child.link_chars >= _MENU_SHARE * child.chars
        )
        if (
            is_group
            and is_mostly_links
            and not (follows_intro and child.tag in PROSE_TAGS)
        ):
            yield child
        last_node = child.children[-1] if child.children else ""
        follows_intro = child.tag in HEADING_TAGS - {"h1"} or (
            isinstance(last_node, str) and last_node.rstrip().endswith(":")
        )


def _select_content(elements: list[Element]) -> tuple[set[Element], set[Element]]:
    """Return the subtrees that make up the article and the elements to exclude from them.

    The threshold for both is the lowest density on the path from the body to the best container.
    """
    density, sums = compute_text_densities(elements)
    best = find_best_container(elements, sums)
    path = best.path()
    threshold = min(density[element] for element in path)
    subtrees = _find_article_subtrees(best, density, sums, threshold)
    excluded = {
        container
        for subtree in subtrees
        for container in _find_low_density_containers(subtree, path, density, threshold)
    }
    excluded.update(element for element in elements if element.is_furniture)
    excluded.update(
        menu
        for element in elements
        if element.links > 1
        for menu in _find_menus(element)
    )
    return subtrees, excluded.difference(path)


def html_to_text(html: str) -> str:
    """Return the article's text blocks in page order, one per line. ``<br>`` ends a block; whitespace is collapsed."""
    elements = parse_page(html)
    content, excluded = _select_content(elements)
    blocks: list[list[str]] = [[]]
    stack: list[tuple[Element | str | None, bool]] = [(elements[0], False)]
    while stack:
        node, in_content = stack.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            blocks[-1].append(node if in_content else " ")
        else:
            if node.tag in BLOCK_TAGS or node.tag == "br":
                blocks.append([])
                stack.append((None, in_content))
            if not (in_content and node in excluded):
                stack.extend(
                    (child, in_content or node in content)
                    for child in reversed(node.children)
                )
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text`` for every ``page_id, url, html`` row, without a shuffle.

    Malformed, deeply nested and very long pages are parsed in full. A null page, or one without an article, produces
    empty text. Ties between subtrees go to the outermost, then the first. Null and duplicate ids pass through.
    """

    def extract(page_id: int | None, url: str | None, text: str) -> Iterator[tuple]:
        yield page_id, url, html_to_text(text)

    html = make_valid_utf8(text_or_empty("html")).alias("text")
    raw_pages = pages.select(
        col("page_id").cast("bigint"), col("url").cast("string"), html
    )
    return map_rows(raw_pages, extract, "page_id BIGINT, url STRING, text STRING")
