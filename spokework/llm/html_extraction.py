"""Main content extraction from web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and the score is propagated to its ancestors
with decreasing weight. A container's score is penalised by its link density. The highest-scoring
container is selected, together with any siblings that appear to continue its content.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from spokework.llm.html_tree import (
    ARTICLE_TAGS,
    BLOCK_TAGS,
    PARAGRAPH_TAGS,
    TEXT_GROUP_TAGS,
    Block,
    Element,
    Page,
)
from spokework.llm.texts import map_texts, repartition_if_small, sanitize_text

_COMMAS = ",،、，"
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 25
_SUSPECT_WEIGHT = 0.25
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 5
_DISSIMILAR_SIBLING_FACTOR = 4
_SHORT_PARAGRAPH, _LONG_PARAGRAPH = 25, 80


def extract_main_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add each page's `main_text` as `text_column`, replacing any existing column of that name.

    Rows are processed independently without a shuffle, so duplicates are preserved and empty input
    gives empty output. Null or empty HTML yields an empty string. Pages are parsed in full,
    regardless of length or nesting depth.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in html.to_pylist()], pa.string())

    return repartition_if_small(pages).withColumn(
        text_column, map_texts(extract_batch, "string", sanitize_text(html_column))
    )


def main_text(html: str) -> str:
    """Return a page's main text blocks in document order, one per line, separated by blank lines.

    Character references are decoded. Score ties go to the first container, and a page containing
    only boilerplate yields an empty string.
    """
    page = Page(html)
    blocks = [block for block in page.blocks if not block.element.dropped]
    for block in blocks:
        _propagate_block_score(block)
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars

    best = max(page.elements, key=_score_element)
    if not _score_element(best):
        return ""
    _mark_main_content(best)
    for element in page.elements[1:]:
        is_peripheral = (
            element.suspect and not element.dropped or _is_link_list(element)
        )
        element.kept |= element.parent.kept and not is_peripheral
    return "\n\n".join(block.text for block in blocks if block.element.kept)


def _propagate_block_score(block: Block) -> None:
    element, length = block.element, len(block.text)
    element.chars += length - block.text.count(" ")
    element.link_chars += block.link_chars
    comma_count = sum(map(block.text.count, _COMMAS))
    score = min(length / _SHORT_PARAGRAPH, 1) + comma_count + min(length / 100, 3)
    if element.tag in PARAGRAPH_TAGS:
        element = element.parent
    for weight in _ANCESTOR_WEIGHTS:
        if element is None:
            break
        element.points += score * weight
        element = None if element.suspect and not element.dropped else element.parent


def _score_element(element: Element) -> float:
    if not element.points:
        return 0.0
    score = element.points + _ARTICLE_BONUS * element.named_as_article
    return (
        score
        * (1 - element.link_density())
        * (_SUSPECT_WEIGHT if element.in_suspect else 1)
    )


def _is_link_list(element: Element) -> bool:
    is_container = element.tag in BLOCK_TAGS and element.tag not in PARAGRAPH_TAGS
    return (
        is_container
        and element.tag not in ("td", "th", "tr")
        and element.link_density() > 0.5
    )


def _mark_main_content(best: Element) -> None:
    """Mark the best container, or its enclosing article, and related siblings as main content."""
    min_score = max(
        _SIBLING_SHARE * _score_element(best),
        min(_SIBLING_POINTS, _score_element(best) / 2),
    )
    best = best.article or best
    while best.parent and best.tag not in ARTICLE_TAGS:
        is_article_section = best.tag == "section" and best.parent.named_as_article
        if best.parent.chars > best.chars and not is_article_section:
            break
        best = best.parent
    best.kept = True
    for sibling in best.parent.children if best.parent else ():
        if best.tag in ARTICLE_TAGS and sibling.tag != best.tag:
            is_continuation = sibling.tag == "p" and sibling.chars >= _LONG_PARAGRAPH
        elif sibling.tag in PARAGRAPH_TAGS or sibling.tag in TEXT_GROUP_TAGS:
            is_continuation = True
        else:
            is_similar = sibling.classes == best.classes or sibling.named_as_article
            is_continuation = _score_element(sibling) >= min_score * (
                1 if is_similar else _DISSIMILAR_SIBLING_FACTOR
            )
        sibling.kept |= (
            is_continuation and not sibling.suspect and sibling.link_density() < 0.25
        )
