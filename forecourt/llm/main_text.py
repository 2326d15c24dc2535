"""Extract the main text of web pages, using a minimum cut to remove boilerplate.

A logistic classifier scores each block of a page with its log-odds of being content. A positive score becomes the
block's capacity from the source, and a negative score its capacity to the sink. Edges connect consecutive blocks and
sibling blocks, with higher weights for blocks that are closer in the element tree. The minimum cut is the labeling
that minimizes the classifier costs plus the penalties for label changes, so a short line inside an article is kept
while an isolated sentence among menus is dropped.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode, xxhash64

from forecourt.llm.batches import lists_to_matrix, map_text
from forecourt.llm.logistic import fit_logistic
from forecourt.llm.min_cut import solve_min_cut
from forecourt.llm.page_blocks import (
    ARTICLE,
    ARTICLE_TAGS,
    FRAME,
    FURNITURE,
    HEADING_TAGS,
    PLAIN,
    Block,
    Element,
    split_blocks,
)
from forecourt.llm.sampling import sample_by_hash
from forecourt.session import repartition_for_parsing

# Region assigned to unmarked blocks on a page whose markup identifies an article.
OUTSIDE_ARTICLE = -1
# Phrases typical of notices and ads. Only matched against short blocks.
NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|privacy policy|terms of (?:use|service)|subscribe|newsletter|advertisement"
    r"|sponsored|sign up|log in|share this|follow us|read more|click here|posted by|powered by"
)
_MAX_NOTICE_LENGTH = 300
_SENTENCE_ENDS = (".", "!", "?", "…", "。", '."', ".”", ".)")
# Tags that structure text within an article but are not article containers themselves.
_STRUCTURAL_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd tr thead tbody table figure".split()
)
# Quantization step, in log-odds, for converting costs to integer capacities.
_RESOLUTION = 1 / 16
# Tree distances are capped here; elements any further apart are considered unrelated.
_MAX_TREE_DISTANCE = 8


@dataclass(frozen=True)
class BlockModel:
    """Cost model for labeling blocks as content or boilerplate, in log-odds.

    ``weights`` are the feature coefficients, in the order of :func:`block_features`. The defaults are the prior
    for :func:`fit_block_model`. ``in_article``, ``beside_article`` and ``in_furniture`` are biases for blocks that
    the markup places inside the article, outside it, or in boilerplate. ``adjacency`` is the penalty for giving two
    consecutive siblings different labels, and is multiplied by ``decay`` for each additional step of tree distance
    between the blocks' elements. ``kinship`` is the penalty for siblings that are separated by other blocks.
    """

    weights: Sequence[float] = (-2.5, 0.8, -4.5, 0.6, 3.5, 2.5, -2.0)
    in_article: float = 3.5
    beside_article: float = -4.5
    in_furniture: float = -16.0
    adjacency: float = 2.5
    decay: float = 0.4
    kinship: float = 1.0

    def main_text(self, html: str) -> str:
        """Return the text of a page's content blocks, joined by spaces."""
        blocks = split_blocks(html)
        regions = get_markup_regions(blocks)
        region_bias = {
            PLAIN: 0,
            ARTICLE: self.in_article,
            OUTSIDE_ARTICLE: self.beside_article,
            FURNITURE: self.in_furniture,
        }
        terminal_capacities = [
            round(
                (math.sumprod(features, self.weights) + region_bias[region])
                / _RESOLUTION
            )
            for features, region in zip(block_features(blocks, regions), regions)
        ]
        edges = (
            (a, b, round(cost / _RESOLUTION))
            for a, b, cost in self._smoothness(blocks, regions)
        )
        return " ".join(
            block.text
            for block, is_content in zip(
                blocks, solve_min_cut(terminal_capacities, edges)
            )
            if is_content
        )

    def _smoothness(
        self, blocks: list[Block], regions: list[int]
    ) -> Iterator[tuple[int, int, float]]:
        # Explicit boilerplate can appear anywhere and says nothing about its neighbors, so connect them directly.
        candidate_indices = [
            index for index, region in enumerate(regions) if region != FURNITURE
        ]
        for a, b in pairwise(candidate_indices):
            yield a, b, self.adjacency * self.decay ** max(
                _tree_distance(blocks[a].element, blocks[b].element) - 2, 0
            )
        last_child_position: dict[Element | None, int] = {}
        for position, index in enumerate(candidate_indices):
            parent = blocks[index].element.parent
            if last_child_position.get(parent, position) < position - 1:
                yield candidate_indices[
                    last_child_position[parent]
                ], index, self.kinship
            last_child_position[parent] = position


def get_markup_regions(blocks: list[Block]) -> list[int]:
    """Return each block's region according to the markup: boilerplate, article, outside the article, or unmarked.

    Descendants of a boilerplate (``FURNITURE``) element are also boilerplate, except for the headline in an
    article's header, which belongs to the article.
    """
    elements = _collect_elements(blocks)
    text_lengths = Counter()
    headline_counts = Counter()
    article_counts = Counter()
    for block in blocks:
        headline_counts[block.element] += block.element.tag == "h1"
        text_lengths[block.element] += (
            0 if block.element.tag in HEADING_TAGS else len(block.text) - block.linked
        )
    for element in reversed(elements):
        text_lengths[element.parent] += text_lengths[element]
        headline_counts[element.parent] += headline_counts[element] + (
            element.tag == "main"
        )
        article_counts[element.parent] += article_counts[element] + (
            element.tag == "article" and headline_counts[element] > 0
        )
    headline_parents = {
        element.parent
        for element in elements
        if element.tag == "h1" and element.parent.parent
    }
    article_wrappers = set(_find_article_wrappers(elements, text_lengths))

    def classify_element(element: Element) -> int:
        """Treat page and article wrappers as unmarked, and a headline's parent as an article if it has enough text."""
        text_fraction = text_lengths[element] / max(text_lengths[None], 1)
        if element.kind in (FURNITURE, FRAME):
            wraps_page = (
                element.tag != "header"
                and headline_counts[element]
                and text_fraction > 1 / 2
            )
            return PLAIN if wraps_page or element in article_wrappers else FURNITURE
        if article_counts[element]:
            return PLAIN
        return (
            ARTICLE
            if element in headline_parents and text_fraction > 1 / 4
            else element.kind
        )

    regions, has_article = {None: PLAIN}, False
    for element in elements:
        parent = element.parent
        kind = classify_element(element)
        is_headline = (
            element.tag == "h1"
            and kind != FURNITURE
            and regions[parent.parent] == ARTICLE
        )
        regions[element] = (
            ARTICLE
            if is_headline and parent.parent.tag == "article"
            else max(kind, regions[parent])
        )
        if (
            kind == regions[element] == ARTICLE
            and headline_counts[element]
            and text_lengths[element]
        ):
            has_article |= (
                element.tag in ARTICLE_TAGS
                or 2 * text_lengths[element] > text_lengths[None]
            )
    return [
        (
            OUTSIDE_ARTICLE
            if has_article and regions[block.element] == PLAIN
            else regions[block.element]
        )
        for block in blocks
    ]


def block_features(
    blocks: list[Block], regions: list[int]
) -> Iterator[tuple[float, ...]]:
    """Yield the feature vector of each block.

    The features are an intercept, scaled log length, link density, and indicators for whether the block ends a
    sentence, is inside a text-heavy container, is a headline, and looks like a notice.
    """
    containers = {}
    text_lengths = Counter()
    in_text_container = {None: False}
    elements = _collect_elements(blocks)
    for element in elements:
        containers[element] = (
            containers[element.parent] if element.tag in _STRUCTURAL_TAGS else element
        )
    for block, region in zip(blocks, regions):
        if region != FURNITURE:
            text_lengths[containers[block.element.parent or block.element]] += (
                len(block.text) - block.linked
            )
    length_threshold = max(text_lengths.values(), default=0) / 2
    for element in elements:
        in_text_container[element] = (
            in_text_container[element.parent]
            or text_lengths[element] > length_threshold
        )
    for block in blocks:
        text = block.text
        yield (
            1.0,
            math.tanh(math.log(len(text) / 60) / 3) * 3,
            block.linked / len(text),
            float(text.endswith(_SENTENCE_ENDS)),
            float(in_text_container[block.element]),
            float(block.element.tag == "h1"),
            float(
                len(text) <= _MAX_NOTICE_LENGTH
                and NOTICE_PATTERN.search(text.lower()) is not None
            ),
        )


def fit_block_model(
    pages: DataFrame,
    max_pages: int = 1000,
    max_blocks: int = 50_000,
    prior: BlockModel = BlockModel(),
) -> BlockModel:
    """Train the block classifier on weak labels derived from the markup, so no manual labeling is needed.

    Training uses up to ``max_blocks`` blocks from about ``max_pages`` pages, both sampled by hash. The weights are
    regularized toward those of ``prior``, and are unchanged if the markup provides no labels.
    """

    def extract_examples(html: str) -> list[list[float]]:
        blocks = split_blocks(html)
        regions = get_markup_regions(blocks)
        labeled_rows = (
            (row, region)
            for row, region in zip(block_features(blocks, regions), regions)
            if region != PLAIN
        )
        return [
            [value if region == ARTICLE else -value for value in row]
            for row, region in labeled_rows
        ]

    def extract_batch_examples(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_examples, batch.to_pylist()), pa.list_(pa.list_(pa.float64()))
        )

    exploded_examples = posexplode(
        map_text("html", extract_batch_examples, "array<array<double>>")
    ).alias("place", "signed")
    sample = sample_by_hash(pages, max_pages, "page_id").select(
        "page_id", exploded_examples
    )
    sample = (
        sample.orderBy(xxhash64("page_id", "place"))
        .limit(max_blocks)
        .toArrow()["signed"]
    )
    weights = fit_logistic(
        lists_to_matrix(sample, len(prior.weights)), 0.05, np.array(prior.weights)
    )
    return replace(prior, weights=tuple(weights.tolist()))


def extract_main_text(pages: DataFrame, model: BlockModel = BlockModel()) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text``, overwriting any existing ``text`` column.

    Null pages and pages without content produce an empty string. Each row is processed in full and independently,
    so duplicates are preserved and no shuffle is required. Ties are broken in favor of the labeling with less content.
    """
    text_col = map_text(
        "html",
        lambda batch: pa.array(map(model.main_text, batch.to_pylist()), pa.string()),
        "string",
    )
    return repartition_for_parsing(pages).withColumn("text", text_col).drop("html")


def _collect_elements(blocks: list[Block]) -> list[Element]:
    """Return all elements that contain a block, with parents before their children."""
    visited: dict[Element, None] = {}
    for block in blocks:
        element, unvisited = block.element, []
        while element is not None and element not in visited:
            unvisited.append(element)
            element = element.parent
        visited.update(dict.fromkeys(reversed(unvisited)))
    return list(visited)


def _find_article_wrappers(
    elements: list[Element], text_lengths: Counter[Element | None]
) -> Iterator[Element]:
    """Yield elements that look like boilerplate but wrap the page's only article, if it holds most of the body text."""
    if (
        sum(
            element.tag == "article" and element.kind == ARTICLE for element in elements
        )
        > 1
    ):
        return
    inner_tags = set()
    for element in reversed(elements):
        if 2 * text_lengths[element] > text_lengths[None]:
            if element.kind == ARTICLE:
                inner_tags.add(element.tag)
            elif element.kind == FRAME and (
                "article" in inner_tags or (inner_tags and element.tag == "form")
            ):
                yield element


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b and distance < _MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance
