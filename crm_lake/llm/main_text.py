"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A logistic classifier gives the cost of labelling each block as content or boilerplate, and those costs become
its source and sink capacities. Adjacent blocks and DOM siblings are connected by edges whose capacity
decreases with tree distance. The minimum cut gives the lowest-cost labelling.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, lit, pmod, xxhash64

from crm_lake.llm.arrays import Batches
from crm_lake.llm.block_features import MARKUP_FEATURES, TEXT_FEATURES, block_features
from crm_lake.llm.frames import configure_python_workers
from crm_lake.llm.html_blocks import Block, parse_blocks, tree_distance
from crm_lake.llm.min_cut import find_source_side
from crm_lake.llm.tasks import map_batches

# Each feature's contribution to the log odds that a block is content, before training.
PRIOR_WEIGHTS = {
    "constant": -2.2,
    "in_furniture": -12.0,
    "in_article": 0.7,
    "in_story": 5.5,
    "is_headline": 3.5,
    "length": 0.5,
    "link_share": -4.0,
    "ends_sentence": 0.4,
    "sounds_like_notice": -2.0,
}

_FEATURES = (*MARKUP_FEATURES, *TEXT_FEATURES)
# Penalties for assigning different labels to adjacent paragraphs and to non-adjacent siblings.
_ADJACENT, _SIBLING = 1.0, 0.4
_CAPACITY_PER_NAT = 1000
_PRIOR_STRENGTH, _NEWTON_STEPS = 1.0, 20


def train_block_classifier(pages: DataFrame, max_pages: int = 1000) -> dict[str, float]:
    """Fit the text feature weights on at most `max_pages` pages, sampled by a hash of `html`.

    Labels come from the markup: article blocks are content and `in_furniture` blocks are boilerplate. The learned
    weights also apply to pages without such markup. Markup feature weights stay fixed at PRIOR_WEIGHTS, and text
    feature weights are regularized toward it. Returns the prior unless both classes are present.
    """
    configure_python_workers(pages.sparkSession)

    def extract_features(batches: Batches) -> Batches:
        for batch in batches:
            rows = [
                row
                for html in batch["html"].to_pylist()
                for row in block_features(*parse_blocks(html or ""))
            ]
            yield pa.record_batch(
                list(np.array(rows, float).reshape(-1, len(_FEATURES)).round(1).T),
                list(_FEATURES),
            )

    bucket = pmod(xxhash64("html"), lit(max(pages.count(), 1)))
    sample = (
        pages.select("html")
        .filter(bucket < max_pages)
        .distinct()
        .orderBy(xxhash64("html"))
        .limit(max_pages)
    )
    blocks = map_batches(
        sample, extract_features, ", ".join(f"{name} double" for name in _FEATURES)
    )
    labelled = (
        blocks.filter("in_furniture = 1 OR in_article = 1")
        .groupBy("in_furniture", *TEXT_FEATURES)
        .count()
    )
    table = np.array(sorted(labelled.collect()), float).reshape(
        -1, len(TEXT_FEATURES) + 2
    )
    is_content = table[:, 0] == 0
    counts = table[:, -1]
    if is_content.all() or not is_content.any():
        return dict(PRIOR_WEIGHTS)

    # Give both classes the same total weight. The intercept is barely regularized and is discarded after fitting.
    sample_weights = (
        counts
        / np.where(is_content, counts[is_content].sum(), counts[~is_content].sum())
        / 2
    )
    inputs = np.column_stack([table[:, 1:-1], np.ones(len(table))])
    prior = np.array([*(PRIOR_WEIGHTS[name] for name in TEXT_FEATURES), 0.0])
    penalty = np.diag([*[_PRIOR_STRENGTH] * len(TEXT_FEATURES), 0.01])
    weights = prior
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        gradient = inputs.T @ (sample_weights * (probs - is_content)) + penalty @ (
            weights - prior
        )
        weights = weights - np.linalg.solve(
            inputs.T * (sample_weights * probs * (1 - probs)) @ inputs + penalty,
            gradient,
        )
    return PRIOR_WEIGHTS | dict(zip(TEXT_FEATURES, weights.tolist()))


def extract_main_text(
    pages: DataFrame, weights: dict[str, float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Add the main `text` extracted from the untruncated `html`, and its length in code points as `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines
    in page order. Null, empty and boilerplate-only pages yield an empty string. All rows are preserved, including
    duplicates, and existing `text` and `n_chars` columns are overwritten. Does not shuffle.
    """
    configure_python_workers(pages.sparkSession)

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html or "", weights) for html in htmls.to_pylist()], pa.string()
        )

    return pages.withColumn("text", extract("html")).withColumn(
        "n_chars", length("text").cast("long")
    )


def main_text(html: str, weights: dict[str, float] = PRIOR_WEIGHTS) -> str:
    """Return the text of the page's blocks that the minimum cut labels as content."""
    elements, blocks = parse_blocks(html)
    features = np.array(block_features(elements, blocks), float).reshape(
        -1, len(_FEATURES)
    )
    # The cut depends only on the difference between a block's two label costs, which is its log odds.
    terminals = np.rint(
        features @ [weights[name] for name in _FEATURES] * _CAPACITY_PER_NAT
    ).astype(int)
    content_mask = find_source_side(terminals.tolist(), _smoothness_edges(blocks))
    return "\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
    last_child = {}
    for index, block in enumerate(blocks):
        if index:
            distance = max(
                2, tree_distance(blocks[index - 1].container, block.container)
            )
            yield index - 1, index, round(
                _CAPACITY_PER_NAT * _ADJACENT / (distance - 1)
            )
        if (sibling := last_child.get(block.container.parent, index)) < index - 1:
            yield sibling, index, round(_CAPACITY_PER_NAT * _SIBLING)
        last_child[block.container.parent] = index
