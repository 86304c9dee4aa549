"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log-odds that each element or text node contains article text. Thresholding
nodes independently could keep a paragraph but drop the comment section that contains it. Decoding
therefore selects the most likely set of nodes in which every selected node's parent is selected.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import list_array_to_matrix, matrix_to_list_array
from tillhouse.llm.boosting import BoostedTrees, fit_boosted_trees
from tillhouse.llm.corpus import Batches, map_texts, iter_text_slices
from tillhouse.llm.dom import DomForest
from tillhouse.llm.node_features import TreeArrays, compute_node_features
from tillhouse.sources.scratch import materialise


def fit_extractor(
    labelled_pages: DataFrame, max_nodes: int = 200_000, seed: int = 0
) -> BoostedTrees:
    """Train the extractor on pages with `html` and its expected `main_text`, one block per line.

    Features are computed for all pages on the cluster, and the model is fitted to a sample of at
    most `max_nodes` nodes. Rows with a null are ignored; at least one page with text must remain.
    """

    def featurise_pages(batches: Batches) -> Batches:
        for batch, pages in iter_text_slices(batches, "html"):
            forest = DomForest(pages.to_pylist())
            trees = TreeArrays(forest)
            main_blocks = [
                set(text.split("\n")) for text in batch["main_text"].to_pylist()
            ]
            is_main = [
                forest.texts.get(node) in main_blocks[trees.page[node]]
                for node in trees.node
            ]
            features = matrix_to_list_array(compute_node_features(forest, trees).T)
            nodes = pa.record_batch(
                {"features": features, "label": trees.below(is_main) > 0}
            )
            yield nodes.filter(trees.below(trees.sizes[0]) > 0)

    pages = labelled_pages.select("html", "main_text").dropna()
    nodes = materialise(
        pages.mapInArrow(featurise_pages, "features array<float>, label boolean")
    )
    if not (n_nodes := nodes.count()):
        raise ValueError("there is no labelled page with text to learn from")
    sample_hash = F.xxhash64("features", F.lit(seed))
    sampled_nodes = nodes.filter(F.pmod(sample_hash, F.lit(n_nodes)) < max_nodes)
    # Sort so that the sample and the model are deterministic regardless of input partitioning.
    sample = sampled_nodes.orderBy(sample_hash, "label").limit(max_nodes).toArrow()
    feature_matrix = list_array_to_matrix(
        sample["features"], len(sample["features"][0])
    ).T.copy()
    return fit_boosted_trees(feature_matrix, sample["label"].to_numpy(), seed=seed)


def extract_main_text(
    pages: DataFrame,
    model: BoostedTrees,
    keep_cols: tuple[str, ...] = ("page_id", "url"),
) -> DataFrame:
    """Return each row's `keep_cols`, the main `text` of its full `html`, and that text's `n_chars`.

    Blocks are joined with newlines in document order; `<br>` also ends a block. HTML entities are
    decoded, and whitespace within a block, including non-breaking spaces, collapses to one space.
    The text is empty if `html` is null or has no article. Duplicate rows and nulls in `keep_cols`
    are preserved, other columns are ignored, and empty input gives empty output.
    """

    def extract_batch(htmls: pa.Array) -> list:
        texts = predict_main_texts(htmls.to_pylist(), model)
        return [texts, list(map(len, texts))]

    return map_texts(
        pages, extract_batch, "text string, n_chars bigint", keep_cols, "html"
    )


def predict_main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    forest = DomForest(pages)
    trees = TreeArrays(forest)
    log_odds = model.log_odds(compute_node_features(forest, trees))
    log_odds[trees.below(trees.sizes[0]) == 0] = 0
    is_selected = decode(trees.parent.tolist(), log_odds.tolist())
    blocks_by_page: list[list[str]] = [[] for _ in pages]
    for node, text in forest.texts.items():
        if is_selected[node]:
            blocks_by_page[trees.page[node]].append(text)
    return ["\n".join(blocks) for blocks in blocks_by_page]


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the node mask that maximises total log-odds and includes each selected node's parent.

    A bottom-up pass adds each node's gain to its parent if it is positive. A top-down pass then
    selects each node whose gain is positive and whose parent is selected.
    """
    gains = list(log_odds)
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    is_selected = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        is_selected[node] &= is_selected[parent]
    return is_selected
