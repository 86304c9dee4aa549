"""DOM node features for the main-text model, vectorised over a batch of pages."""

from __future__ import annotations

import re

import numpy as np

from tillhouse.llm import dom
from tillhouse.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    lengths_to_segment_ids,
)

# Phrases that indicate a short block is a notice, advert or call to action.
BOILERPLATE_PATTERN = re.compile(
    "©|rights reserved|cookies|privacy|subscribe|newsletter|sign up|log in|advertisement|sponsored"
    "|share this|read more|related|comments|reply|says:|posted by"
)
SHORT_BLOCK = 200


class TreeArrays:
    """Array representation of a DOM forest, supporting subtree sums and ancestor lookups."""

    def __init__(self, forest: dom.DomForest) -> None:
        columns = (np.array(column, np.int64) for column in zip(*forest.nodes))
        self.parent, self.kind, self.marks, self.shape, *self.sizes = columns
        self.node = np.arange(len(self.parent))
        self.page = lengths_to_segment_ids(np.diff([*forest.roots, len(self.node)]))
        self.root = np.array(forest.roots)[self.page]

        last_child = self.node.copy()
        np.maximum.at(last_child, self.parent, self.node)
        self.stop = _follow_pointers(last_child) + 1
        self.depth = self.above(np.ones(len(self.node))) - 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.stop] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.stop, values)[:-1])

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in `mask`, falling back to the root."""
        return _follow_pointers(np.where(mask, self.node, self.parent))

    def holds(self, targets: np.ndarray) -> np.ndarray:
        """Return whether each node is an ancestor-or-self of its entry in `targets`."""
        return (self.node <= targets) & (targets < self.stop)

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring node on each node's page, breaking ties by document order."""
        order = np.lexsort([-scores, self.page])
        return order[is_run_start(self.page[order])][self.page]


def compute_node_features(forest: dom.DomForest, trees: TreeArrays) -> np.ndarray:
    """Return the feature matrix, with shape (n_features, n_nodes)."""
    parent = trees.parent
    node = trees.node
    depth = trees.depth
    is_text = trees.kind == dom.TEXT
    element = np.where(is_text, parent, node)

    chars, link_chars, clutter_chars = map(trees.below, trees.sizes)
    safe_chars = np.maximum(chars, 1)
    n_blocks = np.maximum(trees.below(is_text), 1)
    is_boilerplate = np.zeros(len(node), bool)
    for node_id, text in forest.texts.items():
        is_boilerplate[node_id] = (
            len(text) < SHORT_BLOCK
            and BOILERPLATE_PATTERN.search(text.lower()) is not None
        )
    text_share = chars / safe_chars[trees.root]
    link_density = link_chars / safe_chars
    boilerplate_ratio = trees.below(is_boilerplate) / n_blocks
    n_controls = trees.below(np.bincount(forest.controls, minlength=len(node)))
    density_features = [
        chars,
        n_blocks,
        text_share,
        link_density,
        boilerplate_ratio,
        n_controls,
        clutter_chars / safe_chars,
        chars / (trees.stop - node),
    ]

    n_children = np.maximum(np.bincount(parent[depth > 0], minlength=len(node)), 1)
    _, shape_group, shape_counts = np.unique(
        trees.shape * len(node) + parent, return_inverse=True, return_counts=True
    )
    n_same_shape = shape_counts[shape_group]
    container = parent[element]
    sibling_features = [
        n_children[container],
        n_same_shape[element] / n_children[container],
        n_same_shape[container],
        chars[element] / safe_chars[container],
        (element - container) / (trees.stop - node)[container],
        chars[container] / n_blocks[container],
        link_density[container],
        text_share[container],
        boilerplate_ratio[container],
        n_controls[container],
    ]

    is_clutter, is_header, is_content, is_article = (
        trees.marks & flag > 0
        for flag in (dom.CLUTTER, dom.HEADER, dom.CONTENT, dom.ARTICLE)
    )
    headline_scores = (
        6
        + 2 * (trees.above(is_content) > 0)
        - (trees.above(is_clutter | is_header) > 0)
        - link_density
    )
    headline = trees.best((trees.kind == dom.HEADLINE) * headline_scores)
    has_headline = trees.holds(headline) & (headline != trees.root)
    is_clutter &= ~(is_article & has_headline)
    is_content = is_content & ~is_clutter
    is_article = is_article & ~is_clutter
    candidate = _guess_article_nodes(
        trees, is_clutter | is_header, is_content & ~is_header, is_article, has_headline
    )
    has_candidate = trees.holds(candidate)
    markup_features = [
        *(trees.kind[element] == kind for kind in dom.KINDS[1:]),
        is_text,
        depth,
        is_clutter,
        trees.above(is_clutter & ~has_candidate),
        trees.above(is_clutter & ~has_headline),
        trees.above(is_header),
        trees.above(is_article & has_candidate),
        trees.above(is_article & ~has_candidate),
        trees.above(is_content & has_candidate)
        - trees.above(is_content & has_candidate)[candidate],
        trees.above(is_article & has_candidate)[candidate],
    ]

    # `lca` is the lowest common ancestor of a node and the article candidate, and `branch` is its
    # child that leads to the node. `n_shared` counts ancestors containing both candidate and headline.
    lca = trees.nearest(has_candidate)
    branch = trees.nearest(has_candidate[parent])
    n_shared = trees.above(has_candidate & has_headline)
    position_features = [
        has_candidate,
        has_headline,
        has_headline[branch],
        has_headline[candidate],
        n_shared[candidate] - n_shared,
        (n_shared[candidate] > n_shared) & (node > candidate),
        depth[candidate] - depth[lca],
        depth[element] - depth[lca],
        trees.above((trees.kind == dom.BOX) & ~has_candidate),
        np.sign(node - candidate) * (lca != candidate),
        np.sign(node - headline) * (headline != trees.root),
        (trees.shape[branch] == trees.shape[candidate]) & (lca == parent[candidate]),
        trees.kind[branch] == dom.BOX,
        link_density[branch],
        boilerplate_ratio[branch],
        n_controls[branch],
        n_blocks[branch],
    ]

    # Threads and widgets are multi-block containers that start with a name or boilerplate heading.
    is_group = (trees.kind == dom.BOX) & (n_blocks > 1) & ~has_candidate
    group_depth = trees.above(is_group)
    group = trees.nearest(is_group | has_candidate)
    first_text = np.minimum.accumulate(np.where(is_text, node, node[-1])[::-1])[::-1]
    body_offsets = lengths_to_offsets(
        (chars - link_chars) * (is_text & (lca == candidate) & (group_depth == 0))
    )
    longest_block = trees.best(np.diff(body_offsets))
    group_features = [
        group_depth,
        trees.above(is_group & (n_same_shape > 1)),
        trees.above(is_group & is_boilerplate[first_text]),
        chars[first_text[group]],
        link_density[first_text[group]],
        chars[first_text[branch]],
        (group_depth > 0)
        & (
            trees.kind[element[first_text[group]]] != trees.kind[element[longest_block]]
        ),
        chars[branch]
        / np.maximum(body_offsets[trees.stop[candidate]] - body_offsets[candidate], 1),
        body_offsets[trees.stop[trees.root]] - body_offsets[trees.stop],
    ]
    return np.array(
        [
            *density_features,
            *sibling_features,
            *markup_features,
            *position_features,
            *group_features,
        ],
        np.float32,
    )


def _guess_article_nodes(
    trees: TreeArrays,
    is_aside: np.ndarray,
    is_content: np.ndarray,
    is_article: np.ndarray,
    has_headline: np.ndarray,
) -> np.ndarray:
    """Select each page's article candidate: the container with the most non-link text of its own.

    Text is weighted higher inside content nodes and next to the headline. `has_headline` marks the
    nodes whose subtree contains the headline.
    """
    chars, link_chars, _ = trees.sizes
    # Treat a table cell that contains a paragraph or several lines as a layout container.
    is_text = trees.kind == dom.TEXT
    line_weights = is_text + 2 * np.isin(
        trees.kind, [dom.PARAGRAPH, dom.HEADLINE, dom.HEADING]
    )
    is_layout_cell = (trees.kind == dom.TABLE) & (
        np.bincount(trees.parent, line_weights, len(line_weights)) > 1
    )
    is_container = (trees.kind == dom.BOX) | is_layout_cell
    # A single-block container is effectively a paragraph, so credit its text to the enclosing one.
    container = trees.nearest(is_container & (is_content | (trees.below(is_text) > 1)))
    weight = np.where(trees.above(is_aside & ~has_headline) > 0, 0.01, 1)
    text_scores = np.bincount(container, (chars - link_chars) * weight, len(container))

    has_title = (
        np.bincount(
            container, has_headline & (trees.kind == dom.HEADLINE), len(container)
        )
        > 0
    )
    has_title = has_title & ~is_aside | has_headline & is_article
    boost = (1 + (trees.above(is_content) > 0)) * (
        1 + (trees.above(is_article & has_headline) > 0) + 2 * has_title
    )
    return trees.best((text_scores + 20 * has_title) * boost)


def _follow_pointers(pointers: np.ndarray) -> np.ndarray:
    while ((next_pointers := pointers[pointers]) != pointers).any():
        pointers = next_pointers
    return pointers
