"""Main-text extraction: boosted trees score each DOM node, then constrained decoding selects the nodes to keep.

A node is positive if its subtree contains main text. Decoding maximizes the sum of log-odds, weighted by text
length, subject to the constraint that no kept node has a dropped ancestor. As a result, a well-written paragraph is
dropped along with its comment section, and a misleading class name on a wrapper cannot exclude the article inside.
"""

import re
from collections.abc import Iterable
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twinsift.functions import ragged
from twinsift.llm.boosting import BoostedTrees, fit_boosted_trees
from twinsift.llm.columns import with_batch_columns
from twinsift.llm.html_layouts import generate_labelled_pages
from twinsift.llm.html_tree import TRAITS, PageTree
from twinsift.llm.sampling import distinct_sample

BLOCK_SEPARATOR = "\n\n"
MAX_TRAINING_PAGES = 1000
N_DEFAULT_LAYOUTS = 4000
NODES_PER_PAGE = 25
PAGES_PER_BATCH = 100
NODES_PER_BATCH = 4096
BOILERPLATE_MASK = sum(
    TRAITS[name]
    for name in ("margin", "comment_hint", "footer_hint", "notice_hint", "advert_hint")
)

# Phrases that indicate a short block is boilerplate.
MAX_BOILERPLATE_CHARS = 300
BOILERPLATE_PATTERN = re.compile(
    "©|copyright|rights reserved|privacy|cookie|javascript|subscribe|newsletter|sign up|log in|advertis|sponsor"
    "|reply|comments|says:|wrote:|related|read more|share|posted by"
)


def _feature_matrix(columns: list[np.ndarray], nodes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        np.array([column[nodes] for column in columns], np.float32).T
    )


class PageForest:
    """The nodes of multiple pages, stored in flat arrays in document order so each subtree is a contiguous range."""

    def __init__(self, pages: Iterable[str]) -> None:
        trees = [PageTree(html) for html in pages]
        self.sizes = np.array([len(tree.nodes) for tree in trees])
        self.roots = ragged.starts(self.sizes)
        self.root = np.repeat(self.roots, self.sizes)
        *numeric_fields, self.texts, link_chars = zip(
            *(node for tree in trees for node in tree.nodes)
        )
        parent, self.depth, self.traits, self.inherited = map(np.array, numeric_fields)
        self.parent = parent + self.root
        self.link_chars = np.array(link_chars)
        self.own_chars = np.array(list(map(len, self.texts)))
        controls = [
            root + node
            for root, tree in zip(self.roots, trees)
            for node in tree.controls
        ]
        self.controls = np.bincount(np.array(controls, np.intp), minlength=len(parent))
        self.index = np.arange(len(parent))
        self.levels = np.split(
            np.argsort(self.depth, kind="stable"), np.cumsum(np.bincount(self.depth))
        )[1:-1]
        self.end = self.index + 1
        for level in reversed(self.levels):
            np.maximum.at(self.end, self.parent[level], self.end[level])
        self.chars = self._inside(self.own_chars)

    def _inside(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def _before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of ``values`` within each page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root]

    def _of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * (self.depth > 0), len(values))

    def _has(self, *trait_names: str) -> np.ndarray:
        return (self.traits & sum(map(TRAITS.get, trait_names))) > 0

    def _relation(self, scores: np.ndarray) -> list[np.ndarray]:
        """Compute containment, order and depth features for each node relative to its page's top-scoring node."""
        best = np.repeat(np.lexsort((-scores, self.root))[self.roots], self.sizes)
        in_best = (best <= self.index) & (self.index < self.end[best])
        contains_best = (self.index <= best) & (best < self.end)
        return [
            in_best,
            contains_best,
            in_best | contains_best,
            self.index >= self.end[best],
            self.depth - self.depth[best],
        ]

    def _densities(self) -> list[np.ndarray]:
        """Compute content counts and density features for each subtree."""
        n_blocks = self._inside(self._has("text"))
        chars = self.chars + 1
        ends_sentence = np.array(
            [text.endswith((".", "!", "?", "。")) for text in self.texts]
        )
        is_boilerplate = [
            0 < len(text) <= MAX_BOILERPLATE_CHARS
            and bool(BOILERPLATE_PATTERN.search(text.lower()))
            for text in self.texts
        ]
        return [
            self.chars,
            n_blocks,
            self.chars / (n_blocks + 0.1),
            self.chars / (self.end - self.index),
            self.chars / chars[self.root],
            self._inside(self.link_chars) / chars,
            self._inside(self.chars * self._has("paragraph")) / chars,
            self._of_children(self.chars * self._has("paragraph")) / chars,
            *(
                self._inside(np.array(flags)) / (n_blocks + 0.1)
                for flags in (ends_sentence, is_boilerplate)
            ),
            self._inside(self.controls) / (n_blocks + 0.1),
            self._inside(self._has("title")),
            self._inside(self._has("article", "main")),
            self._inside(self._has("content_hint")),
        ]

    def _among_siblings(self) -> list[np.ndarray]:
        """Compute features that compare each node with its siblings."""
        n_siblings = self._of_children(self.chars > 0)[self.parent]
        max_child_chars = np.zeros_like(self.chars)
        np.maximum.at(max_child_chars, self.parent, self.chars * (self.depth > 0))
        char_offsets = self._before(self.own_chars)
        parent_chars = self.chars[self.parent] + 1
        return [
            n_siblings,
            self._of_children(self._has("paragraph"))[self.parent] / (n_siblings + 0.1),
            self._of_children(self._has("title"))[self.parent],
            self.chars / parent_chars,
            self.chars / (max_child_chars[self.parent] + 1),
            (char_offsets - char_offsets[self.parent]) / parent_chars,
        ]

    def _in_flow(self) -> np.ndarray:
        """Return a mask of nodes outside boilerplate elements. Elements containing a title are not boilerplate."""
        in_flow = ((self.traits & BOILERPLATE_MASK) == 0) | (
            self._inside(self._has("title")) > 0
        )
        for level in self.levels:
            in_flow[level] &= in_flow[self.parent[level]]
        return in_flow

    def features(self) -> list[np.ndarray]:
        """Build feature columns describing each node, its parent and grandparent, and its position in the page."""
        node_features = np.array(self._densities() + self._among_siblings(), np.float32)
        is_title = self._has("title")
        is_landmark = self._has("article", "main")
        char_offsets = self._before(self.own_chars)
        page_chars = self.chars[self.root] + 1
        in_flow = self._in_flow()
        prose_chars = self._inside((self.own_chars - self.link_chars) * in_flow)
        child_prose_chars = self._of_children(
            prose_chars * self._has("paragraph", "heading", "title", "quotation")
        )
        title_parent_chars = (self._of_children(is_title) > 0) * prose_chars
        article_container_depth = (
            (self._inside(is_title) > 0)
            * (2 * prose_chars > prose_chars[self.root])
            * self.depth
        )
        masks = np.array(
            [self.traits, self.traits[self.parent], self.traits | self.inherited]
        )
        return [
            *node_features,
            *node_features[:, self.parent],
            *node_features[:, self.parent[self.parent]],
            *((mask & trait) > 0 for mask in masks for trait in TRAITS.values()),
            self.depth,
            in_flow,
            prose_chars / (self.chars + 1),
            prose_chars / (prose_chars[self.root] + 1),
            char_offsets / page_chars,
            (char_offsets + self.chars) / page_chars,
            *(self._before(flags) for flags in (is_title, is_landmark)),
            *(
                self._inside(flags)[self.root] - self._before(flags)
                for flags in (is_title, is_landmark)
            ),
            self._inside(is_landmark & in_flow)[self.root],
            *self._relation(child_prose_chars),
            *self._relation(title_parent_chars),
            *self._relation(article_container_depth),
        ]

    def labels(self, main_texts: Iterable[str]) -> np.ndarray:
        """Label a node positive if its subtree contains a block of the page's main text."""
        blocks = [set(text.split(BLOCK_SEPARATOR)) - {""} for text in main_texts]
        return (
            self._inside(
                [
                    text in blocks[page]
                    for page, text in zip(ragged.parent_indices(self.sizes), self.texts)
                ]
            )
            > 0
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Select each page's top-scoring rooted subtree by summing gains bottom-up, then choosing nodes top-down."""
        gains = margins * self.chars
        for level in reversed(self.levels):
            np.add.at(gains, self.parent[level], gains[level].clip(0))
        keep_mask = self.depth == 0
        for level in self.levels:
            keep_mask[level] = keep_mask[self.parent[level]] & (gains[level] > 0)
        return keep_mask

    def main_texts(self, model: BoostedTrees) -> list[str]:
        """Extract each page's main text by joining its selected blocks."""
        columns = self.features()
        batches = np.array_split(self.index, len(self.index) // NODES_PER_BATCH + 1)
        margins = np.concatenate(
            [model.margins(_feature_matrix(columns, batch)) for batch in batches]
        )
        leaves = np.flatnonzero(self.decode(margins) & self._has("text"))
        leaves_by_page = np.split(leaves, np.searchsorted(leaves, self.roots[1:]))
        return [
            BLOCK_SEPARATOR.join([self.texts[leaf] for leaf in page.tolist()])
            for page in leaves_by_page
        ]


def _fit(examples: list[tuple[str, str]]) -> BoostedTrees:
    """Train on each page's large nodes plus a random sample of the rest, so long pages do not dominate."""
    rng = np.random.default_rng(0)
    features = []
    labels = []
    for batch in batched(examples, PAGES_PER_BATCH):
        forest = PageForest(html for html, _ in batch)
        sample_mask = (
            np.repeat(forest.sizes, forest.sizes) * rng.random(len(forest.index))
            < NODES_PER_PAGE
        )
        train_mask = (sample_mask | (4 * forest.chars > forest.chars[forest.root])) & (
            forest.chars > 0
        )
        features.append(_feature_matrix(forest.features(), train_mask))
        labels.append(forest.labels(text for _, text in batch)[train_mask])
    return fit_boosted_trees(np.concatenate(features), np.concatenate(labels))


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> BoostedTrees:
    """Train a model on a hash-based sample of up to ``max_pages`` rows of ``html`` and ground-truth main ``text``."""
    sample = sorted(
        distinct_sample(
            labelled_pages.select("html", "text").dropna(), "html", max_pages
        )
        .drop("draw")
        .collect()
    )
    if not sample:
        raise ValueError("there is no labelled page to learn from")
    return _fit(sample)


@cache
def default_extractor() -> BoostedTrees:
    """Return a model trained deterministically on synthetic layouts, for callers without labelled pages."""
    return _fit(generate_labelled_pages(range(N_DEFAULT_LAYOUTS)))


def with_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Extract the main ``text`` from the full ``html``: article blocks in document order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Null pages, empty pages and pages
    without an article yield an empty string. Malformed markup is parsed on a best-effort basis. Each row is processed
    independently, without a shuffle, in time and memory linear in its size.
    """
    model = model or default_extractor()

    def extract(values: pa.Array) -> dict[str, list[str]]:
        return {
            "text": PageForest(
                html.decode(errors="replace") for html in values.to_pylist()
            ).main_texts(model)
        }

    return with_batch_columns(pages, "html", "text string", lambda: extract)
