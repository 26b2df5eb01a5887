"""Main-content extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The DOMs of a host's pages are merged into one tree, with nodes identified by their path from the root. A node is
important if its child layout or its text varies across pages. Both kinds of variation are measured as entropy.
The tree is a table built with standard aggregations, so a large host is never collected into one task. Each page is
then joined with the statistics for its own nodes, and its low-importance subtrees are pruned.

Entropy cannot distinguish an article from ads and comments that change just as often, and gives no signal for a host
with a single page. It is therefore weighted by a markup-based prior and by the subtree's link density. The subtree
with the highest weighted importance is the page's *core*; priors never penalize the core or its ancestors.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)

from tidemark.llm.dom import (
    HEADING_TAGS,
    LAYOUT_TAGS,
    TABLE_TAGS,
    TEXT_TAGS,
    Element,
    Page,
)
from tidemark.llm.markup_hints import DECLARED, is_insert, content_prior
from tidemark.llm.urls import extract_host
from tidemark.operators.skew import JoinLookup
from tidemark.runtime import written

# A node's descendants are weighted by ATTENUATION ** n_styles; its own presentation score gets the remaining weight.
ATTENUATION = 0.9

# Smoothing: assume this many extra pages without the repeated text, so a repeat across two pages is weak evidence.
PRIOR_PAGE_COUNT = 2

# Weight of text outside the article on pages that explicitly mark one up.
OUTSIDE_ARTICLE_WEIGHT = 0.2

# Score multiplier for core candidates that contain the headline.
HEADLINE_ODDS = 4

DIGITS = b"0123456789"
PAGE_BATCH_SIZE = 256

OUTLINE_SCHEMA = pa.schema(
    [
        ("page", pa.int64()),
        *(
            (name, pa.list_(pa.int64()))
            for name in ("nodes", "styles", "holders", "texts", "sizes")
        ),
    ]
)


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from the full ``html`` of each row.

    A subtree or block is removed if its weighted importance is below ``threshold`` times that of the page's core.
    Character references are decoded, whitespace is collapsed, and blocks are joined with spaces in document order.

    Null, empty and boilerplate-only pages produce an empty string. Pages without a parseable host belong to no site
    and are scored on markup alone. Duplicate pages count once in their site's tree, regardless of their ids.
    Empty input returns no rows.
    """
    host = extract_host(col("url"))
    html = coalesce("html", lit(""))
    pages = pages.select(
        "page_id",
        "url",
        host.alias("host"),
        html.alias("html"),
        xxhash64(host, html).alias("page"),
    )
    outlines = written(_extract_outlines(pages.filter("host != ''")).distinct())
    page_nodes = outlines.select("page", explode("nodes").alias("node"))
    tree_lookup = JoinLookup(
        written(_build_style_tree(outlines)), ["node"], stored=True
    )
    node_stats = collect_set(
        struct("node", "n_styles", "presentation", "content", "stock")
    ).alias("tree")
    page_lookup = JoinLookup(
        written(tree_lookup.join(page_nodes).groupBy("page").agg(node_stats)),
        ["page"],
        stored=True,
    )

    @arrow_udf("string")
    def main_text(hosts: pa.Array, htmls: pa.Array, trees: pa.Array) -> pa.Array:
        rows = zip(hosts.to_pylist(), htmls, trees)
        scored_pages = (
            _ScoredPage(html.as_py(), host, tree.as_py() or [])
            for host, html, tree in rows
        )
        return pa.array(
            [page.main_text(threshold) for page in scored_pages], pa.string()
        )

    return page_lookup.join(pages, "left").select(
        "page_id", "url", main_text("host", "html", "tree").alias("text")
    )


def _hash_without_digits(text: str, seed: int = 0) -> int:
    """Hash text with digits removed, so dates, counters and numbered ids do not affect template matching."""
    return xxhash.xxh3_64_intdigest(text.encode().translate(None, DIGITS), seed) >> 1


def _assign_node_ids(page: Page, host: str) -> dict[Element, int]:
    """Map each element to its node id in the site style tree.

    Matching layout elements under the same parent are distinguished by their order. Paragraphs, list items and table
    rows share a node because their count varies from page to page.
    """
    node_ids = {page.elements[0]: xxhash.xxh3_64_intdigest(host.encode()) >> 1}
    occurrences = Counter()
    for element in page.elements[1:]:
        node_id = _hash_without_digits(
            f"{element.tag} {element.names}", node_ids[element.parent]
        )
        if element.tag in LAYOUT_TAGS and element.tag != "tr":
            occurrences[node_id] += 1
            node_id ^= occurrences[node_id]
        node_ids[element] = node_id
    return node_ids


def _extract_outlines(pages: DataFrame) -> DataFrame:
    """Return each page's ``nodes`` and ``styles``, plus its blocks' node ids (``holders``), hashes and ``sizes``."""

    def build_outline(page_key: int, host: str, html: str) -> tuple:
        page = Page(html, is_insert)
        node_ids = _assign_node_ids(page, host)
        styles = {
            node_id: hash(
                tuple(
                    child for child, _ in groupby(map(node_ids.get, element.children))
                )
            )
            for element, node_id in node_ids.items()
        }
        block_sizes = {
            (node_ids[element], _hash_without_digits(text)): len(text)
            for element, text in page.blocks
        }
        block_node_ids, text_hashes = zip(*block_sizes) if block_sizes else ((), ())
        return (
            page_key,
            list(styles),
            list(styles.values()),
            block_node_ids,
            text_hashes,
            list(block_sizes.values()),
        )

    def build_outline_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), PAGE_BATCH_SIZE):
                rows = map(
                    build_outline,
                    *batch.slice(offset, PAGE_BATCH_SIZE).to_pydict().values(),
                )
                yield pa.record_batch(list(zip(*rows)), schema=OUTLINE_SCHEMA)

    schema = "page long, " + ", ".join(
        f"{name} array<long>" for name in OUTLINE_SCHEMA.names[1:]
    )
    return pages.select("page", "host", "html").mapInArrow(
        build_outline_batches, schema
    )


def _build_style_tree(outlines: DataFrame) -> DataFrame:
    """Compute importance scores from 0 to 1 for nodes that appear on multiple pages.

    ``presentation`` is the entropy of a node's styles. ``content`` is one minus the mean entropy of its distinct text
    blocks' distribution across pages. Both use the page count as the logarithm base. ``stock`` lists the boilerplate
    blocks found on most of the node's pages, each with its ``novelty``, the fraction of pages that lack it. This list
    is always shorter than twice the average number of blocks per page.
    """
    styles = outlines.select(inline(arrays_zip("nodes", "styles"))).toDF(
        "node", "style"
    )
    style_stats = (
        styles.groupBy("node", "style")
        .agg(count("*").alias("uses"))
        .groupBy("node")
        .agg(
            *map(
                expr,
                [
                    "sum(uses) AS pages",
                    "count(*) AS n_styles",
                    "sum(uses * ln(uses)) AS sameness",
                ],
            )
        )
    )
    blocks = outlines.select(inline(arrays_zip("holders", "texts", "sizes"))).toDF(
        "node", "text", "size"
    )
    shared_nodes = JoinLookup(style_stats.filter("pages > 1"), ["node"])
    text_counts = blocks.groupBy("node", "text").agg(
        count("*").alias("uses"), F.max("size").alias("size")
    )
    boilerplate_expr = f"if(2 * uses > pages, struct(text, 1 - uses / (pages + {PRIOR_PAGE_COUNT}) AS novelty), NULL)"
    content_stats = (
        shared_nodes.join(text_counts)
        .groupBy("node")
        .agg(
            expr("sum(size * ln(uses)) / sum(size) AS spread"),
            expr(f"collect_list({boilerplate_expr}) AS stock"),
        )
    )
    return shared_nodes.table.join(content_stats, "node", "left").selectExpr(
        "node",
        "n_styles",
        "round(1 - sameness / (pages * ln(pages)), 9) AS presentation",
        f"greatest(round(1 - spread / ln(pages + {PRIOR_PAGE_COUNT}), 9), 1e-9) AS content",
        "coalesce(stock, array()) AS stock",
    )


class _ScoredPage:
    """A parsed page whose subtrees and text blocks are scored using its site's style ``tree``."""

    def __init__(self, html: str, host: str, tree: list[dict]):
        self._page = page = Page(html, is_insert)
        stats_by_node = {
            node["node"]: node | {"stock": dict(map(dict.values, node["stock"]))}
            for node in tree
        }
        default_stats = {"n_styles": 0, "presentation": 1, "content": 1, "stock": {}}
        self._nodes = {
            element: stats_by_node.get(node, default_stats)
            for element, node in _assign_node_ids(page, host).items()
        }
        self._composite = self._composite_importance()
        self._importance = [
            self._of_block(element, text) for element, text in page.blocks
        ]

    def main_text(self, threshold: float) -> str:
        """Concatenate the blocks whose prior-weighted importance, relative to the core's, meets the threshold."""
        core = self._core()
        weights = self._weights(core)
        article_elements = self._article(core)
        scored_blocks = list(zip(self._page.blocks, self._importance))
        median_score = _weighted_median(
            [
                (score, len(text) * weights[element])
                for (element, text), score in scored_blocks
                if element in article_elements
            ]
        )
        selected_texts = []
        outside_weight = (
            OUTSIDE_ARTICLE_WEIGHT if core.tag in ("article", "main") else 1
        )
        for (element, text), score in scored_blocks:
            relative_score = min(score / median_score, 1)
            if element not in article_elements:
                relative_score *= outside_weight * _non_link_ratio(element)
            elif element.tag in HEADING_TAGS or (
                element.tag in TABLE_TAGS and outside_weight < 1
            ):
                # Articles of the same type repeat headings and table labels, so do not penalize them.
                relative_score = 1
            elif element.names or element.tag not in TEXT_TAGS:
                relative_score *= _non_link_ratio(element)
            if relative_score * weights[element] >= threshold:
                selected_texts.append(text)
        return " ".join(selected_texts)

    def _composite_importance(self) -> dict[Element, float]:
        """Score each subtree bottom-up by blending its presentation score with the importance of its text."""
        composite = {}
        sizes = Counter()
        weighted_sums = Counter()
        for element in reversed(self._page.elements):
            if size := sizes[element] + element.size:
                stats = self._nodes[element]
                content_score = (
                    weighted_sums[element] + stats["content"] * element.size
                ) / size
                content_weight = (
                    ATTENUATION ** stats["n_styles"] if stats["n_styles"] > 1 else 1
                )
                composite[element] = (1 - content_weight) * stats[
                    "presentation"
                ] + content_weight * content_score
                sizes[element.parent] += size
                weighted_sums[element.parent] += composite[element] * size
        return composite

    def _of_block(self, element: Element, text: str) -> float:
        stats = self._nodes[element]
        novelty = (
            stats["stock"].get(_hash_without_digits(text), 1) if stats["stock"] else 1
        )
        return min(max(stats["content"], self._composite[element]), novelty)

    def _weights(self, core: Element | None) -> dict[Element, float]:
        """Return the product of priors along each element's path from the root, skipping the core and its ancestors."""
        core_path, root = set(), self._page.elements[0]
        while core:
            core_path.add(core)
            core = core.parent
        weights, article_elements = {root: 1}, set()
        for element in self._page.elements[1:]:
            prior = (
                1
                if element in core_path
                else content_prior(element, element.parent in article_elements)
            )
            weights[element] = weights[element.parent] * prior
            if element.tag in ("article", "main") or element.parent in article_elements:
                article_elements.add(element)
        return weights

    def _core(self) -> Element:
        """Return the top-scoring ``<article>`` or ``<main>``, or else the element whose own paragraphs score highest.

        Inside a boilerplate tag, only a subtree with the headline or an explicitly tagged article can be the core.
        """
        elements = self._page.elements
        weights = self._weights(None)
        subtree_scores = Counter()
        direct_scores = Counter()
        headline_ancestors = set()
        for (element, text), score in zip(self._page.blocks, self._importance):
            subtree_scores[element] += (
                len(text) * score * _non_link_ratio(element) * weights[element]
            )
        direct_scores.update(subtree_scores)
        for element in reversed(elements[1:]):
            subtree_scores[element.parent] += subtree_scores[element]
            if element.tag in TEXT_TAGS:
                direct_scores[element.parent] += direct_scores.pop(element, 0)
            if element.tag == "h1" or element in headline_ancestors:
                headline_ancestors.add(element.parent)

        def select_best(candidates: list[Element], scores: Counter) -> Element | None:
            boosted = {
                el: scores[el] * (HEADLINE_ODDS if el in headline_ancestors else 1)
                for el in candidates
                if scores[el]
            }
            return max(boosted, key=boosted.get, default=None)

        articles, mains = (
            [el for el in elements if el.tag == tag] for tag in ("article", "main")
        )
        article = select_best(articles, subtree_scores)
        main = select_best(mains, subtree_scores)
        if main and subtree_scores[article] <= OUTSIDE_ARTICLE_WEIGHT * (
            subtree_scores[main] - subtree_scores[article]
        ):
            article = main
        # If the page's article is empty, require a higher weight so that ads are not selected instead.
        min_weight = 1 if articles and not article else 2 * DECLARED
        fallback = select_best(
            [
                el
                for el in direct_scores
                if weights[el] >= min_weight or el in headline_ancestors
            ],
            direct_scores,
        )
        if article and (
            weights[article] == 1 or subtree_scores[article] >= direct_scores[fallback]
        ):
            return article
        return fallback or elements[0]

    def _article(self, core: Element) -> set[Element]:
        """Return all elements in the subtree of the core or of any ``<article>``."""
        article_elements = set()
        for element in self._page.elements:
            if (
                element is core
                or element.tag == "article"
                or element.parent in article_elements
            ):
                article_elements.add(element)
        return article_elements


def _weighted_median(weighted_values: list[tuple[float, float]]) -> float:
    values, weights = zip(*sorted(weighted_values or [(1, 1)]))
    cumulative_weights = list(accumulate(weights))
    return values[bisect_left(cumulative_weights, cumulative_weights[-1] / 2)]


def _non_link_ratio(element: Element) -> float:
    return max(1 - element.linked / element.size, 0.1)
