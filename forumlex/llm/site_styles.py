"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

Each host's DOMs are merged into one tree, stored as a table with one row per path. A node whose
style and content vary across pages has high entropy and high importance; one that never varies is
boilerplate. Rotating ads and reader comments also vary, and a single page shows no variation, so
subtrees whose markup identifies them as boilerplate are treated as unimportant up front.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlex.llm.batches import iter_chunks
from forumlex.llm.documents import BROADCAST_BYTES, null_as_empty
from forumlex.llm.page_layout import NOISE_THRESHOLD, Layout
from forumlex.plans.joins import lookup_join, lookup_join_materialized
from forumlex.sources.scratch import materialize

# Trees up to this size are joined whole. For larger trees, each page gets only its own nodes.
WHOLE_TREE_NODES = 256
_NODE_BYTES = 48
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def extract_main_texts(
    pages: DataFrame,
    threshold: float = NOISE_THRESHOLD,
    max_tree_nodes: int = WHOLE_TREE_NODES,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` per row, with blank lines between blocks.

    Character references are decoded and whitespace within a block is collapsed. Null or empty
    ``html`` yields an empty string. Pages without a host are evaluated on markup alone. Null and
    duplicate ids pass through, and duplicate pages do not cause an article to count as boilerplate.
    """
    keyed_pages, trees = _partition_style_trees(
        _with_site(pages), build_style_trees(pages), max_tree_nodes
    )

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "html"):
            tree_cache, texts = {}, []
            keys = zip(batch["site"].to_pylist(), batch["part"].to_pylist())
            for key, html, tree in zip(keys, batch["html"], batch["tree"]):
                if key not in tree_cache:
                    entries = map(dict.values, tree.as_py() or [])
                    tree_cache[key] = {node: tuple(stats) for node, *stats in entries}
                texts.append(Layout(html.as_py()).main_text(tree_cache[key], threshold))
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    # Similar trees compress so well that on-disk size is a poor estimate of broadcast size.
    estimated_bytes = _NODE_BYTES * (trees.agg(F.sum(F.size("tree"))).first()[0] or 0)
    max_bytes = BROADCAST_BYTES if estimated_bytes <= BROADCAST_BYTES else 0
    joined = lookup_join_materialized(
        keyed_pages, trees, ["site", "part"], "left", max_bytes
    )
    return joined.mapInArrow(extract_texts, "page_id long, url string, text string")


def build_style_trees(pages: DataFrame) -> DataFrame:
    """Compute ``pages`` and ``styles`` counts and two importance scores per ``site`` and ``node``.

    ``presentation`` is the entropy of the styles. ``content`` is one minus the entropy of the
    node's blocks across pages. Both use the node's page count as the log base and lie in [0, 1].
    Only nodes on two or more pages get a row, since a single page has no entropy to measure.
    """
    site_pages = _with_site(pages).filter("site IS NOT NULL").select("site", "html")
    features = site_pages.mapInArrow(
        _extract_features, "site long, node long, feature long, weight long"
    )
    feature_counts = features.groupBy("site", "node", "feature", "weight").count()
    frequency = F.col("count")
    is_style = (F.col("weight") == 0).cast("int")
    node_stats = feature_counts.groupBy("site", "node").agg(
        F.sum(is_style * frequency).alias("pages"),
        F.sum(is_style).alias("styles"),
        F.sum(is_style * frequency * F.log(frequency)).alias("style_logs"),
        F.sum(F.col("weight") * frequency).alias("characters"),
        F.sum(F.col("weight") * frequency * F.log(frequency)).alias("content_logs"),
    )
    nodes = materialize(node_stats.filter("pages > 1"), "style-trees")
    log_pages = F.log("pages")
    content_entropy = F.coalesce(
        F.try_divide("content_logs", F.col("characters") * log_pages), F.lit(0.0)
    )
    return nodes.select(
        "site",
        "node",
        "pages",
        "styles",
        F.round(1 - F.col("style_logs") / F.col("pages") / log_pages, 6).alias(
            "presentation"
        ),
        F.round(1 - content_entropy, 6).alias("content"),
    )


def _partition_style_trees(
    site_pages: DataFrame, nodes: DataFrame, max_nodes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the pages with a ``part`` join key, and the ``tree`` for each site and part.

    Regardless of host size, a row holds at most ``max_nodes`` nodes or the nodes of a single page.
    """
    site_sizes = nodes.groupBy("site").agg((F.count("*") > max_nodes).alias("is_large"))
    large_sites = materialize(site_sizes.filter("is_large"), "large-sites")
    flagged_pages = lookup_join_materialized(
        site_pages, large_sites, ["site"], "left", BROADCAST_BYTES
    )
    keyed_pages = flagged_pages.withColumn(
        "part", F.when(F.col("is_large"), F.xxhash64("html")).otherwise(0)
    )
    keyed_nodes = lookup_join_materialized(
        nodes, large_sites, ["site"], "left_anti"
    ).withColumn("part", F.lit(0))
    if not large_sites.isEmpty():
        large_site_pages = keyed_pages.filter("is_large").select("site", "part", "html")
        page_nodes = materialize(
            large_site_pages.mapInArrow(_nodes, "site long, part long, node long"),
            "nodes",
        )
        keyed_nodes = lookup_join(page_nodes, nodes, ["site", "node"]).unionByName(
            keyed_nodes
        )
    tree = F.collect_set(F.struct("node", "presentation", "styles", "content")).alias(
        "tree"
    )
    return keyed_pages.drop("is_large"), materialize(
        keyed_nodes.groupBy("site", "part").agg(tree), "trees"
    )


def _with_site(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract("url", _HOST_PATTERN, 1))
    site = F.when(host != "", F.xxhash64(host)).alias("site")
    return pages.select(
        site, F.col("page_id").cast("long"), "url", null_as_empty("html")
    )


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "html"):
        page_features = [Layout(html).features() for html in batch["html"].to_pylist()]
        sites = np.repeat(
            batch["site"].to_numpy(), [len(features) for features in page_features]
        )
        columns = np.array(
            [feature for features in page_features for feature in features], np.int64
        ).T
        yield pa.record_batch([sites, *columns], ["site", "node", "feature", "weight"])


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "html"):
        page_nodes = [Layout(html).nodes() for html in batch["html"].to_pylist()]
        page_indices = np.repeat(
            np.arange(len(page_nodes)), [len(nodes) for nodes in page_nodes]
        )
        node_ids = pa.array(
            [node for nodes in page_nodes for node in nodes], pa.int64()
        )
        yield batch.select(["site", "part"]).take(page_indices).append_column(
            "node", node_ids
        )
