"""Main text extraction from web pages with site style trees (Yi, Liu and Li, 2003).

The DOMs of a host's pages are merged into one tree. A node's importance reflects how much it varies across pages:
in presentation, measured by the entropy of its styles, and in content, measured by how little entropy its phrases
have across the pages. Repeated boilerplate scores low, and those branches are pruned from every page.

The tree is a table with one row per node, built by aggregation, so no task has to hold an entire host in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import attrgetter, or_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starloom.llm.frames import null_safe_lookup, flatten_document
from starloom.llm.page_outline import parse_outline
from starloom.llm.page_pruning import compute_keep_mask
from starloom.operators.frames import aggregate
from starloom.storage.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
_BRANCH_FIELDS = ("role", "end", "chars", "link_chars", "heading", "byline_chars")
_OUTLINE_SCHEMA = f"""
    branches array<struct<{", ".join(f"{name}: int" for name in _BRANCH_FIELDS)}>>,
    nodes array<struct<node: bigint, style: bigint, phrases: array<struct<phrase: bigint, chars: int>>>>,
    blocks array<struct<branch: int, text: string>>"""


@dataclass(frozen=True)
class PruningConfig:
    """Boilerplate pruning settings.

    A branch is pruned if its importance is below ``threshold`` times that of its page's main branch. ``attenuation``
    controls how fast weight shifts from content to presentation as a node gains styles. Entropies are normalised
    against at most ``saturation`` pages, so an advert on a tenth of a huge site scores as low as one on every page.
    """

    threshold: float = 0.5
    attenuation: float = 0.9
    saturation: int = 32


def extract_main_text(
    pages: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Replace the ``html`` column with the page's main ``text``, grouping pages into sites by ``url``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Reader comments vary as much as articles do, and a single-page site shows no variation at all, so branches
    marked up as navigation, adverts, comments and the like get zero importance, as does link text. Null, empty or
    malformed HTML yields any recoverable text, or an empty string. Each page without a host is treated as its own
    site. Duplicate rows are preserved, and empty input returns no rows.
    """
    outlines = _build_outlines(pages)
    # Pages that share a template have the same nodes, so join the tree to layouts, which are far fewer than pages.
    layout_nodes = outlines.selectExpr(
        "layout", "posexplode(nodes.node) AS (place, node)"
    ).distinct()
    layouts = aggregate(
        null_safe_lookup(
            layout_nodes,
            _merge_outlines(outlines, config).select(
                "node", "importance", "usual_chars"
            ),
            "node",
        ),
        "layout",
        measures="sort_array(collect_list(struct(place, importance, usual_chars)))",
    )

    @arrow_udf("array<boolean>")
    def build_keep_masks(branches: pa.Array, node_metrics: pa.Array) -> pa.Array:
        merged = (
            list(map(or_, page.as_py(), nodes.as_py()))
            for page, nodes in zip(branches, node_metrics)
        )
        return pa.array(
            (compute_keep_mask(page, config.threshold) for page in merged),
            pa.list_(pa.bool_()),
        )

    with_masks = null_safe_lookup(outlines, materialize(layouts), "layout").withColumn(
        "kept", build_keep_masks("branches", "measures")
    )
    text_expr = (
        "array_join(filter(blocks, block -> kept[block.branch]).text, '\\n') AS text"
    )
    return flatten_document(with_masks.selectExpr("document", text_expr), "text")


def build_site_style_tree(
    pages: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return ``pages``, ``styles``, ``presentation``, ``content`` and ``importance`` for each ``node`` of a site."""
    return _merge_outlines(_build_outlines(pages), config)


def _build_outlines(pages: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(_OUTLINE_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def parse(sites: pa.Array, htmls: pa.Array) -> pa.Array:
        return pa.array(_parse_pages(sites, htmls), arrow_type, size=len(sites))

    host = nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    site = coalesce(host, xxhash64("html").cast("string"))
    parsed = pages.select(
        struct("*").dropFields("html").alias("document"),
        parse(site, "html").alias("outline"),
    )
    outlines = parsed.selectExpr(
        "document", "outline.*", "xxhash64(outline.nodes.node) AS layout"
    )
    # The output is almost entirely page text, which is a third smaller with zstd.
    return materialize(outlines, compression="zstd")


def _parse_pages(sites: pa.Array, htmls: pa.Array) -> Iterator[tuple]:
    get_branch_fields = attrgetter(*_BRANCH_FIELDS)
    get_node_fields = attrgetter("node", "style", "phrases")
    for site, html in zip(sites, htmls):
        branches, blocks = parse_outline(site.as_py(), html.as_py() or "")
        yield list(map(get_branch_fields, branches)), list(
            map(get_node_fields, branches)
        ), blocks


def _merge_outlines(outlines: DataFrame, config: PruningConfig) -> DataFrame:
    """Count the pages containing each style and phrase per node, and convert the counts to entropies.

    A style is counted as a zero-length phrase. A phrase that occurs on n pages has an entropy of log n across them.
    """
    occurrences = outlines.selectExpr("inline(nodes)").selectExpr(
        "node",
        "inline(array_append(array_distinct(phrases), struct(style AS phrase, 0 AS chars)))",
    )
    node_stats = aggregate(
        aggregate(occurrences, ["node", "phrase", "chars"], n="count(*)"),
        "node",
        pages="sum(n) FILTER (WHERE chars = 0)",
        styles="count_if(chars = 0)",
        all_chars="sum(chars * n)",
        style_logs="sum(n * ln(n)) FILTER (WHERE chars = 0)",
        phrase_entropy=f"coalesce(try_divide(sum(chars * n * ln(least(n, {config.saturation}))), sum(chars * n)), 0)",
    )
    max_entropy = f"ln(least(pages, {config.saturation}))"
    content_weight = f"power({config.attenuation}D, styles)"
    return node_stats.selectExpr(
        "node",
        "pages",
        "styles",
        "all_chars / pages AS usual_chars",
        f"IF(pages = 1, 1, least((ln(pages) - style_logs / pages) / {max_entropy}, 1)) AS presentation",
        f"IF(pages = 1, 1, 1 - phrase_entropy / {max_entropy}) AS content",
    ).selectExpr(
        "*",
        f"round(greatest(content, (1 - {content_weight}) * presentation + {content_weight} * content), 6) AS importance",
    )
