"""Main text extraction from web pages using site style trees.

The box trees of a host's pages are merged into one tree, where a node is identified by its label path from the root.
Anything repeated across a site carries no information, so node importance is measured as entropy across pages:
entropy of child styles for presentation, and of text blocks for content. Branches with low composite importance are
then pruned from each page. See Yi et al., "Eliminating Noisy Information in Web Pages for Data Mining" (2003).

Entropy cannot distinguish an article from comments or rotating ads, and gives no signal for single-page sites.
Branches that the markup identifies as boilerplate (``FURNITURE``) therefore get zero importance, and an article
extends only from its headline to the end of the box with the most important text.

The tree is built by aggregation as a DataFrame with one row per node, so no task holds an entire site in memory.
Pages with the same boxes share a layout, which is pruned only once.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    inline,
    length,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
)

from stopwise.llm.batches import column, map_column, text_or_empty
from stopwise.llm.markup import (
    ARTICLE,
    FURNITURE,
    HEADLINE,
    LIST,
    MAIN,
    PROSE,
    UNSTYLED,
    Page,
)
from stopwise.operators.joins import lookup_join
from stopwise.operators.lineage import materialize_table

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_DIGITS = re.compile("[0-9]+")
_LETTER = re.compile(r"[^\W\d]")
# Digits are normalised in text shorter than this, so that dates and counters don't make template text look unique.
_TEMPLATE_CHARS = 120
# Fraction of a branch's importance that comes from its contents rather than its own presentation.
_ATTENUATION = 0.9
# Score multiplier for text inside an <article> or <main> element.
_DECLARED_WEIGHT = 4
# Minimum score relative to the body box for a sibling to be a section: next to the headline, or if both are _BARE.
_SECTION_SHARE, _BARE_SECTION_SHARE = 0.2, 0.5
# Generic label for a div, table row or table cell with no class, which could contain anything.
_BARE = 0

_OUTLINE_SCHEMA = (
    "digest long, layout long, boxes array<struct<node: long, parent: int, label: long, role: int>>,"
    " uses array<struct<node: long, feature: long, chars: int, link_chars: int>>"
)


class Branch(NamedTuple):
    """A box in a layout, with its node's importance scores and mean character counts per page."""

    parent: int
    label: int
    role: int
    pages: int
    presentation: float
    content: float
    chars: float
    link_chars: float


def extract_main_text(
    pages: DataFrame,
    min_importance: float = 0.5,
    url_column: str = "url",
    html_column: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return each row's ``keep`` columns, the main ``text`` extracted from its full HTML, and its length ``n_chars``.

    The text consists of the article's blocks in page order, separated by blank lines. A branch is pruned if its
    importance is below ``min_importance`` times that of the article body. Null HTML is treated as empty and produces
    empty text. A page whose URL is null or has no host is treated as its own site. Duplicate pages count once in the
    site's tree, but each gets an output row. ``text`` and ``n_chars`` replace any ``keep`` columns of the same names,
    and empty input returns no rows.
    """
    keep_columns = [
        column(name) for name in keep if name.lower() not in ("text", "n_chars")
    ]
    host = lower(regexp_extract(text_or_empty(url_column), _HOST_PATTERN, 1))
    raw = struct(host.alias("host"), text_or_empty(html_column).alias("html"))
    pages = pages.select(struct(*keep_columns).alias("page"), raw.alias("raw"))
    outlines = materialize_table(
        map_column(pages, col("raw"), _extract_outlines, _OUTLINE_SCHEMA, []),
        "page-outlines",
    )
    layouts = _prune_layouts(outlines, _build_site_trees(outlines), min_importance)
    blocks = map_column(
        pages,
        col("raw"),
        _extract_text_blocks,
        "layout long, blocks array<string>, owners array<int>",
        ["page"],
    )
    return (
        lookup_join(blocks, layouts, ["layout"], "left")
        .withColumn(
            "text",
            array_join(
                expr("filter(blocks, (block, place) -> stays[owners[place]])"), "\n\n"
            ),
        )
        .select("page.*", "text", length("text").cast("long").alias("n_chars"))
    )


def _build_site_trees(outlines: DataFrame) -> DataFrame:
    """Build every site's tree nodes, with importance scores from 0 (identical on all pages) to 1 (unique per page).

    At each node, a page has one style feature (with zero characters) and any number of text features. A feature found
    on ``n`` of a node's ``m`` pages scores ``1 - log n / log m``. Text features are weighted by length.
    """
    features = (
        outlines.select("digest", "uses")
        .dropDuplicates(["digest"])
        .select(inline("uses"))
        .groupBy("node", "feature")
        .agg(
            count("*").alias("pages"),
            F.sum("chars").alias("chars"),
            F.sum("link_chars").alias("link_chars"),
        )
    )
    nodes = features.groupBy("node").agg(
        expr("sum(IF(chars = 0, pages, 0)) AS pages"),
        expr("sum(IF(chars = 0, pages * ln(pages), 0)) AS style_repetition"),
        expr("sum(chars * ln(pages)) AS text_repetition"),
        F.sum("chars").alias("all_chars"),
        F.sum("link_chars").alias("all_link_chars"),
    )
    return nodes.selectExpr(
        "node",
        "pages",
        "round(1 - coalesce(try_divide(style_repetition, pages * ln(pages)), 0), 6) AS presentation",
        "round(1 - coalesce(try_divide(text_repetition, all_chars * ln(pages)), 0), 6) AS content",
        "all_chars / pages AS chars",
        "all_link_chars / pages AS link_chars",
    )


def _prune_layouts(
    outlines: DataFrame, nodes: DataFrame, min_importance: float
) -> DataFrame:
    """Return each ``layout`` with a boolean mask, ``stays``, marking the boxes whose text is retained."""

    def prune_batch(layouts: pa.Array) -> list[list]:
        trees = (
            [Branch(**branch) for branch in layout] for layout in layouts.to_pylist()
        )
        return [[_flag_article_boxes(tree, min_importance) for tree in trees]]

    boxes = (
        outlines.select("layout", "boxes")
        .dropDuplicates(["layout"])
        .select("layout", posexplode("boxes").alias("place", "box"))
        .select("layout", "place", "box.*")
    )
    layouts = (
        lookup_join(boxes, nodes, ["node"])
        .groupBy("layout")
        .agg(
            sort_array(
                collect_list(struct("place", struct(*Branch._fields).alias("branch")))
            ).alias("tree")
        )
    )
    return map_column(
        layouts, col("tree.branch"), prune_batch, "stays array<boolean>", ["layout"]
    )


def _flag_article_boxes(tree: list[Branch], min_importance: float) -> list[bool]:
    """Return whether each box's own text belongs to the article. Parents always precede their children in ``tree``."""
    inherited_roles = [0] * len(tree)
    for i, branch in enumerate(tree[1:], 1):
        inherited_roles[i] = (inherited_roles[branch.parent] | branch.role) & (
            FURNITURE | ARTICLE | MAIN
        )
    importance, link_density = _composite_importance(tree, inherited_roles)
    scores = _container_scores(tree, inherited_roles)
    body_idx = max(range(len(tree)), key=scores.__getitem__)
    body_path = set(_path_to_root(tree, body_idx))
    headline_idx = _find_headline(tree, inherited_roles, min_importance)
    article_roots = _select_article_branches(tree, scores, body_idx, headline_idx)

    mask = []
    for i, branch in enumerate(tree):
        in_article = i in article_roots or i > 0 and mask[branch.parent]
        repeated = importance[i] < min_importance * importance[body_idx]
        link_heavy = link_density[i] > 0.5
        # Unstyled paragraphs and cells are kept with their parent even if repeated site-wide, unless they form a menu.
        noisy = (
            link_heavy and repeated and bool(branch.role & LIST)
            if branch.role & UNSTYLED
            else link_heavy or repeated
        )
        mask.append(
            i == headline_idx
            or in_article
            and not inherited_roles[i] & FURNITURE
            and (i in body_path or not noisy)
        )
    return mask


def _composite_importance(
    tree: list[Branch], inherited_roles: list[int]
) -> tuple[list[float], list[float]]:
    """Return each branch's importance, combining its presentation and subtree text, and that text's link density."""
    content_mask = [not role & FURNITURE for role in inherited_roles]
    chars = [
        branch.chars * is_content for branch, is_content in zip(tree, content_mask)
    ]
    link_chars = [
        branch.link_chars * is_content for branch, is_content in zip(tree, content_mask)
    ]
    weighted_content = [
        branch.content * n_chars for branch, n_chars in zip(tree, chars)
    ]
    parents = {branch.parent for branch in tree}
    importance = [0.0] * len(tree)
    for i, branch in reversed(list(enumerate(tree))):
        if chars[i]:
            weight = _ATTENUATION if i in parents else 1
            importance[i] = (
                weight * weighted_content[i] / chars[i]
                + (1 - weight) * branch.presentation
            )
        for totals in (chars, link_chars, weighted_content) if i else ():
            totals[branch.parent] += totals[i]
    return importance, [
        n_link_chars / (n_chars or 1)
        for n_link_chars, n_chars in zip(link_chars, chars)
    ]


def _container_scores(tree: list[Branch], inherited_roles: list[int]) -> list[float]:
    """Score each box by the importance-weighted text it holds directly, in paragraphs or in paragraph-like boxes."""
    scores, containers = [0.0] * len(tree), []
    for i, branch in enumerate(tree):
        containers.append(containers[branch.parent] if branch.role & PROSE else i)
        # Give repeated text a small weight to handle sites whose few pages all show the same article.
        score = (branch.chars - branch.link_chars) * (branch.content + 0.05)
        score *= (
            0
            if inherited_roles[i] & FURNITURE
            else _DECLARED_WEIGHT if inherited_roles[i] else 1
        )
        scores[containers[i]] += score
        if i and not branch.role & PROSE:
            scores[containers[branch.parent]] += score / 2
    return scores


def _find_headline(
    tree: list[Branch], inherited_roles: list[int], min_importance: float
) -> int | None:
    """Find the first top-level heading that varies across pages. In boilerplate, this requires more than one page."""
    for i, branch in enumerate(tree):
        is_eligible = branch.pages > 1 or not inherited_roles[i] & FURNITURE
        if (
            branch.role & HEADLINE
            and branch.chars
            and branch.content >= min_importance
            and is_eligible
        ):
            return i
    return None


def _select_article_branches(
    tree: list[Branch], scores: list[float], body_idx: int, headline_idx: int | None
) -> set[int]:
    """Return the indices of the branches that make up the article, given the body box that holds most of it.

    Unless the body is marked up as an article or contains the headline, the result also includes the branches between
    the headline and the body, and any siblings of the body that look like additional sections.
    """
    body_path = _path_to_root(tree, body_idx)
    if enclosing_articles := [i for i in body_path if tree[i].role & ARTICLE]:
        return {enclosing_articles[0]}
    headline_path = _path_to_root(tree, headline_idx) if headline_idx else []
    if body_idx in headline_path:
        return {body_idx}
    article_roots = {body_idx}
    parent_idx = tree[body_idx].parent
    ancestors = {*body_path, *headline_path}
    near_headline = parent_idx in headline_path[:-1]
    for i, branch in enumerate(tree):
        if (
            branch.parent in ancestors
            and i not in ancestors
            and (headline_idx or body_idx) < i < body_idx
        ):
            article_roots.add(i)
        elif branch.parent == parent_idx:
            ratio = scores[i] / (scores[body_idx] or 1)
            is_similar = branch.label == tree[body_idx].label and (
                branch.label != _BARE or ratio >= _BARE_SECTION_SHARE
            )
            if (
                is_similar
                or near_headline
                and (branch.role & PROSE or ratio >= _SECTION_SHARE)
            ):
                article_roots.add(i)
    return article_roots


def _path_to_root(tree: list[Branch], box_idx: int) -> list[int]:
    """Return the indices of a box and its ancestors, ending at the root."""
    path = [box_idx]
    while path[-1]:
        path.append(tree[path[-1]].parent)
    return path


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _parse_page_layout(host: str, html: str) -> tuple[Page, list[int], int]:
    """Return the parsed page, the node id of each box, and the layout hash."""
    page = Page(html)
    nodes = [_hash(host or html)]
    for box in page.boxes[1:]:
        nodes.append(_hash(f"{box.ordinal} {box.label}", nodes[box.parent]))
    return page, nodes, _hash(f"{nodes}{[box.role for box in page.boxes]}")


def _extract_outlines(raw: pa.StructArray) -> list[tuple]:
    """Extract each page's digest, layout hash, boxes, and per-node style and text features."""
    rows = []
    for host, html in zip(*(field.to_pylist() for field in raw.flatten())):
        page, nodes, layout = _parse_page_layout(host, html)
        features = {
            (node, _hash("/".join(box.style), 1)): (0, 0)
            for node, box in zip(nodes, page.boxes)
        }
        for box, text, link_chars in page.blocks:
            normalised = (
                _DIGITS.sub("0", text)
                if len(text) < _TEMPLATE_CHARS and _LETTER.search(text)
                else text
            )
            features[nodes[box], _hash(normalised)] = len(text), link_chars
        labels = [
            _BARE if box.label in ("div ", "td ", "tr ") else _hash(box.label)
            for box in page.boxes
        ]
        boxes = [
            (node, box.parent, label, box.role)
            for node, box, label in zip(nodes, page.boxes, labels)
        ]
        rows.append(
            (
                _hash(html, nodes[0]),
                layout,
                boxes,
                [(*key, *lengths) for key, lengths in features.items()],
            )
        )
    return list(zip(*rows))


def _extract_text_blocks(raw: pa.StructArray) -> list[tuple]:
    """Extract each page's layout hash, its text blocks, and the index of the box containing each block."""
    rows = []
    for host, html in zip(*(field.to_pylist() for field in raw.flatten())):
        page, _, layout = _parse_page_layout(host, html)
        rows.append(
            (
                layout,
                [block.text for block in page.blocks],
                [block.box for block in page.blocks],
            )
        )
    return list(zip(*rows))
