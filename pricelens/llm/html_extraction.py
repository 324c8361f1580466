"""Extract the main text of web pages using a graphical model over each page's DOM tree.

Each node is classified as FRAME (wraps the article), CONTENT (part of the article) or OTHER. Node features score each
node's own state, while parent-child potentials propagate evidence across the page, so a short line inside the article
is kept and a long comment below it is dropped. A text block is kept if its marginal probability of being content
exceeds 0.5 or, on pages with no high-confidence block, is close to the page maximum.
"""

import re
import zlib
from bisect import bisect
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, regexp_count, xxhash64
from pyspark.sql.types import StructType

from pricelens.llm.arrays import RaggedArray, split_text_batches
from pricelens.llm.dom import TEXT_TAG, Node, parse
from pricelens.llm.rows import sample_training_rows
from pricelens.llm.tree_model import Forest, TreeModel, fit_tree_model

FRAME, CONTENT, OTHER = STATES = range(3)

_NUM_FEATURE_BUCKETS = 1 << 15
# A page has no main text if none of its blocks exceeds this probability.
_MIN_PROBABILITY = 0.15
# Common keywords in class, id and role attributes, grouped by the type of section they indicate.
_NAME_HINTS = re.compile(
    r"""(?P<comments> \w*comment(?!ary)\w* | cmts? | discuss\w* | disqus | feedback | repl(?:y|ies) | respond
          | responses | reviews)
      | (?P<clutter> ad(?:box|slot|unit|v)? | ads\w* | advert\w* | alert | announcement | aside | \w*banner\w*
          | \w*crumbs? | byline | complementary | consent | contentinfo | cookie\w* | copyright | dialog | disclaimer
          | foot | \w*footer\w* | gdpr | legal | login | masthead | \w*menu\w* | meta | modal | \w*nav | navbar
          | navigation | newsletter | notice | notification | pager | pagination | paywall | popular | popup | promo\w*
          | rail | recommended | related | search | share | sharing | side | \w*sidebar\w* | signup | skip | social
          | sponsor\w* | subscri\w* | tags | teaser | toolbar | topbar | trending | widgets?)
      | (?P<header> head | header | top)
      | (?P<content> article | body | content | entry | main | post | prose | story | text)""",
    re.VERBOSE,
)
# Comment section headings and legal notice prefixes.
_COMMENTS_HEADING = re.compile(
    r"[\d\W]*(?:(?:reader )?comments|responses|replies|leave a (?:comment|reply)|kommentare|commentaires|comentarios)"
    r"[\d\W]*",
    re.IGNORECASE,
)
_LEGAL_PREFIXES = ("©", "(c) ", "Copyright ©", "All rights reserved")
_NAME_WORD = re.compile("[A-Z]?[a-z]{1,40}|[A-Z]{1,40}(?![a-z])")
# The model treats tags in a group as equivalent and ungrouped tags individually. All other tags map to "div".
_TAG_GROUPS = {
    "subheading": "h2 h3 h4 h5 h6",
    "list": "dl ol ul",
    "item": "dd dt li",
    "rows": "tbody tfoot thead tr",
    "cell": "td th",
    "caption": "caption figcaption",
    "nav": "dialog menu nav",
}
_UNGROUPED_TAGS = (
    TEXT_TAG,
    *"article aside blockquote body figure footer form h1 header main p pre section table".split(),
)
_TAG_TO_GROUP = {
    tag: group for group, tags in _TAG_GROUPS.items() for tag in tags.split()
} | {t: t for t in _UNGROUPED_TAGS}
_CONTAINER_GROUPS = {"article", "body", "cell", "div", "main", "section"}
# A node's level selects the pairwise potential for the edge to its parent.
_LEVELS = ("box", "part", "text")
_BOILERPLATE_GROUPS = {"aside", "footer", "form", "nav"}
_SHARE_STEPS = (0.05, 0.2, 0.5, 0.9)
_LINK_STEPS = (0.01, 0.3, 0.7)
_LENGTH_STEPS = (20, 60, 160, 500)


def fit_extractor(
    labelled_df: DataFrame,
    also: Iterable[tuple[str, str]] = (),
    max_pages: int = 200,
    max_bytes: int = 8 << 20,
) -> TreeModel:
    """Train the extractor on labelled (html, text) rows and any additional pairs in `also`.

    `text` holds the target blocks, one per line. Rows are sampled by hash, up to `max_pages` rows and `max_bytes` of
    HTML in total. Rows containing nulls are ignored.
    """
    sample = sample_training_rows(
        labelled_df.select("html", "text").dropna(), "html", max_pages, max_bytes
    )
    examples = [
        *zip(sample["html"].to_pylist(), sample["text"].to_pylist(), strict=True),
        *also,
    ]
    if not examples:
        raise ValueError("there are no labelled pages to learn from")
    pages = [parse(html) for html, _ in examples]
    labels = [
        state
        for nodes, (_, text) in zip(pages, examples, strict=True)
        for state in _derive_state_labels(nodes, text)
    ]
    initial_model = TreeModel(
        np.zeros((_NUM_FEATURE_BUCKETS, len(STATES))),
        np.zeros((len(_LEVELS), len(STATES), len(STATES))),
    )
    return fit_tree_model(_build_forest(pages), np.array(labels), initial_model)


def auto_label_pages(pages_df: DataFrame, max_pages: int = 100) -> DataFrame:
    """Build (html, text) training rows from up to `max_pages` hash-sampled pages that have exactly one <article>."""

    @arrow_udf("string")
    def extract_article_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            (_extract_article_text(parse(page.as_py())) for page in html), html.type
        )

    candidates_df = pages_df.select(col("html").cast("string")).filter(
        regexp_count("html", lit(r"<article[\s>]")) == 1
    )
    hash_rows = (
        candidates_df.select(xxhash64("html").alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(max_pages)
        .collect()
    )
    sample_df = candidates_df.filter(
        xxhash64("html").isin([html_hash for (html_hash,) in hash_rows])
    ).distinct()
    return sample_df.withColumn("text", extract_article_udf("html"))


def extract_main_text(pages_df: DataFrame, model: TreeModel) -> DataFrame:
    """Return (page_id, url, text, confidence) for every input row, including duplicates.

    `text` holds the content blocks in document order, one per line. Character references are decoded and whitespace
    within a block is collapsed. Pages with null HTML or no content produce an empty string. `confidence` is the
    expected fraction of extracted characters that are content, or null if nothing was extracted.
    """
    schema = StructType(
        [
            *pages_df.select("page_id", "url").schema,
            *StructType.fromDDL("text string, confidence double"),
        ]
    )
    html_df = pages_df.select(
        "page_id", "url", col("html").cast("string").alias("text")
    )
    return html_df.mapInArrow(partial(_extract_text_batches, model), schema)


def _extract_text_batches(
    model: TreeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        pages = [parse(html) for html in batch["text"].to_pylist()]
        probs_by_page = RaggedArray.of_lengths(
            model.marginals(_build_forest(pages))[0][:, CONTENT], list(map(len, pages))
        )
        texts, confidences = [], []
        for nodes, content_probs in zip(pages, probs_by_page.rows(), strict=True):
            content_probs = content_probs * [node.tag == TEXT_TAG for node in nodes]
            selected = np.flatnonzero(
                content_probs
                > np.clip(0.8 * content_probs.max(), _MIN_PROBABILITY, 0.5)
            ).tolist()
            lengths = [len(nodes[index].text) for index in selected]
            texts.append("\n".join(nodes[index].text for index in selected))
            confidences.append(
                content_probs[selected] @ lengths / sum(lengths) if selected else None
            )
        output_batch = batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, batch["text"].type)
        )
        yield output_batch.append_column(
            "confidence", pa.array(confidences, pa.float64())
        )


def _build_forest(pages: Sequence[list[Node]]) -> Forest:
    parents, depths, kind_ids = [], [], []
    kind_by_attrs: dict[tuple, int] = {}
    for nodes in pages:
        offset = len(parents)
        parents += [-1, *(offset + node.parent for node in nodes[1:])]
        depths += (node.depth for node in nodes)
        kind_ids += (
            kind_by_attrs.setdefault(attrs, len(kind_by_attrs))
            for attrs in _extract_node_attributes(nodes)
        )
    buckets = [
        [
            zlib.crc32(name.encode()) % _NUM_FEATURE_BUCKETS
            for name in _build_node_features(*attrs)
        ]
        for attrs in kind_by_attrs
    ]
    features = RaggedArray.of_lengths(np.concatenate(buckets), list(map(len, buckets)))
    levels = np.array([_LEVELS.index(_get_level(group)) for group, *_ in kind_by_attrs])
    return Forest(
        np.array(parents),
        np.array(depths),
        levels[kind_ids],
        features,
        np.array(kind_ids),
    )


def _build_node_features(
    group: str,
    hints: tuple,
    position: str,
    region: str,
    share_bin: int,
    link_bin: int,
    length_bin: int,
    text_type: str,
) -> list[str]:
    level = _get_level(group)
    return [
        *(
            group,
            position,
            f"{group} {position}",
            f"{group} {text_type}",
            f"{group} links {link_bin}",
        ),
        *(
            f"{level} {position}",
            f"{level} share {share_bin}",
            f"{level} links {link_bin}",
            f"{level} length {length_bin}",
        ),
        f"{level} {position} {text_type}",
        f"{level} {position} links {link_bin}",
        f"{level} {position} margin {_is_boilerplate(group, hints)}",
        *(
            f"in {region}",
            f"{group} in {region}",
            f"{level} in {region} {position}",
            f"{level} in {region} links {link_bin}",
        ),
        *(f"{hint} {suffix}" for hint in hints for suffix in ("", position, text_type)),
    ]


def _group(node: Node) -> str:
    return _TAG_TO_GROUP.get(node.tag, "div")


def _get_level(group: str) -> str:
    return (
        "text" if group == TEXT_TAG else "box" if group in _CONTAINER_GROUPS else "part"
    )


def _extract_name_hints(node: Node) -> tuple[str, ...]:
    if not node.names:
        return ()
    matches = (
        _NAME_HINTS.fullmatch(word.lower()) for word in _NAME_WORD.findall(node.names)
    )
    return tuple(sorted({match.lastgroup for match in matches if match}))


def _find_comment_sections(nodes: list[Node]) -> Iterator[int]:
    """Yield the indices of containers that start with a heading such as "3 Comments"."""
    for container_idx, (heading, text_node) in enumerate(pairwise(nodes[2:]), 1):
        if (
            heading.parent == container_idx
            and _group(heading) == "subheading"
            and _COMMENTS_HEADING.fullmatch(text_node.text)
        ):
            yield container_idx


def _classify_text(text: str) -> str:
    return (
        "legal"
        if text.startswith(_LEGAL_PREFIXES)
        else "sentence" if text.endswith((".", "!", "?")) else "plain"
    )


def _is_boilerplate(group: str, hints: tuple[str, ...]) -> bool:
    return group in _BOILERPLATE_GROUPS or "comments" in hints or "clutter" in hints


def _extract_node_attributes(nodes: list[Node]) -> Iterator[tuple]:
    """Yield the `_build_node_features` arguments for each node."""
    groups = list(map(_group, nodes))
    hints = list(map(_extract_name_hints, nodes))
    for index in _find_comment_sections(nodes):
        hints[index] = ("comments",)
    char_counts = _subtree_sums(nodes, [len(node.text) for node in nodes])
    link_chars = _subtree_sums(nodes, [node.link_chars for node in nodes])
    h1_counts = _subtree_sums(nodes, [node.tag == "h1" for node in nodes])
    densest_idx = _find_densest_container(nodes, groups, hints, h1_counts)
    positions = _get_relative_positions(
        nodes,
        densest_idx,
        h1_counts[densest_idx] > 0
        or groups[densest_idx + 1 : densest_idx + 2] == ["subheading"],
    )
    regions = _assign_regions(nodes, groups, hints, positions, h1_counts)
    for index, node in enumerate(nodes):
        text_type = "headline" if h1_counts[index] else _classify_text(node.text)
        text_share = char_counts[index] / (char_counts[0] or 1)
        link_density = link_chars[index] / (char_counts[index] or 1)
        bins = (
            bisect(_SHARE_STEPS, text_share),
            bisect(_LINK_STEPS, link_density),
            bisect(_LENGTH_STEPS, char_counts[index]),
        )
        yield groups[index], hints[index], positions[index], regions[
            index
        ], *bins, text_type


def _subtree_sums(nodes: list[Node], values: list) -> list:
    for index in range(len(nodes) - 1, 0, -1):
        values[nodes[index].parent] += values[index]
    return values


def _find_densest_container(
    nodes: list[Node], groups: list[str], hints: list[tuple], h1_counts: list[int]
) -> int:
    """Return the index of the container with the most non-link text across multiple blocks.

    Containers marked up as content score higher. The result is the reference node ("landmark") for position features.
    """
    subtree_blocks = _subtree_sums(nodes, [int(node.tag == TEXT_TAG) for node in nodes])
    containers = [0] * len(nodes)
    roots = [0] * len(nodes)
    weights = [1.0] * len(nodes)
    scores = Counter({0: 0.0})
    block_counts = Counter()
    for index, node in enumerate(nodes[1:], 1):
        group = groups[index]
        enclosing = containers[node.parent]
        containers[index] = index if group in _CONTAINER_GROUPS else enclosing
        # Sections, single-block containers and containers nested in either roll up to an ancestor container.
        is_fragment = (
            group == "section"
            or subtree_blocks[index] == 1
            or roots[enclosing] != enclosing
            and not h1_counts[enclosing]
        )
        roots[index] = (
            index
            if group in ("article", "main")
            or group in _CONTAINER_GROUPS
            and not is_fragment
            else roots[enclosing]
        )
        weights[index] = _compute_text_weight(
            group, hints[index], h1_counts[index] > 0, weights[node.parent]
        )
        if node.link_chars < len(node.text) / 2:
            # Treat a container that holds text directly as a paragraph.
            root = (
                roots[containers[nodes[enclosing].parent]]
                if enclosing and enclosing == node.parent
                else roots[enclosing]
            )
            for candidate, factor in {root: 0.7, enclosing: 1}.items():
                scores[candidate] += (
                    factor * (len(node.text) - node.link_chars) * weights[index]
                )
                block_counts[candidate] += 1
    return max(
        scores,
        key=lambda index: scores[index]
        * min(block_counts[index], 5)
        * (4 if h1_counts[index] and index else 1),
    )


def _compute_text_weight(
    group: str, hints: tuple[str, ...], has_headline: bool, parent_weight: float
) -> float:
    """Compute the per-character weight of an element's text from its markup and its parent's weight."""
    if _is_boilerplate(group, hints) and not has_headline:
        return 1e-4
    if "header" in (group, *hints):
        return parent_weight / 1e3
    return min(
        parent_weight
        * (30 if group in ("article", "main") else 3 if "content" in hints else 1),
        1e3,
    )


def _get_relative_positions(
    nodes: list[Node], densest_idx: int, has_title: bool
) -> list[str]:
    """Label each node with its position relative to the densest container.

    `has_title` indicates that the container has a heading, which makes it more likely to be the whole article.
    Siblings with the same tag and names are treated as continuations, e.g. when an ad splits an article.
    """
    positions = [""] * len(nodes)
    positions[densest_idx], index = "landmark", nodes[densest_idx].parent
    while index >= 0:
        positions[index], index = "above", nodes[index].parent
    densest = nodes[densest_idx]
    for index, node in enumerate(nodes):
        if node.names and (node.parent, node.tag, node.names) == (
            densest.parent,
            densest.tag,
            densest.names,
        ):
            positions[index] = "landmark" if index == densest_idx else "twin"
        if not positions[index]:
            side = "before" if index < densest_idx else "after"
            if positions[node.parent] == "above":
                positions[index] = (
                    f"just {side}" if node.parent == densest.parent else side
                )
                positions[index] += " titled" * has_title
            else:
                positions[index] = (
                    "inside" if node.parent == densest_idx else positions[node.parent]
                )
    return positions


def _assign_regions(
    nodes: list[Node],
    groups: list[str],
    hints: list[tuple],
    positions: list[str],
    h1_counts: list[int],
) -> list[str]:
    """Assign each node a page region based on its enclosing markup.

    Descendants inherit the region of a boilerplate element ("margin"), or of an element marked up as content on the
    path from the root to the densest container. The innermost element on that path that is an <article> or contains an
    <h1> is treated as the article. Nodes outside it are labelled "beyond", and a <header> there also counts as "margin".
    """
    ancestor_path = {
        index
        for index, position in enumerate(positions)
        if position in ("above", "landmark")
    }
    article_idx = max(
        (
            index
            for index in ancestor_path
            if groups[index] == "article" or h1_counts[index]
        ),
        default=0,
    )
    regions = ["beyond" if article_idx else "page"] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        region = regions[node.parent]
        if index not in ancestor_path:
            is_page_header = (
                region in ("page", "beyond")
                and groups[index] == "header"
                and "content" not in hints[index]
            )
            region = (
                "margin"
                if is_page_header or _is_boilerplate(groups[index], hints[index])
                else region
            )
        elif index >= article_idx and (
            groups[index] in ("article", "main") or "content" in hints[index]
        ):
            region = "content" if region == "page" else "article"
        elif index == article_idx:
            region = "titled"
        regions[index] = region
    return regions


def _derive_state_labels(nodes: list[Node], target_text: str) -> list[int]:
    """Derive each node's state label from the page's target text.

    When several blocks have identical text, prefer those surrounded by other target blocks.
    """
    target_counts = Counter(
        " ".join(line.split()) for line in target_text.split("\n") if line.strip()
    )
    context_scores = _subtree_sums(
        nodes, [int(node.text in target_counts) for node in nodes]
    )
    for index, node in enumerate(nodes[1:], 1):
        context_scores[index] = context_scores[node.parent] + max(
            context_scores[index] - 1, 0
        )
    is_content = [0] * len(nodes)
    for index in sorted(
        range(len(nodes)), key=context_scores.__getitem__, reverse=True
    ):
        if target_counts[nodes[index].text] > 0:
            target_counts[nodes[index].text] -= 1
            is_content[index] = 1
    content_counts = _subtree_sums(nodes, is_content)
    common_ancestors = (
        node
        for index, node in enumerate(nodes)
        if 0 < content_counts[index] == content_counts[0]
    )
    frame_indices = {0} | {
        node.parent for node in common_ancestors if _group(node) in _CONTAINER_GROUPS
    }
    return [
        FRAME if index in frame_indices else CONTENT if content_counts[index] else OTHER
        for index in range(len(nodes))
    ]


def _extract_article_text(nodes: list[Node]) -> str:
    """Return the text inside <article>, excluding boilerplate and blocks that are mostly links."""
    in_article = [False] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        is_boilerplate = _is_boilerplate(_group(node), _extract_name_hints(node))
        in_article[index] = (
            node.tag == "article" or in_article[node.parent] and not is_boilerplate
        )
    blocks = (
        node
        for node, included in zip(nodes, in_article, strict=True)
        if included and 2 * node.link_chars < len(node.text)
    )
    return "\n".join(node.text for node in blocks)
