"""Main-text extraction with a graphical model over the DOM tree.

The model has only a few parameters and is trained once on a bounded sample of labelled pages. Each
task parses its pages, runs belief propagation over the trees, and keeps the text blocks that are
more likely content than boilerplate. No shuffle is required.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.batches import (
    sizes_to_offsets,
    map_text_chunks,
    sanitize_utf8,
    expand_struct,
)
from cohortwise.llm.webpages.dom import TEXT, parse_page
from cohortwise.llm.webpages.features import ARTICLE_TAGS, FEATURES, Layout
from cohortwise.llm.webpages.layouts import practice_page
from cohortwise.llm.webpages.tree_model import Forest, TreeModel, fit_tree_model

THRESHOLD = 0.5
MAX_TRAINING_PAGES = 200
MAX_TRAINING_PAGE_BYTES = 100_000
NUM_SYNTHETIC_PAGES = 200

# Oversample because null and oversized pages are filtered out after sampling.
_OVERSAMPLING_FACTOR = 4

_Example = tuple[Layout, list[bool]]


def _build_forest(layouts: Sequence[Layout]) -> Forest:
    sizes = np.array([len(layout.tree) for layout in layouts], np.int64)
    model_nodes = [model_node for layout in layouts for model_node in layout.tree]
    _, parents, depths = np.array(model_nodes, np.int64).reshape(-1, 3).T
    features = np.array([row for layout in layouts for row in layout.features()], float)
    page_offsets = np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
    return Forest(features.reshape(-1, len(FEATURES)), parents + page_offsets, depths)


def _label_page(html: str, main_text: str | None) -> _Example | None:
    """Build a training example, labelling main-text blocks and their ancestors as content.

    Without ``main_text``, derive labels from semantic markup, or return None if no semantic tag
    identifies the article.
    """
    layout = Layout(parse_page(html))
    nodes = layout.nodes
    article_idx = layout.article()
    if main_text is not None:
        blocks = {" ".join(line.split()) for line in main_text.split("\n")}
        is_content = [node.tag == TEXT and node.text in blocks for node in nodes]
    elif article_idx is not None and nodes[article_idx].tag in ARTICLE_TAGS:
        in_article = layout.within([idx == article_idx for idx in range(len(nodes))])
        is_content = [
            node.tag == TEXT and in_article[idx] and not layout.in_furniture[idx]
            for idx, node in enumerate(nodes)
        ]
    else:
        return None
    for idx in range(len(nodes) - 1, 0, -1):
        is_content[nodes[idx].parent] |= is_content[idx]
    return layout, [is_content[model_node.place] for model_node in layout.tree]


def fit_pages(pages: Iterable[tuple[str, str | None]]) -> TreeModel:
    """Train on ``(html, main_text)`` pairs; ``main_text`` has one block per line or is None."""
    examples = [example for page in pages if (example := _label_page(*page))]
    labels = np.array(
        [label for _, page_labels in examples for label in page_labels], np.int64
    )
    return fit_tree_model(_build_forest([layout for layout, _ in examples]), labels)


def _sample_pages(pages: DataFrame, is_labelled: Column, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` labelled pages and as many unlabelled pages by hash.

    With only a sort and limit, every task would send its top pages to a single node.
    """
    num_labelled, num_unlabelled = pages.agg(
        F.count_if(is_labelled), F.count_if(~is_labelled)
    ).first()
    modulus = F.when(is_labelled, num_labelled // sample_size + 1).otherwise(
        num_unlabelled // sample_size + 1
    )
    return pages.filter(F.pmod(F.xxhash64("page_id", "html"), modulus) == 0)


def train_extractor(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    practice_pages: int = NUM_SYNTHETIC_PAGES,
) -> TreeModel:
    """Train on up to ``max_pages`` hash-sampled pages plus ``practice_pages`` synthetic pages.

    Labels come from the optional ``main_text`` column, and pages that have a value are selected
    first. Other pages are labelled from their ``article`` or ``main`` element. Null pages and those
    over ``MAX_TRAINING_PAGE_BYTES`` are excluded, and the sample is deduplicated. If no usable
    pages remain, the model is trained on synthetic pages only.
    """
    main_text = F.col("main_text") if "main_text" in pages.columns else F.lit(None)
    eligible = _sample_pages(
        pages, main_text.isNotNull(), _OVERSAMPLING_FACTOR * max_pages + 1
    ).filter(F.octet_length("html") <= MAX_TRAINING_PAGE_BYTES)
    ordered = eligible.orderBy(main_text.isNull(), F.xxhash64("page_id", "html"))
    sample = ordered.limit(max_pages).select("html", main_text.cast("string")).toArrow()
    html, labels = (
        sanitize_utf8(column.combine_chunks()).to_pylist() for column in sample
    )
    unique_pages = dict.fromkeys(zip(html, labels, strict=True))
    return fit_pages([*unique_pages, *map(practice_page, range(practice_pages))])


def extract_text_batch(
    pages: Iterable[str], model: TreeModel, threshold: float = THRESHOLD
) -> list[str]:
    """Extract the main text from each page in a batch."""
    layouts = [Layout(parse_page(html)) for html in pages]
    marginals = iter(model.infer(_build_forest(layouts))[0].tolist())

    def select_content_blocks(layout: Layout) -> Iterator[str]:
        content_nodes = [
            model_node for model_node in layout.tree if next(marginals) >= threshold
        ]
        return filter(
            None, (layout.nodes[model_node.place].text for model_node in content_nodes)
        )

    return ["\n".join(select_content_blocks(layout)) for layout in layouts]


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the main text of each page's full ``html`` as ``text``, and its length as ``n_chars``.

    Blocks with a content probability of at least ``threshold`` are joined with newlines in document
    order; a ``<br>`` also ends a block. Character references are decoded and whitespace within a
    block is collapsed. Null or empty HTML, or a page with no content, yields an empty string.
    Malformed markup is parsed on a best-effort basis. All rows are preserved, including duplicates.
    Existing ``text`` and ``n_chars`` columns are overwritten; other columns are unchanged.
    """

    def extract(chunks: Iterator[pa.Array]) -> Iterator[dict]:
        for html in chunks:
            texts = pa.array(
                extract_text_batch(html.to_pylist(), model, threshold), pa.string()
            )
            yield {"text": texts, "n_chars": pc.utf8_length(texts).cast(pa.int64())}

    return expand_struct(
        pages, map_text_chunks(extract, "text string, n_chars long", "html")
    )
