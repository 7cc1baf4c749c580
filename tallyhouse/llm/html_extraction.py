"""Main-text extraction: label each page's leaf blocks with a conditional random field (CRF) and Viterbi decoding.

Sampling, labelling and feature extraction run in Spark; only the bounded sample's features are collected to the driver.
The model is a few hundred weights serialized with each task, and extraction is a single pass with no shuffle.
"""

from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import limit_arrow_batch_size
from tallyhouse.llm.columns import coalesce_empty
from tallyhouse.llm.crf import Chain, ChainModel, fit_crf
from tallyhouse.llm.html_blocks import CONTENT_REGIONS, extract_leaf_blocks
from tallyhouse.llm.html_features import JOINTS, extract_features
from tallyhouse.llm.html_layouts import labelled_page

MAX_TRAINING_PAGES = 1000
MAX_TRAINING_PAGE_BYTES = 2**16

_PARAGRAPHS_PER_LAYOUT = 12


def _sample_pages(pages: DataFrame, max_pages: int, max_bytes: int) -> DataFrame:
    """Sample up to ``max_pages`` pages of at most ``max_bytes`` each, ordered by the hash of ``html`` (``draw``)."""
    hashed_df = pages.select("html", F.xxhash64("html").alias("draw")).where(
        F.octet_length("html") <= max_bytes
    )
    return hashed_df.orderBy("draw").limit(max_pages)


def _extract_content_paragraphs(page: str) -> list[str]:
    """Return the text of blocks that are inside a content region and outside all boilerplate regions."""
    block_regions = (
        (block.text, {name for name, _ in block.element.regions})
        for block in extract_leaf_blocks(page)
    )
    return [
        text
        for text, regions in block_regions
        if regions and regions <= CONTENT_REGIONS
    ]


def generate_labelled_pages(
    pages: DataFrame,
    n_pages: int = MAX_TRAINING_PAGES,
    max_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> DataFrame:
    """Generate ``n_pages`` rows of synthetic labelled ``html`` as a substitute for hand-labelled data.

    Up to twelve content paragraphs from each sampled page are rendered into a layout from ``html_layouts``.
    Filler text is used when too few pages have content markup, so even an empty table yields a training set.
    """
    # Pre-filter to a few times the sample size so that every task does not send its own top N pages to a single task.
    sample_modulus = max(pages.count() // (4 * n_pages), 1)
    sample_df = _sample_pages(
        pages.where(F.xxhash64("html") % sample_modulus == 0), n_pages, max_bytes
    )
    padding_df = pages.sparkSession.range(n_pages).select(
        F.lit("").alias("html"), F.col("id").alias("draw")
    )
    source_df = (
        sample_df.distinct()
        .union(padding_df)
        .orderBy(F.col("html") == "", "draw")
        .limit(n_pages)
    )

    def render_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            articles = (
                _extract_content_paragraphs(page)[:_PARAGRAPHS_PER_LAYOUT]
                for page in batch["html"].to_pylist()
            )
            rendered_pages = list(
                map(labelled_page, articles, batch["draw"].to_pylist())
            )
            yield pa.record_batch({"html": pa.array(rendered_pages, pa.string())})

    return source_df.mapInArrow(render_pages, "html string")


def fit_extractor(
    labelled_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> ChainModel:
    """Fit a CRF on ``html`` where ``data-main-text="yes"`` marks main text and ``"no"`` marks exclusions within it.

    Trains on at most ``max_pages`` pages of at most ``max_bytes`` each. Raises ``ValueError`` if the sample contains
    no text.
    """

    def featurize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks_per_page = [
                extract_leaf_blocks(page) for page in batch["html"].to_pylist()
            ]
            chains = [extract_features(blocks) for blocks in blocks_per_page]
            labels = [
                [block.element.label for block in blocks] for blocks in blocks_per_page
            ]
            columns = {
                "features": pa.array(
                    [chain.features for chain in chains],
                    pa.list_(pa.list_(pa.string())),
                ),
                "joints": pa.array(
                    [chain.joints for chain in chains], pa.list_(pa.int32())
                ),
                "labels": pa.array(labels, pa.list_(pa.bool_())),
            }
            yield pa.record_batch(columns)

    schema = "features array<array<string>>, joints array<int>, labels array<boolean>"
    training_rows = (
        _sample_pages(labelled_df, max_pages, max_bytes)
        .mapInArrow(featurize_pages, schema)
        .collect()
    )
    return fit_crf(
        [(Chain(row.features, row.joints), row.labels) for row in training_rows],
        len(JOINTS),
    )


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` per page, with main-text blocks joined by blank lines in document order.

    Null or empty HTML and pages without main text yield empty text. Malformed markup is parsed on a best-effort basis,
    with no limit on page length or nesting depth. Blocks whose label scores tie are excluded. Duplicate rows and rows
    with null ids or URLs are preserved, other columns are dropped, and empty input yields no rows.
    """

    def extract_page_text(page: str) -> str:
        blocks = extract_leaf_blocks(page)
        return "\n\n".join(
            block.text
            for block in compress(blocks, model.decode(extract_features(blocks)))
        )

    @F.arrow_udf("string")
    def extract_text_udf(html_pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py()) for page in html_pages], pa.string()
        )

    limit_arrow_batch_size(pages.sparkSession)
    return pages.select(
        "page_id", "url", extract_text_udf(coalesce_empty("html")).alias("text")
    )
