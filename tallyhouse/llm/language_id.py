"""Compression-based language identification: predict the language whose PPM model encodes a text in the fewest bits.

Sampling and n-gram counting run in Spark. The fitted context trees are broadcast, so each task scores its texts in
full with no shuffle. Texts are first lowercased and each run of ASCII digits, punctuation and whitespace is collapsed
to a single space, because case and markup carry no language signal.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import ppm
from tallyhouse.llm.batches import (
    limit_arrow_batch_size,
    split_batches_by_size,
    flatten_string_bytes,
)
from tallyhouse.llm.columns import nested_literal, coalesce_empty, wrap_rows

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_BLOCK_BYTES = 2**21
_MIN_SAMPLED_DOCS = 32
# This byte never occurs in valid UTF-8, so it is safe to use as a start-of-text sentinel.
_START_BYTE = 0xFF
_SPACE_BYTE = ord(" ")
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE_BYTE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """One PPM context tree per language, in the same order as the sorted ``languages``."""

    languages: tuple[str, ...]
    order: int
    trees: Broadcast


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams of the normalized texts in bounded-size blocks, along with each n-gram's row index."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary())
    data, offsets = flatten_string_bytes(
        pc.binary_replace_slice(
            lowercased, 0, 0, bytes([_START_BYTE] * (order - 1) + [_SPACE_BYTE])
        )
    )
    data = _BYTE_NORMALIZATION_TABLE[data]
    keep_mask = np.ones(len(data), bool)
    keep_mask[1:] = (data[1:] != _SPACE_BYTE) | (data[:-1] != _SPACE_BYTE)
    keep_mask[offsets[:-1]] = True
    text_starts = offsets[:-1] - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets[:-1]
    )
    data = data[keep_mask]

    for start in range(order, len(data), _BLOCK_BYTES):
        end = min(start + _BLOCK_BYTES, len(data))
        row_indices = np.repeat(
            np.arange(len(text_starts), dtype=np.int32),
            np.diff(np.clip(text_starts, start, end), append=end),
        )
        padding = (text_starts[:, None] + np.arange(order)).ravel()
        text_mask = np.ones(end - start, bool)
        text_mask[padding[(padding >= start) & (padding < end)] - start] = False
        yield ppm.extract_ngrams(data[start - order : end], order)[
            text_mask
        ], row_indices[text_mask]


def _sample_training_texts(
    labelled_df: DataFrame, bytes_per_language: int, max_languages: int
) -> DataFrame:
    """Sample each language's distinct texts in hash order, up to and including the one that reaches its byte budget."""
    valid_df = labelled_df.select("lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    hashed_df = valid_df.withColumns(
        {"draw": F.xxhash64("text") / 2.0**64 + 0.5, "n_bytes": F.octet_length("text")}
    )

    # Pre-filter to about twice the budget so that a large language does not all end up in a single task.
    fraction = F.greatest(
        2 * bytes_per_language / F.sum("n_bytes"),
        _MIN_SAMPLED_DOCS / F.count("*"),
        F.min("draw"),
    )
    fractions = dict(
        hashed_df.groupBy("lang").agg(fraction).limit(max_languages + 1).collect()
    )
    if len(fractions) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    candidates_df = hashed_df.where(
        F.col("draw") <= nested_literal(fractions, "map<string, double>")[F.col("lang")]
    ).distinct()

    preceding_window = (
        Window.partitionBy("lang")
        .orderBy("draw", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = candidates_df.withColumn(
        "before", F.zeroifnull(F.sum("n_bytes").over(preceding_window))
    )
    return cumulative_df.where(F.col("before") < bytes_per_language).select(
        "lang", "text"
    )


def fit_language_model(
    labelled_df: DataFrame,
    order: int = 3,
    bytes_per_language: int = 2**21,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit one PPM model per ``lang`` on ``text``, using contexts of up to ``order`` bytes.

    Each language's sample is capped at ``bytes_per_language`` plus the remainder of the last text. This also bounds
    the model size, at one n-gram per sampled byte and tree level. Raises ``ValueError`` if there are more than
    ``max_languages`` labels. Rows with a null label or no letters are skipped, and texts are deduplicated per language.
    """
    if not 1 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be between 1 and {ppm.MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BLOCK_BYTES):
            for lang in batch["lang"].unique():
                for ngrams, _ in _iter_ngram_blocks(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(unique_ngrams)),
                            "gram": unique_ngrams,
                            "n": counts,
                        }
                    )

    limit_arrow_batch_size(labelled_df.sparkSession)
    sample_df = _sample_training_texts(labelled_df, bytes_per_language, max_languages)
    partial_counts_df = sample_df.mapInArrow(
        count_ngrams, "lang string, gram bigint, n bigint"
    )
    counts = (
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = tuple(sorted(counts["lang"].unique().to_pylist()))
    language_tables = (counts.filter(pc.field("lang") == lang) for lang in languages)
    trees = [
        ppm.build_context_tree(table["gram"].to_numpy(), table["n"].to_numpy(), order)
        for table in language_tables
    ]
    return LanguageModel(
        languages, order, labelled_df.sparkSession.sparkContext.broadcast(trees)
    )


def _compute_encoded_sizes(
    texts: pa.Array, trees: list[list[ppm.TreeLevel]], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's code length in bits under each tree, and the number of bytes encoded."""
    bits = np.zeros((len(texts), len(trees)))
    n_bytes = np.zeros(len(texts))
    for ngrams, row_indices in _iter_ngram_blocks(texts, order):
        # Dictionary-encode so that each distinct n-gram is looked up in the trees only once per block.
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        ngram_indices = encoded.indices.to_numpy()
        row_starts = np.flatnonzero(np.diff(row_indices, prepend=-1))
        n_bytes[row_indices[row_starts]] += np.diff(row_starts, append=len(row_indices))
        for lang_index, tree in enumerate(trees):
            bits[row_indices[row_starts], lang_index] += np.add.reduceat(
                ppm.compute_code_lengths(tree, unique_ngrams).take(ngram_indices),
                row_starts,
            )
    return bits, n_bytes


def _predict(
    texts: pa.Array,
    languages: tuple[str, ...],
    trees: list[list[ppm.TreeLevel]],
    order: int,
) -> pa.Array:
    bits, n_bytes = _compute_encoded_sizes(texts, trees, order)
    min_bits = bits.min(axis=1, initial=np.inf)
    is_scorable = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    ) & bool(languages)
    # The extra column at index len(languages) represents "undetermined".
    best_indices = np.where(
        is_scorable, np.column_stack([bits, min_bits]).argmin(axis=1), len(languages)
    )
    posterior = 1 / np.maximum(np.exp2(min_bits[:, None] - bits).sum(axis=1), 1)
    fields = {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(best_indices),
        "score": pa.array(np.where(is_scorable, posterior, 0.0)),
        "bits_per_byte": pa.array(min_bits / np.maximum(n_bytes, 1), mask=~is_scorable),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def predict_language(model: LanguageModel, text: str = "text") -> Column:
    """Return a struct column of ``lang_pred``, its ``score`` and the full text's ``bits_per_byte`` under that language.

    The score is the language's posterior probability under a uniform prior. Ties are broken by language name.
    Returns ``und``, 0 and null if the text is null or has no letters, or if the model has no languages.
    """
    languages = model.languages
    order = model.order
    trees = model.trees

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict_language_udf(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size(
            [pa.record_batch({"text": texts})], _BLOCK_BYTES
        )
        return pa.concat_arrays(
            [
                _predict(batch["text"], languages, trees.value, order)
                for batch in batches
            ]
        )

    return predict_language_udf(coalesce_empty(text))


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows whose text is in one of the model's languages, with all columns unchanged.

    A row is dropped if its text is null or has no letters, if no language reaches ``min_score``, or if the best model
    exceeds ``max_bits_per_byte``, as happens with an unseen script. A model with no languages drops only texts without
    letters. Duplicate rows are kept or dropped together, and input column names cannot collide with internal ones.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(_LETTER_PATTERN))
    predictions_df = wrap_rows(docs).withColumn("language", predict_language(model))
    is_identified = (F.col("language.score") >= min_score) & (
        F.col("language.bits_per_byte") <= max_bits_per_byte
    )
    return predictions_df.where(is_identified).select("row.*")
