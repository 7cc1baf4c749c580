"""Code lengths under prediction by partial matching (PPM), using escape method C with exclusion (Moffat, 1990).

An n-gram is a byte and its preceding context, packed into one integer with the last byte least significant. A context
tree is a list with one level per context length, starting at 0. Each level holds sorted arrays, so lookups are
vectorized over a batch of n-grams. The model is static: scoring a text never updates its counts.
"""

import numpy as np

MAX_ORDER = 6

TreeLevel = dict[str, np.ndarray]


def extract_ngrams(data: np.ndarray, order: int) -> np.ndarray:
    """Return the packed n-gram ending at each byte of ``data[order:]``."""
    n_ngrams = max(len(data) - order, 0)
    ngrams = np.zeros(n_ngrams, np.int64)
    for start in range(order + 1):
        ngrams <<= 8
        ngrams |= data[start : start + n_ngrams]
    return ngrams


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's index in the sorted ``keys``, and a mask of the queries that were found."""
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


def build_context_tree(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[TreeLevel]:
    """Build one language's context tree from full-order n-gram counts. Requires at least one n-gram."""
    tree: list[TreeLevel] = []
    for context_length in range(order + 1):
        level_ngrams, ngram_indices = np.unique(
            _last_bytes(ngrams, context_length + 1), return_inverse=True
        )
        level_counts = np.bincount(ngram_indices, counts)
        contexts, context_indices = np.unique(level_ngrams >> 8, return_inverse=True)
        # After an escape, the bytes seen in this context are excluded from the next lower order.
        lower_order_counts = np.zeros(len(level_ngrams))
        if tree:
            lower_order_counts = tree[-1]["counts"][
                np.searchsorted(
                    tree[-1]["grams"], _last_bytes(level_ngrams, context_length)
                )
            ]
        tree.append(
            {
                "grams": level_ngrams,
                "counts": level_counts,
                "contexts": contexts,
                "totals": np.bincount(context_indices, level_counts),
                "branches": np.bincount(context_indices),
                "ruled_out": np.bincount(context_indices, lower_order_counts),
            }
        )
    return tree


def compute_code_lengths(tree: list[TreeLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the arithmetic code length in bits for the last byte of each n-gram, including escapes."""
    probabilities = np.ones(len(ngrams))
    pending = np.ones(len(ngrams), bool)
    excluded_count = np.zeros(len(ngrams))
    excluded_bytes = np.zeros(len(ngrams))
    for context_length, level in reversed(list(enumerate(tree))):
        rows = np.flatnonzero(pending)
        suffixes = _last_bytes(ngrams[rows], context_length + 1)
        # Unseen contexts are skipped with no escape cost.
        context_indices, context_found = _search_sorted(
            level["contexts"], suffixes >> 8
        )
        rows = rows[context_found]
        context_indices = context_indices[context_found]
        ngram_indices, ngram_found = _search_sorted(
            level["grams"], suffixes[context_found]
        )

        escape_counts = level["branches"][context_indices] - excluded_bytes[rows]
        totals = level["totals"][context_indices] - excluded_count[rows] + escape_counts
        symbol_counts = np.where(
            ngram_found, level["counts"][ngram_indices], escape_counts
        )
        probabilities[rows] *= np.divide(
            symbol_counts, totals, out=np.ones(len(rows)), where=escape_counts > 0
        )
        excluded_count[rows], excluded_bytes[rows] = (
            level["ruled_out"][context_indices],
            level["branches"][context_indices],
        )
        pending[rows[ngram_found]] = False
    probabilities[pending] /= 256 - excluded_bytes[pending]
    return -np.log2(probabilities)
