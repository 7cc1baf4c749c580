"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses an alternating Feistel network: each round adds a keyed hash of one half of the symbols to the other half, modulo
each symbol's radix. A round is inverted by subtracting the same hash, so distinct inputs never collide.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.columns import bind_once

_NUM_ROUNDS = 10


def permute(
    symbols: Column, radices: Column, key: str, tweak: Column, inverse: bool = False
) -> Column:
    """Apply the keyed permutation, or its inverse, to ``symbols``.

    Each symbol must be less than the radix at the same index. Each ``tweak`` selects a different permutation.
    """
    key_digest = F.lit(hashlib.sha256(key.encode()).hexdigest())
    sign = -1 if inverse else 1
    rounds = F.lit(list(range(_NUM_ROUNDS))[::sign])

    def apply_round(state: Column, round_index: Column) -> Column:
        def in_active_half(index: Column) -> Column:
            return (2 * index < F.size(state)) == (round_index % 2 == 0)

        def shift_half(digest: Column) -> Column:
            def shift_symbol(symbol: Column, index: Column) -> Column:
                offset = F.pmod(F.xxhash64(digest, index), radices[index]).cast("int")
                return F.when(
                    in_active_half(index),
                    F.pmod(symbol + sign * offset, radices[index]),
                ).otherwise(symbol)

            return F.transform(state, shift_symbol)

        fixed_half = F.filter(state, lambda _, index: ~in_active_half(index))
        message = F.concat_ws(
            "|",
            key_digest,
            tweak,
            round_index,
            radices.cast("string"),
            fixed_half.cast("string"),
            key_digest,
        )
        return bind_once(F.sha2(message, 256), shift_half)

    return F.aggregate(rounds, symbols.cast("array<int>"), apply_round)
