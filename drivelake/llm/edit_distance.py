"""Bounded Levenshtein distance as a column expression.

Implements the bit-parallel recurrence of Myers (JACM 1999) on a diagonal band (Hyyrö, Nordic Journal of
Computing 2003): one machine word holds a whole column of the band.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    get,
    getbit,
    least,
    lit,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from drivelake.llm.documents import let

MAX_LIMIT = 30


def _bitwise_or_all(*bitmasks: Column) -> Column:
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), bitmasks)


def common_prefix_length(a: Column, b: Column) -> Column:
    """Return the length of the longest common prefix, using binary search."""
    min_length = least(F.length(a), F.length(b))

    def extend_prefix(length: Column, exponent: Column) -> Column:
        step = F.pow(lit(2), exponent).cast("int")
        is_match = (length + step <= min_length) & (
            substring(a, length + 1, step) == substring(b, length + 1, step)
        )
        return when(is_match, length + step).otherwise(length)

    return aggregate(
        sequence(F.length(F.bin(min_length)) - 1, lit(0), lit(-1)),
        lit(0),
        extend_prefix,
    )


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix from both strings and reverse them. Both steps preserve the edit distance."""
    return let(
        common_prefix_length(pair[0], pair[1]),
        lambda prefix_length: transform(
            pair, lambda text: reverse(substr(text, prefix_length + 1))
        ),
    )


def _banded_distance(a: Column, b: Column, limit: int) -> Column:
    """Compute the banded edit distance between character arrays whose sizes differ by at most ``limit``."""
    width = 2 * limit + 1
    band_mask = (1 << width) - 1
    above_first_row_mask = (1 << limit) - 1
    length_diff = size(a) - size(b)

    def make_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        return struct(
            vertical_pos.cast("long").alias("rises"),
            vertical_neg.cast("long").alias("falls"),
            distance.alias("edits"),
        )

    def step(state: Column, column_index: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]
        matches = [
            get(a, column_index + (row - limit)).eqNullSafe(b[column_index])
            for row in range(width)
        ]
        match_mask = reduce(
            operator.add,
            [shiftleft(match.cast("long"), row) for row, match in enumerate(matches)],
        )

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = _bitwise_or_all(
                vertical_neg, bitwise_not(_bitwise_or_all(diagonal_zero, vertical_pos))
            )
            shifted_diagonal = shiftright(diagonal_zero, 1)
            return make_state(
                _bitwise_or_all(
                    diagonal_zero.bitwiseAND(vertical_pos),
                    bitwise_not(_bitwise_or_all(shifted_diagonal, horizontal_pos)),
                ).bitwiseAND(band_mask),
                shifted_diagonal.bitwiseAND(horizontal_pos),
                state["edits"] + 1 - getbit(diagonal_zero, length_diff + limit),
            )

        diagonal_zero_expr = _bitwise_or_all(
            (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
                vertical_pos
            ),
            match_mask,
            vertical_neg,
        ).bitwiseAND(band_mask)
        return when(state["edits"] > limit, state).otherwise(
            let(diagonal_zero_expr, compute_next_state)
        )

    initial_state = make_state(
        lit(band_mask - above_first_row_mask),
        lit(above_first_row_mask),
        F.abs(length_diff),
    )
    return aggregate(sequence(lit(0), size(b) - 1), initial_state, step)["edits"]


def edit_distance(a: Column, b: Column, limit: int) -> Column:
    """Return the Levenshtein distance in code points, or ``limit + 1`` if it exceeds ``limit``."""
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"The edit limit must be from 0 to {MAX_LIMIT}")
    length_diff = F.abs(F.length(a) - F.length(b))
    stripped_pair = let(
        let(array(a, b), _strip_prefix_and_reverse), _strip_prefix_and_reverse
    )

    def compute_distance(pair: Column) -> Column:
        char_arrays = transform(pair, lambda text: split(text, ""))
        distance = let(
            char_arrays, lambda arrays: _banded_distance(arrays[0], arrays[1], limit)
        )
        return when((pair[0] == "") | (pair[1] == ""), length_diff).otherwise(distance)

    return when(length_diff > limit, limit + 1).otherwise(
        let(stripped_pair, compute_distance)
    )
