"""Arithmetic on bit-sliced columns, for one block of rows within a task.

Based on Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001). An integer column is
stored as a `[slice, word]` array: slice i is a bitmap of bit i of every row, in two's complement,
and each word holds 64 rows. Leading axes index multiple columns. Addition wraps around at the last
slice, so intermediate sums may overflow as long as the final score fits.
"""

import numpy as np

WORD_BITS = 64

# Accumulate scores in batches of about this many words so that they stay in the CPU cache.
_CACHED_WORDS = 1 << 14


def pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack boolean flags along the last axis into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % WORD_BITS)]
    packed = np.packbits(
        np.pad(flags.astype(bool), padding), axis=-1, bitorder="little"
    )
    return np.ascontiguousarray(packed).view("<u8")


def slice_columns(columns: np.ndarray) -> np.ndarray:
    """Convert `[column, row]` integers to `[column, slice, word]` at the minimum bit width."""
    bit_width = (
        int(max(columns.max(initial=0), ~columns.min(initial=0))).bit_length() + 1
    )
    return np.stack(
        [pack_bitmaps((columns >> bit) & 1) for bit in range(bit_width)], axis=-2
    )


def _resize(slices: np.ndarray, bit_width: int) -> np.ndarray:
    """Sign-extend or truncate to `bit_width` slices."""
    return slices[..., np.minimum(np.arange(bit_width), slices.shape[-2] - 1), :]


def _add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    total = left ^ right
    generated_carry = left & right
    carry = np.zeros_like(total[..., 0, :])
    for bit in range(total.shape[-2]):
        next_carry = generated_carry[..., bit, :] | (total[..., bit, :] & carry)
        total[..., bit, :] ^= carry
        carry = next_carry
    return total


def _negate(column: np.ndarray) -> np.ndarray:
    """Negate in two's complement by flipping every bit above the lowest set bit."""
    negated = column.copy()
    negated[1:] ^= np.bitwise_or.accumulate(column)[:-1]
    return negated


def _multiples(column: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply one column by each factor using shift-and-add."""
    bit_width = len(column)
    signed = np.stack([column, _negate(column)])
    signs = (factors < 0).astype(int)
    magnitudes = np.abs(factors).view(np.uint64)
    products = np.zeros((len(factors), *column.shape), np.uint64)
    for bit in range(min(bit_width, int(magnitudes.max()).bit_length())):
        idx = np.flatnonzero((magnitudes >> bit) & 1)
        products[idx, bit:] = _add(
            products[idx, bit:], signed[signs[idx], : bit_width - bit]
        )
    return products


def _saturate(scores: np.ndarray) -> np.ndarray:
    """Clamp scores wider than 64 bits to the int64 range."""
    sign = scores[:, -1:]
    overflows = np.bitwise_or.reduce(
        scores[:, WORD_BITS - 1 :] ^ sign, axis=1, keepdims=True
    )
    low_slices = (scores[:, : WORD_BITS - 1] & ~overflows) | (overflows & ~sign)
    return np.concatenate([low_slices, sign], axis=1)


def inner_products(
    columns: np.ndarray, queries: np.ndarray, max_abs_score: int
) -> np.ndarray:
    """Return the inner products of queries and bit-sliced columns as `[query, slice, word]`.

    Score magnitudes must not exceed `max_abs_score`. Carry-save addition defers carry propagation
    to the end, so each column costs five bitmap operations. Each column is multiplied once per
    distinct query weight.
    """
    bit_width = max_abs_score.bit_length() + 1
    num_words = columns.shape[-1]
    sums, carries = np.zeros((2, len(queries), bit_width, num_words), np.uint64)
    batch_size = max(1, _CACHED_WORDS // (bit_width * num_words))
    for column, weights in zip(columns, queries.T):
        factors, factor_indices = np.unique(weights, return_inverse=True)
        products = _multiples(_resize(column, bit_width), factors)
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            total = sums[batch]
            carry = carries[batch]
            term = products[factor_indices[batch]]
            half_sum = total ^ term
            term &= total
            np.bitwise_xor(half_sum, carry, out=total)
            half_sum &= carry
            np.bitwise_or(term[:, :-1], half_sum[:, :-1], out=carry[:, 1:])
    scores = _add(sums, carries)
    return _saturate(scores) if bit_width > WORD_BITS else scores


def top_rows(
    scores: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's top `k` candidates, or all if fewer.

    Slices are scanned from the most significant bit. Tied rows that rank higher on the current bit
    are selected if they all fit in the top `k`; otherwise the search narrows to those rows. Ties at
    the cutoff are broken by lowest row index, using the same scan over the bit-sliced indices.
    """
    row_index_slices = slice_columns(np.arange(WORD_BITS * scores.shape[-1]))
    msb_first = scores.transpose(1, 0, 2)[::-1]
    top_k = np.zeros_like(candidates)
    tied = candidates
    for priority_mask in (
        ~msb_first[0],
        *msb_first[1:],
        *~row_index_slices[::-1],
        candidates,
    ):
        preferred = tied & priority_mask
        within_limit = (
            np.bitwise_count(top_k | preferred).sum(axis=1, keepdims=True) <= k
        )
        top_k = np.where(within_limit, top_k | preferred, top_k)
        tied = np.where(within_limit, tied & ~priority_mask, preferred)
    queries, words = np.nonzero(top_k)
    hits, bits = np.nonzero(
        (top_k[queries, words, None] >> np.arange(WORD_BITS, dtype=np.uint64)) & 1
    )
    return queries[hits], words[hits] * WORD_BITS + bits


def decode_scores(
    scores: np.ndarray, queries: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Decode the bit-sliced scores at the given query and row indices to integers."""
    bits = (
        scores[queries, :, rows // WORD_BITS]
        >> (rows % WORD_BITS).astype(np.uint64)[:, None]
    ) & 1
    weights = [1 << bit for bit in range(scores.shape[1])]
    return bits.astype(np.int64) @ np.array([*weights[:-1], -weights[-1]], np.int64)
