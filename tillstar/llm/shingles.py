"""Compute the distinct word shingles of a text as sorted 64-bit hashes.

Text is split into words on ASCII whitespace, and only A to Z are lowercased. A text shorter than
the shingle size produces one shingle, and a text with no words produces none.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.llm import ragged

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB

# Hashing allocates several per-word arrays, so use small chunks to keep them in the CPU cache.
_CHUNK_BYTES = 1 << 19


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word in 8-byte blocks, and return the hashes and each text's offsets into them."""
    data, text_offsets = ragged.get_bytes_and_offsets(pc.ascii_lower(texts))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    n_blocks = (ends - starts + 7) >> 3
    block_offsets = ragged.offsets_from_lengths(n_blocks)
    positions = 8 * np.arange(block_offsets[-1]) + np.repeat(
        starts - 8 * block_offsets[:-1], n_blocks
    )
    bytes_left = (np.repeat(ends, n_blocks) - positions).astype(np.uint64)
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    word_blocks = uint64_view[positions] << (64 - 8 * np.minimum(bytes_left, 8))
    hashes = ragged.row_sums(
        _mix_hash(_mix_hash(word_blocks) + bytes_left), block_offsets
    )
    return hashes, np.searchsorted(starts, text_offsets)


def shingle_sets(texts: pa.Array, shingle_size: int) -> pa.ListArray:
    hashes, offsets = _word_hashes(texts)
    lengths = np.diff(offsets)
    # Pad each text with zeros so that no shingle spans two texts.
    starts = offsets[:-1] + shingle_size * np.arange(len(texts))
    padded = np.zeros(len(hashes) + shingle_size * (len(texts) + 1), np.uint64)
    padded[ragged.concat_ranges(starts, lengths)] = hashes
    window_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for step in range(shingle_size):
        window_hashes = (
            window_hashes * _GOLDEN + padded[step : step + len(window_hashes)]
        )
    counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    shingles = window_hashes[ragged.concat_ranges(starts, counts)].view(np.int64)
    return ragged.distinct_sorted(shingles, ragged.offsets_from_lengths(counts))


def shingles(
    text: Column | str, shingle_size: int, sample_fraction: float = 1.0
) -> Column:
    """Return a text's shingle hashes that fall in the lowest `sample_fraction` of the hash range."""
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    @F.arrow_udf("array<long>")
    def hashed_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in ragged.iter_text_chunks(batches, _CHUNK_BYTES):
            sets = shingle_sets(texts, shingle_size)
            hashes = sets.flatten().to_numpy()
            yield ragged.filter_values(
                hashes, ragged.get_offsets(sets), hashes <= max_hash
            )

    return hashed_shingles(text)


def shingle_count(text: Column | str, shingle_size: int) -> Column:
    @F.arrow_udf("long")
    def count_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in ragged.iter_text_chunks(batches, _CHUNK_BYTES):
            yield pa.array(
                np.diff(ragged.get_offsets(shingle_sets(texts, shingle_size)))
            )

    return count_shingles(text)
