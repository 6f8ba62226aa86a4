"""Word splitting and caching, so that a task runs expensive work once per distinct word."""

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillstar.llm.ragged import to_list_array, get_offsets, get_bytes_and_offsets

WORD_CACHE_SIZE = 1 << 18
MAX_CACHED_WORD_LENGTH = 64

# The second-to-last byte of every multi-byte UTF-8 whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

_LETTER_RUN = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def letter_runs(text: str) -> list[str]:
    """Return the runs of letters in `text`, in lower case."""
    return _LETTER_RUN.findall(text.lower())


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text before every space that follows a visible character, and before every comma
    or period that follows an ASCII letter. The split is lossless and zero-copy.

    Common pre-tokenizers always split at these positions, so words can be encoded independently.
    """
    data, text_offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)

    spaces = np.flatnonzero(data[1:] == ord(" ")) + 1
    prev_bytes = data[spaces - 1]
    maybe_space = (prev_bytes >= 0x80) & np.isin(data[spaces - 2], _WIDE_SPACE_BYTES)
    is_boundary[spaces] = (prev_bytes > ord(" ")) & ~maybe_space

    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    prev_lower = data[punctuation - 1] | 0x20
    is_boundary[punctuation] = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))

    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return to_list_array(words, np.searchsorted(word_offsets, text_offsets))


def as_strings(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


class WordCache:
    """Encodes texts as lists of ids word by word, caching the ids of frequent words.

    `compute` takes an array of distinct words and returns a list of 32-bit ids for each. A full
    cache evicts its least frequently used words down to half capacity. Cache contents never affect
    the results.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.ListArray],
        capacity: int = WORD_CACHE_SIZE,
    ):
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def ids_of(self, texts: pa.Array) -> pa.ListArray:
        """Return, for each text, the ids of all its words in order."""
        words = split_words(texts)
        n_cached = len(self._words)
        # Dictionary encoding preserves first-seen order, so cached words keep their indices.
        encoded = pa.concat_arrays([self._words, words.flatten()]).dictionary_encode()
        word_indices = encoded.indices[n_cached:]
        ids = pa.concat_arrays(
            [self._ids, self._compute(encoded.dictionary[n_cached:])]
        )
        counts = np.bincount(word_indices.to_numpy(), minlength=len(ids))
        counts[:n_cached] += self._uses
        self._remember(encoded.dictionary, ids, counts)
        word_ids = ids.take(word_indices)
        return to_list_array(
            word_ids.flatten(), get_offsets(word_ids)[get_offsets(words)]
        )

    def _remember(self, words: pa.Array, ids: pa.ListArray, counts: np.ndarray) -> None:
        if (
            len(words) > self._capacity
            or words.nbytes > self._capacity * MAX_CACHED_WORD_LENGTH
        ):
            cacheable = np.flatnonzero(
                pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_LENGTH
            )
            retained = np.sort(
                cacheable[np.argsort(-counts[cacheable])[: self._capacity // 2]]
            )
            words = words.take(retained)
            ids = ids.take(retained)
            counts = counts[retained]
        self._words, self._ids, self._uses = words, ids, counts


@functools.lru_cache(maxsize=1)
def worker_cache(
    compute: Callable[[pa.Array], pa.ListArray], capacity: int = WORD_CACHE_SIZE
) -> WordCache:
    """Return the Python worker's single cache, reused as long as its tasks use the same model."""
    return WordCache(compute, capacity)
