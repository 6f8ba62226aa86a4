"""Byte-level BPE encoding and decoding with an index of pair occurrences.

Each task concatenates the uncached words in a chunk of its partition into one byte buffer. An
inverted index maps every pair that has a merge rule to its positions. Merges are applied in
ascending rank order, each to all its positions at once, and only the index entries for adjacent
pairs are updated. No text is shuffled, and only the vocabulary is broadcast.
"""

import heapq
import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillstar.llm import ragged
from tillstar.llm.shipping import prepare_executors
from tillstar.llm.words import as_strings, split_words, worker_cache

_TOMBSTONE = -1


def _byte_alphabet() -> list[str]:
    """Return each byte's character: itself if visible, else a substitute from U+0100 upward."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        x if x.isprintable() and x != " " else next(substitutes) for x in characters
    ]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


def _validate_tokenizer_config(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    added_tokens = description["added_tokens"]
    added_words = split_words(
        pa.array([x["content"] for x in added_tokens], pa.large_string())
    )
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        description["normalizer"]
        or (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
        != (False, True)
        or any(map(model.get, unsupported))
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        or len(added_words.flatten()) != len(added_tokens)
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")


class Vocabulary:
    """Merge rules and token byte sequences loaded from a `tokenizers` JSON config."""

    def __init__(self, description: dict):
        _validate_tokenizer_config(description)
        vocab = description["model"]["vocab"]
        alphabet = _byte_alphabet()
        self.special_ids = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        self.byte_ids = np.array([vocab[character] for character in alphabet], np.int32)

        pairs = (
            x.split(" ") if isinstance(x, str) else x
            for x in description["model"]["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.rules = np.array(rules, np.int32).reshape(-1, 3)
        id_to_rank = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        if any(
            id_to_rank.get(x, -1) >= rank
            for rank, rule in enumerate(rules)
            for x in rule[:2]
        ):
            raise ValueError("a merge rule uses a token that a later rule makes")
        keys = np.append(
            _pair_keys(self.rules[:, 0], self.rules[:, 1]), np.iinfo(np.int64).max
        )
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]

        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            idx: bytes(map(char_to_byte.get, token)) for token, idx in vocab.items()
        }
        id_to_bytes |= {idx: token.encode() for token, idx in self.special_ids.items()}
        token_bytes = [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)]
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def ranks_of(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that have a merge rule, and the ranks of those rules."""
        keys = _pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        has_rule = self._keys[indices] == keys
        return has_rule, self._ranks[indices[has_rule]]

    @cached_property
    def _special_tokens(self) -> re.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return worker_cache(self._encode_words).ids_of(texts)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = ragged.get_bytes_and_offsets(words)
        symbols, splits = self.byte_ids[data], []
        # Merges never cross pre-token boundaries. A letters-only word is a single pre-token.
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        non_alpha = pc.indices_nonzero(
            pc.invert(pc.match_substring_regex(words, r"^ ?\pL+$"))
        )
        for pos, word in zip(
            offsets[non_alpha.to_numpy()].tolist(), as_strings(words.take(non_alpha))
        ):
            for part in self._special_tokens.split(word):
                if part in self.special_ids:
                    sizes = [len(part.encode())]
                    symbols[pos : pos + sizes[0]] = _TOMBSTONE
                    symbols[pos] = self.special_ids[part]
                else:
                    sizes = [
                        len(token) for token, _ in pre_tokenizer.pre_tokenize_str(part)
                    ]
                for size in sizes:
                    pos += size
                    splits.append(pos)
        merged = _PairIndex(
            self, symbols, np.append(offsets, np.array(splits, int))
        ).merge_all()
        return ragged.filter_values(merged, offsets, merged != _TOMBSTONE)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        ids = sequences.flatten().fill_null(_TOMBSTONE).to_numpy()
        offsets = ragged.offsets_from_lengths(
            sequences.value_lengths().fill_null(0).to_numpy()
        )
        valid_ids = ragged.filter_values(
            ids, offsets, (ids >= 0) & (ids < len(self._spellings))
        )
        data, byte_offsets = ragged.get_bytes_and_offsets(
            self._spellings.take(valid_ids.flatten())
        )
        spans = pairwise(byte_offsets[ragged.get_offsets(valid_ids)].tolist())
        return pa.array(
            [str(data[a:b], "utf-8", "replace") for a, b in spans], pa.string()
        )


class _PairIndex:
    """Linked lists of symbols, split at `boundaries`, with pair positions indexed by merge rank."""

    def __init__(
        self, vocabulary: Vocabulary, symbols: np.ndarray, boundaries: np.ndarray
    ):
        end = len(symbols)
        self._vocabulary = vocabulary
        self._symbols = np.append(symbols, np.int32(_TOMBSTONE))
        self._next = np.arange(1, end + 2)
        self._previous = np.arange(-1, end)
        self._next[boundaries - 1] = self._previous[boundaries] = end
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._enter(np.arange(end))

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs that start at `positions` by merge rank."""
        symbols = self._symbols
        has_rule, ranks = self._vocabulary.ranks_of(
            symbols[positions], symbols[self._next[positions]]
        )
        if not len(ranks):
            return
        order = ranks.argsort()
        positions = positions[has_rule][order]
        ranks = ranks[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self._occurrences:
                heapq.heappush(self._active_ranks, rank)
            self._occurrences.setdefault(rank, []).append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Remove overlaps in runs of a repeated symbol, keeping every other pair from the left."""
        positions = np.unique(positions)
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self._next[positions[:-1]] == positions[1:]
        )
        run_starts = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        return positions[(indices - run_starts) % 2 == 0]

    def merge_all(self) -> np.ndarray:
        """Apply all merge rules, storing each token at the position of its first byte."""
        symbols, next_pos = self._symbols, self._next
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            left, right, merged = self._vocabulary.rules[rank].tolist()
            pos = np.concatenate(self._occurrences.pop(rank))
            # An entry is stale if an earlier merge consumed either of its symbols.
            pos = pos[(symbols[pos] == left) & (symbols[next_pos[pos]] == right)]
            if not len(pos):
                continue
            if left == right:
                pos = self._without_overlaps(pos)
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = merged, _TOMBSTONE
            next_pos[pos] = next_pos[right_pos]
            self._previous[next_pos[pos]] = pos
            self._enter(np.concatenate([self._previous[pos], pos]))
        return symbols[:-1]


class BytePairCodec:
    """Column functions that match the `tokenizers` library's output for a byte-level BPE file.

    Each row is processed independently and in full, so row order, duplicate rows, other columns
    and empty DataFrames need no special handling.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str | Path):
        prepare_executors(spark)
        description = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(description))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, with no extra tokens, padding or truncation.

        Special tokens in the text map to their ids. Null or empty text returns an empty array.
        """
        vocabulary = self._vocabulary

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(vocabulary.value.encode, ragged.iter_text_chunks(batches))

        return bpe_encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        Null and unknown ids are skipped, a null array returns an empty string, and invalid UTF-8
        bytes are replaced with U+FFFD.
        """
        vocabulary = self._vocabulary

        @F.arrow_udf("string")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                row_bytes = 4 * batch.value_lengths().fill_null(0).to_numpy().astype(
                    np.int64
                )
                chunks = ragged.iter_chunks(batch, row_bytes, ragged.CHUNK_BYTES)
                yield from map(vocabulary.value.decode, chunks)

        return bpe_decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token `ids` and the text `decoded` from them.

        Equivalent to `encode` followed by `decode`, but uses one Python worker per task, not two.
        """
        vocabulary = self._vocabulary

        @F.arrow_udf("struct<ids: array<int>, decoded: string>")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(vocabulary.value.encode, ragged.iter_text_chunks(batches)):
                decoded = vocabulary.value.decode(ids)
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return bpe_round_trip(text)
