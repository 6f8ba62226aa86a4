"""Read and write token ids as memory-mappable Arrow files of fixed-length training sequences.

Documents are range-partitioned and sorted by id, and each task encodes its partition and writes its
own files. Files use the Arrow IPC file format (the stream format plus a batch index), with columns:

    input_ids       fixed-size list of uint16, or of uint32 for a large vocabulary
    attention_mask  fixed-size list of bool, false for the padding at the end of a file
    documents       list of the `doc_id` and `offset` of each document that starts in the row

Documents are packed contiguously and may span rows, but never files. Each task attempt writes to
unique file names, and Spark commits a `manifest` of the successful attempts only. A lost executor
can therefore leave an orphaned file, but cannot cause incorrect or missing ids.
"""

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstar.llm import ragged
from tillstar.llm.shipping import prepare_executors
from tillstar.llm.tables import shuffle_partitions
from tillstar.llm.words import WordCache, as_strings, worker_cache
from tillstar.sources.files import qualify_path

_BATCH_TOKENS = 1 << 20
_WORDS_PER_CALL = 2000
_WORDS_PER_TEXT = 250
# Words that start with a space and end with a visible character are safe to concatenate, because
# their boundaries stay the same as in the source texts.
_JOINABLE_WORD_PATTERN = r"(?s)^ .*[\pL\pN\pP\pS]$"
# The tokenizer dominates the runtime here, so a cache miss costs more than in other operators.
_WORD_CACHE_SIZE = 1 << 19
_FILE_SCHEMA = "file string, n_sequences long, n_tokens long"
_PROBE_TEXT = " It's 10.5,  or so.\n\nÉté, \t中文 <end> "


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file settings. Documents are appended to a file until it reaches `file_tokens` ids."""

    end_id: int
    sequence_length: int = 2048
    pad_id: int = 0
    file_tokens: int = 1 << 28


class _EncodedChunk(NamedTuple):
    doc_ids: pa.Array
    tokens: np.ndarray
    starts: np.ndarray


@dataclass(eq=False)
class _Encoder:
    description: str
    by_word: bool
    layout: TokenFileLayout

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.description)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def id_type(self) -> type:
        max_id = max(
            self.layout.end_id,
            self.layout.pad_id,
            *self._tokenizer.get_vocab().values(),
        )
        return np.uint16 if max_id < 1 << 16 else np.uint32

    @property
    def _cache(self) -> WordCache:
        return worker_cache(self._word_ids, _WORD_CACHE_SIZE)

    def _library_ids(self, texts: pa.Array) -> pa.ListArray:
        strings = as_strings(texts)
        chunks = [ragged.to_int_list_array([])]
        for start in range(0, len(strings), _WORDS_PER_CALL):
            batch = strings[start : start + _WORDS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                ragged.to_int_list_array([encoding.ids for encoding in encodings])
            )
        return pa.concat_arrays(chunks)

    def _joined_ids(self, words: pa.Array) -> pa.ListArray:
        """Encode the concatenated words, and assign each token to the word it starts in."""
        encoding = self._tokenizer.encode(
            "".join(as_strings(words)), add_special_tokens=False
        )
        starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        offsets = ragged.offsets_from_lengths(pc.utf8_length(words).to_numpy())
        return ragged.to_list_array(
            np.array(encoding.ids, np.int32), np.searchsorted(starts, offsets)
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating where safe because per-text overhead exceeds per-word cost."""
        is_joinable = pc.match_substring_regex(words, _JOINABLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        joinable = words.filter(is_joinable)
        chunks = [self._library_ids(words.filter(~is_joinable))]
        for start in range(0, len(joinable), _WORDS_PER_TEXT):
            chunks.append(self._joined_ids(joinable[start : start + _WORDS_PER_TEXT]))
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(is_joinable, kind="stable"))
        )

    def splits_at_words(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probes = pa.array(
            [_PROBE_TEXT, *(f"a {token} b" for token in added_tokens)],
            pa.large_string(),
        )
        expected = self._library_ids(probes)
        encode_fns = (self._library_ids, self._word_ids)
        return all(
            WordCache(encode_fn).ids_of(probes).equals(expected)
            for encode_fn in encode_fns
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_EncodedChunk]:
        for batch in batches:
            row_offset = 0
            for texts in ragged.iter_text_chunks([batch["text"]]):
                ids = (
                    self._cache.ids_of(texts)
                    if self.by_word
                    else self._library_ids(texts)
                )
                offsets = ragged.get_offsets(ids)
                tokens = ids.flatten().to_numpy()
                tokens = np.insert(
                    tokens.astype(self.id_type), offsets[1:], self.layout.end_id
                )
                doc_ids = batch["doc_id"].slice(row_offset, len(texts))
                yield _EncodedChunk(
                    doc_ids, tokens, offsets[:-1] + np.arange(len(texts))
                )
                row_offset += len(texts)


def _build_sequence_batch(
    chunk: _EncodedChunk, layout: TokenFileLayout
) -> pa.RecordBatch:
    length = layout.sequence_length
    n_tokens = len(chunk.tokens)
    tokens = np.pad(
        chunk.tokens, (0, -n_tokens % length), constant_values=layout.pad_id
    )
    mask = np.zeros(len(tokens), bool)
    mask[:n_tokens] = True
    doc_offsets = pa.array(chunk.starts % length, pa.int32())
    documents = pa.StructArray.from_arrays(
        [chunk.doc_ids, doc_offsets], ["doc_id", "offset"]
    )
    list_offsets = np.searchsorted(chunk.starts, np.arange(0, len(tokens) + 1, length))
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(tokens, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "documents": ragged.to_list_array(documents, list_offsets),
        }
    )


def _iter_file_batches(
    chunks: Iterator[_EncodedChunk], layout: TokenFileLayout
) -> Iterator[pa.RecordBatch]:
    """Consume chunks until a file is full, yielding fixed-size batches. The last may be smaller."""
    size = max(1, _BATCH_TOKENS // layout.sequence_length) * layout.sequence_length
    (doc_ids, tokens, starts), n_written = next(chunks), 0
    while True:
        while len(tokens) > size:
            n_docs = np.searchsorted(starts, size)
            yield _build_sequence_batch(
                _EncodedChunk(doc_ids[:n_docs], tokens[:size], starts[:n_docs]), layout
            )
            doc_ids = doc_ids[n_docs:]
            tokens = tokens[size:]
            starts = starts[n_docs:] - size
            n_written += size
        if n_written + len(tokens) >= layout.file_tokens or not (
            chunk := next(chunks, None)
        ):
            yield _build_sequence_batch(_EncodedChunk(doc_ids, tokens, starts), layout)
            return
        doc_ids = pa.concat_arrays([doc_ids, chunk.doc_ids])
        starts = np.concatenate([starts, chunk.starts + len(tokens)])
        tokens = np.concatenate([tokens, chunk.tokens])


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and a path within it."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _write_files(
    chunks: Iterator[_EncodedChunk], folder: str, layout: TokenFileLayout
) -> Iterator[pa.RecordBatch]:
    file_system, output_dir = _resolve_filesystem(folder)
    for first_chunk in chunks:
        name = f"tokens-{uuid.uuid4().hex}.arrow"
        n_sequences = 0
        n_tokens = 0
        batches = _iter_file_batches(chain([first_chunk], chunks), layout)
        first_batch = next(batches)
        file_system.create_dir(output_dir)
        with (
            file_system.open_output_stream(f"{output_dir}/{name}") as stream,
            pa.ipc.new_file(stream, first_batch.schema) as writer,
        ):
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
                n_sequences += len(batch)
                n_tokens += batch["attention_mask"].flatten().true_count
        yield pa.record_batch(
            {"file": [name], "n_sequences": [n_sequences], "n_tokens": [n_tokens]}
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    layout: TokenFileLayout,
    *,
    by_word: bool = False,
) -> DataFrame:
    """Encode documents, append `layout.end_id` to each and write them in ascending id order.

    `folder` must be on shared storage writable by both Spark and Arrow, and must not already
    contain a manifest. `by_word` encodes each distinct word once, which is several times faster. It
    requires a tokenizer that never merges across spaces, commas or full stops, and raises
    ValueError if a check on sample texts shows otherwise. Returns the manifest.

    A null or empty text produces only the end id. Null ids sort first. Rows with duplicate ids are
    all written, ordered by a hash of the text. Empty input produces an empty manifest and no files.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if by_word and not _Encoder(tokenizer_json, by_word, layout).splits_at_words():
        raise ValueError("this tokenizer cannot encode word by word")
    prepare_executors(spark)
    folder = qualify_path(spark, folder)
    encoder = spark.sparkContext.broadcast(_Encoder(tokenizer_json, by_word, layout))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_files(encoder.value.encode(batches), folder, layout)

    sort_keys = "doc_id", F.xxhash64("text")
    files = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _FILE_SCHEMA)
        .withColumn("place", F.monotonically_increasing_id())
    )
    # An unpartitioned window is safe here because there is only one row per file.
    preceding_files = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    files.select(
        "file",
        "n_sequences",
        "n_tokens",
        F.zeroifnull(F.sum("n_sequences").over(preceding_files)).alias(
            "first_sequence"
        ),
        F.zeroifnull(F.sum("n_tokens").over(preceding_files)).alias("first_token"),
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each `file` with its sequence and token counts and their global start offsets."""
    return spark.read.parquet(f"{folder}/manifest")


class TokenFile:
    """Random-access reader for the sequences in one file. Local reads are zero-copy."""

    def __init__(self, path: str):
        file_system, fs_path = _resolve_filesystem(path)
        is_local = isinstance(file_system, pyarrow.fs.LocalFileSystem)
        self._source = (
            pa.memory_map(fs_path) if is_local else file_system.open_input_file(fs_path)
        )
        self._reader = pa.ipc.open_file(self._source)
        last_index = self._reader.num_record_batches - 1
        self._batch_rows = len(self._reader.get_batch(0))
        self._rows = last_index * self._batch_rows + len(
            self._reader.get_batch(last_index)
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return the input ids and attention mask of one sequence."""
        batch_index, row = divmod(range(self._rows)[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values

    def documents(self) -> Iterator[_EncodedChunk]:
        """Yield chunks of complete documents in order, buffering any that span batches."""
        doc_ids = pa.array([], pa.int64())
        tokens = np.zeros(0, "<u4")
        starts = np.zeros(0, int)
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            batch_doc_ids, offsets = batch["documents"].flatten().flatten()
            rows = batch["documents"].value_parent_indices().to_numpy()
            positions = rows * batch["input_ids"].type.list_size + offsets.to_numpy()
            n_tokens = batch["attention_mask"].flatten().true_count
            doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
            starts = np.concatenate([starts, positions + len(tokens)])
            tokens = np.concatenate(
                [tokens, batch["input_ids"].flatten().to_numpy()[:n_tokens]]
            )
            if last_doc_start := starts[-1]:
                yield _EncodedChunk(doc_ids[:-1], tokens[:last_doc_start], starts[:-1])
                doc_ids = doc_ids[-1:]
                tokens = tokens[last_doc_start:]
                starts = np.zeros(1, int)
        yield _EncodedChunk(doc_ids, tokens, starts)


def read_token_files(
    spark: SparkSession, folder: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    `ids` is an array, or packed little-endian unsigned 32-bit integers if `as_bytes` is set.
    """
    prepare_executors(spark)
    folder = qualify_path(spark, folder)

    def read_file(name: str, token_offset: int) -> Iterator[pa.RecordBatch]:
        with TokenFile(f"{folder}/{name}") as file:
            for doc_ids, tokens, starts in file.documents():
                offsets = np.append(starts, len(tokens))
                if as_bytes:
                    ids = pa.array(
                        [doc.tobytes() for doc in np.split(tokens, starts[1:])]
                    )
                else:
                    ids = ragged.to_list_array(tokens.astype(np.int64), offsets)
                columns = [doc_ids, token_offset + starts, np.diff(offsets), ids]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                token_offset += len(tokens)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_file(entry["file"], entry["first_token"])

    ids_type = "binary" if as_bytes else "array<long>"
    return (
        read_manifest(spark, folder)
        .repartition(shuffle_partitions(spark), "file")
        .mapInArrow(
            read_files, f"doc_id long, start long, n_tokens long, ids {ids_type}"
        )
    )
