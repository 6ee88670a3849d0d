"""Tokenization with a `tokenizers` file, caching the token ids of each word on each worker.

Most tokenizers never merge a word with the following space or period, so texts can be pre-tokenized
at those positions and the pieces looked up in a cache. Since words repeat, only about a tenth of
the text reaches the tokenizer. Tokenizers that merge across these boundaries receive whole texts.
"""

import os
import zlib
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hamsieve.errors import ConfigError
from hamsieve.llm.batches import (
    MEGABYTE,
    sizes_to_offsets,
    concat_ranges,
    from_utf8_buffers,
    to_utf8_buffers,
)
from hamsieve.llm.workers import WorkerSingleton
from hamsieve.sources import storage

BATCH_BYTES = 3 * MEGABYTE
MAX_CACHE_BYTES = 40 * MEGABYTE
_PIECES_PER_CALL = 256

# Used to check that encoding piece by piece gives the same ids as encoding the whole text.
_PROBE_TEXT = "One of the U.S.A.'s  e.g. www.a.com, i.e.,it is\n\n 1 000 in a ... Émile's ΟΔΟΣ.\t end "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigError(
            "give the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return f"{folder}/{name}"


def _piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find split offsets: text boundaries, spaces after non-whitespace, `.` or `,` after a letter."""
    prev_byte, byte = data[:-1], data[1:]
    after_word = (byte == ord(" ")) & (prev_byte > ord(" "))
    # Non-ASCII whitespace has the lead byte C2, or E1 to E3 for three-byte sequences.
    after_word[1:] &= data[:-2] != 0xC2
    after_word[2:] &= data[:-3] - 0xE1 > 2
    after_letter = ((prev_byte | 32) - ord("a") < 26) & (
        (byte == ord(".")) | (byte == ord(","))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = after_word | after_letter
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Encodes batches of texts, caching the token ids of each piece."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._end_id = end_id
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = True
        self._forget()
        expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_pieces = self._encode_pieces(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() == expected_ids and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending EOS to each. Return the ids and per-text offsets."""
        ids, offsets = (
            self._encode_pieces(texts) if self._by_pieces else self._encode_each(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._ids, self._offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encode_each(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], np.zeros(len(strings), np.int64)
        for start in range(0, len(strings), _PIECES_PER_CALL):
            batch = (
                strings.slice(start, _PIECES_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            word_ids = np.array(encoded.word_ids, np.int64)
            sizes[start : start + len(batch)] = np.bincount(
                word_ids, minlength=len(batch)
            )
            ids.append(encoded.ids)
        return np.fromiter(chain.from_iterable(ids), np.int32), sizes_to_offsets(sizes)

    def _places_of(self, unique_pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any misses."""
        if (
            self._pieces.nbytes + self._ids.nbytes + self._offsets.nbytes
            > MAX_CACHE_BYTES
        ):
            self._forget()
        # Build the hash table on the batch and probe it with the cache to keep the table small.
        batch_idx = pc.index_in(self._pieces, unique_pieces)
        cache_idx = np.full(len(unique_pieces), -1)
        cache_idx[batch_idx.drop_null().to_numpy()] = np.flatnonzero(
            batch_idx.is_valid()
        )
        new_pieces = unique_pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._pieces) + np.arange(len(new_pieces))

        new_ids, new_offsets = self._encode_each(new_pieces)
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._offsets = np.concatenate(
            [self._offsets, new_offsets[1:] + len(self._ids)]
        )
        self._ids = np.concatenate([self._ids, new_ids])
        pa.default_memory_pool().release_unused()
        return cache_idx

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_utf8_buffers(texts)
        bounds = _piece_offsets(data, text_offsets)
        dict_array = from_utf8_buffers(data, bounds).dictionary_encode()
        cache_idx = self._places_of(dict_array.dictionary)[
            dict_array.indices.to_numpy()
        ]
        sizes = self._offsets[cache_idx + 1] - self._offsets[cache_idx]
        ids = self._ids[concat_ranges(self._offsets[cache_idx], sizes)]
        return ids, sizes_to_offsets(sizes)[bounds.searchsorted(text_offsets)]


class Vocabulary:
    """A tokenizer definition, broadcast once to the executors, and its EOS token id (`end_id`).

    The tokenizer adds no special tokens and treats special token strings in the input as plain text.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        is_local = not urlparse(path).scheme
        tokenizer_json = (
            Path(path).read_text("utf-8")
            if is_local
            else storage.read_text(spark, path)
        )
        self._encoder = WorkerSingleton(spark, lambda: Encoder(tokenizer_json, end_id))
        self.end_id = end_id

    def encoder(self) -> Encoder:
        """Return the current worker's encoder."""
        return self._encoder.get()


def ids_crc32(ids: Column) -> Column:
    """Compute the CRC-32 of an id array serialized as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(id_lists.offsets.to_numpy().tolist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return checksums(ids)
