"""Convert batches of texts to byte or word arrays, and wrap batch kernels as Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import DataType

from indexpanel.functions.columns import ColumnOrName, as_column
from indexpanel.llm.arrays import list_array, sizes_to_offsets, slice_by_size
from indexpanel.runtime import limit_arrow_batch_size

# A word is a run of anything but ASCII whitespace, defined here as a regex and as a lookup table by byte value.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IS_WORD_BYTE = np.array([not bytes([value]).isspace() for value in range(256)])

# Kernels allocate arrays many times larger than their input, so text is processed in small chunks.
CHUNK_BYTES = 1 << 20
_CHUNK_ROWS = 2048


class TokenisedBatch(NamedTuple):
    """A batch's dictionary-encoded words. The words of text ``n`` are ``vocabulary[ids[offsets[n]:offsets[n + 1]]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        encoded = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes().take(self.ids)

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at ``positions`` with single spaces, into texts whose boundaries are given by ``offsets``."""
        words = self.vocabulary.cast(pa.string()).take(self.ids.take(positions))
        return pc.binary_join(list_array(offsets, words), " ")


def sanitise_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string, and invalid UTF-8 with the replacement character."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of a batch, bounded in bytes and rows. A single text is never split."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + max_bytes // _CHUNK_ROWS, max_bytes
    )


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    text: ColumnOrName,
    result_type: DataType | str,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF. It receives chunks of non-null texts and must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(texts[chunk]) for chunk in iter_chunks(texts)])

    limit_arrow_batch_size(SparkSession.active())
    # Marked nondeterministic so that the optimiser does not evaluate the kernel again for a filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(sanitise_text(text))


def utf8_bytes(
    texts: pa.Array, terminator: bytes = b" "
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each followed by ``terminator``, and the text offsets."""
    empty, separator = (
        pa.scalar(value, pa.large_binary()) for value in (b"", terminator)
    )
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), empty, separator
    )
    offsets = np.frombuffer(terminated.buffers()[1], np.int64, len(texts) + 1)
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, each padded with a space on both sides, and the text offsets."""
    padded = "".join([f" {text} " for text in texts.to_numpy(zero_copy_only=False)])
    return np.frombuffer(padded.encode("utf-32-le"), "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy() + 2
    )


def split_words(
    texts: pa.Array, is_word_byte: np.ndarray = IS_WORD_BYTE
) -> TokenisedBatch:
    """Split texts into runs of word bytes. ``is_word_byte`` must exclude the space and include all non-ASCII bytes."""
    data, offsets = utf8_bytes(texts)
    word_mask = is_word_byte.take(data)
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return dictionary_encode_words(
        data.compress(word_mask), ends - starts, np.searchsorted(starts, offsets)
    )


def dictionary_encode_words(
    data: np.ndarray, sizes: np.ndarray, offsets: np.ndarray
) -> TokenisedBatch:
    """Dictionary-encode the words stored contiguously in ``data``. ``offsets`` gives each text's range of words."""
    words = pa.LargeStringArray.from_buffers(
        len(sizes), pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    return TokenisedBatch(encoded.indices.to_numpy(), offsets, encoded.dictionary)
