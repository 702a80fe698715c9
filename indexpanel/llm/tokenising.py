"""Encode batches of texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from indexpanel.llm.arrays import list_array, sizes_to_offsets
from indexpanel.llm.texts import (
    IS_WORD_BYTE,
    TokenisedBatch,
    iter_chunks,
    dictionary_encode_words,
    utf8_bytes,
)

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_REMEMBERED_BYTES = 64 << 20

# The tokenizer uses on the order of a hundred bytes of memory per byte of input text.
_ENCODE_CHUNK_BYTES = 1 << 16

_PROBE_TEXT = " One  word,\tthen 22\r\nmore: it's\x0bdéjà\x0cvu. "


class Vocabulary(NamedTuple):
    """A serialised tokenizer definition, which is sent to the executors, and the end-of-document (EOD) token id."""

    definition: str
    end_id: int
    by_word: bool


def load_vocabulary(
    path: str | Path, end_id: int, *, by_word: bool = False
) -> Vocabulary:
    """Load a tokenizer file. The file only needs to exist on the driver.

    Set ``by_word`` for a tokenizer that ignores case, drops whitespace and splits punctuation from words. A text's ids
    are then the concatenation of its words' ids, so they can be cached per word, which is several times
    faster.
    """
    vocabulary = Vocabulary(Path(path).read_text(encoding="utf-8"), end_id, by_word)
    if by_word:
        encoder = Encoder(vocabulary)
        probe = pa.array([_PROBE_TEXT])
        if encoder.encode(probe)[0].tolist() != [
            *encoder.encode_whole(probe)[0].as_py(),
            end_id,
        ]:
            raise ValueError(
                f"{path} minds case or white space, so it can't be applied word by word"
            )
    return vocabulary


class Encoder:
    """A tokenizer with a size-bounded cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts, each followed by the EOD token, and the token count per text."""
        if self.vocabulary.by_word:
            words = _split_words(texts)
            id_lists = self._recall(words.vocabulary).take(words.ids)
            text_offsets = id_lists.offsets.to_numpy()[words.offsets]
        else:
            id_lists = pa.concat_arrays(
                [
                    self.encode_whole(texts[chunk])
                    for chunk in iter_chunks(texts, _ENCODE_CHUNK_BYTES)
                ]
            )
            text_offsets = id_lists.offsets.to_numpy()
        ids = np.insert(
            id_lists.flatten().to_numpy(), text_offsets[1:], self.vocabulary.end_id
        )
        return ids, np.diff(text_offsets).astype(np.int64) + 1

    def encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def _encode_plain_words(self, words: pa.Array) -> pa.ListArray:
        """Encode a-z words directly. They need no normalisation or pre-tokenisation, which cost more than the model."""
        tokenize = self.tokenizer.model.tokenize
        word_strings = words.to_numpy(zero_copy_only=False)
        return pa.array(
            [[token.id for token in tokenize(word)] for word in word_strings],
            _TOKEN_IDS_TYPE,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_strings = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self.tokenizer.encode(
            word_strings, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        return list_array(sizes_to_offsets(sizes), np.array(encoding.ids, np.uint32))

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return each word's token ids from the cache, encoding and caching any misses."""
        if self.words.nbytes + self.ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(distinct_words, self.words)
            .fill_null(-1)
            .to_numpy(zero_copy_only=False, writable=True)
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            distinct_words.take(misses), "^[a-z]+$"
        ).to_numpy(zero_copy_only=False)
        words, ids = [self.words], [self.ids]
        for indices, encode in (
            (misses[is_plain], self._encode_plain_words),
            (misses[~is_plain], self._encode_words),
        ):
            cache_indices[indices] = sum(map(len, words)) + np.arange(len(indices))
            words.append(new_words := distinct_words.take(indices))
            ids += [
                encode(new_words[chunk])
                for chunk in iter_chunks(new_words, _ENCODE_CHUNK_BYTES)
            ]
        self.words, self.ids = pa.concat_arrays(words), pa.concat_arrays(ids)
        return self.ids.take(cache_indices)

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _split_words(texts: pa.Array) -> TokenisedBatch:
    """Split on whitespace and before full stops and commas, and lower-case initial capitals, to increase cache hits.

    Punctuation splits and lower-casing only apply next to an ASCII letter, where Unicode normalisation can't interfere.
    """
    data, offsets = utf8_bytes(texts)
    word_mask = IS_WORD_BYTE.take(data)
    is_letter = (data | 32) - ord("a") < 26
    is_split_point = ((data == ord(".")) | (data == ord(","))) & np.roll(is_letter, 1)
    is_word_start = is_split_point | (word_mask & ~np.roll(word_mask, 1))
    starts = np.flatnonzero(is_word_start)
    ends = np.flatnonzero(is_split_point | (~word_mask & np.roll(word_mask, 1)))
    lowercased = (
        data | (is_word_start & is_letter & np.roll(is_letter, -1)).view(np.uint8) * 32
    )
    return dictionary_encode_words(
        lowercased.compress(word_mask), ends - starts, np.searchsorted(starts, offsets)
    )
