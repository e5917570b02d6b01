"""Count tokens and encode texts with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import array_append, arrow_udf

from gaugeway.llm.batches import offsets, to_bytes, slice_by_bytes, to_strings
from gaugeway.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenization regex that this family of byte-level BPE vocabularies applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
_MAX_WORD_LENGTH = 1 << 14
_CACHE_BYTES = 4 << 20


class Tokenizer:
    """A BPE tokenizer whose vocabulary (base64 tokens and their ranks) is shipped with the tasks.

    ``path`` defaults to ``byte_bpe_50k.tiktoken`` in the ``TOKENIZER_DIR`` directory. Every text,
    even a null or empty one, ends with the ``end_of_text`` token. BPE merging is slow on very long
    words, so words over 16 KiB are encoded in chunks; no bytes are dropped.
    """

    def __init__(self, path: str | None = None) -> None:
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a vocabulary file, or set TOKENIZER_DIR")
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._vocabulary = vocab_path.read_bytes()
        self.end_of_text = max(map(int, self._vocabulary.split()[1::2])) + 1

    def count(self, text: Column) -> Column:
        """Count the tokens that ``encode`` would return. Each task caches the count per word."""

        @arrow_udf("long")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cache = _TokenCountCache(self.encoding())
            for texts in batches:
                totals = []
                for words, bounds in map(_pretokenize, slice_by_bytes(texts)):
                    counts = np.fromiter(
                        map(cache.__getitem__, to_bytes(words.dictionary)), int
                    )
                    totals.append(
                        np.diff(offsets(counts.take(words.indices.to_numpy()))[bounds])
                    )
                yield pa.array(np.concatenate(totals) + 1)

        return count_tokens(text)

    def encode(self, text: Column) -> Column:
        """Encode ``text`` as an array of token ids."""

        @arrow_udf("array<int>")
        def encode_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoding().encode_ordinary
            for texts in batches:
                encoded = []
                for words, bounds in map(_pretokenize, slice_by_bytes(texts)):
                    dict_tokens = list(map(encode, to_strings(words.dictionary)))
                    word_tokens = pa.array(dict_tokens, pa.list_(pa.int32())).take(
                        words.indices
                    )
                    starts = word_tokens.offsets.take(bounds)
                    encoded.append(pa.ListArray.from_arrays(starts, word_tokens.values))
                yield pa.concat_arrays(encoded)

        return array_append(encode_tokens(text), self.end_of_text)

    def encoding(self) -> tiktoken.Encoding:
        fields = self._vocabulary.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        return tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


class _TokenCountCache(dict):
    """A cache of token counts per word, cleared when its keys exceed ``_CACHE_BYTES`` in total."""

    def __init__(self, encoding: tiktoken.Encoding) -> None:
        self._encode = encoding.encode_ordinary
        self._bytes = 0

    def __missing__(self, word: bytes) -> int:
        self._bytes += len(word)
        if self._bytes > _CACHE_BYTES:
            self.clear()
            self._bytes = len(word)
        count = self[word] = len(self._encode(word.decode(errors="replace")))
        return count


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into independently encodable words, returning them and each text's word offset.

    A space before a non-whitespace character always starts a new token, so words start there.
    """
    data = np.frombuffer(b"".join(to_bytes(texts)), np.uint8)
    text_starts = offsets(pc.binary_length(texts).to_numpy())
    # In UTF-8, non-ASCII whitespace always starts with lead byte C2 or E1 to E3.
    is_visible = (data > 0x20) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == 0x20) & is_visible[1:]
    is_word_start[text_starts] = True
    starts = np.flatnonzero(is_word_start)
    for word_idx in np.flatnonzero(np.diff(starts) > _MAX_WORD_LENGTH):
        char_offsets = np.flatnonzero(
            data[starts[word_idx] : starts[word_idx + 1]] & 0xC0 != 0x80
        )
        is_word_start[starts[word_idx] + char_offsets[:: _MAX_WORD_LENGTH // 4]] = True
    starts = np.flatnonzero(is_word_start)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(starts, text_starts)
