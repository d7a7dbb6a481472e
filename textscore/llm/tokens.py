"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import struct
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from textscore.llm.rows import select_texts_with_ids
from textscore.llm.tasks import map_batches, iter_slices
from textscore.llm.words import Words

TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 150_000
_MAX_CACHED_WORD_CHARS = 32

# Latin-1 letters, which Unicode normalisation never combines with one another, followed by optional ASCII punctuation.
_PLAIN_WORD_PATTERN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[[:punct:]]*)$"
_ACCENTED_LETTERS = range(ord("ß"), ord("ÿ") + 1)

# Whitespace, casing and punctuation edge cases for detecting tokenizers that depend on context beyond a single word.
_PROBE_TEXT = " It's  a\ttest,\r\n\nNaïve ÉTÉ!? Straße. \u0301x ΟΔΟΣ 12 345 (a) -- b\x0b'll\x0c世界 . . end "


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_tokens: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into chunks of at most ``max_tokens`` ids.

    ``tokenizer_file`` is the path to a ``tokenizers`` library definition and only needs to exist on the driver. Returns
    ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids`` (packed little-endian uint32).

    A null or empty text produces only ``end_id``, and no text is truncated. Rows with a null id are dropped, documents
    are deduplicated by id, and other columns are ignored. Empty input gives an empty result.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive.")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    tokenize_batches = partial(
        _pieces, definition=definition, end_id=end_id, max_tokens=max_tokens
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        select_texts_with_ids(docs, id_col, text_col), tokenize_batches, schema
    )


def _pieces(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    max_tokens: int,
) -> Iterator[pa.RecordBatch]:
    encoder = _get_encoder(definition.value)
    end_bytes = _pack_ids([end_id])
    names = ["doc_id", "piece", "start", "length", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    for batch in batches:
        for sub_batch in (batch[row_slice] for row_slice in iter_slices(batch["text"])):
            chunks = []
            for doc_id, encoded in zip(
                sub_batch["doc_id"].to_pylist(), encoder.encode(sub_batch["text"])
            ):
                ids = np.frombuffer(encoded + end_bytes, TOKEN_DTYPE)
                for chunk_index, start in enumerate(range(0, len(ids), max_tokens)):
                    chunk = ids[start : start + max_tokens]
                    chunks.append(
                        (doc_id, chunk_index, start, len(chunk), chunk.tobytes())
                    )
            yield pa.record_batch(list(map(pa.array, zip(*chunks), types)), names)


class _WordTokenCache(dict):
    """A bounded, lazily filled cache of token ids by word. Frequent words tend to come early, so it never evicts."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_CHARS:
            self[word] = ids
        return ids

    def of_each(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word in the array."""
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        return pa.array(list(map(self.__getitem__, unique_words)), pa.binary()).take(
            encoded.indices
        )


class _Encoder:
    """A tokenizer wrapper with a fast path for tokenizers that lowercase and split on whitespace and after letters.

    With these, a text's ids are the concatenated ids of its words, which repeat and can be cached, and a run of plain
    letters can go directly to the tokenizer's model. The fast path is used only if it matches the full tokenizer's
    output on a probe text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, pre_tokenizer = (
            self._tokenizer.model,
            self._tokenizer.pre_tokenizer,
        )
        self._spelling = {
            code: pre_tokenizer.pre_tokenize_str(chr(code))[0][0]
            for code in _ACCENTED_LETTERS
            if pre_tokenizer
        }
        self._letters, self._others = _WordTokenCache(
            self._of_letters
        ), _WordTokenCache(self._of_text)
        probe = pa.array([_PROBE_TEXT])
        self.encode = (
            self._by_word
            if self._by_word(probe) == self._by_text(probe)
            else self._by_text
        )

    def _of_text(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _of_letters(self, letters: str) -> bytes:
        return _pack_ids(
            [
                token.id
                for token in self._model.tokenize(letters.translate(self._spelling))
            ]
        )

    def _by_text(self, texts: pa.Array) -> list[bytes]:
        return list(map(self._of_text, texts.to_pylist()))

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        words = Words.of(texts)
        letters, punctuation = pc.extract_regex(
            words.vocabulary, _PLAIN_WORD_PATTERN
        ).flatten()
        letter_ids = self._letters.of_each(pc.utf8_lower(letters.fill_null("")))
        remainder_ids = self._others.of_each(pc.coalesce(punctuation, words.vocabulary))
        ids_by_word = pc.binary_join_element_wise(letter_ids, remainder_ids, b"").take(
            words.codes
        )
        ids_by_text = pa.ListArray.from_arrays(
            np.concatenate(([0], np.cumsum(words.count()))), ids_by_word
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return a cached encoder shared by all tasks in a worker process."""
    return _Encoder(definition)
