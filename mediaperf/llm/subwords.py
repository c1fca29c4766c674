"""Subword tokenization with a public byte-level BPE tokenizer, encoding each distinct word once per batch."""

from __future__ import annotations

import base64
import json
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer

from mediaperf.llm.arrays import (
    to_binary_column,
    split_batches_by_bytes,
    lengths_to_bounds,
    flatten_bytes,
)
from mediaperf.llm.corpus import broadcast_with_code

BATCH_BYTES = 2**24
_WORDS_PER_CALL, _LONG_WORD_BYTES = 64, 64

# Bytes that never start a whitespace character in UTF-8: printable ASCII and most lead bytes.
_STARTS_WORD = np.zeros(256, bool)
_STARTS_WORD[0x21:0x7F] = _STARTS_WORD[0xC3:0xE1] = _STARTS_WORD[0xE4:] = True

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class SubwordEncoder(ABC):
    """Serializable encoder for a vocabulary of ``n_ids`` subwords, initialized lazily on the executors."""

    n_ids: int

    def encode(self, texts: pa.Array, id_dtype: np.dtype) -> pa.Array:
        """Return each text's token ids as packed ``id_dtype`` values, equivalent to tokenizing the whole text."""
        data, text_bounds = flatten_bytes(texts)
        word_bounds = _word_bounds(data, text_bounds)
        words = to_binary_column(data, word_bounds).dictionary_encode()
        ids, id_bounds = flatten_bytes(
            self._encode_words(words.dictionary, id_dtype).take(words.indices)
        )
        return to_binary_column(
            ids, id_bounds[np.searchsorted(word_bounds, text_bounds)]
        )

    def _encode_words(self, words: pa.Array, id_dtype: np.dtype) -> pa.Array:
        """Encode words as joined phrases to reduce tokenizer calls, then split the ids per word by byte offset."""
        data, bounds = flatten_bytes(words)
        starts, lengths = bounds[:-1], np.diff(bounds)
        joins_previous = (
            (lengths > 1)
            & (data[starts] == ord(" "))
            & _STARTS_WORD[data.take(starts + 1, mode="clip")]
        )
        joins_previous &= np.maximum(lengths, np.roll(lengths, 1)) <= _LONG_WORD_BYTES
        joins_previous[::_WORDS_PER_CALL] = False
        phrases = (
            to_binary_column(data, np.append(starts[~joins_previous], len(data)))
            .cast(pa.string())
            .to_pylist()
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._encode_phrase, phrases)), np.int64
        )
        return to_binary_column(
            ids.astype(id_dtype),
            np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds),
        )

    @abstractmethod
    def _encode_phrase(self, phrase: str) -> list[int]: ...

    @property
    @abstractmethod
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by token id."""


class JsonEncoder(SubwordEncoder):
    """Encoder backed by a ``tokenizers`` JSON file. Special token strings are encoded as ordinary text."""

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text("utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        splits_at_words = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        alters_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
        if (
            not splits_at_words
            or alters_text
            or not all(token["special"] for token in added_tokens)
        ):
            raise ValueError(
                "The tokenizer must be a plain byte-level BPE, which never merges across words."
            )
        self.n_ids = 1 + max(
            [
                *config["model"]["vocab"].values(),
                *(token["id"] for token in added_tokens),
            ]
        )

    def _encode_phrase(self, phrase: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([phrase], add_special_tokens=False)[
            0
        ].ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.array(
            [
                len(self._tokenizer.id_to_token(token_id) or "")
                for token_id in range(self.n_ids)
            ]
        )


class RankEncoder(SubwordEncoder):
    """Faster encoder backed by a ``tiktoken`` rank file. Words of thousands of characters are encoded in chunks."""

    def __init__(self, path: str | Path):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.n_ids = 1 + max(self._ranks.values())

    def _encode_phrase(self, phrase: str) -> list[int]:
        ids = []
        chunk_size = _WORDS_PER_CALL * _LONG_WORD_BYTES
        for start in range(0, len(phrase), chunk_size):
            ids += self._encoding.encode_ordinary(phrase[start : start + chunk_size])
        return ids

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.bincount(
            list(self._ranks.values()), list(map(len, self._ranks))
        ).astype(np.int64)


def tokenizer_file(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` under ``$TOKENIZER_DIR``."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def load_encoder(path: str | None, default_name: str) -> SubwordEncoder:
    resolved_path = tokenizer_file(path, default_name)
    return (
        RankEncoder(resolved_path)
        if resolved_path.suffix == ".tiktoken"
        else JsonEncoder(resolved_path)
    )


def with_subword_ids(
    df: DataFrame,
    encoder: SubwordEncoder,
    id_dtype: np.dtype,
    preprocess: Callable[[pa.Array], pa.Array] | None = None,
) -> DataFrame:
    """Replace the ``text`` column with ``ids``, its subword ids as packed ``id_dtype`` values.

    ``text`` must not contain nulls. If given, ``preprocess`` transforms the texts before encoding.
    """
    broadcast_encoder = broadcast_with_code(df.sparkSession, encoder)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            texts = preprocess(batch["text"]) if preprocess else batch["text"]
            yield batch.drop_columns("text").append_column(
                "ids", broadcast_encoder.value.encode(texts, id_dtype)
            )

    return df.mapInArrow(
        encode_batches,
        StructType([*df.drop("text").schema, StructField("ids", BinaryType())]),
    )


def _word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return word boundary offsets, splitting before each space that precedes a word, as the tokenizer always does."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = _STARTS_WORD[data[1:][spaces]]
    is_boundary[text_bounds - 1] = False
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
