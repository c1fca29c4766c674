"""Phrase-level deduplication with Aho-Corasick automata.

1. Candidate passages are shuffled into shards (see ``passages``) and compared word for word.
   This yields a set of repeated phrases, each with the position of an earlier occurrence.
2. The phrases are partitioned by the document blocks that contain them and compiled into automata.
3. Every document is streamed through the automata of its block, which locate each occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaperf.functions.binding import let
from mediaperf.llm.arrays import (
    to_binary_column,
    flatten_bytes,
    chunk_by_size,
    expand_ranges,
    find_run_bounds,
)
from mediaperf.llm.blocks import Blocks, partition_into_blocks, cogroup_blocks
from mediaperf.llm.corpus import (
    IDENTITY_COLUMNS,
    WORD,
    checkpoint_and_free_shuffle,
    rewrite_texts,
    sanitize_text,
)
from mediaperf.llm.passages import (
    SPANS_SCHEMA,
    SPANS_TYPE,
    SlidingWindowSpec,
    find_candidate_passages,
    remove_spans,
    map_shards,
    word_bounds,
)
from mediaperf.operators.joins import lookup_join

_POSITION_COLUMNS = ("rank", "text_hash", "start")
_PHRASE_SCHEMA = "block long, phrase binary, rank long, text_hash long, start long, is_confirmed boolean"

# A trie uses roughly 100 times as much memory as the phrases it stores.
_AUTOMATON_BYTES = 2**20


def remove_repeated_phrases(
    docs: DataFrame,
    window_words: int = 20,
    block_bytes: int = 2**20,
    shard_bytes: int = 2**21,
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier in the corpus.

    "Earlier" means in a document with a smaller ``doc_id``, or at a smaller offset in the same document.
    Windows are matched against the original input, so the first occurrence of a phrase is always kept.
    ``block_bytes`` and ``shard_bytes`` limit memory per task and do not affect the result.

    Returns one row per input row with ``doc_id``, the identity columns, ``n_words``, the removed ``spans`` as
    word offsets, and ``text``, the remaining words joined by single spaces. Nothing is removed from null,
    empty or short text. Duplicate rows count as one document and are not deduplicated against each other;
    different texts with the same id are ordered by hash.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    normalized_text = F.ltrim(
        F.regexp_replace(F.concat(sanitize_text(), F.lit(" ")), r"[\t-\r]\s*| \s+", " ")
    )
    blocks = partition_into_blocks(docs, normalized_text.cast("binary"), block_bytes)
    phrases = _find_repeated_phrases(blocks, window_words, shard_bytes)
    schema = f"doc_id long, rank long, text_hash long, n_words long, spans {SPANS_SCHEMA}, text string"
    return cogroup_blocks(blocks, phrases, _remove_later_occurrences, schema)


def without_repeated_phrases(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Drop the words that ``remove_repeated_phrases`` removes, preserving all input rows and columns.

    Each word is removed with its leading whitespace, so the remaining text keeps its lines and paragraphs.
    ``n_chars`` is recomputed, and null text stays null.
    """

    def build_deduplicated_text(tokens: Column) -> Column:
        removed_indices = F.flatten(
            F.transform(
                "spans", lambda span: F.sequence(span["start"], span["end"] - 1)
            )
        )
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(tokens) - 1), removed_indices.cast("array<int>")
        )
        return F.array_join(F.transform(kept_indices, lambda index: tokens[index]), "")

    removed_spans = (
        remove_repeated_phrases(docs, window_words)
        .filter(F.size("spans") > 0)
        .select(*IDENTITY_COLUMNS, "spans")
    )
    words_with_whitespace = F.regexp_extract_all(
        sanitize_text("row.text"), F.lit(rf"\s*+{WORD}|\s++"), 0
    )
    return rewrite_texts(
        docs, removed_spans, let(words_with_whitespace, build_deduplicated_text)
    )


def _find_repeated_phrases(blocks: Blocks, width: int, shard_bytes: int) -> DataFrame:
    """Return phrases covering all repeats in each ``block``, each with the position of an earlier occurrence."""
    passages = find_candidate_passages(
        blocks, SlidingWindowSpec(width, of_words=True, recur_within_documents=True)
    )
    phrases = checkpoint_and_free_shuffle(
        map_shards(
            passages,
            lambda shard: _confirm_repeats(shard, width),
            _PHRASE_SCHEMA,
            shard_bytes,
        )
    )

    position = F.struct(*_POSITION_COLUMNS)
    unconfirmed = phrases.filter("NOT is_confirmed")
    first_occurrences = (
        unconfirmed.groupBy("phrase")
        .agg(F.min(position).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    cross_shard_repeats = lookup_join(unconfirmed, first_occurrences, "phrase").filter(
        F.col("first") < position
    )
    return (
        phrases.filter("is_confirmed")
        .drop("is_confirmed")
        .union(cross_shard_repeats.select("block", "phrase", "first.*"))
    )


def _confirm_repeats(shard: pa.Table, width: int) -> pa.Table:
    """Return the phrases repeated within a shard, plus unconfirmed candidates that may occur in other shards."""
    data, passage_bounds = flatten_bytes(shard["text"])
    word_offsets = word_bounds(data)
    passage_word_bounds = np.searchsorted(word_offsets, passage_bounds)
    n_windows = np.diff(passage_word_bounds) - width + 1
    window_starts = expand_ranges(passage_word_bounds[:-1], n_windows)
    passage_ids = np.repeat(np.arange(len(shard)), n_windows)

    word_ids = (
        to_binary_column(data, word_offsets).dictionary_encode().indices.to_numpy()
    )
    ngrams = to_binary_column(
        sliding_window_view(word_ids, width)[window_starts].ravel(),
        np.arange(len(window_starts) + 1) * width,
    )
    phrase_ids = ngrams.dictionary_encode().indices.to_numpy()
    # Ids are assigned in order of first appearance, and passages with the same ``home`` key arrive in corpus order.
    first_indices = find_run_bounds(np.maximum.accumulate(phrase_ids))[:-1][phrase_ids]

    positions = {
        name: shard[name].to_numpy()[passage_ids] for name in _POSITION_COLUMNS
    }
    positions["start"] += word_offsets[window_starts] - passage_bounds[passage_ids]
    is_repeat = np.logical_or.reduce(
        [values != values[first_indices] for values in positions.values()]
    )
    repeats = np.flatnonzero(is_repeat)
    unconfirmed = np.flatnonzero(
        (first_indices == np.arange(len(window_starts)))
        & shard["is_split"].to_numpy()[passage_ids]
    )
    selected = np.concatenate(
        [repeats[_covering_window_mask(window_starts[repeats], width)], unconfirmed]
    )

    starts = word_offsets[window_starts[selected]]
    ends = word_offsets[window_starts[selected] + width]
    return pa.table(
        {
            "block": shard["block"].take(passage_ids[selected]),
            "phrase": pa.array(
                [data[start:end].tobytes() for start, end in zip(starts, ends)],
                pa.binary(),
            ),
            **{
                name: values[first_indices[selected]]
                for name, values in positions.items()
            },
            "is_confirmed": is_repeat[selected],
        }
    )


def _covering_window_mask(window_starts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask selecting the fewest windows from each consecutive run that still cover the same words."""
    run_bounds = find_run_bounds(window_starts - np.arange(len(window_starts)))
    mask = (
        np.arange(len(window_starts)) - np.repeat(run_bounds[:-1], np.diff(run_bounds))
    ) % width == 0
    mask[run_bounds[1:] - 1] = True
    return mask


def _build_automata(phrases: pa.Table) -> Iterator[ahocorasick.Automaton]:
    """Yield byte-level automata that map each phrase to its length and earliest known position."""
    first_positions: dict[bytes, tuple[int, ...]] = {}
    for phrase, position in zip(
        phrases["phrase"].to_pylist(),
        zip(*(phrases[name].to_pylist() for name in _POSITION_COLUMNS)),
    ):
        first_positions[phrase] = min(position, first_positions.get(phrase, position))
    entries = list(first_positions.items())
    for chunk in chunk_by_size(
        np.array([len(phrase) for phrase in first_positions], np.int64),
        _AUTOMATON_BYTES,
    ):
        automaton = ahocorasick.Automaton()
        for phrase, position in entries[chunk]:
            automaton.add_word(" " + phrase.decode("latin-1"), (len(phrase), position))
        automaton.make_automaton()
        yield automaton


def _remove_later_occurrences(docs: pa.Table, phrases: pa.Table) -> pa.Table:
    texts = docs["text"].to_pylist()
    doc_keys = list(zip(docs["rank"].to_pylist(), docs["text_hash"].to_pylist()))
    spans_by_doc: list[list[tuple[int, int]]] = [[] for _ in texts]
    for automaton in _build_automata(phrases):
        for text, (rank, text_hash), spans in zip(texts, doc_keys, spans_by_doc):
            for end, (length, first_position) in automaton.iter(
                " " + text.decode("latin-1")
            ):
                if (rank, text_hash, end - length) > first_position:
                    spans.append((end - length, end))

    deduplicated_texts, removed_spans = zip(*map(remove_spans, texts, spans_by_doc))
    return pa.table(
        {
            **{name: docs[name] for name in ("doc_id", *IDENTITY_COLUMNS)},
            "n_words": pa.array([text.count(b" ") for text in texts], pa.int64()),
            "spans": pa.array(
                [
                    list(_to_word_spans(text, spans))
                    for text, spans in zip(texts, removed_spans)
                ],
                SPANS_TYPE,
            ),
            "text": pa.array([text[:-1] for text in deduplicated_texts], pa.string()),
        }
    )


def _to_word_spans(
    text: bytes, byte_spans: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    offset = n_words = 0
    for start, end in byte_spans:
        first_word = n_words + text.count(b" ", offset, start)
        offset = end
        n_words = first_word + text.count(b" ", start, end)
        yield first_word, n_words
