"""Detect documents that contain a benchmark item, even if it is reordered or fragmented.

A *seed* is an n-gram of ``min_match`` tokens. Documents and items are joined on their seeds, pairs with
too few seeds to reach the threshold are pruned, and the rest are verified by tiling (``string_tiling``).
Boilerplate shared by many items would pair each of them with every document that contains it. So an item's
most frequent seeds are excluded from the join and assumed to match, as long as they cannot reach the
threshold alone. A verbatim passage counts regardless of coverage, so n-grams of ``min_passage`` tokens are
also seeds. These are never excluded, and a single match makes a pair a candidate for tiling.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mediaperf.llm.arrays import (
    split_batches_by_bytes,
    flatten_bytes,
    ngram_hashes,
    approximate_word_hashes,
)
from mediaperf.llm.corpus import (
    IDENTITY_COLUMNS,
    doc_id,
    nest_with_identity,
    identity_columns,
    sanitize_text,
)
from mediaperf.llm.string_tiling import Tile, greedy_tiles
from mediaperf.operators.joins import lookup_join, prepare_join_table
from mediaperf.session import materialize

# Document seeds are prefiltered with a bitmap of the item seeds. It takes 8 MB regardless of benchmark size.
_BITMAP_BITS = 26
_BATCH_BYTES = 2**19

# Map non-alphanumeric ASCII bytes to spaces. The regex does the same for non-ASCII separators.
_TOKEN_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"

_TILES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in Tile._fields]))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    min_passage: int = 13,
) -> DataFrame:
    """Find (document, item) pairs where the document contains a large fraction or a long passage of the item.

    Tiles must cover ``min_coverage`` of the item's tokens, or one tile must span at least ``min_passage`` tokens.
    Tokens are lowercased alphanumeric runs, so matching ignores case, punctuation and whitespace.
    A tile is a run of ``min_match`` or more tokens common to both texts; tiles never overlap.

    Returns ``doc_id``, the identity columns, ``item_id``, ``item_tokens``, ``tiles``, ``covered_tokens``
    and ``coverage``. Null texts and texts with fewer than ``min_match`` tokens never match. Null
    ids are preserved, and duplicate rows in either table count once.
    """
    if min_match < 1 or min_passage < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "Choose min_match >= 1, min_passage >= 1 and 0 < min_coverage <= 1."
        )
    min_passage = max(min_passage, min_match)
    sanitized_items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), sanitize_text().alias("text")
    )
    items = sanitized_items.distinct().withColumn("item", F.unhex(F.md5("text")))
    item_texts = items.select("item", "text").distinct()
    join_seeds = _select_join_seeds(
        materialize(_extract_item_seeds(item_texts, min_match)), min_match, min_coverage
    )
    passage_seeds = (
        _extract_item_seeds(item_texts, min_passage)
        .drop("position")
        .withColumn("is_passage", F.lit(True))
    )
    item_seeds = prepare_join_table(
        join_seeds.unionByName(passage_seeds.distinct(), allowMissingColumns=True)
    )
    texts = docs.select(doc_id(), *identity_columns(), sanitize_text().alias("text"))

    document_seeds = _extract_document_seeds(
        texts, _build_seed_bitmap(item_seeds.stored), [min_match, min_passage]
    )
    max_covered_tokens = F.max("granted_tokens") + F.sum("n_seeds") * min_match
    candidates = (
        document_seeds.join(item_seeds.rows, "seed")
        .groupBy(*IDENTITY_COLUMNS, "item", "item_tokens")
        .agg(
            max_covered_tokens.alias("most_covered"),
            F.bool_or("is_passage").alias("has_passage"),
        )
        .filter(
            (F.col("most_covered") / F.col("item_tokens") >= min_coverage)
            | F.col("has_passage")
        )
        .drop("most_covered", "has_passage")
    )
    pairs = lookup_join(texts, prepare_join_table(candidates).rows, IDENTITY_COLUMNS)
    pairs = lookup_join(
        pairs,
        prepare_join_table(items.withColumnRenamed("text", "item_text")).rows,
        "item",
    )

    tiles_type = "array<struct<item_start: long, doc_start: long, length: long>>"
    schema = f"doc_id long, rank long, text_hash long, item_id long, item_tokens long, tiles {tiles_type}"
    return (
        pairs.mapInArrow(lambda batches: _compute_tiles(batches, min_match), schema)
        .withColumn(
            "covered_tokens",
            F.expr("aggregate(tiles.length, 0L, (total, length) -> total + length)"),
        )
        .withColumn("coverage", F.col("covered_tokens") / F.col("item_tokens"))
        .filter(
            (F.col("coverage") >= min_coverage)
            | (F.array_max("tiles.length") >= min_passage)
        )
        .distinct()
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    min_passage: int = 13,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all input columns."""
    contaminated_keys = find_contamination(
        docs, benchmark, min_match, min_coverage, min_passage
    ).select(*IDENTITY_COLUMNS)
    return lookup_join(
        nest_with_identity(docs),
        prepare_join_table(contaminated_keys).rows,
        IDENTITY_COLUMNS,
        "left_anti",
    ).select("row.*")


def _normalize_and_join(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a buffer of lowercased, space-delimited tokens, with a space after each text, and the text offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    data, bounds = flatten_bytes(
        pc.binary_join_element_wise(normalized.cast(pa.string()), "", " ")
    )
    return data.tobytes().translate(_TOKEN_BYTES), bounds


def _hash_seeds(
    texts: pa.Array, seed_lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every seed of the given lengths, and the token count of each row."""
    joined, bounds = _normalize_and_join(texts)
    data = np.frombuffer(joined, np.uint8)
    token_bounds = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
    starts = token_bounds[::2]
    ends = token_bounds[1::2]
    n_tokens = np.diff(np.searchsorted(starts, bounds))
    token_rows = np.repeat(np.arange(len(texts)), n_tokens)
    token_hashes = approximate_word_hashes(data, starts, ends)
    seed_rows = []
    seeds = []
    for length in seed_lengths:
        hashes = ngram_hashes(
            token_hashes, range(length), max(len(token_rows) - length + 1, 0)
        )
        within_text = token_rows[: len(hashes)] == token_rows[length - 1 :]
        seed_rows.append(token_rows[: len(hashes)][within_text])
        seeds.append(hashes[within_text])
    return np.concatenate(seed_rows), np.concatenate(seeds), n_tokens


def _extract_item_seeds(items: DataFrame, seed_length: int) -> DataFrame:
    def extract_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            seed_rows, seeds, n_tokens = _hash_seeds(batch["text"], [seed_length])
            seed_columns = {
                "position": np.arange(len(seed_rows))
                - np.searchsorted(seed_rows, seed_rows),
                "seed": seeds.view(np.int64),
            }
            yield pa.record_batch(
                {
                    "item": batch["item"].take(seed_rows),
                    "item_tokens": n_tokens[seed_rows],
                    **seed_columns,
                }
            )

    return items.mapInArrow(
        extract_seeds, "item binary, item_tokens long, position long, seed long"
    )


def _select_join_seeds(
    seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select the seeds to join on, with per-item counts and an upper bound on the tokens covered by excluded seeds."""
    seeds = lookup_join(
        seeds, seeds.groupBy("seed").agg(F.count("*").alias("n_uses")), "seed"
    )
    frequency_window = Window.partitionBy("item").orderBy(F.desc("n_uses"), "position")
    new_tokens = F.least(
        F.abs(F.col("position") - F.lag("position").over(frequency_window)),
        F.lit(min_match),
    )
    is_excluded = (F.col("n_uses") > 1) & (
        F.col("so_far") / F.col("item_tokens") < min_coverage
    )
    assumed_covered_tokens = F.max(
        F.when(is_excluded, F.col("so_far")).otherwise(0)
    ).over(Window.partitionBy("item"))
    return (
        seeds.withColumn("new_tokens", new_tokens)
        .withColumn("so_far", F.sum("new_tokens").over(frequency_window))
        .withColumn("granted_tokens", assumed_covered_tokens)
        .filter(~is_excluded)
        .groupBy("item", "item_tokens", "granted_tokens", "seed")
        .agg(F.count("*").alias("n_seeds"))
    )


def _build_seed_bitmap(item_seeds: DataFrame) -> np.ndarray:
    slots = item_seeds.select(
        F.shiftrightunsigned("seed", 64 - _BITMAP_BITS).alias("slot")
    )
    bits = F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits")
    bitmap_words = (
        slots.groupBy(F.expr("slot div 64").alias("word")).agg(bits).toArrow()
    )
    bitmap = np.zeros(2**_BITMAP_BITS // 64, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap


def _extract_document_seeds(
    texts: DataFrame, bitmap: np.ndarray, seed_lengths: Sequence[int]
) -> DataFrame:
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def extract_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            seed_rows, seeds, _ = _hash_seeds(batch["text"], seed_lengths)
            slots = (seeds >> np.uint64(64 - _BITMAP_BITS)).view(np.int64)
            hit_indices = np.flatnonzero(
                broadcast_bitmap.value[slots >> 6] >> (slots & 63) & 1
            )
            seed_rows, seeds = np.unique(
                [seed_rows[hit_indices], seeds[hit_indices].view(np.int64)], axis=1
            )
            yield batch.select(IDENTITY_COLUMNS).take(seed_rows).append_column(
                "seed", pa.array(seeds)
            )

    return texts.drop("doc_id").mapInArrow(
        extract_seeds, "rank long, text_hash long, seed long"
    )


def _compute_tiles(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    def tokenize(texts: pa.Array) -> Iterator[list[bytes]]:
        joined, bounds = _normalize_and_join(texts)
        return (joined[start:end].split() for start, end in zip(bounds, bounds[1:]))

    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        tiles = []
        for item_tokens, doc_tokens in zip(
            tokenize(batch["item_text"]), tokenize(batch["text"])
        ):
            token_to_id = {
                token: token_id for token_id, token in enumerate(item_tokens, 1)
            }
            item_token_ids, doc_token_ids = (
                np.array([token_to_id.get(token, 0) for token in tokens], np.int64)
                for tokens in (item_tokens, doc_tokens)
            )
            tiles.append(greedy_tiles(item_token_ids, doc_token_ids, min_match))
        pairs = batch.select(["doc_id", *IDENTITY_COLUMNS, "item_id", "item_tokens"])
        yield pairs.append_column("tiles", pa.array(tiles, _TILES_TYPE))
