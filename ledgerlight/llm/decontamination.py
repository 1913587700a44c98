"""Detect documents that leak benchmark items, even when the passages are reordered.

Documents and items are joined on seeds, which are n-grams of ``min_match`` words. Each candidate
pair is compared by greedy string tiling, which repeatedly marks the longest common word sequences
at any position. A document is contaminated if the tiles cover at least ``min_coverage`` of an
item's words. Boilerplate shared by many items counts towards coverage, but generates no candidate
pairs as long as it is too short to be a leak on its own.

A benchmark that fits in ``broadcast_bytes`` is broadcast to avoid shuffling the corpus. Larger
benchmarks use a shuffle join, which gives the same result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
)

from ledgerlight.llm.corpus import (
    DOC_KEY,
    doc_key,
    to_keyed_rows,
    read_table,
    sanitize_text,
)
from ledgerlight.llm.kernels.arrays import lengths_to_offsets, iter_text_blocks
from ledgerlight.llm.kernels.tiling import (
    find_covered_items,
    build_case_folding_table,
    hash_words,
    index_items,
    extract_seeds,
    select_distinctive_seeds,
)
from ledgerlight.operators.joins import skew_join
from ledgerlight.storage.scratch import Scratch, materialize

_TILE = pa.struct(dict.fromkeys(("item_word", "doc_word", "length"), pa.int64()))
_LEAKS = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "coverage": pa.float64(), "tiles": pa.list_(_TILE)}
    )
)
_LEAKS_TYPE = (
    "array<struct<item_id long, coverage double,"
    " tiles array<struct<item_word long, doc_word long, length long>>>>"
)
_SEED_SELECTION_TYPE = pa.struct(
    {"seeds": pa.list_(pa.int64()), "stock_words": pa.int64()}
)
_BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class TilingRules:
    """Thresholds for the minimum tile length in words and the item coverage that counts as a leak.

    In each Python worker, an item's index uses about ten times the size of its text.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    broadcast_bytes: int = 8 << 20

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "Tiles need at least one word, and a coverage over 0 and up to 1"
            )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: TilingRules = TilingRules()
) -> DataFrame:
    """Add a ``leaks`` array of (``item_id``, ``coverage``, ``tiles``) structs, sorted by item id.

    ``items`` must have ``item_id`` and ``text`` columns. Words are case-insensitive alphanumeric
    sequences, and each tile records its starting word offset in the item and in the document. Null
    or empty texts and items shorter than ``min_match`` words never match. Items are deduplicated,
    duplicate documents each get their leaks, and other columns pass through unchanged.
    """
    row = col("row").withField("leaks", col("leaks"))
    return _rows_with_leaks(docs, items, rules).select(row.alias("row")).select("row.*")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: TilingRules = TilingRules()
) -> DataFrame:
    """Drop documents that leak a benchmark item, keeping only the input columns."""
    return (
        _rows_with_leaks(docs, items, rules).filter(size("leaks") == 0).select("row.*")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that cover at least half of a benchmark item, and report the best match."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    max_coverage = array_max("leaks.coverage")
    best_match = get(
        F.filter("leaks", lambda leak: leak["coverage"] == max_coverage), 0
    )
    return find_leaks(docs.select("doc_id", "text"), items).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        coalesce(max_coverage, lit(0.0)).alias("coverage"),
        coalesce(array_size(best_match["tiles"]), lit(0)).cast("long").alias("n_tiles"),
    )


def _rows_with_leaks(
    docs: DataFrame, items: DataFrame, rules: TilingRules
) -> DataFrame:
    items = items.select(
        col("item_id").cast("long"), sanitize_text().alias("item")
    ).distinct()
    size_bytes = items.select(F.sum(octet_length("item") + 16)).first()[0] or 0
    join_strategy = (
        _find_leaks_by_broadcast
        if size_bytes <= rules.broadcast_bytes
        else _find_leaks_by_shuffle
    )
    return join_strategy(docs, items, rules, build_case_folding_table()).withColumn(
        "leaks", sort_array("leaks")
    )


def _find_leaks_by_broadcast(
    docs: DataFrame, items: DataFrame, rules: TilingRules, folding: np.ndarray
) -> DataFrame:
    item_ids, item_texts = (
        column.combine_chunks() for column in items.toArrow().columns
    )
    index = _build_item_index(item_texts, rules, folding)
    benchmark = docs.sparkSession.sparkContext.broadcast((index, item_ids.to_pylist()))

    @arrow_udf(_LEAKS_TYPE)
    def detect_leaks(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(texts, _BLOCK_BYTES)
        return pa.concat_arrays(
            [_find_batch_leaks(b, *benchmark.value, rules, folding) for b in blocks]
        )

    return docs.select(
        struct("*").alias("row"), detect_leaks(sanitize_text()).alias("leaks")
    )


def _find_leaks_by_shuffle(
    docs: DataFrame, items: DataFrame, rules: TilingRules, folding: np.ndarray
) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_seeds(texts: pa.Array) -> pa.Array:
        seed_arrays = []
        for block in iter_text_blocks(texts, _BLOCK_BYTES):
            hashes, text_indices, _ = extract_seeds(
                *hash_words(block, folding), rules.min_match
            )
            offsets = lengths_to_offsets(
                np.bincount(text_indices, minlength=len(block))
            ).astype(np.int32)
            seed_arrays.append(pa.ListArray.from_arrays(offsets, hashes.view(np.int64)))
        return pa.concat_arrays(seed_arrays)

    @arrow_udf(_LEAKS_TYPE)
    def tile_pairs(
        texts: pa.Array, item_ids: pa.Array, item_texts: pa.Array
    ) -> pa.Array:
        results = []
        for pair in (slice(i, i + 1) for i in range(len(texts))):
            index = _build_item_index(item_texts[pair], rules, folding)
            results.append(
                _find_batch_leaks(
                    texts[pair], index, item_ids[pair].to_pylist(), rules, folding
                )
            )
        return pa.concat_arrays(results)

    unique_docs = docs.select(*doc_key(), sanitize_text().alias("text")).dropDuplicates(
        DOC_KEY
    )
    with Scratch(docs.sparkSession) as scratch:
        item_cols = {
            "number": monotonically_increasing_id(),
            "seeds": compute_seeds("item"),
        }
        items = scratch.keep(items.withColumns(item_cols))
        item_seeds = scratch.keep(_build_join_seeds(items, rules))
        doc_seeds = unique_docs.select(
            *DOC_KEY, compute_seeds("text").alias("seeds")
        ).select(*DOC_KEY, explode(array_distinct("seeds")).alias("seed"))
        seed_matches = skew_join(doc_seeds, item_seeds, ["seed"])
        match_counts = seed_matches.groupBy(
            *DOC_KEY, "number", "words", "stock_words"
        ).count()
        coverage_bound = (col("count") * rules.min_match + col("stock_words")) / col(
            "words"
        )
        candidates = scratch.keep(
            match_counts.filter(coverage_bound >= rules.min_coverage)
        )
        pairs = skew_join(candidates, items.drop("seeds"), ["number"]).join(
            unique_docs, list(DOC_KEY)
        )
        pair_leaks = pairs.select(
            *DOC_KEY, tile_pairs("text", "item_id", "item").alias("leaks")
        )
        all_leaks = flatten(collect_list("leaks")).alias("leaks")
        doc_leaks = materialize(pair_leaks.groupBy(*DOC_KEY).agg(all_leaks))
    joined = to_keyed_rows(docs).join(doc_leaks, list(DOC_KEY), "left")
    return joined.select("row", coalesce("leaks", array()).alias("leaks"))


def _build_join_seeds(items: DataFrame, rules: TilingRules) -> DataFrame:
    """Return each distinctive ``seed`` with its item's ``number``, ``words`` and ``stock_words``."""

    @arrow_udf("seeds array<long>, stock_words long")
    def select_seeds(seeds: pa.Array, frequencies: pa.Array) -> pa.Array:
        selected = []
        for item_seeds, counts in zip(seeds, frequencies, strict=True):
            is_distinctive, num_boilerplate_words = select_distinctive_seeds(
                counts.values.to_numpy(), rules.min_match, rules.min_coverage
            )
            selected.append(
                (item_seeds.values.to_numpy()[is_distinctive], num_boilerplate_words)
            )
        return pa.array(selected, _SEED_SELECTION_TYPE)

    seeds = items.select("number", posexplode("seeds").alias("at", "seed"))
    seed_counts = seeds.groupBy("seed").agg(count("*").alias("uses"))
    ordered_seeds = sort_array(collect_list(struct("at", "seed", "uses"))).alias(
        "rated"
    )
    word_count = (size("rated") + rules.min_match - 1).alias("words")
    return (
        skew_join(seeds, seed_counts, ["seed"])
        .groupBy("number")
        .agg(ordered_seeds)
        .select(
            "number",
            word_count,
            select_seeds("rated.seed", "rated.uses").alias("chosen"),
        )
        .select(
            "number",
            "words",
            "chosen.stock_words",
            explode("chosen.seeds").alias("seed"),
        )
    )


def _build_item_index(
    item_texts: pa.Array, rules: TilingRules, folding: np.ndarray
) -> dict:
    return index_items(
        *hash_words(item_texts, folding), rules.min_match, rules.min_coverage
    )


def _find_batch_leaks(
    texts: pa.Array,
    index: dict,
    item_ids: list,
    rules: TilingRules,
    folding: np.ndarray,
) -> pa.Array:
    leaks = [[] for _ in range(len(texts))]
    hashed_words = hash_words(texts, folding)
    for text_idx, item_idx, *match_details in find_covered_items(
        index, *hashed_words, rules.min_match, rules.min_coverage
    ):
        leaks[text_idx].append((item_ids[item_idx], *match_details))
    return pa.array(leaks, _LEAKS)
