"""Exact substring deduplication using suffix arrays and longest previous factors.

A suffix starts a repeat if it shares a ``min_length``-byte prefix with an earlier suffix. A single
suffix array would be many times the size of the corpus, so it is built in buckets:

1. Group consecutive suffixes with the same anchor into a segment. Suffixes with a common prefix of
   ``min_length`` bytes have the same anchor, so bucketing by anchor co-locates all matches.
2. Count the anchors, shuffling only hashes, and discard buckets with a single segment.
3. Deduplicate identical segments into one variant that records the first and last occurrence, so
   at most two copies are processed however many exist.
4. Fetch the bytes of each variant and sort each bucket's suffixes. The nearest smaller positions
   in that order give the longest previous factors.
5. Split buckets that are too large for one task (e.g. from a passage shared by many texts) using
   longer anchors. The longest anchor is the whole string, which leaves one segment per bucket.

Based on Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time" (2008), and Lee et
al., "Deduplicating Training Data Makes Language Models Better" (2022).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    first,
    inline,
    lag,
    lead,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from ledgerlight.llm.corpus import (
    DOC_KEY,
    doc_key,
    to_keyed_rows,
    read_table,
    text_bytes,
)
from ledgerlight.llm.kernels.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    iter_row_blocks,
    run_offsets,
    rebatch_by_key,
)
from ledgerlight.llm.kernels.suffixes import segment_by_anchor, find_repeated_ranges
from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.skew import get_shuffle_partitions
from ledgerlight.session import session_setting
from ledgerlight.storage.scratch import Scratch, materialize

MIN_LENGTH = 400
# Buckets with more distinct segments than this are split. Affects the plan, not the results.
BUCKET_SIZE = 256

# Identical segments share an anchor and a content digest, which together form a 128-bit key.
_VARIANT_KEY = ("anchor", "digest")
_POSITION_KEY = (*DOC_KEY, "start")
_SEGMENT_TYPES = {"start": "int", "size": "int", "anchor": "long", "digest": "long"}
# The repeated byte range in a segment's first occurrence, and in each later occurrence.
_RANGE_COLUMNS = ("first_from", "first_to", "later_from", "later_to")
_TEXT_BLOCK_BYTES = 1 << 20
_SORT_BLOCK_SUFFIXES = 1 << 12
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    keep_first: bool = True,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Add ``spans`` (repeated byte ranges) and ``kept`` (the remaining bytes) to each row.

    A byte is removed if it is in a substring of ``min_length`` UTF-8 bytes that also starts
    earlier, either in a document with a smaller id (nulls last) or in the same document. If
    ``keep_first`` is false, every occurrence is removed. Substrings never cross documents, may
    overlap, and are matched against the original input. Spans are maximal, end-exclusive byte
    ranges. They can split a multi-byte character, so decode ``kept`` leniently.

    Null, empty and short texts have no spans. Duplicate rows share the same position, so they count
    as repeats of each other only if ``keep_first`` is false. Existing ``spans`` and ``kept``
    columns are replaced; others pass through.
    """

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans, texts.to_pylist(), spans.to_pylist()), pa.binary()
        )

    repeated_spans = _find_repeated_spans(docs, min_length, keep_first, bucket_size)
    spans = coalesce("spans", array())
    row = col("row").withField("spans", spans)
    row = row.withField("kept", remove_spans_udf(text_bytes("row.text"), spans))
    joined = to_keyed_rows(docs).join(repeated_spans, list(DOC_KEY), "left")
    return joined.select(row.alias("row")).select("row.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of repeated 400-byte substrings and summarize the result per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = length(text_bytes()).cast("long")
    return remove_repeats(docs, keep_first=False).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _find_repeated_spans(
    docs: DataFrame, min_length: int, keep_first: bool, bucket_size: int
) -> DataFrame:
    """Return the document key and ``spans`` for each document that contains repeats."""
    if min_length < 1:
        raise ValueError("A repeat must be at least one byte long")
    spark = docs.sparkSession
    texts = docs.select(*doc_key(), text_bytes().alias("text"))
    anchor_widths = max(min_length // 3, 1), min_length - min_length // 12, min_length
    # Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
    with Scratch(spark) as scratch, session_setting(
        spark, _SHUFFLE_CLEANUP_SETTING, "true"
    ):

        def find_ranges(variants: DataFrame, longer_widths: Sequence[int]) -> DataFrame:
            """Compute ``_RANGE_COLUMNS`` per variant, recursively splitting oversized buckets."""
            if not longer_widths:
                return scratch.keep(
                    _find_variant_ranges(variants, min_length, keep_first)
                )
            variants = scratch.keep(variants)
            hot_anchors = scratch.keep(_find_frequent_anchors(variants, bucket_size))
            if hot_anchors.isEmpty():
                return find_ranges(variants, ())
            cold_ranges = _find_variant_ranges(
                variants.join(hot_anchors, "anchor", "anti"), min_length, keep_first
            )
            hot_variants = variants.join(hot_anchors, "anchor", "semi")
            parts = scratch.keep(
                _split_variants(hot_variants, min_length, longer_widths[0])
            )
            part_ranges = find_ranges(
                _deduplicate_segments(parts, first("bytes").alias("bytes")),
                longer_widths[1:],
            )
            hot_ranges = _merge_part_ranges(skew_join(parts, part_ranges, _VARIANT_KEY))
            return scratch.keep(cold_ranges.unionByName(hot_ranges))

        segments = scratch.keep(_explode_segments(texts, min_length, anchor_widths[0]))
        shared_anchors = scratch.keep(_find_frequent_anchors(segments, 1))
        candidates = scratch.keep(
            skew_join(segments, shared_anchors, ["anchor"], "left_semi")
        )
        scratch.free(segments, shared_anchors)
        position = struct(*_POSITION_KEY)
        candidates = candidates.withColumns(
            {"first": position, "last": position, "copies": lit(1)}
        )
        variant_ranges = find_ranges(
            _with_bytes(_deduplicate_segments(candidates), texts), anchor_widths[1:]
        )
        return materialize(
            _merge_spans(skew_join(candidates, variant_ranges, _VARIANT_KEY))
        )


def _explode_segments(
    texts: DataFrame, min_length: int, anchor_width: int, with_bytes: bool = False
) -> DataFrame:
    """Explode each ``text`` into one row per segment, dropping the ``text`` column."""
    column_types = _SEGMENT_TYPES | ({"bytes": "binary"} if with_bytes else {})

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start_row, end_row in iter_row_blocks(
                flatten_bytes(batch["text"])[1], _TEXT_BLOCK_BYTES
            ):
                data, offsets = flatten_bytes(batch["text"][start_row:end_row])
                starts, suffix_counts, anchors = segment_by_anchor(
                    data, offsets, min_length, anchor_width
                )
                text_idx = np.searchsorted(offsets, starts, "right") - 1
                sizes = suffix_counts + min_length - 1
                slices = map(slice, starts.tolist(), (starts + sizes).tolist())
                segment_bytes = list(map(data.data.__getitem__, slices))
                segment_columns = [
                    (starts - offsets[text_idx]).astype(np.int32),
                    sizes.astype(np.int32),
                    anchors,
                    np.fromiter(
                        map(xxhash.xxh3_64_intdigest, segment_bytes), np.uint64
                    ).view(np.int64),
                    pa.array(segment_bytes if with_bytes else [], pa.binary()),
                ]
                passthrough = batch.drop_columns("text").take(start_row + text_idx)
                names = [*passthrough.column_names, *column_types]
                yield pa.record_batch(
                    dict(zip(names, [*passthrough.columns, *segment_columns]))
                )

    placeholders = {name: lit(None).cast(dtype) for name, dtype in column_types.items()}
    return texts.mapInArrow(
        segment_batches, texts.drop("text").withColumns(placeholders).schema
    )


def _find_frequent_anchors(segments: DataFrame, threshold: int) -> DataFrame:
    return (
        segments.groupBy("anchor")
        .count()
        .filter(col("count") > threshold)
        .select("anchor")
    )


def _deduplicate_segments(segments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate identical segments into one variant with its first and last position and count."""
    position_aggs = F.min("first").alias("first"), F.max("last").alias("last")
    return segments.groupBy(*_VARIANT_KEY, "size").agg(
        *position_aggs, F.sum("copies").alias("copies"), *extra_aggs
    )


def _with_bytes(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each variant's ``bytes``, extracted from the text containing its first occurrence."""

    @arrow_udf("array<binary>")
    def slice_texts_udf(texts: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
        rows = zip(
            texts.to_pylist(), starts.to_pylist(), sizes.to_pylist(), strict=True
        )
        slices = (
            [text[start : start + size] for start, size in zip(*extents)]
            for text, *extents in rows
        )
        return pa.array(slices, pa.list_(pa.binary()))

    grouped = variants.groupBy(*[col("first")[key].alias(key) for key in DOC_KEY])
    variants_by_doc = grouped.agg(
        collect_list(struct(*variants.columns)).alias("variant")
    )
    return (
        texts.dropDuplicates(DOC_KEY)
        .join(variants_by_doc, list(DOC_KEY))
        .select(
            "variant",
            slice_texts_udf("text", "variant.first.start", "variant.size").alias(
                "bytes"
            ),
        )
        .select(inline(arrays_zip("variant", "bytes")))
        .select("variant.*", "bytes")
    )


def _find_variant_ranges(
    variants: DataFrame, min_length: int, keep_first: bool
) -> DataFrame:
    """Find each variant's repeated ranges using suffix arrays over batches of complete buckets."""

    def compute_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, ["anchor"]):
            result = table.select([*_VARIANT_KEY, "first"])
            for name, values in zip(
                _RANGE_COLUMNS,
                _compute_bucket_ranges(table, min_length, keep_first),
                strict=True,
            ):
                result = result.append_column(name, pa.array(values))
            yield from result.to_batches()

    projected = variants.select(*_VARIANT_KEY, "first", "last", "copies", "bytes")
    partitioned = projected.repartition(
        get_shuffle_partitions(variants.sparkSession), "anchor"
    )
    output_template = projected.select(*_VARIANT_KEY, "first").withColumns(
        dict.fromkeys(_RANGE_COLUMNS, lit(0))
    )
    ranges = partitioned.sortWithinPartitions("anchor").mapInArrow(
        compute_ranges, output_template.schema.toNullable()
    )
    return ranges.withColumnRenamed("first", "original")


def _compute_bucket_ranges(
    variants: pa.Table, min_length: int, keep_first: bool
) -> np.ndarray:
    """Compute the four ``_RANGE_COLUMNS`` for variants sorted by anchor.

    Each variant is added to the suffix array once, or twice if it has multiple occurrences.
    """
    occurrence_mask = np.column_stack(
        [np.ones(len(variants), bool), variants["copies"].to_numpy() > 1]
    )
    variant_idx, is_later = np.nonzero(occurrence_mask)
    positions = [
        [field.to_numpy() for field in variants[name].flatten()]
        for name in ("first", "last")
    ]
    ranks = np.argsort(np.lexsort(np.array(positions)[is_later, ::-1, variant_idx].T))

    data, offsets = flatten_bytes(variants["bytes"].combine_chunks().take(variant_idx))
    bucket_offsets = run_offsets(variants["anchor"].to_numpy()[variant_idx])
    suffix_offsets = lengths_to_offsets(np.diff(offsets) - min_length + 1)[
        bucket_offsets
    ]
    ranges = np.zeros((2, 2, len(variants)), np.int32)
    for start_bucket, end_bucket in iter_row_blocks(
        suffix_offsets, _SORT_BLOCK_SUFFIXES
    ):
        start = bucket_offsets[start_bucket]
        end = bucket_offsets[end_bucket]
        block_ranges = find_repeated_ranges(
            data, offsets[start : end + 1], ranks[start:end], min_length, keep_first
        )
        ranges[is_later[start:end], :, variant_idx[start:end]] = np.column_stack(
            block_ranges
        )
    return ranges.reshape(len(_RANGE_COLUMNS), -1)


def _split_variants(
    variants: DataFrame, min_length: int, anchor_width: int
) -> DataFrame:
    """Split each variant into segments using a longer anchor, recording the parent in ``whole``."""
    parent = struct(*_VARIANT_KEY, "size", col("first").alias("original")).alias(
        "whole"
    )
    texts = variants.select(
        parent, "first", "last", "copies", col("bytes").alias("text")
    )
    shifted_positions = {
        name: col(name).withField("start", col(f"{name}.start") + col("start"))
        for name in ("first", "last")
    }
    return _explode_segments(
        texts, min_length, anchor_width, with_bytes=True
    ).withColumns(shifted_positions)


def _merge_part_ranges(part_ranges: DataFrame) -> DataFrame:
    """Merge the ranges of split segments into their parent variant's ``_RANGE_COLUMNS``."""
    begin, end = _covered_range()
    return (
        part_ranges.select(
            "whole.*", begin.alias("begin"), when(end > begin, end).alias("end")
        )
        .groupBy(*_VARIANT_KEY, "original", col("size").alias("later_to"))
        .agg(
            F.min(when(col("end").isNotNull(), col("begin"))).alias("first_from"),
            F.max("end").alias("first_to"),
            lit(0).alias("later_from"),
        )
    )


def _covered_range() -> list[Column]:
    """Return the repeat's start and end text offsets for a segment with ``_RANGE_COLUMNS``."""
    is_first = col("first") == col("original")
    return [
        col("start")
        + when(is_first, col(f"first_{bound}")).otherwise(col(f"later_{bound}"))
        for bound in ("from", "to")
    ]


def _merge_spans(segment_ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent segment ranges within each document."""
    ranges = segment_ranges.select(*DOC_KEY, *_covered_range()).toDF(
        *DOC_KEY, "start", "end"
    )
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    is_span_start = coalesce(col("start") > lag("end").over(doc_window), lit(True))
    is_span_end = coalesce(col("end") < lead("start").over(doc_window), lit(True))
    boundaries = (
        ranges.filter(col("end") > col("start"))
        .distinct()
        .withColumns(
            {
                "start": when(is_span_start, col("start")),
                "end": when(is_span_end, col("end")),
            }
        )
        .groupBy(*DOC_KEY)
        .agg(
            *[
                sort_array(collect_list(bound)).alias(bound)
                for bound in ("start", "end")
            ]
        )
    )
    return boundaries.select(*DOC_KEY, arrays_zip("start", "end").alias("spans"))


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    keep_starts = [0, *(span["end"] for span in spans)]
    keep_ends = [span["start"] for span in spans]
    return b"".join(
        text[a:b] for a, b in zip(keep_starts, [*keep_ends, len(text)], strict=True)
    )
