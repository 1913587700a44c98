"""An exact edit-distance self-join that avoids comparing all pairs of texts.

If a text is split into k + 1 segments, k edits leave at least one unchanged and near its original
position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Only texts that share such a segment are
compared. When many share one, such as a common first name, it is removed and the remainder is split
again where the texts differ, until each bucket is small or contains only similar texts.

Each text is indexed once as an *anchor*, split at its own segment boundaries. It also probes the
anchors of equal or shorter length, split at their boundaries shifted by the allowed edits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    reverse,
    sequence,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from ledgerlight.operators.joins import skew_join
from ledgerlight.operators.rows import union_all
from ledgerlight.operators.skew import HeavyKeys
from ledgerlight.storage.scratch import Scratch, materialize


def find_similar_texts(
    texts: DataFrame, max_edits: int, bucket_size: int = 16
) -> DataFrame:
    """Find pairs of ``(block, text)`` rows in the same block within edit distance ``max_edits``.

    Returns ``block``, ``text``, ``other_text`` and ``edits``, with one row per pair, including
    self-matches. Buckets with more than ``bucket_size`` anchors are split further; this affects
    only performance, never the result.
    """
    texts = texts.select("block", "text").distinct()
    entries = _bucket_by_length(texts, max_edits)
    matches = [texts.withColumns({"other_text": col("text"), "edits": lit(0)})]
    with Scratch(texts.sparkSession) as scratch:
        while True:
            entries = scratch.keep(_split_buckets_by_segment(entries, max_edits))
            heavy_keys = HeavyKeys(entries, ["bucket"])
            oversized = scratch.keep(
                _find_oversized_buckets(entries, max_edits, bucket_size)
            )
            matches.append(
                _compare_with_anchors(entries, oversized, heavy_keys, max_edits)
            )
            if oversized.isEmpty():
                return materialize(union_all(matches).distinct())
            entries = skew_join(entries, oversized, ["bucket"], heavy=heavy_keys)


def _bucket_by_length(texts: DataFrame, max_edits: int) -> DataFrame:
    """Assign each text to a bucket for every anchor length it could match."""
    length = F.length("text")
    anchor_lengths = sequence(greatest(length - max_edits, lit(0)), length)
    return texts.withColumn("anchor_length", explode(anchor_lengths)).withColumns(
        {
            "bucket": xxhash64("block", "anchor_length"),
            "rest": col("text"),
            "is_anchor": col("anchor_length") == length,
            "varied_start": lit(0),
            "varied_length": col("anchor_length"),
        }
    )


def _find_oversized_buckets(
    entries: DataFrame, max_edits: int, bucket_size: int
) -> DataFrame:
    """Return the buckets to split further, with the character range where their anchors differ."""
    forward = col("rest")
    backward = reverse("rest")
    start = _common_prefix_length(col("forward"))
    length = col("length") - start - _common_prefix_length(col("backward"))
    return (
        entries.filter("is_anchor")
        .groupBy("bucket")
        .agg(
            count("*").alias("anchors"),
            F.min("anchor_length").alias("length"),
            array(F.min(forward), F.max(forward)).alias("forward"),
            array(F.min(backward), F.max(backward)).alias("backward"),
        )
        .filter(col("anchors") > bucket_size)
        .select("bucket", start.alias("varied_start"), length.alias("varied_length"))
        # Anchors that differ in at most max_edits positions all match, so splitting cannot help.
        .filter(col("varied_length") > max_edits)
    )


def _common_prefix_length(min_max: Column) -> Column:
    """Return the common prefix length of the min and max text, and so of all texts between them."""
    matches = zip_with(
        split(min_max[0], ""), split(min_max[1], ""), lambda a, b: a == b
    )
    return greatest(array_position(matches, False) - 1, lit(0)).cast("int")


def _split_buckets_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Emit a row per candidate segment, removing it from ``rest`` and hashing it into the bucket.

    Segment boundaries divide the differing range evenly. Some unchanged segment i has at most
    i edits before it and max_edits - i after it, which bounds its shift from either end.
    """
    segment_shifts = [
        struct(lit(segment).alias("segment"), lit(shift).alias("shift"))
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
    ]
    segment = col("segment")
    shift = col("shift")
    rest = col("rest")
    anchor_length = col("anchor_length")

    def get_boundary(index: Column) -> Column:
        offset = col("varied_length") * index / (max_edits + 1)
        return col("varied_start") + floor(offset).cast("int")

    start = when(segment == 0, 0).otherwise(get_boundary(segment)) + shift
    end = (
        when(segment == max_edits, anchor_length).otherwise(get_boundary(segment + 1))
        + shift
    )
    shift_from_end = F.length(rest) - anchor_length - shift
    return (
        entries.select("*", inline(array(*segment_shifts)))
        .filter(F.abs(shift_from_end) <= max_edits - segment)
        .filter((start >= 0) & (end <= F.length(rest)))
        .select(
            "block",
            "text",
            (anchor_length - (end - start)).alias("anchor_length"),
            xxhash64("bucket", segment, substr(rest, start + 1, end - start)).alias(
                "bucket"
            ),
            concat(left(rest, start), substr(rest, end + 1)).alias("rest"),
            (col("is_anchor") & (shift == 0)).alias("is_anchor"),
        )
    )


def _compare_with_anchors(
    entries: DataFrame, oversized: DataFrame, heavy_keys: HeavyKeys, max_edits: int
) -> DataFrame:
    """Match entries to their bucket's anchors by edit distance, skipping oversized buckets."""
    anchors = entries.filter("is_anchor").select(
        "bucket", col("block").alias("anchor_block"), col("text").alias("anchor")
    )
    anchors = skew_join(anchors, oversized, ["bucket"], "left_anti", heavy_keys)
    # Texts of equal length probe each other, so only one of the two comparisons is needed.
    sorts_after = (F.length("text") > F.length("anchor")) | (
        col("text") > col("anchor")
    )
    edits = levenshtein("text", "anchor", max_edits)
    return (
        skew_join(
            entries.select("bucket", "block", "text"),
            anchors,
            ["bucket"],
            heavy=heavy_keys,
        )
        .filter((col("block") == col("anchor_block")) & sorts_after & (edits >= 0))
        .select(
            "block",
            least("text", "anchor").alias("text"),
            greatest("text", "anchor").alias("other_text"),
            edits.alias("edits"),
        )
    )
