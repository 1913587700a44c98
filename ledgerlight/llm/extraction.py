"""Extract the main text of web pages using templates inferred per host.

Tokens that a host's template emits together occur equally often on every page, so they share an
occurrence vector and form an equivalence class. Frequent classes that are ordered and nested make
up the template, the content between their tokens is data, and the slot with the most prose is the
article. Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003).

Occurrence vectors are aggregated as sums of hashes rather than collected, so every page of a host
contributes, however many partitions they span. Large templates are not collected either: each page
is joined only to the tokens it contains.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    col,
    collect_set,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from ledgerlight.llm.corpus import read_table, sanitize_text
from ledgerlight.llm.kernels.arrays import flatten_bytes, iter_row_blocks
from ledgerlight.llm.kernels.templates import Page, Template
from ledgerlight.operators.joins import skew_join
from ledgerlight.storage.scratch import Scratch, materialize

_OCCURRENCE_COLUMNS = (
    "content",
    "token",
    "path",
    "slot",
    "chars",
    "linked",
    "unmarked",
    "times",
    "position",
)
_BLOCK_BYTES = 1 << 21


def extract_host(url_col: str = "url") -> Column:
    """Return the URL's lowercase host without user info or port, or null if it has no host."""
    pattern = (
        r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return nullif(lower(regexp_extract(url_col, pattern, 1)), lit(""))


def infer_templates(pages_df: DataFrame, min_pages: int = 3) -> DataFrame:
    """Infer templates, returning one row per ``host`` and ``token`` in its frequent classes.

    A class is frequent if it appears on at least ``min_pages`` pages, regardless of the host's
    total page count. Pages that differ only in links and elements marked up as boilerplate are
    duplicates and count once. ``is_structure`` is true only for classes that contain an element.
    A text-only class may be a quotation, a copied article or boilerplate, and is included unless
    the markup already identifies its role.
    """
    with Scratch(pages_df.sparkSession) as scratch:
        token_stats_df = scratch.keep(
            _aggregate_token_stats(_extract_token_occurrences(pages_df))
        )
        frequent_df = token_stats_df.filter(col("pages") >= min_pages)
        return materialize(
            _select_template_tokens(frequent_df, _aggregate_text_stats(token_stats_df))
        )


def extract_main_text(
    pages_df: DataFrame, templates_df: DataFrame, max_row_tokens: int = 256
) -> DataFrame:
    """Add a ``text`` column with each page's article, given ``url`` and ``html`` columns.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Elements marked up as menus, adverts, forms or comments are
    dropped even inside the article. If several slots tie, the first is used.

    A page without a template (a null URL or a host with few pages, for example) is scored on its
    own slots alone. Null or empty pages and pages with no article produce an empty string.
    Duplicate rows are preserved. Other columns pass through, but an existing ``text`` is replaced.

    Templates with at most ``max_row_tokens`` tokens are joined to their host's pages as a single
    row, and larger ones are joined by token. This affects only the query plan, not the result.
    """

    @arrow_udf("string")
    def main_text(html: pa.Array, keys: pa.Array, templates: pa.Array) -> pa.Array:
        texts, current_key, token_lookup = [""] * len(html), None, {}
        for row in np.argsort(keys.fill_null(0).to_numpy()).tolist():
            if (key := keys[row].as_py()) != current_key:
                current_key, token_lookup = key, {
                    t["token"] % 2**64: t for t in templates[row].as_py() or []
                }
            page = Page(html[row].as_py())
            texts[row] = page.main_text(
                Template([token_lookup[t] for t in page.sightings if t in token_lookup])
            )
        return pa.array(texts, pa.string())

    text = main_text(sanitize_text("row.html"), "key", "template")
    joined_df = _with_templates(pages_df, templates_df, max_row_tokens)
    return joined_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article text of each web page, without menus, adverts, comments or markup."""
    pages_df = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages_df, infer_templates(pages_df))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def _with_templates(
    pages_df: DataFrame, templates_df: DataFrame, max_row_tokens: int
) -> DataFrame:
    """Join each page ``row`` to a ``template`` array that includes all its template tokens.

    Rows with the same ``key`` share the same array.
    """
    tokens = collect_set(struct(*templates_df.drop("host").columns)).alias("template")
    token_counts_df = templates_df.groupBy("host").count()
    large_hosts_df = materialize(
        token_counts_df.filter(col("count") > max_row_tokens).select("host")
    )
    small_templates_df = skew_join(templates_df, large_hosts_df, ["host"], "left_anti")
    by_host_df = materialize(small_templates_df.groupBy("host").agg(tokens))

    def join_templates(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        return skew_join(df, lookup_df, [join_key], "left").withColumnRenamed(
            join_key, "key"
        )

    host_keyed_df = pages_df.select(_host_key().alias("host"), struct("*").alias("row"))
    if large_hosts_df.isEmpty():
        return join_templates(host_keyed_df, by_host_df, "host")

    large_host_pages_df = skew_join(
        host_keyed_df, large_hosts_df, ["host"], "left_semi"
    ).select("row.*")
    page_tokens_df = materialize(
        _extract_token_occurrences(large_host_pages_df).select("host", "token", "page")
    )
    by_page_df = (
        skew_join(page_tokens_df, templates_df, ["host", "token"])
        .groupBy("page")
        .agg(tokens)
    )
    page_keyed_df = large_host_pages_df.select(
        _page_key().alias("page"), struct("*").alias("row")
    )
    remaining_df = skew_join(host_keyed_df, large_hosts_df, ["host"], "left_anti")
    return join_templates(remaining_df, by_host_df, "host").unionByName(
        join_templates(page_keyed_df, by_page_df, "page")
    )


def _host_key() -> Column:
    return when(extract_host().isNotNull(), xxhash64(extract_host()))


def _page_key() -> Column:
    return xxhash64(extract_host(), "html")


def _extract_token_occurrences(pages_df: DataFrame) -> DataFrame:
    """Return one row per page and token, with its count (``times``) and first ``position``."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_row_blocks(
                flatten_bytes(batch["html"])[1], _BLOCK_BYTES
            ):
                parsed = (
                    (row, Page(batch["html"][row].as_py())) for row in range(start, end)
                )
                records = [
                    (row, *fields)
                    for row, page in parsed
                    for fields in _iter_occurrence_rows(page)
                ]
                rows, *columns = np.array(records, np.uint64).view(np.int64).T
                key_columns = {
                    name: batch[name].take(rows) for name in ("host", "page")
                }
                yield pa.record_batch(
                    key_columns | dict(zip(_OCCURRENCE_COLUMNS, columns, strict=True))
                )

    html_df = pages_df.select(
        _host_key().alias("host"),
        _page_key().alias("page"),
        sanitize_text("html").alias("html"),
    )
    schema = ", ".join(
        f"{name} long" for name in ("host", "page", *_OCCURRENCE_COLUMNS)
    )
    return html_df.filter(col("host").isNotNull()).mapInArrow(parse_batches, schema)


def _iter_occurrence_rows(page: Page) -> Iterator[tuple[int, ...]]:
    content_hash = page.content()
    for token, stats in page.sightings.items():
        count = len(stats.positions)
        first_position = stats.positions[0]
        yield content_hash, token, stats.path, stats.slot, stats.chars, stats.linked, stats.unmarked, count, first_position


def _aggregate_token_stats(occurrences_df: DataFrame) -> DataFrame:
    """Aggregate token statistics per host, deduplicating pages by ``content``."""
    group_cols = ("host", "token", "path", "slot")
    deduplicated_df = occurrences_df.groupBy(*group_cols, "content").agg(
        *[
            F.max(name).alias(name)
            for name in ("chars", "linked", "unmarked", "times", "position")
        ]
    )
    return deduplicated_df.groupBy(*group_cols).agg(
        F.sum(F.hash("content", "times")).alias("vector"),
        F.count("*").alias("pages"),
        F.sum("times").alias("occurrences"),
        F.sum("position").alias("position"),
        F.max("chars").alias("chars"),
        F.max("linked").alias("linked"),
        F.max("unmarked").cast("boolean").alias("unmarked"),
    )


def _aggregate_text_stats(token_stats_df: DataFrame) -> DataFrame:
    """Sum character counts per element, for its direct text and all its running text (``slot_*``).

    Prose excludes link text and counts each distinct text once, however often the host repeats it.
    """
    chars = col("chars")
    linked = col("linked")
    occurrences = col("occurrences")
    direct_metrics = {"chars": chars * occurrences, "linked": linked * occurrences}
    slot_metrics = {"slot_chars": chars * occurrences, "slot_prose": chars - linked}
    metric_cols = [*direct_metrics, *slot_metrics]

    def build_struct(element_col: str, metrics: dict[str, Column]) -> Column:
        values = [
            metrics.get(name, lit(0).cast("long")).alias(name) for name in metric_cols
        ]
        return struct(col(element_col).alias("token"), *values)

    metric_rows = inline(
        array(build_struct("path", direct_metrics), build_struct("slot", slot_metrics))
    )
    metrics_df = token_stats_df.filter(chars > 0).select("host", metric_rows)
    return metrics_df.groupBy("host", "token").agg(
        *[F.sum(name).alias(name) for name in metric_cols]
    )


def _select_template_tokens(
    frequent_df: DataFrame, text_stats_df: DataFrame
) -> DataFrame:
    """Select frequent tokens whose class contains an element, or that may be boilerplate text."""
    metric_cols = text_stats_df.columns[2:]
    token_cols = ["token", "is_element", "vector", "pages", "occurrences", "position"]
    tokens_df = frequent_df.withColumn("is_element", col("chars") == 0)
    class_window = Window.partitionBy("host", "vector", "pages", "occurrences")
    return (
        tokens_df.select("host", "unmarked", *token_cols)
        .join(text_stats_df, ["host", "token"], "left")
        .fillna(0, metric_cols)
        .withColumn("is_structure", bool_or("is_element").over(class_window))
        .filter(col("is_structure") | col("unmarked"))
        .select("host", *token_cols, "is_structure", *metric_cols)
    )
