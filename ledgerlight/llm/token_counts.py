"""Count tokens by applying BPE merges in rank order. Map-only, with no shuffle."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, length

from ledgerlight.llm.corpus import read_table, text_bytes, sanitize_text
from ledgerlight.llm.kernels.arrays import iter_text_blocks
from ledgerlight.llm.kernels.bpe import Encoder

COUNTING_VOCABULARY = "word_bpe_49k.json"
CONTEXT_LIMIT = 2048

# Bytes of text to encode per block.
ENCODING_BLOCK_BYTES = 1 << 22


def load_encoder(name: str, folder: str | None = None) -> Encoder:
    """Load a ``tokenizers`` file from ``folder``, defaulting to ``$TOKENIZER_DIR``.

    The file is needed only on the driver; executors receive its merges as arrays.
    """
    path = Path(folder or os.environ["TOKENIZER_DIR"], name)
    return Encoder(json.loads(path.read_text(encoding="utf-8")))


def count_tokens(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the full ``text``, to each row.

    Null or empty text has zero tokens. Duplicate rows are counted separately. An existing
    ``n_tokens`` column is replaced; others pass through.
    """

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = {}
        for texts in batches:
            blocks = iter_text_blocks(texts, ENCODING_BLOCK_BYTES)
            yield pa.array(
                np.concatenate([np.diff(encoder.encode(b, cache)[1]) for b in blocks])
            )

    return docs.withColumn("n_tokens", count_tokens_udf(sanitize_text()))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 2048-token limit."""
    docs = read_table(spark, folder, "documents")
    return count_tokens(docs, load_encoder(COUNTING_VOCABULARY)).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )
