"""Operators that turn raw pages and documents into training data for language models.

Each module defines one operator, which takes DataFrames and parameters, and a query that applies
it to a folder of tables. Spark handles partitioning and shuffling; ``kernels`` contains the array
routines that run inside Spark tasks.
"""

import sys

from pyspark import cloudpickle

from ledgerlight.llm.decontamination import benchmark_overlap
from ledgerlight.llm.extraction import page_main_text
from ledgerlight.llm.near_duplicates import simhash_groups
from ledgerlight.llm.neighbours import embedding_neighbours
from ledgerlight.llm.packing import packed_pieces
from ledgerlight.llm.quality import quality_scores
from ledgerlight.llm.repeats import repeated_passages
from ledgerlight.llm.sharding import shard_placement
from ledgerlight.llm.token_counts import document_token_counts

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "page_main_text",
    "simhash_groups",
    "shard_placement",
    "packed_pieces",
    "quality_scores",
    "repeated_passages",
    "embedding_neighbours",
    "benchmark_overlap",
    "document_token_counts",
]
