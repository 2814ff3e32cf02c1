"""Turn raw documents into packed training sequences: filter, deduplicate, mix, pack.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back by the
next stage, so losing an executor only requires rerunning its in-flight tasks.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tiffin.llm import settings
from tiffin.llm.curriculum import (
    apply_training_order,
    plan_mix,
    assign_schedules_round_robin,
)
from tiffin.llm.divergence import filter_by_quality
from tiffin.llm.frames import read_table
from tiffin.llm.packing import explode_pieces, pack_documents
from tiffin.llm.popcount_grid import GridConfig
from tiffin.llm.simhash import drop_near_duplicates
from tiffin.llm.tokens import get_vocabulary_path
from tiffin.session import build_session
from tiffin.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or statistical outliers for their language."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, grid=GridConfig(max_distance=3))


def mix_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size, then sort into training order."""
    plan = plan_mix(docs, assign_schedules_round_robin(docs, settings.SOURCE_SCHEDULES))
    return apply_training_order(docs, plan)


def pack(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Pack documents into order-preserving sequences and return each piece with its token IDs."""
    return explode_pieces(
        pack_documents(docs, get_vocabulary_path(settings.PACKING_VOCABULARY))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``input_dir`` and return the final output."""
    docs = read_table(spark, input_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, input_dir))
    return docs


if __name__ == "__main__":
    input_folder, output_folder = sys.argv[1:]
    run(build_session(), input_folder).write.parquet(output_folder)
