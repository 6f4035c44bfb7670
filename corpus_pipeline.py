"""Build shuffled training shards from raw documents.

    python corpus_pipeline.py TABLES OUTPUT

TABLES is a directory containing the `documents` and `benchmark` Parquet tables. Each stage takes a
SparkSession, the previous stage's output, and that directory. All stages but the last return documents.

Stages that pass text to Python workers leave `ARROW_BATCH_CONFIG` set on the session, because their
DataFrames are evaluated lazily, after the stage returns. `run` restores the previous setting.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from curbside.llm import decontamination, language_id, line_dedup, mixing, simhash
from curbside.llm.frames import session_settings, workspace
from curbside.llm.queries import read_table, repeating_weights
from curbside.session import build_session
from curbside.sources.scratch import materialize

# Keep Arrow batches small: sending one to Python holds several copies in memory, all outside the executor heap.
ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the `lang` column."""
    _configure_arrow_batches(spark)
    return language_id.filter_by_language(docs, language_id.train(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines. All documents are retained, even if their text ends up empty or null."""
    return _recompute_n_chars(line_dedup.drop_repeated_lines(docs, threshold=0.8))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Null and blank texts form a single cluster."""
    _configure_arrow_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that are mostly benchmark text. Clean documents are unchanged."""
    _configure_arrow_batches(spark)
    return _recompute_n_chars(
        decontamination.decontaminate(
            docs, read_table(spark, sf_dir, "benchmark"), window=10
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources by weight into shuffled shards, with one row per document segment and none for blank documents."""
    return mixing.plan_mix(docs, repeating_weights, share=1.0, max_epochs=3).texts(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with session_settings(spark, ARROW_BATCH_CONFIG), workspace(
        spark
    ) as materialize_stage:
        for _, stage in filter_stages:
            docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _configure_arrow_batches(spark: SparkSession) -> None:
    for key, value in ARROW_BATCH_CONFIG.items():
        spark.conf.set(key, value)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to shuffled training shards."
    )
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    arguments = parser.parse_args()
    pieces = run(build_session("corpus pipeline"), arguments.tables)
    mixing.write_shards(pieces, arguments.output)
