"""Predefined reports over the corpus tables. Each takes a Spark session and a data directory.

The directory contains `documents`, `labels`, `benchmark`, `pages` and `embeddings` as Parquet.
"""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lower, lpad, sha2, size

from curbside.llm import (
    decontamination,
    language_id,
    line_dedup,
    mixing,
    pseudonyms,
    quality,
    simhash,
    token_counts,
    top_k,
    url_filter,
)
from curbside.llm.frames import in_fold
from curbside.llm.url_filter import UrlRule

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

PSEUDONYM_KEY_SETTING = "spark.curbside.pseudonyms.secret"
# Placeholder for demo runs. This key is public, so pseudonyms derived from it provide no privacy.
DEMO_KEY = "trial key"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeating_weights(sources: list[mixing.Source]) -> mixing.Weights:
    """Assign weights to `sources` in order, cycling through `SOURCE_WEIGHTS`."""
    return dict(zip(sources, itertools.cycle(SOURCE_WEIGHTS)))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and near-duplicate group (Hamming distance up to 4)."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity with an earlier line reaches 0.8 from each document."""
    deduplicated = line_dedup.dedup_lines(
        read_table(spark, data_dir, "documents"), threshold=0.8
    )
    return deduplicated.withColumn("n_removed", size("removed"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by `URL_RULES`, falling back to a host reputation based on junk page counts."""
    pages = read_table(spark, data_dir, "pages")
    reputation = url_filter.fit_reputation(
        pages.select("url", url_filter.is_junk_page(col("html")).alias("bad"))
    )
    return url_filter.classify_urls(pages, reputation, URL_RULES)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(col("doc_id"), 2, folds=4)
    predictions = language_id.identify_languages(
        docs, language_id.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(col("doc_id"), 1, folds=3)
    model = quality.train(
        docs.filter(~held_out), read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix weighted by `repeating_weights`."""
    return mixing.plan_mix(
        read_table(spark, data_dir, "documents"),
        repeating_weights,
        share=1.0,
        max_epochs=3,
    ).taken()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for every 100th embedding, quantized in steps of 1/1024."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(col("embedding"), 1024).alias("vector")
    )
    return top_k.top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a digest of the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the personal data in each document, using the key configured in `PSEUDONYM_KEY_SETTING`."""
    return pseudonyms.pseudonymize(
        read_table(spark, data_dir, "documents"),
        spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY),
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens using `TOKENIZER_FILE`, and flag documents over `TOKEN_LIMIT`."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), TOKENIZER_FILE
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
