"""Word-level language identification with backoff to character n-grams (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary
word is scored by the mean log frequency of its known 4-grams, backing off to 3-grams and so on down to
unigrams. The predicted language is the one with the highest total score over the text's words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from curbside.llm.frames import (
    map_batches,
    evaluate_once,
    pack_rows,
    unpack_rows,
    workspace,
)
from curbside.llm.text_arrays import (
    as_bytes,
    character_table,
    code_points,
    map_texts,
    positions_to_text_indices,
    release_memory,
    runs,
    batch_slices,
    span_hasher,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# An n-gram's order is its length in characters. Whole-word features use this sentinel instead.
WORD_ORDER = 0
# Smoothing: a feature unseen in a language gets this fraction of the lowest frequency the model could store.
UNSEEN_SHARE = 0.2

_SPACE = ord(" ")
_COUNTS_SCHEMA = "lang string, order int, feature long, n long"
_PREDICTION_TYPE = pa.struct([("lang", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageModel:
    """Feature hashes and log frequency matrices (one row per language), keyed by n-gram order."""

    languages: tuple[str, ...]
    features: dict[int, pd.Index]
    log_frequencies: dict[int, np.ndarray]


def train(
    docs_df: DataFrame,
    *,
    max_order: int = 4,
    min_frequency: float = 1e-6,
    max_cells: int = 8_000_000,
) -> LanguageModel:
    """Train a model on the word and n-gram counts of every `text` with a non-null `lang`. Rows are not deduplicated.

    The model keeps features with a relative frequency of at least `min_frequency` within their language
    and order. It stores at most `max_cells` frequencies, preferring the most frequent features, so its
    size is bounded regardless of corpus size. Out-of-vocabulary words are scored by backoff.
    """
    labelled_df = docs_df.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), as_bytes(col("text"))
    )
    partial_counts_df = map_batches(
        labelled_df, partial(_count_features, max_order=max_order), _COUNTS_SCHEMA
    )
    with workspace(docs_df.sparkSession) as stage:
        counts_df = stage(
            partial_counts_df.groupBy("lang", "order", "feature").agg(
                F.sum("n").alias("n")
            )
        )
        totals_df = stage(
            counts_df.groupBy("lang", "order").agg(F.sum("n").alias("total"))
        )
        totals = totals_df.limit(MAX_LANGUAGES * (max_order + 1) + 1).collect()
        languages = tuple(sorted({row.lang for row in totals}))
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        frequencies_df = counts_df.join(
            broadcast(totals_df), ["lang", "order"]
        ).withColumn("share", col("n") / col("total"))
        candidates_df = frequencies_df.where(col("share") >= min_frequency).select(
            "share", "order", "feature", "lang"
        )
        top_features_df = candidates_df.orderBy(
            desc("share"), "order", "feature", "lang"
        ).limit(max_cells // max(len(languages), 1))
        feature_table = top_features_df.toArrow()

    features, log_frequencies = {}, {}
    for order in range(max_order + 1):
        rows = feature_table.filter(pc.field("order") == order)
        feature_ids, hashes = pd.factorize(rows["feature"].to_numpy())
        frequency_floor = max(
            min_frequency,
            1 / max((row.total for row in totals if row.order == order), default=1),
        )
        matrix = np.full(
            (len(languages), len(hashes)),
            np.log(UNSEEN_SHARE * frequency_floor),
            np.float32,
        )
        matrix[
            pd.Index(languages).get_indexer(rows["lang"].to_numpy()), feature_ids
        ] = np.log(rows["share"].to_numpy())
        features[order], log_frequencies[order] = pd.Index(hashes), matrix
    return LanguageModel(languages, features, log_frequencies)


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Return a struct with the most likely `lang` for the whole text and a `score` from 0 to 1.

    Ties go to the first language by name. The score is the predicted language's posterior, with n words
    weighted as sqrt(n) observations because words in a text aren't independent. Returns `und` with
    score 0 if the text is null or has no letters, or if the model has no languages.
    """
    broadcast_model = spark.sparkContext.broadcast(model)
    return map_texts(
        lambda texts: _predict(broadcast_model.value, texts), _PREDICTION_TYPE, text
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's `doc_id` with the `lang_pred` and `score` from `predict_language`."""
    predictions_df = docs_df.select(
        "doc_id",
        evaluate_once(predict_language(docs_df.sparkSession, model, col("text"))).alias(
            "found"
        ),
    )
    return predictions_df.select(
        "doc_id", col("found.lang").alias("lang_pred"), "found.score"
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    *,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents predicted as one of `languages` (default: all in the model) with a score of at least `min_score`."""
    predictions_df = pack_rows(
        docs_df,
        evaluate_once(predict_language(docs_df.sparkSession, model, col("text"))).alias(
            "found"
        ),
    )
    allowed_langs = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    return unpack_rows(
        predictions_df.where(
            col("found.lang").isin(allowed_langs) & (col("found.score") >= min_score)
        )
    )


class _TokenizedTexts:
    """A batch of texts tokenized into lowercase words of letters and marks. Each distinct word is processed once."""

    def __init__(self, texts: list[bytes]):
        codes, text_starts = code_points(texts)
        self.has_letter = np.logical_or.reduceat(
            character_table(r"\p{L}")[codes], text_starts
        )
        normalized_codes = _case_folding_table()[codes]
        starts, ends = runs(normalized_codes != _SPACE)
        self._hash = span_hasher(normalized_codes)
        self.text_of = positions_to_text_indices(starts, text_starts)
        self.word_of, self.hashes = pd.factorize(self._hash(starts, ends))
        representative_indices = np.empty(len(self.hashes), np.int64)
        representative_indices[self.word_of] = np.arange(len(starts))
        self._starts = starts[representative_indices]
        self._ends = ends[representative_indices]

    def ngrams(self, word_ids: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word id and hash of each n-gram of the given distinct words, space-padded except for unigrams."""
        padding = int(order > 1)
        starts = self._starts[word_ids] - padding
        counts = np.maximum(self._ends[word_ids] + padding - starts - order + 1, 0)
        positions = np.repeat(
            starts - (np.cumsum(counts) - counts), counts
        ) + np.arange(counts.sum())
        return np.repeat(word_ids, counts), self._hash(positions, positions + order)


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    is_word_char = character_table(r"[\p{L}\p{M}]")
    table = np.full(len(is_word_char), _SPACE, np.uint32)
    table[is_word_char] = np.fromiter(
        (ord(chr(code).lower()[0]) for code in np.flatnonzero(is_word_char)), np.uint32
    )
    return table


def _count_features(
    batches: Iterator[pa.RecordBatch], max_order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, all_texts = batch.columns
        lengths = pc.binary_length(all_texts)
        for lang in langs.unique():
            row_indices = np.flatnonzero(pc.equal(langs, lang))
            for batch_slice in batch_slices(lengths.take(row_indices)):
                texts = [
                    all_texts[i].as_py() for i in row_indices[batch_slice].tolist()
                ]
                for order, features, counts in _feature_counts(
                    _TokenizedTexts(texts), max_order
                ):
                    key_columns = [
                        pa.repeat(value, len(features))
                        for value in (lang, pa.scalar(order, pa.int32()))
                    ]
                    yield pa.record_batch(
                        [*key_columns, features, counts],
                        names=["lang", "order", "feature", "n"],
                    )
        release_memory()


def _feature_counts(
    tokens: _TokenizedTexts, max_order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    word_counts = np.bincount(tokens.word_of)
    yield WORD_ORDER, tokens.hashes, word_counts
    for order in range(1, max_order + 1):
        word_ids, hashes = tokens.ngrams(np.arange(len(word_counts)), order)
        feature_ids, unique_hashes = pd.factorize(hashes)
        yield order, unique_hashes, np.bincount(
            feature_ids, word_counts[word_ids]
        ).astype(np.int64)


def _predict(model: LanguageModel, texts: list[bytes]) -> list[tuple[str, float]]:
    if not model.languages:
        return [(UNDETERMINED, 0.0)] * len(texts)
    tokens = _TokenizedTexts(texts)
    known_features = list(_iter_known_features(model, tokens))
    features_per_word = np.maximum(
        sum(
            np.bincount(word_ids, minlength=len(tokens.hashes))
            for _, word_ids, _ in known_features
        ),
        1,
    )

    def compute_log_likelihoods(lang_index: int) -> np.ndarray:
        word_score_sums = sum(
            np.bincount(
                word_ids,
                model.log_frequencies[order][lang_index, feature_ids],
                len(tokens.hashes),
            )
            for order, word_ids, feature_ids in known_features
        )
        return np.bincount(
            tokens.text_of,
            (word_score_sums / features_per_word)[tokens.word_of],
            len(texts),
        )

    log_likelihoods = np.stack(
        [
            compute_log_likelihoods(lang_index)
            for lang_index in range(len(model.languages))
        ]
    )
    words_per_text = np.maximum(np.bincount(tokens.text_of, minlength=len(texts)), 1)
    scores = 1 / np.exp(
        (log_likelihoods - log_likelihoods.max(axis=0)) / np.sqrt(words_per_text)
    ).sum(axis=0)
    return [
        (model.languages[best_index], score) if has_letter else (UNDETERMINED, 0.0)
        for best_index, score, has_letter in zip(
            log_likelihoods.argmax(axis=0),
            scores.tolist(),
            tokens.has_letter,
            strict=True,
        )
    ]


def _iter_known_features(
    model: LanguageModel, tokens: _TokenizedTexts
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each backoff order with the ids of the words scored at it and their features' column indices in the model."""
    is_unscored = np.ones(len(tokens.hashes), bool)
    for order in (WORD_ORDER, *range(max(model.features), 0, -1)):
        unscored_ids = np.flatnonzero(is_unscored)
        word_ids, hashes = (
            (unscored_ids, tokens.hashes)
            if order == WORD_ORDER
            else tokens.ngrams(unscored_ids, order)
        )
        feature_ids = model.features[order].get_indexer(hashes)
        is_known = feature_ids >= 0
        is_unscored[word_ids[is_known]] = False
        yield order, word_ids[is_known], feature_ids[is_known]
