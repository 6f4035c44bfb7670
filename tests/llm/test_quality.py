import math
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from curbside.llm import quality
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"

INVERT_AFTER_FORK_SCRIPT = """
import subprocess

import numpy as np

from curbside.llm import quality

subprocess.run(["true"], preexec_fn=lambda: None)
gram = np.ones((257, 257))
inverse = quality._ridge_inverse(gram, 0.1)
np.testing.assert_allclose(inverse @ (gram + 0.1 * np.eye(257)), np.eye(257), atol=1e-9)
"""


def generate_examples(seed, count):
    """Generate synthetic documents, corrupting those with even IDs in one of three ways."""
    rng = random.Random(seed)
    corruptions = [
        lambda t: t.replace(" ", "### "),
        lambda t: t.upper().replace(" ", "! "),
        lambda t: t[:12] * 30,
    ]
    texts = [generate_text(rng, rng.randint(10, 300)) for _ in range(count)]
    return [
        (doc_id, text if doc_id % 2 else rng.choice(corruptions)(text))
        for doc_id, text in enumerate(texts)
    ]


def compute_statistics(spark, rows):
    stats_rows = (
        create_df(spark, rows)
        .select("doc_id", quality.text_statistics(col("text")))
        .collect()
    )
    return np.array([statistics for _, statistics in sorted(stats_rows)])


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, doc_id % 2) for doc_id in range(300)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, generate_examples(1, 300) + make_edge_case_documents())
    )
    return quality.train(docs_df, create_df(spark, labels, LABELS_SCHEMA))


def test_classifies_held_out_documents(spark, model):
    docs_df = with_clashing_columns(create_df(spark, generate_examples(2, 200)))
    filtered_df = quality.filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert (
        len({row.doc_id for row in filtered_df.collect()} ^ set(range(1, 200, 2))) <= 2
    )


def test_weights_match_closed_form_ridge_solution_on_all_examples(spark, model):
    z = model.features(compute_statistics(spark, generate_examples(1, 300)))
    expected = np.linalg.solve(
        z.T @ z + 0.1 * np.eye(z.shape[1]), z.T @ (np.arange(300) % 2)
    )
    np.testing.assert_allclose(model.weights, expected, atol=1e-8)


def test_ridge_inverse_succeeds_after_fork():
    repo_root = Path(quality.__file__).parents[2]
    subprocess.run(
        [sys.executable, "-c", INVERT_AFTER_FORK_SCRIPT],
        cwd=repo_root,
        check=True,
        timeout=120,
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 4))
    z = quality.FourierFeatures.draw(np.full(4, 2.0), 20_000, seed=1)(points)[:, :-1]
    np.testing.assert_allclose(
        z @ z.T, np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8), atol=0.04
    )


def test_isotonic_fit_matches_min_max_formula():
    means, weights = np.random.default_rng(2).uniform(0.1, 1, (2, 20))
    pooled = {
        (a, b): np.average(means[a : b + 1], weights=weights[a : b + 1])
        for b in range(20)
        for a in range(b + 1)
    }
    expected = [
        max(min(pooled[a, b] for b in range(i, 20)) for a in range(i + 1))
        for i in range(20)
    ]
    np.testing.assert_allclose(quality.isotonic_fit(means, weights), expected)


def test_statistics_are_computed_per_document(spark):
    actual = compute_statistics(
        spark, [(0, "Go Go Go Go\nlonger 1, #"), (1, None), (2, ""), (3, "#")]
    )
    char_ratios = np.array([1, 6, 10, 4, 1, 1]) / 23
    word_stats = (
        math.log(8),
        math.log(24 / 7),
        6 / 7,
        4 / 7,
        6 / 7,
        3 / 7,
        math.log(4.5),
    )
    np.testing.assert_allclose(actual[0], [*char_ratios, *word_stats])
    assert not actual[1:3].any()


def test_edge_case_documents_get_valid_probabilities(spark, model):
    actual = quality.score_quality(
        create_df(spark, make_edge_case_documents()), model
    ).collect()
    assert len(actual) == len(make_edge_case_documents()) and all(
        0 <= row.score <= 1 for row in actual
    )
    assert dict(actual)[-1] == dict(actual)[-2]


def test_model_trained_without_labels_scores_one_half(spark):
    empty_model = quality.train(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert quality.score_quality(
        create_df(spark, [(1, "words")]), empty_model
    ).collect() == [(1, 0.5)]
    assert quality.score_quality(create_df(spark, []), empty_model).collect() == []
