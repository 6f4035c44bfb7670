import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from curbside.llm import mixing
from tests.llm.corpus import (
    create_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"big": 1, "middle": 3, "tiny": 5, None: 2, "absent": 9}
SETTINGS = {"block_words": 64, "blocks_per_shard": 200}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["big"] * 400 + ["middle"] * 300 + ["tiny"] * 3 + ["unwanted"] * 5
    docs = [
        (doc_id, f" {generate_text(rng, rng.randint(1, 200))}\n", source)
        for doc_id, source in enumerate(sources)
    ]
    return docs + [(*row, None) for row in make_edge_case_documents()]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mixing.plan_mix(
        with_clashing_columns(create_df(spark, rows, DOCUMENT_SCHEMA)),
        WEIGHTS,
        **SETTINGS,
    )


def test_each_source_meets_target_and_samples_documents_evenly(rows, mix):
    actual = mix.taken().collect()
    docs_by_source = defaultdict(list)
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        (i, len((t or "").encode().split())) for i, t, _ in rows
    )
    for row in actual:
        docs_by_source[row.source].append(row)
    for docs in docs_by_source.values():
        epochs = docs[0].target // docs[0].source_size
        assert sum(doc.taken for doc in docs) == round(docs[0].target)
        assert all(
            epochs * doc.size <= doc.taken <= min(epochs + 1, 3) * doc.size
            for doc in docs
        )
    targets = {source: docs[0].target for source, docs in docs_by_source.items()}
    assert (targets["tiny"], targets["unwanted"]) == (
        3 * docs_by_source["tiny"][0].source_size,
        0,
    )
    assert targets["middle"] == pytest.approx(3 * targets["big"])
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in actual))


def test_shards_contain_original_document_text_once_per_epoch(
    spark, rows, mix, tmp_path
):
    mixing.write_shards(
        mix.texts(with_clashing_columns(create_df(spark, rows, DOCUMENT_SCHEMA))),
        str(tmp_path / "shards"),
    )
    shards = [
        pq.ParquetFile(file).read().to_pylist()
        for file in tmp_path.glob("shards/*/*.parquet")
    ]
    assert len(shards) == mix.shards > 5
    assert np.ptp([shard[-1]["position"] for shard in shards]) <= 1

    segments_by_doc_epoch = defaultdict(list)
    for shard in shards:
        assert shard == sorted(
            shard, key=lambda segment: (segment["position"], segment["offset"])
        )
        assert {"big", "middle", None} <= {
            segment["source"] for segment in shard[: len(shard) // 2]
        }
        for segment in shard:
            assert len(segment["text"].encode().split()) == segment["words"]
            segments_by_doc_epoch[segment["doc_id"], segment["epoch"]].append(
                (segment["first_word"], segment["text"])
            )
    for doc_id, text, source in rows:
        if source in ("middle", "tiny"):
            assert (
                "".join(
                    segment_text
                    for _, segment_text in sorted(segments_by_doc_epoch[doc_id, 0])
                )
                == text
            )


def test_mix_is_independent_of_row_order(spark, rows, mix):
    reordered_mix = mixing.plan_mix(
        create_df(spark, rows[::-1], DOCUMENT_SCHEMA).repartition(5),
        WEIGHTS,
        **SETTINGS,
    )
    assert sort_rows(reordered_mix.pieces.collect()) == sort_rows(mix.pieces.collect())


def test_empty_corpus_produces_empty_mix(spark):
    docs_df = create_df(spark, [], DOCUMENT_SCHEMA)
    empty_mix = mixing.plan_mix(docs_df, WEIGHTS)
    assert empty_mix.taken().collect() == empty_mix.texts(docs_df).collect() == []


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    targets = mixing.compute_capped_targets(
        {"a": 10, "b": 90, "c": 900, "d": 0},
        dict(a=5, b=1, c=1, d=1),
        Fraction(1000),
        3,
    )
    assert targets == {"a": 30, "b": 270, "c": 700, "d": 0}


def test_shard_allocation_assigns_each_block_once():
    allocation = mixing.ShardAllocation(
        np.array([1005, 0, 7, 3000]),
        np.array([2500, 0, 21, 1234]),
        block_words=10,
        shards=13,
        seed=3,
    )
    draws = np.vstack([allocation.draws(shard) for shard in range(13)])
    assert max(Counter(map(tuple, draws[:, :3])).values()) == 1
    assert np.bincount(draws[:, 0], draws[:, 3]).tolist() == [2500, 0, 21, 1234]


@pytest.mark.parametrize("scale", [10, 10**9])
def test_draws_match_hypergeometric_mean_and_variance(scale):
    rng = np.random.default_rng(1)
    counts = np.array([6, 3, 1]) * scale
    sample_size = 4 * scale
    draws = np.array(
        [mixing.draw_without_replacement(rng, counts, sample_size) for _ in range(400)]
    )
    variance = (
        sample_size * 0.6 * 0.4 * (counts.sum() - sample_size) / (counts.sum() - 1)
    )
    assert (draws.sum(axis=1) == sample_size).all()
    assert abs(draws[:, 0].mean() - 0.6 * sample_size) < 4 * (variance / 400) ** 0.5
    assert draws[:, 0].var() == pytest.approx(variance, rel=0.25)
