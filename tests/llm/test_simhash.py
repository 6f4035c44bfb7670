import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct
from xxhash import xxh64_intdigest

from curbside.llm import simhash
from curbside.llm.components import EDGE_SCHEMA, connected_components
from curbside.llm.frames import workspace
from tests.llm.corpus import (
    apply_random_edits,
    create_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in itertools.combinations(groups, 2):
        if (left ^ right).bit_count() <= 4 and groups[left] is not groups[right]:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    doc_fingerprints = [
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True)
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    i
                    for i, other in doc_fingerprints
                    if i is not None and other in groups[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.fixture(scope="module")
def rows():
    """Return chains of successively edited documents, a near-duplicate cluster, and edge cases."""
    rng = random.Random(1)
    base_texts = [generate_text(rng, 600) for _ in range(5)]
    chains = (
        itertools.accumulate(
            range(20), lambda text, _: apply_random_edits(rng, text, 2), initial=base
        )
        for base in base_texts
    )
    texts = [
        *itertools.chain(*chains),
        *(apply_random_edits(rng, base_texts[0], 1) for _ in range(60)),
        "a",
        "A",
        "a b",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


@pytest.mark.parametrize("tile_size", [2048, 3])
def test_groups_match_brute_force_reference(spark, rows, tile_size):
    actual = simhash.near_duplicate_groups(
        with_clashing_columns(create_df(spark, rows)), tile_size=tile_size
    ).collect()
    expected = reference_groups(rows)
    assert sort_rows(
        (i, fingerprint % 2**64, group) for i, fingerprint, group in actual
    ) == sort_rows(expected)
    assert len({fingerprint for _, fingerprint, _ in expected}) > 2 * len(
        {group for _, _, group in expected}
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_clashing_columns(
        create_df(
            spark, [(7, "a b c d e"), (3, "A b  c\nd e"), *make_edge_case_documents()]
        )
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        -3,
        -4,
        -5,
        -6,
        -6,
        3,
        None,
    ]


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(create_df(spark, [])).collect() == []


@pytest.mark.parametrize("count", [0, 10**6, 10**9, 10**11])
def test_near_duplicate_fingerprints_share_a_blocking_key_at_any_corpus_size(count):
    rng = random.Random(count)
    masks = simhash.block_masks(count, 4)
    differences = (
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)
    )
    assert all(
        any(not difference & mask for mask in masks) for difference in differences
    )
    assert (
        min((mask % 2**64).bit_count() for mask in masks) >= (count // 32).bit_length()
    )


def test_long_chain_across_partitions_forms_one_connected_component(
    spark, with_settings
):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes = random.Random(2).sample(range(-60, 60), 120)
    edges_df = create_df(
        spark,
        [(max(pair), min(pair)) for pair in itertools.pairwise(nodes)] + [(101, 100)],
        EDGE_SCHEMA,
    )
    with workspace(spark) as stage:
        component_counts_df = (
            connected_components(edges_df, stage)
            .groupBy("parent")
            .agg(count_distinct("node"), F.count("*"))
        )
        assert sort_rows(component_counts_df.collect()) == [
            (-60, 119, 119),
            (100, 1, 1),
        ]
