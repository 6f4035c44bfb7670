import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbside.llm import line_dedup
from tests.llm.corpus import (
    apply_random_edits,
    create_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)


def reference_dedup(rows, threshold):
    def tokenize_lines(doc_id, text):
        for line_number, line in enumerate([] if text is None else text.split("\n")):
            yield (doc_id is None, doc_id or 0, line_number), line, set(
                line.lower().encode().split()
            )

    all_lines = [line for row in rows for line in tokenize_lines(*row)]
    for doc_id, text in rows:
        lines = list(tokenize_lines(doc_id, text))
        removed = [
            sort_key[2]
            for sort_key, _, words in lines
            if words
            and any(
                k < sort_key and len(words & w) >= threshold * len(words | w)
                for k, _, w in all_lines
            )
        ]
        deduped_text = "\n".join(
            line for sort_key, line, _ in lines if sort_key[2] not in removed
        )
        yield doc_id, None if text is None else deduped_text, len(lines), removed


@pytest.mark.parametrize(("threshold", "counters"), [("0.8", 1024), ("0.5", 8)])
def test_dedup_matches_brute_force_reference(spark, threshold, counters):
    rng = random.Random(3)
    originals = [
        generate_text(rng, size, 400)
        for size in (1, 2, 4, 5, 9, 10, 20, 45, 62, 66, 70, 130)
        for _ in range(3)
    ]
    lines = [
        apply_random_edits(rng, line, rng.randrange(2 + len(line) // 14), 400)
        for line in originals
        for _ in range(12)
    ]
    lines += [f"{originals[20]} extra{i}" for i in range(60)] + [
        "",
        " ",
        originals[9].upper(),
    ] * 3
    lines += [
        originals[15].replace(" ", separator)
        for separator in ("\t", "\v", "\f", "\r", "  ", "\xa0")
    ]
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::90])) for doc_id in range(90)]
    rows += [
        (doc_id, text) for doc_id, text in make_edge_case_documents() if doc_id != -4
    ] + [(None, lines[0])]

    actual = line_dedup.dedup_lines(
        create_df(spark, rows), threshold=float(threshold), counters=counters
    ).collect()
    assert sort_rows(actual) == sort_rows(reference_dedup(rows, Fraction(threshold)))
    assert 150 < sum(len(row.removed) for row in actual) < len(lines) - 30


def test_lines_at_exact_threshold_match_across_size_bands(spark):
    rows = []
    for size in range(1, 140):
        for num_extra in (size // 4, size // 4 + 1):
            words = [f"w{len(rows)}x{i}" for i in range(size + num_extra)]
            pair = [" ".join(words[:size]), " ".join(words)]
            rows.append((len(rows), "\n".join(pair if size % 3 else reversed(pair))))

    actual = line_dedup.dedup_lines(create_df(spark, rows), threshold=0.8).collect()
    assert {row.doc_id: row.removed for row in actual} == {
        doc_id: [] if doc_id % 2 else [1] for doc_id, _ in rows
    }


def test_near_duplicate_cluster_yields_few_candidate_pairs_and_preserves_columns(
    spark, monkeypatch
):
    original_verify = line_dedup._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    shared_prefix = generate_text(random.Random(5), 40)
    long_text = dict(make_edge_case_documents())[-4]
    rows = [
        (doc_id, f"{shared_prefix} own{doc_id}\nunique{doc_id}")
        for doc_id in range(500)
    ]
    docs_df = with_clashing_columns(
        create_df(spark, [*rows, (500, long_text), (501, long_text + " more")])
    )
    deduped_df = line_dedup.drop_repeated_lines(docs_df, counters=1 << 16)

    assert deduped_df.columns == docs_df.columns
    expected = dict(
        [
            rows[0],
            *((doc_id, f"unique{doc_id}") for doc_id in range(1, 500)),
            (500, long_text),
            (501, ""),
        ]
    )
    assert {row.doc_id: row.text for row in deduped_df.collect()} == expected
    assert sum(pair_counts) < 2 * len(rows)


def test_exact_duplicates_are_filtered_before_word_counting_and_sorting(
    spark, monkeypatch
):
    input_counts = {"_frequency_levels": 0, "_line_sets": 0}

    def make_spy(name, func):
        def spy(lines_df, *args):
            input_counts[name] += lines_df.count()
            return func(lines_df, *args)

        return spy

    for name in input_counts:
        monkeypatch.setattr(line_dedup, name, make_spy(name, getattr(line_dedup, name)))
    rows = [(doc_id, "the same line") for doc_id in range(400)]
    actual = line_dedup.dedup_lines(create_df(spark, rows), counters=64).collect()

    assert {row.doc_id: row.removed for row in actual} == {
        doc_id: [0] if doc_id else [] for doc_id in range(400)
    }
    assert all(0 < count < 40 for count in input_counts.values())


def test_membership_filter_false_positives_do_not_drop_lines(spark, monkeypatch):
    original_filter = line_dedup.membership_filter

    def build_filter_with_false_positives(values, stage):
        might_contain = original_filter(values, stage)
        return lambda value: might_contain(value) | (F.hash(value) % 2 == 0)

    monkeypatch.setattr(
        line_dedup, "membership_filter", build_filter_with_false_positives
    )
    rng = random.Random(6)
    originals = [generate_text(rng, 12) for _ in range(60)]
    lines = (
        originals + [f"{line} more" for line in originals[:40]] + originals[30:50] * 2
    )
    lines += [
        " ".join(reversed(line.split())) for line in originals[45:] + originals[45:55]
    ]
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::50])) for doc_id in range(50)]
    rows += rows[:5]

    actual = line_dedup.dedup_lines(create_df(spark, rows), counters=1 << 16).collect()
    assert sort_rows(actual) == sort_rows(reference_dedup(rows, Fraction("0.8")))


def test_join_entry_packs_into_four_longs_and_round_trips_boundary_values(spark):
    max_int = 2**31 - 1
    rows = [
        (-(2**63), max_int, max_int, -1, max_int, True, -1),
        (2**63 - 1, 0, 1, 0, 0, False, 5),
    ]
    schema = "id long, line int, size long, bitmap long, position int, settled boolean, bucket long"
    entries_df = create_df(spark, rows, schema).select(
        *line_dedup._Entry.columns(col("bucket"), col("settled"))
    )
    x = line_dedup._Entry.of("x")
    unpacked_df = entries_df.alias("x").select(
        x.place.id, x.place.line, x.size, x.bitmap, x.position, x.settled, x.bucket
    )

    assert [dtype for _, dtype in entries_df.dtypes] == ["bigint"] * 4
    assert sort_rows(unpacked_df.collect()) == sort_rows(
        (*row[:-1], row[-1] % 2**32) for row in rows
    )


def test_frequency_table_has_one_level_per_counter(spark):
    lines_df = create_df(
        spark, [([0, 3, 5],), ([8, 3],), ([3, 11],)], "words array<long>"
    )
    assert line_dedup._frequency_levels(lines_df, 8).first().levels == [
        2,
        0,
        0,
        4,
        0,
        0,
        0,
        0,
    ]
    assert line_dedup._frequency_levels(lines_df, 4).first().levels == [2, 0, 0, 4]


def test_frequency_lookup_plan_has_no_subquery_projection_or_python_udf(
    spark, tmp_path, capsys
):
    create_df(
        spark, [(1, 0, [5, 6])], "key long, line int, words array<long>"
    ).write.parquet(str(tmp_path / "lines"))
    lines_df = spark.read.parquet(str(tmp_path / "lines"))
    line_dedup._line_sets(
        lines_df,
        line_dedup._frequency_levels(lines_df, 8),
        line_dedup._JaccardBounds(Fraction(1)),
        8,
    ).explain()
    assert not re.search(
        r"Subquery subquery#\d+, \[id=#\d+\] AS levels|Python|Arrow",
        capsys.readouterr().out,
    )


def test_empty_input_returns_no_rows_and_restores_session_config(spark):
    original_conf = {name: spark.conf.get(name) for name in line_dedup.STEP_SETTINGS}
    assert line_dedup.dedup_lines(create_df(spark, []), counters=8).collect() == []
    assert (
        {name: spark.conf.get(name) for name in original_conf}
        == original_conf
        != line_dedup.STEP_SETTINGS
    )
