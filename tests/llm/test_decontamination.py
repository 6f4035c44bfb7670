import random
import re

import pytest

from curbside.llm import decontamination
from tests.llm.corpus import (
    create_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_hits(words, items):
    hits, item_ids = set(), set()
    for item_id, item_words, ngram_size in items:
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1):
            if ngram_size and tuple(words[start : start + ngram_size]) in ngrams:
                hits.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    return hits, item_ids


def reference_tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def test_suffix_automaton_matches_brute_force_ngram_search():
    rng = random.Random(1)
    for _ in range(1500):
        texts = [
            rng.choices([b"a", b"b", b"c"], k=rng.randint(1, 9))
            for _ in range(rng.randrange(5))
        ]
        items = [
            (str(index), words, rng.randint(1, len(words)))
            for index, words in enumerate(texts)
        ]
        words = rng.choices([b"a", b"b", b"c", b"x"], [5, 5, 5, 1], k=40)
        spans, item_ids = decontamination.SuffixAutomaton(items).find(words)
        assert (
            {position for span in spans for position in range(*span)},
            item_ids,
        ) == reference_hits(words, items)


@pytest.mark.parametrize("words_per_pass", [250_000, 40])
def test_find_contamination_matches_brute_force_search(spark, words_per_pass):
    rng = random.Random(2)
    items = [
        (9, generate_text(rng, 70, 50)),
        (10, generate_text(rng, 12, 50)),
        (10, "very SAME"),
        (None, "at all"),
    ]
    items += [(11, None), (12, "?!"), (13, items[1][1]), (14, "äöü")]

    def sample_excerpt():
        words = rng.choice(items[:2])[1].upper().split()
        start = rng.randrange(len(words) - 8)
        return ", ".join(words[start : start + rng.randint(8, 25)])

    rows = [
        (n, f"{sample_excerpt()} {generate_text(rng, n % 3, 50)}_{sample_excerpt()}")
        for n in range(80)
    ] + make_edge_case_documents()
    tokenized_items = [
        (item_id, reference_tokenize(text), min(10, len(reference_tokenize(text))))
        for item_id, text in items
    ]
    expected = [
        (
            doc_id,
            len(reference_tokenize(text)),
            len(hits),
            sorted(map(str, item_ids - {None})),
        )
        for doc_id, text in rows
        for hits, item_ids in [
            reference_hits(reference_tokenize(text), tokenized_items)
        ]
    ]
    docs_df = with_clashing_columns(create_df(spark, rows))
    benchmark_df = create_df(spark, items, ITEM_SCHEMA)
    result_df = decontamination.find_contamination(
        docs_df, benchmark_df, words_per_pass=words_per_pass
    ).drop("spans")
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_redacts_spans_and_drops_heavily_contaminated_documents(spark):
    benchmark_df = create_df(
        spark, [(1, "one two three four"), (2, "red green blue")], ITEM_SCHEMA
    )
    texts = [
        "Été: red, One-TWO three! Green blue and so on.",
        "two three four five",
        "one two, then",
        "",
        None,
    ]
    docs_df = with_clashing_columns(create_df(spark, list(enumerate(texts))))
    clean_df = decontamination.decontaminate(docs_df, benchmark_df, item_coverage=0.75)
    assert clean_df.columns == docs_df.columns
    expected = [
        (0, "Été: red, […]! Green blue and so on."),
        (2, texts[2]),
        (3, ""),
        (4, None),
    ]
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == expected
    assert (
        decontamination.find_contamination(clean_df, benchmark_df, item_coverage=0.75)
        .filter("n_hit > 0")
        .isEmpty()
    )


def test_empty_tables(spark):
    empty_df = create_df(spark, [], ITEM_SCHEMA)
    assert decontamination.find_contamination(
        create_df(spark, [(1, "a b")]), empty_df
    ).collect() == [(1, 2, 0, [], [])]
    assert (
        decontamination.decontaminate(
            create_df(spark, []), create_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
