import os
import re
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from curbside.llm import queries, queries_sql
from tests.comparing import assert_matches_sql, read_rows


@pytest.fixture(scope="module")
def documents(sample_folder):
    return {row["doc_id"]: row for row in read_rows(sample_folder, "documents")}


def test_nearest_vectors_match_reference_sql(spark, sample_folder):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_folder),
        sample_folder,
        queries_sql.NEAREST_VECTORS,
    )


def test_contamination_matches_reference_sql(spark, sample_folder):
    assert_matches_sql(
        queries.contamination(spark, sample_folder),
        sample_folder,
        queries_sql.CONTAMINATION,
    )


def test_held_out_language_accuracy_meets_threshold(spark, sample_folder, documents):
    held_out = queries.languages(spark, sample_folder).filter("held_out").collect()
    assert (
        sum(row.lang_pred == documents[row.doc_id]["lang"] for row in held_out)
        >= 0.95 * len(held_out)
        > 0
    )


def test_held_out_quality_accuracy_meets_threshold(spark, sample_folder):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_folder, "labels")
    }
    scored_rows = queries.quality_scores(spark, sample_folder).collect()
    held_out = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    assert (
        sum(row.predicted == labels[row.doc_id] for row in held_out)
        >= 0.9 * len(held_out)
        > 0
    )


def test_token_lengths_match_reference_tokenizer(spark, sample_folder, documents):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    counts = {
        i: len(tokenizer.encode(row["text"], add_special_tokens=False))
        for i, row in documents.items()
    }
    actual = queries.token_lengths(spark, sample_folder).collect()
    assert {row.doc_id: (row.n_tokens, row.over_limit) for row in actual} == {
        i: (n, n > 512) for i, n in counts.items()
    }


def test_emails_and_ips_are_replaced_and_plain_text_is_unchanged(
    spark, sample_folder, documents
):
    for row in queries.pseudonymized_texts(spark, sample_folder).collect():
        original_text = documents[row.doc_id]["text"]
        assert not any(
            address in row.text
            for address in re.findall(r"\S+@\S+|\d+\.\d+\.\d+\.\d+", original_text)
        )
        assert row.text == original_text or re.search(r"\d", original_text)
