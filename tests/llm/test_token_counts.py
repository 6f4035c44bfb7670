import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from curbside.llm import token_counts, transducer
from tests.llm.corpus import (
    create_df,
    sort_rows,
    make_edge_case_documents,
    with_clashing_columns,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
FRAGMENTS = [
    *"'srelvdtma1!=-<|é中😀² \n\t\r\x00\x1c\x85\xa0́ 　",
    *(
        "ll",
        "re",
        "  ",
        " the",
        "ing",
        "aaa",
        "====",
        "000",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ),
]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def machine():
    return token_counts.load_transducer(TOKENIZER_FILE)


def compute_running_counts(machine, text, chunk_size):
    state_maps = [
        token_counts.state_map(machine, text[start : start + chunk_size])
        for start in range(0, len(text), chunk_size)
    ]
    return token_counts.running_counts(machine, state_maps)


def test_prefix_counts_match_reference_tokenizer_for_any_chunk_size(
    machine, library_count
):
    rng = random.Random(1)
    for _ in range(1500):
        text, chunk_size = "".join(
            rng.choices(FRAGMENTS, k=rng.randint(1, 14))
        ), rng.choice([1, 2, 5, 99])
        expected = [
            library_count(text[: start + chunk_size])
            for start in range(0, len(text), chunk_size)
        ]
        assert compute_running_counts(machine, text, chunk_size) == expected, repr(text)


def test_handles_multiple_unicode_planes_and_transition_table_overflow(
    machine, library_count, monkeypatch
):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 500)
    monkeypatch.setattr(transducer, "MAX_PATHS", 50)
    text = "".join(
        f"a{chr(code_point)}1 "
        for code_point in range(0, 0x32000, 53)
        if not 0xD800 <= code_point < 0xE000
    )
    assert compute_running_counts(machine, text, 1000)[-1] == library_count(text)


def test_chunked_counts_match_full_document_counts(spark, library_count):
    rows = [
        *make_edge_case_documents(),
        (1, "😀a" * 3000),
        (1, "😀a" * 3000),
        (2, "=" * 5000 + " " * 5000),
    ]
    counts_df = token_counts.count_tokens(
        with_clashing_columns(create_df(spark, rows)),
        TOKENIZER_FILE,
        chunk_characters=700,
    )
    expected = [
        (doc_id, len((text or "").encode()), library_count(text or ""))
        for doc_id, text in rows
    ]
    assert sort_rows(counts_df.drop("running_tokens").collect()) == sort_rows(expected)
    assert (
        token_counts.count_tokens(create_df(spark, []), TOKENIZER_FILE).collect() == []
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="can't be compiled"):
        token_counts.load_transducer("word_bpe_49k.json")
