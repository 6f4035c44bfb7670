import ipaddress
import itertools
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from curbside.llm import pseudonyms
from tests.llm.corpus import (
    create_df,
    sort_rows,
    make_edge_case_documents,
    with_clashing_columns,
)

# The key and all PII values in this file are synthetic test data.
KEY = "test key"
PII_EXAMPLES = {
    "Jo.Doe+7@mail3.example.com": "email",
    'token = "00ff00ff00ff00ffABCDEF0123456789"': "secret",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "667-01-0001": "ssn",
    "2024-02-29": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
    "192.0.2.255": "ip",
    "+1 (212) 555-0100": "phone",
    "212.555.0100": "phone",
    "+44 20 7946 0000": "phone",
}
NON_PII_TEXT = "4111111111111112 2023-02-29 13/13/2020 666-12-3456 256.1.1.1 1.2.3.4.5 v1.2.3.4 a@b 123 3.14159265358979"


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def replaced(spark):
    docs_df = create_df(
        spark,
        [
            (doc_id, f"É {value}, and ({value}).")
            for doc_id, value in enumerate(PII_EXAMPLES)
        ],
    )
    actual = sorted(pseudonyms.pseudonymize(docs_df, KEY).collect())
    assert [(row.n_replaced, row.kinds) for row in actual] == [
        (2, [kind] * 2) for kind in PII_EXAMPLES.values()
    ]
    return {
        value: re.fullmatch(r"É (.*), and \(\1\)\.", row.text)[1]
        for value, row in zip(PII_EXAMPLES, actual, strict=True)
    }


def test_pseudonyms_are_different_valid_values_in_same_format(replaced):
    for value, pseudonym in replaced.items():
        assert pseudonym != value
        assert (
            ipaddress.IPv4Address(pseudonym)
            if PII_EXAMPLES[value] == "ip"
            else shape(pseudonym) == shape(value)
        )
        if PII_EXAMPLES[value] == "card":
            assert (
                sum(
                    sum(divmod(int(d) * (1 + i % 2), 10))
                    for i, d in enumerate(extract_digits(pseudonym)[::-1])
                )
                % 10
                == 0
            )
    assert replaced["Jo.Doe+7@mail3.example.com"].endswith(".com")


def test_pseudonyms_are_consistent_across_formats(replaced):
    assert (
        extract_digits(replaced["4111 1111 1111 1111"]) == replaced["4111111111111111"]
    )
    assert extract_digits(replaced["+1 (212) 555-0100"]) == "1" + extract_digits(
        replaced["212.555.0100"]
    )
    date_formats = {
        "2024-02-29": "%Y-%m-%d",
        "02/29/2024": "%m/%d/%Y",
        "29.02.2024": "%d.%m.%Y",
    }
    assert (
        len(
            {
                datetime.strptime(replaced[value], date_format)
                for value, date_format in date_formats.items()
            }
        )
        == 1
    )


def test_depseudonymize_restores_text_only_with_correct_key(spark):
    combined_text = " or ".join(
        [
            *PII_EXAMPLES,
            NON_PII_TEXT,
            "1900-01-01",
            "2099-12-31",
            "899-99-9999",
            "0.0.0.0",
        ]
    )
    docs_df = with_clashing_columns(
        create_df(spark, [(1, combined_text), (2, "x" * 300_000 + " 10.0.0.1")])
    )
    pseudonymized_df = spark.createDataFrame(
        pseudonyms.with_pseudonyms(docs_df, KEY).toArrow()
    )
    assert sort_rows(
        pseudonyms.depseudonymize(pseudonymized_df, KEY).collect()
    ) == sort_rows(docs_df.collect())
    assert not set(
        pseudonyms.depseudonymize(pseudonymized_df, "another key").collect()
    ) & set(docs_df.collect())


def test_non_pii_text_and_unselected_kinds_are_unchanged(spark):
    rows = [(1, NON_PII_TEXT), *make_edge_case_documents()]
    actual = pseudonyms.pseudonymize(create_df(spark, rows), KEY).collect()
    assert sort_rows(actual) == sort_rows((*row, 0, []) for row in rows)
    assert (
        pseudonyms.pseudonymize(
            create_df(spark, [(1, "2024-02-29")]), KEY, kinds=["ip"]
        )
        .first()
        .n_replaced
        == 0
    )
    assert (
        pseudonyms.pseudonymize(create_df(spark, []), KEY, kinds=["ip"]).collect() == []
    )


def test_feistel_network_is_a_permutation(spark):
    radices = (7, 10, 3, 4)
    numerals = list(itertools.product(*map(range, radices)))
    rows = [(list(zip(numeral, radices, strict=True)),) for numeral in numerals]
    digits_df = create_df(spark, rows, "places array<struct<digit: long, radix: long>>")
    permuted = [
        tuple(row[0])
        for row in digits_df.select(
            pseudonyms.feistel(col("places"), KEY, lit("x"))
        ).collect()
    ]
    assert sorted(permuted) == numerals
    assert sum(map(tuple.__eq__, permuted, numerals)) < 10
