import random

import pytest

import corpus_pipeline
from tests.llm.corpus import create_df, make_edge_case_documents, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def run_on(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline and returns its output and each stage's input rows."""

    def run_pipeline(rows, benchmark_rows):
        docs_df = create_df(
            spark,
            [(i, text, "en", f"s{(i or 0) % 3}", len(text or "")) for i, text in rows],
            DOCUMENT_SCHEMA,
        )
        with_clashing_columns(docs_df).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        create_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        stage_inputs = []

        def make_spy(stage):
            def spy(session, input_df, data_dir):
                assert input_df.dtypes == with_clashing_columns(docs_df).dtypes
                stage_inputs.append({row.doc_id: row for row in input_df.collect()})
                return stage(session, input_df, data_dir)

            return spy

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, make_spy(f)) for name, f in corpus_pipeline.STAGES],
        )
        return corpus_pipeline.run(spark, str(tmp_path)).collect(), stage_inputs

    return run_pipeline


def test_each_stage_processes_previous_stage_output(run_on):
    rng = random.Random(1)

    def generate_words(count):
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(count))

    clean_docs = {
        doc_id: f"{generate_words(40)}\n{generate_words(30)}" for doc_id in range(30)
    }
    benchmark_text = generate_words(20)
    dirty_docs = {
        100: "1234 !!!",
        101: f"{generate_words(30)}\n{clean_docs[0].splitlines()[0]} extra",
        102: clean_docs[1].replace("\n", " "),
        103: f"{generate_words(30)} {benchmark_text.upper()} {generate_words(30)}",
        104: benchmark_text,
    }
    segments, (_, lang_filtered, line_deduped, doc_deduped, decontaminated) = run_on(
        [*(clean_docs | dirty_docs).items(), *make_edge_case_documents()],
        [(1, benchmark_text)],
    )

    assert (
        not {100, -1, -2, -3} & lang_filtered.keys()
        and lang_filtered[101].text == dirty_docs[101]
    )
    assert line_deduped[101].text == dirty_docs[101].splitlines()[0] and line_deduped[
        101
    ].n_chars == len(line_deduped[101].text)
    assert line_deduped.keys() - doc_deduped.keys() == {102}
    assert doc_deduped.keys() - decontaminated.keys() == {104} and decontaminated[
        103
    ].text == dirty_docs[103].replace(benchmark_text.upper(), "[…]")
    assert {doc_id: decontaminated[doc_id].text for doc_id in clean_docs} == clean_docs
    assert {segment.doc_id for segment in segments} <= decontaminated.keys()
    assert all(
        segment.text in decontaminated[segment.doc_id].text
        for segment in segments
        if segment.doc_id != -6
    )


def test_all_stages_handle_empty_corpus(run_on):
    assert run_on([], []) == ([], [{}] * 5)
