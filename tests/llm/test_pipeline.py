import pytest

import corpus_pipeline
from skirmish.llm.stage_store import StageStore, table_fingerprint
from skirmish.llm.tokenization import decode_documents, read_vocabulary
from tests.llm.corpora import (
    make_documents_df,
    to_multiset,
    edge_case_documents,
    generate_words,
    text_of,
    write_corpus,
)


def test_applies_all_stages_and_reuses_outputs_on_rerun(spark, tmp_path, monkeypatch):
    boilerplate = generate_words(50, 60)
    question = generate_words(51, 20)
    clean_docs = {i: text_of(generate_words(100 + i, 90)) for i in range(20)}
    low_quality_docs = {
        20 + i: text.upper().replace(" ", "!! ") for i, text in clean_docs.items()
    }
    dirty_docs = {
        40: None,
        41: "too short",
        42: clean_docs[0],
        43: clean_docs[1] + " and more",
        44: text_of(generate_words(52, 70), boilerplate),
        45: text_of(boilerplate, generate_words(53, 70)),
        46: text_of(boilerplate),
        47: text_of(generate_words(54, 70), question),
    }
    labels = [(doc_id, int(doc_id in clean_docs), 0) for doc_id in range(5, 35)]
    rows = list((clean_docs | low_quality_docs | dirty_docs).items())
    data_dir = write_corpus(tmp_path, rows + rows[:3], labels, [(1, text_of(question))])

    encoded_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    trimmed_docs = {
        44: text_of(generate_words(52, 70)) + " ",
        45: text_of(generate_words(53, 70)),
    }
    decoded_df = decode_documents(encoded_df, read_vocabulary()).select(
        "doc_id", "text"
    )
    assert to_multiset(decoded_df.collect()) == to_multiset(
        (clean_docs | trimmed_docs).items()
    )
    store = StageStore(spark, f"{tmp_path}/out")
    stage_outputs = [store.current(name) for name, _ in corpus_pipeline.STAGES]
    assert [df.count() for df in stage_outputs] == [29, 24, 23, 22, 22]
    assert {df.schema for df in stage_outputs[:-1]} == {
        spark.read.parquet(f"{data_dir}/documents.parquet").schema
    }
    assert all(row.n_chars == len(row.text) for row in stage_outputs[3].collect())

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").count() == 22


def test_input_change_recomputes_only_affected_stages(
    spark, tmp_path_factory, monkeypatch
):
    output_dir = str(tmp_path_factory.mktemp("out"))
    stage_names = list(dict(corpus_pipeline.STAGES))
    executed_stages = []

    def make_stage_spy(name):
        def stage(spark, docs, sf_dir):
            executed_stages.append(name)
            if name == "decontamination":
                return docs.join(
                    spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "text", "anti"
                )
            return docs.filter("text is not null")

        return stage

    def rerun(documents, labels, benchmark):
        executed_stages.clear()
        data_dir = write_corpus(
            tmp_path_factory.mktemp("data"), documents, labels, benchmark
        )
        ids = sorted(
            row.doc_id
            for row in corpus_pipeline.run(spark, data_dir, output_dir).collect()
        )
        assert StageStore(spark, output_dir).current(stage_names[-1]).count() == len(
            ids
        )
        return list(executed_stages), ids

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, make_stage_spy(name)) for name in stage_names],
    )
    docs = [(1, "a"), (2, "b")]

    assert rerun(docs, [], [(1, "x")]) == (stage_names, [1, 2])
    assert rerun(docs[::-1], [], [(1, "x")]) == ([], [1, 2])
    assert rerun(docs, [], [(1, "b")]) == (stage_names[3:], [1])
    assert rerun([*docs, (3, None)], [(1, 1, 0)], [(1, "b")]) == (stage_names[:1], [1])
    assert rerun([(1, "b"), (2, "a")], [], [(1, "b")]) == (stage_names, [2])
    assert rerun(docs, [], [(1, "x")]) == ([], [1, 2])


def test_fingerprints_distinguish_nulls_and_duplicates(spark):
    tables = [
        [],
        [("a", None)],
        [(None, "a")],
        [("a", None)] * 2,
        [("a", "")],
        [(None, None)],
    ]
    dfs = [spark.createDataFrame(rows, "x string, `y.z` string") for rows in tables]
    assert len(set(map(table_fingerprint, dfs))) == len(tables)


@pytest.mark.parametrize(
    ("name", "row_count"),
    [
        ("quality_rules", 7),
        ("jaccard_join", 10),
        ("substring_dedup", 11),
        # The text 'one' matches an entire benchmark item.
        ("decontamination", 14),
        ("sentencepiece", 15),
    ],
)
def test_each_stage_handles_edge_cases_and_extra_columns(
    spark, odd_corpus_dir, name, row_count
):
    stage = dict(corpus_pipeline.STAGES)[name]

    result_df = stage(
        spark, make_documents_df(spark, edge_case_documents()), odd_corpus_dir
    )

    assert len(result_df.collect()) == row_count
    assert result_df.columns in (
        corpus_pipeline.DOCUMENT_COLUMNS,
        ["doc_id", "ids", "n_tokens"],
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
