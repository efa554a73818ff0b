"""End-to-end pipeline tests on a synthetic corpus that exercises every filtering stage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crosstally.storage.scratch import materialize
from tests.llm.making import (
    as_corpus,
    collect_by_id,
    make_documents,
    replace_random_words,
    make_edge_case_rows,
    make_text,
    table,
)

QUESTION = make_text(7000, 30)
PASSAGE = make_text(7001, 60)
# "zork" is a placeholder for a toxic word.
INJECTED_DOCS = {
    200: make_text(200, 100) + " zork",
    201: " ".join(f"{word}###" for word in make_text(201, 100).split()),
    202: make_text(2, 100),
    203: replace_random_words(make_text(2, 100), 0, 1),
    204: f"{make_text(204, 100)} {PASSAGE}",
    205: f"{PASSAGE}\n{make_text(205, 100)}",
    206: PASSAGE,
    207: f"{make_text(207, 100)} {QUESTION}",
}


def write_input_data(spark, path: Path, rows: list[tuple]) -> str:
    labels = [(i, int(i % 5 != 1), int(i % 5 == 0)) for i in range(100)] + [
        (i, 1, 0) for i, _ in make_edge_case_rows()
    ]
    tables = {
        "documents": make_documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": table(
            spark,
            [*labels, (203, None, None)],
            doc_id="int64",
            quality="int32",
            toxic="int32",
        ),
        "benchmark": table(
            spark, [(1, QUESTION), (2, None)], item_id="int64", text="string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def make_labelled_text(doc_id: int) -> str:
    text = make_text(doc_id, 100)
    return {0: f"zork {text}", 1: text.replace(" ", "### ")}.get(doc_id % 5, text)


def test_filter_stages_drop_expected_documents_and_preserve_schema(spark, tmp_path):
    rows = (
        [(i, make_labelled_text(i)) for i in range(100)]
        + list(INJECTED_DOCS.items())
        + make_edge_case_rows()
    )
    folder = write_input_data(spark, tmp_path, rows)
    docs_df, doc_ids = (
        spark.read.parquet(f"{folder}/documents.parquet"),
        as_corpus(rows).keys(),
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    dropped_ids_by_stage = [
        {200, 201, *range(0, 100, 5), *range(1, 100, 5)},
        {202, 203, 10_005},
        {206},
        {207},
    ]
    for (_, stage), expected in zip(filter_stages, dropped_ids_by_stage, strict=True):
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, folder)
        )
        result = collect_by_id(docs_df)
        assert (docs_df.dtypes, doc_ids - result.keys()) == (input_dtypes, expected)
        doc_ids = result.keys()

    assert (result[204].text, result[205].text, result[10_000].text) == (
        INJECTED_DOCS[204],
        make_text(205, 100),
        None,
    )
    assert (result[205].n_chars, result[205].n_words) == (
        len(make_text(205, 100)),
        "extra",
    )
    assert {
        piece.doc_id for piece in packing_stage(spark, docs_df, folder).collect()
    } == doc_ids


@pytest.mark.parametrize(
    "rows, pieces", [([], 0), ([(2, "one text")], 1), ([(2, None), (None, None)], 1)]
)
def test_run_handles_empty_single_document_and_null_inputs(
    spark, tmp_path, rows, pieces
):
    result = corpus_pipeline.run(spark, write_input_data(spark, tmp_path, rows))
    assert (
        result.select("doc_id", "piece", "sequence_id", "offset").collect()
        == [(2, 0, 0, 0)] * pieces
    )
