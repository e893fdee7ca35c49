"""Test that each pipeline stage removes its target content and preserves clean documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starlane.llm.tables import read_table
from tests.llm.corpus import (
    apply_random_edits,
    create_df,
    generate_text,
    assert_rows_equal,
)
from tests.llm.test_tokens import make_reference_encoding, read_ranks

ITEM = generate_text(900, 25)
FOOTER = generate_text(901, 12)

CLEAN_DOCS = {n: generate_text(n, 150) for n in range(60)}
# The toxic words are made up.
TOXIC_DOCS = {n: f"{generate_text(n, 80)} grob snarf" for n in range(100, 120)}
FOOTER_DOCS = {n: f"{generate_text(n, 40)}\n{FOOTER}" for n in range(200, 205)} | {
    199: f"{FOOTER}\n"
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: apply_random_edits(CLEAN_DOCS[2], 1, 1)}
CONTAMINATED_DOCS = {400: f"{generate_text(400, 60)} {ITEM}.", 401: ITEM}
EDGE_CASE_DOCS = {
    500: None,
    501: "",
    502: generate_text(502, 30_000),
    None: "a text without an id",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        *(
            CLEAN_DOCS
            | TOXIC_DOCS
            | FOOTER_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | EDGE_CASE_DOCS
        ).items(),
        (3, CLEAN_DOCS[3]),
    ]
    conflicting_cols = {
        name: F.lit("own") for name in ("score", "kept", "row", "n_dropped", "_key")
    }
    labels = [(n, int(n in TOXIC_DOCS)) for n in [*CLEAN_DOCS, *TOXIC_DOCS] if n % 10]
    tables = {
        "documents": create_df(spark, rows).withColumns(
            conflicting_cols | {"n_chars": F.length("text")}
        ),
        "labels": create_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_df(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_applies_all_stages(spark, folder):
    expected_texts = (
        CLEAN_DOCS
        | EDGE_CASE_DOCS
        | {n: generate_text(n, 40) for n in range(200, 204)}
        | {204: FOOTER_DOCS[204]}
    )
    expected_texts[400] = f"{generate_text(400, 60)} ."
    encode = make_reference_encoding(read_ranks()).encode_ordinary
    expected = [
        (n, len(ids := encode(text or "")), ids, True)
        for n, text in expected_texts.items()
    ]
    assert_rows_equal(corpus_pipeline.run(spark, folder), expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_columns(spark, folder, name, stage):
    docs = read_table(spark, folder, "documents")
    result = stage(spark, docs, folder)
    assert result.dtypes == docs.dtypes
    for row in result.collect():
        assert row[2:] == (*["own"] * 5, None if row.text is None else len(row.text))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    empty_df = read_table(spark, folder, "documents").where("doc_id < 0")
    assert stage(spark, empty_df, folder).isEmpty()
