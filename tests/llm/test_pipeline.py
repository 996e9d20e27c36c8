"""Pipeline tests on a corpus with one dirty document per cleaning stage. The insult and password are synthetic."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from edgeframe.llm.queries import PIECE_MODEL
from edgeframe.llm.tables import SCHEMAS, read_corpus_table, tokenizer_file
from edgeframe.support.frames import create_dataframe
from edgeframe.support.scratch import materialize
from tests.llm.corpus import LONG_TEXT, generate_text, with_conflicting_columns

BENCHMARK_ITEM = generate_text(30, "item")
CLEAN_DOCS = {
    **{doc_id: generate_text(80, doc_id) for doc_id in range(20)},
    20: None,
    21: "",
    22: LONG_TEXT,
    None: "No id.",
}
DIRTY_DOCS = {
    30: generate_text(40, 30) + " You stupid, worthless clown.",
    31: generate_text(80, 1) + " More.",
    32: f"{generate_text(60, 32)} {BENCHMARK_ITEM}",
    33: "Log in with password=made0up0for0tests today.",
}


def write_corpus(spark, output_dir, texts):
    doc_rows = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in texts
    ]
    for table_name, rows in {
        "documents": doc_rows,
        "labels": [(1, 1, 0), (30, None, 1)],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }.items():
        create_dataframe(spark, rows, SCHEMAS[table_name]).write.parquet(
            f"{output_dir}/{table_name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN_DOCS.items(), *DIRTY_DOCS.items(), (2, CLEAN_DOCS[2])],
    )


def test_each_stage_affects_only_its_target_document(spark, corpus_dir):
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, corpus_dir, "documents"),
        "score",
        "kept",
        "key",
        "piece_ids",
    )
    expected_dtypes = docs_df.dtypes
    expected_ids = {*CLEAN_DOCS, *DIRTY_DOCS}
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        cleaning_stages, [{30}, {31}, {32}, set()], strict=True
    ):
        docs_df, expected_ids = (
            materialize(stage(spark, docs_df, corpus_dir)),
            expected_ids - dropped_ids,
        )
        assert (
            docs_df.dtypes == expected_dtypes
            and {row.doc_id for row in docs_df.select("doc_id").collect()}
            == expected_ids
        )
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    processor = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    rows = encode(spark, docs_df, corpus_dir).collect()
    decoded = {
        row.doc_id: None if row.piece_ids is None else processor.decode(row.piece_ids)
        for row in rows
    }
    assert decoded == CLEAN_DOCS | {33: "Log in with [SECRET] today."} and len(
        rows
    ) == len(decoded)


def test_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "n_pieces", "piece_ids", "lossless"]
        and result_df.isEmpty()
    )
