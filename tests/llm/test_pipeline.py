from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kilowatch.llm import queries
from kilowatch.llm.__main__ import main
from kilowatch.llm.tokens.vocabularies import WORD_TOKENIZER_FILE, vocabulary_file
from kilowatch.session import create_small_df
from tests.llm.support import create_documents_df, prose, with_conflicting_columns


def write_documents(spark, data_dir, texts):
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0, "x")
        for doc_id, text in texts
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"
    create_small_df(spark, rows, schema).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def test_packed_sequences_reflect_every_stage(spark, tmp_path):
    # The low-quality text and the password are synthetic test data.
    shared_text = prose(0, 60)
    long_text = prose(1, 3000)
    texts = [
        (1, long_text),
        (2, long_text),
        (2, long_text),
        (3, long_text + " More."),
        (4, None),
        (5, "# $ " * 50),
    ]
    texts += [(6, f"{prose(6)} ({shared_text})"), (7, f"{prose(7)} [{shared_text}]")]
    texts += [
        (None, f"{prose(8)} password: hunter42 here."),
        (9, prose(9)),
        (9, prose(9)),
    ]
    expected = {1: long_text, 6: texts[6][1], 7: f"{prose(7)} []", 9: prose(9)}
    expected[None] = f"{prose(8)} password: [SECRET] here."

    token_ids = {}
    segments_df = corpus_pipeline.run(spark, write_documents(spark, tmp_path, texts))
    for segment in segments_df.orderBy("start").collect():
        token_ids.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.token_ids, "<u4")
        )
    encode = Tokenizer.from_file(vocabulary_file(WORD_TOKENIZER_FILE)).encode
    assert token_ids == {
        doc_id: [*encode(text).ids, 1] for doc_id, text in expected.items()
    }


def test_stages_before_packing_preserve_document_schema(spark, given_dir, tmp_path):
    docs_df = queries.read_table(spark, given_dir, "documents")
    input_dtypes = docs_df.dtypes
    counts = [docs_df.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, given_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        counts.append(docs_df.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > 0.7 * counts[0]


def make_edge_case_documents(spark):
    """Build documents with nulls, empty and long texts, duplicates and conflicting column names."""
    texts = [
        (1, None),
        (2, ""),
        (3, prose(3)),
        (3, prose(3)),
        (4, prose(3)),
        (None, prose(5)),
    ]
    docs_df = create_documents_df(spark, [*texts, (6, prose(6, 40_000))])
    null_columns = (
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    )
    return with_conflicting_columns(
        docs_df.selectExpr("*", *null_columns), "row key kept secrets start spans"
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 3, 3, 4, 6]),
        ("simhash_near_dedup", [None, 1, 3, 6]),
        ("suffix_array_dedup", [None, 1, 2, 3, 3, 6]),
        ("secret_scans", [None, 1, 2, 3, 3, 4, 6]),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, name, ids):
    docs_df = make_edge_case_documents(spark)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    texts = dict(docs_df.select("doc_id", "text").collect())
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in rows) == Counter((i, texts[i]) for i in ids)
    assert all(row[5:] == ("extra",) * 6 for row in rows)


def test_packing_emits_final_segment_for_every_edge_case_row(spark):
    segments_df = corpus_pipeline.pack(spark, make_edge_case_documents(spark), "")
    final_segments = segments_df.filter("start + length = doc_tokens").collect()
    assert Counter(segment.doc_id for segment in final_segments) == Counter(
        [None, 1, 2, 3, 3, 4, 6]
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).collect() == []
    )


def test_cli_writes_report(spark, tmp_path):
    data_dir = write_documents(
        spark, tmp_path, [(1, "Released under the MIT License.")]
    )
    main(["licence_report", data_dir, f"{data_dir}/report"], lambda _: spark)
    assert spark.read.parquet(f"{data_dir}/report").collect() == [
        (1, "MIT", 1.0, ["MIT"])
    ]


@pytest.mark.parametrize("query", [queries.licence_report, queries.secret_report])
def test_scans_prune_columns_and_use_no_python_udfs(spark, given_dir, query):
    plan = query(spark, given_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert "Python" not in plan and "Arrow" not in plan
