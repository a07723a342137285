import pytest

import corpus_pipeline
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
)
from tests.llm.test_packing import assert_contiguous, naive_chunks

BANNER = generate_text(500, 15)
ITEM = generate_text(501, 30)
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 200, lang), lang)
    for doc_id, lang in enumerate(["aa", "bb", "cc"] * 4)
]
DIRTY_ROWS = [
    *(
        (doc_id, f"{BANNER}\n{generate_text(doc_id, 100)}", "aa")
        for doc_id in range(20, 26)
    ),
    (30, CLEAN_ROWS[0][1].upper().replace(" ", "\t "), "aa"),
    (31, CLEAN_ROWS[1][1], "bb"),
    (40, f"{generate_text(40, 50)} {ITEM} {generate_text(41, 50)}", "aa"),
]


@pytest.fixture
def folder(spark, tmp_path):
    create_local_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_is_applied_and_preserves_clean_documents(spark, folder):
    docs_df = make_documents_df(spark, CLEAN_ROWS + DIRTY_ROWS + edge_case_rows())
    input_dtypes = docs_df.dtypes
    snapshots = [collect_sorted_rows(docs_df, "doc_id", "text")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_dtypes
        snapshots.append(collect_sorted_rows(docs_df, "doc_id", "text"))

    ids_by_stage = [{doc_id for doc_id, _ in rows} for rows in snapshots]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{9001, 9002, 9003, 9004, 9006}, set(), {30, 31}, {40}]
    assert [doc_id for doc_id, text in snapshots[2] if BANNER in text] == [25]
    assert (
        len(set(snapshots[3])) == len(snapshots[3])
        and docs_df.filter("n_chars != length(text)").isEmpty()
    )
    assert {row[:2] for row in CLEAN_ROWS} <= set(snapshots[-1])

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(naive_chunks(snapshots[-1], 1024))
    assert_contiguous(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 1024
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_packs_most_documents_in_realistic_corpus(spark, small_dir):
    assert (
        150
        < corpus_pipeline.run(spark, small_dir).select("doc_id").distinct().count()
        < 195
    )
