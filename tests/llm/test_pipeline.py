"""End-to-end tests for the corpus pipeline on synthetic documents."""

import random

import corpus_pipeline
from sunledger.llm.corpus import deduplicate_by_id
from sunledger.workspace import create_small_df
from tests.llm.support import random_text
from tests.support import collect_sorted_rows, write_parquet

DOCUMENTS_SCHEMA = "source string, doc_id long, text string, kept string, score string"


def write_tables(folder, documents, labels, benchmark_items) -> str:
    write_parquet(folder / "documents.parquet", documents, DOCUMENTS_SCHEMA)
    write_parquet(folder / "labels.parquet", labels, "doc_id long, toxic int")
    write_parquet(
        folder / "benchmark.parquet", benchmark_items, "item_id long, text string"
    )
    return str(folder)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = random_text(rng, 20)
    texts = {doc_id: random_text(rng, 100, vocabulary=400) for doc_id in range(200)}
    toxic = {
        doc_id: f"{random_text(rng, 50, vocabulary=400)} blorf"
        for doc_id in range(200, 250)
    }
    exact_dups = {300: texts[0], 301: texts[1].replace(" ", "\t"), 502: ""}
    near_dups = {400: f"{texts[2]} more", 401: texts[3].upper()}
    contaminated = {450: f"{random_text(rng, 50)} {benchmark_text}"}
    texts |= toxic | exact_dups | near_dups | contaminated | {500: None, 501: "one"}
    rows = [(None, doc_id, text, "clash", None) for doc_id, text in texts.items()]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(240)]
    edge_case_rows = [rows[5], ("s", None, "x", None, None)]
    folder = write_tables(
        tmp_path, rows + edge_case_rows, labels, [(1, benchmark_text)]
    )

    documents_df, remaining_ids = spark.read.parquet(
        f"{folder}/documents.parquet"
    ), set(texts)
    for (name, stage), dropped in zip(
        corpus_pipeline.STAGES, (toxic, exact_dups, near_dups, contaminated)
    ):
        stage(spark, documents_df, folder).write.parquet(f"{folder}/{name}")
        documents_df, remaining_ids = (
            spark.read.parquet(f"{folder}/{name}"),
            remaining_ids - dropped.keys(),
        )
        assert collect_sorted_rows(documents_df) == sorted(
            row for row in rows if row[1] in remaining_ids
        ), name
    assert {
        row[0]
        for row in collect_sorted_rows(corpus_pipeline.run(spark, folder), "doc_id")
    } == remaining_ids


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).count() == 0


def test_deduplicate_by_id_skips_deduplicated_input_and_preserves_session_conf(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    deduped_df = deduplicate_by_id(
        create_small_df(session, [("x", 1, "a", "", None)] * 2, DOCUMENTS_SCHEMA)
    )
    assert deduplicate_by_id(deduped_df) is deduped_df
    assert deduplicate_by_id(deduped_df.union(deduped_df)).count() == 1
    assert session.conf.getAll == original_conf


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [("x", 1, "a", "", None), ("y", 1, "b", "", None), ("z", 1, None, "", None)]
    assert collect_sorted_rows(
        deduplicate_by_id(create_small_df(spark, rows * 2, DOCUMENTS_SCHEMA))
    ) == [rows[1]]
