"""The whole corpus pipeline and its jobs over small tables that the test writes."""

import os

import pytest

import corpus_pipeline
from meteolake.llm import jobs

PROSE = (
    "The river rose in the night and by the morning it was over the road, so the children of the village did not go to "
    "school but stood on the hill and watched how the water took the fences, the gate and at last the old bridge. "
)


@pytest.fixture()
def tables(spark, tmp_path):
    """Documents with copies, junk, repeated rows and odd texts; labels for some."""
    # Texts made up for the test; "| junk |" stands for the remains of a menu.
    good = [(i, PROSE + f"It was the flood of {1900 + i}, and {'many ' * (i % 5)}people still speak of it when rain comes.") for i in range(40)]
    odd = [(100, None), (101, ""), (102, "| junk | " * 60), (103, good[0][1]), (104, good[0][1].upper()), (105, "word " * 9000)]
    rows = [(i, text, "en", f"site{i % 3}", 0) for i, text in [*good, *odd, good[1]]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    marks = [(i, int(i < 100), 0) for i in [*range(0, 40), *range(100, 106)]]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stages_follow_each_other(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables).checkpoint()
        assert after.columns == docs.columns, name
        assert after.exceptAll(docs).isEmpty(), name
        docs = after
        counts.append(docs.count())
    assert counts[0] > 0 and counts == sorted(counts, reverse=True)
    texts = [r.text.lower() for r in docs.collect()]
    assert len(texts) == len(set(texts)) and not any("junk" in t for t in texts)
    packed = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.collect()}


def test_packed_sequences_hold_no_near_copies(spark, tables):
    group = {r.doc_id: r.component_id for r in jobs.near_duplicate_documents(spark, tables).collect()}
    sequences = {}
    for r in jobs.packed_documents(spark, tables).collect():
        if r.length:
            sequences.setdefault(r.sequence_id, []).append(r.doc_id)
    assert {i for ids in sequences.values() for i in ids} == set(group) - {100, 101}
    assert all(len({group[i] for i in ids}) == len(ids) for ids in sequences.values())


def test_columns_of_the_jobs(spark, tables):
    """Each job gives one row per document (BPE and counts need the tokenizer files)."""
    wanted = {
        jobs.document_quality_rules: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
        jobs.exact_duplicate_documents: ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
        jobs.document_quality: ["doc_id", "held_out", "score", "predicted"],
        jobs.toxic_documents: ["doc_id", "held_out", "score", "predicted"],
    }
    if "TOKENIZER_DIR" in os.environ:
        wanted[jobs.encoded_documents] = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        wanted[jobs.document_token_counts] = ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    for job, columns in wanted.items():
        found = job(spark, tables)
        assert found.columns[: len(columns)] == columns
        assert found.count() == 47
