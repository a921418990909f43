"""Queries over whole tables: against reference SQL, and by the laws their results keep."""

from __future__ import annotations

from collections import Counter
from importlib import resources

import duckdb

from souk.functions.lineage import stored
from souk.llm import queries
from tests.compare import assert_same_rows


def _documents(data_dir, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/{folder}/documents.parquet')")
    return con


def test_exact_copies_match_reference_sql(spark, data_dir):
    sql = (resources.files("souk.llm") / "sql" / "exact_document_copies.sql").read_text()
    for folder in ("sf0.001", "odd"):
        got = queries.exact_document_copies(spark, f"{data_dir}/{folder}")
        assert_same_rows(got, _documents(data_dir, folder), sql)


def test_every_document_gets_one_slot(spark, data_dir):
    got = queries.document_shards(spark, f"{data_dir}/sf0.001").collect()
    counts = Counter(r["shard"] for r in got)
    assert set(counts) == set(range(24)) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r["slot"] for r in got if r["shard"] == s) == list(range(n)) for s, n in counts.items())


def test_held_out_labels_are_predicted(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    labels = queries.table(spark, root, "labels").select("doc_id", "quality")
    held = queries.document_quality(spark, root).join(labels, "doc_id").where("held_out").collect()
    assert held and sum(r["predicted"] == r["quality"] for r in held) >= 0.9 * len(held)


def test_the_mix_is_read_back_from_texts_in_training_order(spark, data_dir, monkeypatch):
    written = []

    def kept(df, **options):
        written.append(stored(df, **options))
        return written[-1]

    monkeypatch.setattr(queries, "stored", kept)
    root = f"{data_dir}/sf0.001"
    got = queries.mixed_documents(spark, root).collect()
    (run,) = written
    texts = {r["doc_id"]: r["text"] for r in queries.table(spark, root, "documents").collect()}
    rows = run.select("*", "_metadata.file_name", "_metadata.row_index").collect()
    rows.sort(key=lambda r: (r["file_name"], r["row_index"]))
    places = [r["position"] for r in rows]
    assert places == sorted(places) and len(places) > len(texts)
    assert all(r["text"] == texts[r["doc_id"]] for r in rows)
    assert sorted(r["doc_id"] for r in got) == sorted(texts)
    copies = Counter(r["doc_id"] for r in rows)
    assert all(r["taken"] == copies[r["doc_id"]] * r["size"] for r in got)


def test_repeated_documents_are_mixed_alike(spark, tmp_path):
    rows = [(i, "a", "word " * (1 + i)) for i in range(20)] + [(None, None, None), (3, "a", "word " * 4)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.mixed_documents(spark, str(tmp_path)).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(i for i, _, _ in rows)
    assert len({r["taken"] for r in got if r["doc_id"] == 3}) == 1 and all(r["taken"] == len(r["positions"]) * r["size"] for r in got)
