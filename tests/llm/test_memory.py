"""What an operator holds or passes on doesn't grow with copies and long texts."""

import pyarrow as pa

import corpus_pipeline
from pregao.llm import lines


def test_stages_get_small_batches(spark, tmp_path, monkeypatch):
    def sizes(spark, docs, tables_dir):
        return docs.coalesce(1).mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long")

    spark.range(40).selectExpr("id AS doc_id", "repeat('word ', 100000) AS text").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", sizes)])
    assert max(r["size"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) < 6_000_000


def test_only_lines_that_may_be_near_are_compared(spark, monkeypatch):
    stored = {}

    def settled(df, label, keep=lines.settled):
        stored[label] = keep(df, label)
        return stored[label]

    monkeypatch.setattr(lines, "settled", settled)
    # Made-up lines: copies of one, and two of very different length that share a passage.
    copied = " ".join(f"c{k}" for k in range(20))
    shared = " ".join(f"s{k}" for k in range(12))
    texts = [copied, copied, copied + "\n" + shared, shared + " " + " ".join(f"t{k}" for k in range(30))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r["doc_id"], r["line"]) for r in lines.first_lines(docs).collect()) == [(0, 0), (2, 1), (3, 0)]
    assert copied not in [r["text"] for r in stored["likely-lines"].collect()]
    assert stored["open-lines"].count() == 0
