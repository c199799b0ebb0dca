"""Filters decide by row, whatever the ids are. All texts are made up for the test."""

import corpus_pipeline

LEAK = "which river flows through the old town of the northern province the answer is the silver brook"
COPY = "a plain story about boats that leave the harbour early and come home late with fish"
CLEAN = "gardens need water in summer and a cover of leaves in winter to stay healthy"
INSULT = "you are a stupid zorgface and everybody here knows it"


def write(spark, folder):
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(i < 140)) for i in range(100, 180)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return [(i, f"zorgface number{i}" if toxic else f"flower number{i}") for i, toxic in labels]


def test_null_and_repeated_ids(spark, tmp_path):
    examples = write(spark, str(tmp_path))
    rows = [(None, LEAK), (None, INSULT), (None, CLEAN), (5, COPY), (5, COPY), (6, LEAK), (6, CLEAN + " too"), (7, INSULT), (7, "short and kind")]
    docs = spark.createDataFrame(rows + examples, "doc_id long, text string")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    kept = sorted(((r["doc_id"], r["text"]) for r in docs.collect() if (r["doc_id"] or 0) < 100), key=str)
    assert kept == sorted([(5, COPY), (6, CLEAN + " too"), (7, "short and kind")], key=str)


def test_all_stages_with_odd_and_without_documents(spark, tmp_path):
    examples = write(spark, str(tmp_path))
    card = "pay with 4111 1111 1111 1111 before friday"
    rows = [(1, card), (2, None), (None, ""), (3, CLEAN), (3, CLEAN)]
    docs = spark.createDataFrame([(*r, "en") for r in rows + examples], "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed if (r["doc_id"] or 0) < 100} == {1, 2, 3, None}
    assert sum(r["doc_id"] == 3 for r in packed) == 1

    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    hidden = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert hidden[1] != card and hidden[1].endswith("before friday") and hidden[3] == CLEAN
    assert corpus_pipeline.STAGES[4][1](spark, docs.limit(0), str(tmp_path)).count() == 0
