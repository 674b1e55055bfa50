"""The stages over a small folder of invented tables."""

import corpus_pipeline
from tests.llm.conftest import invented


def test_stages_keep_clean_documents_and_pack_them(spark, documents, scratch_dir):
    junk = [(i, " | ".join(invented(i, 40).upper().split()) + " !!") for i in range(1000, 1200)]
    good = [(i, invented(i, 60)) for i in range(2000, 2200)]
    more = spark.createDataFrame([(i, t, "aa", "x", 7, "y", None) for i, t in junk + good], documents.schema)
    docs = documents.where("doc_id < 30").union(more)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    more.selectExpr("doc_id", "int(doc_id >= 2000) as quality").write.parquet(f"{scratch_dir}/labels.parquet")
    placed = corpus_pipeline.run(spark, scratch_dir)
    ids = {r.doc_id for r in placed.collect()}
    assert set(range(2000, 2200)) <= ids and not ids & set(range(1000, 1200))
    assert len(ids & {3, 20}) == 1  # equal but for white space
    assert len(ids & {5, 21, 22}) == 1  # one word more
    assert {name for name, _ in corpus_pipeline.STAGES} == {"quality", "exact copies", "near copies", "repeated passages", "packing"}
