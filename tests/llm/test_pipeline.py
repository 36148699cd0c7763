import random

import corpus_pipeline
from tests.llm.samples import odd_documents, prose


def test_stages_pass_documents_on(spark, tmp_dir):
    rng = random.Random(8)
    near = prose(rng, 200)
    docs, texts = odd_documents(spark, [near, near + " end", "A  b", "A b"])
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.written(stage(spark, kept, tmp_dir), "stage")
        assert kept.columns == docs.columns
        if name == "exact copies":
            assert kept.count() == len({" ".join((t or "").split()) if (t or "").strip() else bool(t) for t in texts.values()})
        if name == "near copies":
            assert kept.where(kept.text.startswith(near)).count() == 1
    packed = corpus_pipeline.run(spark, tmp_dir)
    assert packed.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()
