import corpus_pipeline
from gridsettle.llm import near_duplicates


def test_stages_keep_the_columns_and_take_effect(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables)
        assert after.columns == docs.columns and after.dtypes == docs.dtypes, name
        docs = spark.createDataFrame(after.collect(), after.schema)
    left = {r.doc_id: r for r in docs.collect()}
    assert 0 < len(left) < len(before) and all(len(r.text.split()) >= 15 for r in left.values())
    assert not any("@mail" in r.text for r in left.values()) and any("<EMAIL>" in r.text for r in left.values())
    assert near_duplicates.keep_one(docs).count() == len(left)


def test_whole_run(spark, data_dir):
    rows = corpus_pipeline.run(spark, f"{data_dir}/sf0.001").collect()
    assert rows and all(r.ids for r in rows)
