"""The pipeline and its stages, on a small corpus and on tables that are empty or odd."""

import pytest

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, block string, size string, place string"


@pytest.fixture(scope="module")
def labels_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(1, 1, 0), (2, 0, 0), (None, None, None)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_and_odd_tables(spark, labels_dir, name, stage):
    text = " ".join(f"word{i}" for i in range(80))
    row = (1, text, "en", "a", 1, "x", "y", "z")
    odd = [row, row, (2, None, None, None, None, None, None, None), (None, text + " more", None, "b", 0, None, None, None), (3, "", "en", None, 0, "", "", "")]
    for rows in ([], odd):
        docs = spark.createDataFrame(rows, DOCS)
        out = stage(spark, docs, labels_dir)
        if name != "packing":
            assert out.dtypes == docs.dtypes
        found = out.collect()
        assert bool(found) == bool(rows)


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        before = docs.count()
        docs = stage(spark, docs, sf0001).cache()
        assert 0.7 * before < docs.count() <= before
    assert corpus_pipeline.run(spark, sf0001).count() > 0
