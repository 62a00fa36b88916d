"""The pipeline's stages on small tables with odd rows."""

import pytest

import corpus_pipeline
from logloom.llm import exact_dedup, near_dedup, quality
from tests.llm.rows import ODD, documents

GOOD = [f"the day {i} is in a good text and it has words of sense for {i + 7} people" for i in range(60)]
BAD = [f"a$${i} b%% c## d&& <<{i}>>" for i in range(60)]


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up documents: good, bad, null and empty ones, copies, near copies, repeated and missing ids."""
    long = " ".join(f"word{i}" for i in range(3000))
    rows = documents(spark, GOOD + BAD + [None, "", GOOD[3].replace(" ", "  "), long, long + " more"])
    extra = [(3, GOOD[3]), (4, long + " other"), (None, GOOD[5]), (None, "the one text without an id is in here, too")]
    rows = rows.unionByName(spark.createDataFrame([(i, t, "en", None, None, None, None, None) for i, t in extra], ODD))
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 60), None) for i in range(120)] + [(None, 1, 0), (7, None, 1), (9999, 0, 0)]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def _rows(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_stages_keep_columns_and_act_on_every_row(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = quality.good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    assert good.columns == docs.columns
    texts = [t for _, t in _rows(good)]
    assert not set(texts) & set(BAD) and set(GOOD) <= set(texts) and texts.count(GOOD[3]) == 2

    once = exact_dedup.without_exact_duplicates(spark, docs)
    assert once.columns == docs.columns
    plain = [" ".join((t or "").split()) for _, t in _rows(once)]
    assert len(plain) == len(set(plain)) == len({" ".join((t or "").split()) for _, t in _rows(docs)})
    assert (3, GOOD[3]) in _rows(once) and (5, GOOD[5]) in _rows(once) and (None, GOOD[5]) not in _rows(once)

    apart = near_dedup.without_near_duplicates(once)
    assert apart.columns == docs.columns
    assert sum((t or "").startswith("word0 ") for _, t in _rows(apart)) == 1


def test_pipeline_packs_what_the_stages_keep(spark, folder):
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert 0 < len(packed) <= 64 and (packed.length > 0).all()
    for _, part in packed.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum()[:-1]]


def test_pipeline_of_an_empty_table(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
