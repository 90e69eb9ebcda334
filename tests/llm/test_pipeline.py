import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_remove_what_they_should(spark, tmp_path):
    """Made-up corpus: clean, toxic, junk and copied texts, and a shared passage."""
    rng = np.random.default_rng(6)
    draw = lambda n: [f"w{k}" for k in rng.integers(0, 3000, n)]
    passage, rows, labels = draw(60), [], []
    for i in range(600):
        words, kind = draw(120), i % 10
        if kind == 0:
            words[5] = words[60] = f"badword{i % 3}"
        if kind == 1:
            words = [w + "%%%" for w in words]
        if kind == 2:
            words[50:50] = passage
        rows.append((i, " ".join(words), "en", "s", 1, "x"))
        labels.append((i, int(kind != 1), int(kind == 0)))
    rows += [(1000 + i, rows[i * 10 + 3][1], "en", "s", 1, "x") for i in range(20)] + [(None, None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)))
        if name != "packing":
            assert docs.columns == columns
        if name == "repeated passages":
            assert docs.where(F.col("text").contains(" ".join(passage))).count() == 0
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    clean = {i for i in range(600) if i % 10 > 1}
    assert len(clean - ids) <= 5 and len(ids - clean) <= 5
