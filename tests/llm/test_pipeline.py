"""The stages in a row: what each must remove, and that clean documents pass."""

import corpus_pipeline
from samples import prose


def test_stages(spark, tmp_path):
    benchmark = prose(500, 40)
    clean = [prose(i, 150) for i in range(30)]
    texts = clean + [clean[3] + " end", "too short", None, prose(41, 60) + " " + benchmark + " " + prose(42, 60), prose(43, 90) + " ann@mail.example.com"]
    rows = [(i, x, "en", "s0", len(x or "")) for i, x in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        docs = after
    left = {r.doc_id: r.text for r in docs.collect()}
    assert set(left) == {*range(30), 34}
    assert all(left[i] == clean[i] for i in range(30)) and left[34].endswith(" [email]")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(left)
