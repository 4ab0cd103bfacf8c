"""The corpus pipeline, stage by stage. All texts are made up for this test."""

import random

import corpus_pipeline

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, score STRING, node STRING, epoch STRING"


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)

    def words(n):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))

    texts = [words(60) + (" badword" if i % 5 == 0 else "") for i in range(300)]
    base, passage = words(200), words(70)
    texts += [base, base, base.replace(base.split()[90], "changed", 1), f"{words(90)} {passage} {words(50)}", f"{words(40)} {passage} {words(95)}", None, ""]
    rows = [(i, t, None if i == 7 else "en", f"src{6 + i % 7}", len(t or ""), "kept", "kept", "kept") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id LONG, toxic INT").write.parquet(f"{tmp_path}/labels.parquet")

    docs, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == columns and docs.filter("score != 'kept' or node != 'kept' or epoch != 'kept'").count() == 0
        ids.append({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()})
    clean = {i for i in range(len(texts)) if i >= 300 or i % 5}
    assert ids[0].keys() == clean
    assert ids[1].keys() == clean - {301, 302}
    assert ids[2].keys() == ids[1].keys() and ids[2][303] == texts[303] and len(ids[2][304].split()) <= 205 - 45
    assert ids[3].keys() == ids[2].keys() and docs.count() > len(ids[3])  # no source is too common here, so none is cut

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids[3].keys()
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0
