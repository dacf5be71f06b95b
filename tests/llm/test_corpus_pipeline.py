import numpy as np

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_planted_ones(spark, tmp_path):
    # Invented documents; "nitwit" and "twerp" stand for insults.
    rng = np.random.default_rng(4)
    fill = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 5000, n))
    item, passage, base = fill(30), fill(60), fill(400).split()
    rows = [(i, fill(60) + (" nitwit you twerp" if i % 5 == 0 else "")) for i in range(400)]
    near = " ".join([*base[:200], "changed", *base[201:]])
    rows += [(1001, " ".join(base)), (1002, near), (1003, " ".join(base)), (1011, f"{fill(80)} {passage}"), (1012, f"{passage} {fill(80)}")]
    rows += [(1021, f"{fill(100)} {item} {fill(20)}"), (1031, None), (1032, ""), (1033, "word"), (1034, "word"), (None, fill(90)), (1041, rows[1][1] + " x"), (1041, rows[1][1] + " x")]
    save = lambda name, data, kind: spark.createDataFrame(data, kind).write.parquet(f"{tmp_path}/{name}.parquet")
    save("documents", [(i, t, len(t or ""), "a") for i, t in rows], "doc_id long, text string, n_chars long, ids string")
    save("labels", [(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    save("benchmark", [(1, item)], "item_id long, text string")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        assert k == 4 or out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    everything = {i for i, _ in rows}
    assert everything - left[0] == set(range(0, 400, 5))
    assert left[0] - left[1] == {1002, 1003, 1034, 1041}
    assert left[2] == left[1] and left[2] - left[3] == {1021} and left[4] == left[3]
    cut = {r.doc_id: r for r in spark.read.parquet(f"{tmp_path}/2").collect()}
    assert len(cut[1011].text.split()) == 140 and len(cut[1012].text.split()) == 80 and cut[1012].n_chars == len(cut[1012].text)
    assert docs.where("not exact").count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()
