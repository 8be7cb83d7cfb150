"""The whole pipeline on documents made up for the test."""

import random

import corpus_pipeline


def test_known_documents(spark, tmp_path):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 9)))
    text = lambda lines: [" ".join(word() for _ in range(12)) for _ in range(lines)]
    clean = [text(6) for _ in range(30)]
    near = [*clean[0][:5], clean[0][5] + " " + word()]
    passage = " ".join(word() for _ in range(14))
    rows = ["\n".join(t) for t in clean]
    rows += ["\n".join(clean[1]), "\n".join(near), "\n".join([*text(2), passage, *text(2)]), "AND SO ON " * 30, "few words", None]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t or "")) for i, t in enumerate(rows)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in found} == set(range(30))  # no fragments of the exact and the near copy
    kept = corpus_pipeline.own_lines(spark, docs.drop("n_chars"), str(tmp_path))
    assert kept.columns == ["doc_id", "text", "lang", "source"] and kept.filter("doc_id = 30").count() == 0
