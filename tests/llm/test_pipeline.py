"""The pipeline's stages on a small corpus that the test builds."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    # made-up documents: clean ones, near copies, a benchmark leak, boilerplate, toxic ones, texts without words
    rng = random.Random(6)

    def words(n):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    clean = {k: words(60) for k in range(60)}
    question = words(14)
    docs = clean | {100: clean[3] + " more", 101: clean[4], 102: words(30) + " " + question + " " + words(30)}
    docs |= {200 + k: f"you stupid awful fool number {k} " + words(5) for k in range(30)} | {300: None, 301: ""}
    docs = {k: t if not t or k > 99 else t + "\nAccept all cookies" for k, t in docs.items()}
    rows = [(k, t, "en", f"site{k % 3}", len(t or "")) for k, t in docs.items()]
    base = str(tmp_path)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{base}/documents.parquet")
    labels = [(k, 1, int(200 <= k < 300)) for k in docs]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")

    left, kept = spark.read.parquet(f"{base}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, left, base).cache()
        assert left.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept[name] = {r.doc_id: r for r in left.collect()}
    assert kept["toxicity"].keys() == {k for k in docs if not 200 <= k < 300}
    assert kept["line dedup"].keys() == kept["toxicity"].keys() and kept["line dedup"][300].text is None
    assert sum("cookies" in (r.text or "") for r in kept["line dedup"].values()) == 3  # one page of each site
    assert kept["near dedup"].keys() == kept["line dedup"].keys() - {100, 101}
    assert kept["decontamination"].keys() == kept["near dedup"].keys() - {102}
    mixed = {r.doc_id for r in corpus_pipeline.run(spark, base).collect()}
    assert mixed <= set(kept["decontamination"]) and len(mixed) > 20
