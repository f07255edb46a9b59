import corpus_pipeline
from pyspark.sql import functions as F
from rollkeep.llm.stored import stored
from samples import tokenizer


def test_stages_take_effect(spark, scratch):
    tokenizer("byte_bpe_50k.json")
    # Invented texts: clean ones, copies, a benchmark passage, shared lines, and odd rows.
    clean = [" ".join(f"word{(i * 37 + k * k) % 997}" for k in range(80)) for i in range(40)]
    passage = " ".join(f"question{k}" for k in range(20))
    shared = "all of these documents carry this same line"
    texts = [*clean, clean[0] + " more", clean[0], clean[5] + " " + passage, *(f"{clean[i]} own{i}x\n{shared}" for i in range(3)), None, "", "123 456", "x" * 30_000]
    rows = [(i if i != 42 else None, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    # The last columns are named like those that the operators add.
    clashing = {name: "own" for name in ("language", "lines", "text_id", "row", "row_id", "kept")}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(2)
    docs = docs.withColumns({name: F.lit(value) for name, value in clashing.items()})
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    left = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, scratch), "test")
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "encoding":
            assert docs.dtypes == before.dtypes
            assert {tuple(r) for r in docs.select(*clashing).collect()} == {tuple(clashing.values())}
        if name == "line_dedup":
            assert [r.doc_id for r in docs.where(docs.text.contains(shared)).collect()] == [45]
            assert docs.where("n_chars != char_length(text)").isEmpty()
    assert {46, 47, 48}.isdisjoint(left["language_id"]) and None in left["language_id"]
    assert left["near_dedup"] >= set(range(40)) and {40, 41, 43, 44, 45}.isdisjoint(left["near_dedup"])
    assert left["decontamination"] == left["near_dedup"] - {None}
    assert docs.where("NOT decodes").isEmpty() and docs.count() == len(left["decontamination"])
    assert corpus_pipeline.run(spark, scratch).count() == docs.count()
