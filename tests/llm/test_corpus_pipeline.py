"""The pipeline's stages keep the table's form and take effect."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, scratch_dir, texts):
    columns = "doc_id long, text string, lang string, source string, n_chars long, score int, lang_pred string"
    item = "a passage that was written for the benchmark and nobody else at all"
    # The address is made up for the test.
    more = texts | {50: f"Before it {item} after it", 51: "write to ann@example.com for more about rivers"}
    rows = [(k, x, "en", "made up", len(x or ""), 7, "clash") for k, x in more.items()]
    rows += rows[-3:]
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{number}")
        new = spark.read.parquet(f"{scratch_dir}/{number}")
        assert number == 4 or new.columns == docs.columns
        kept[name], docs = {x.doc_id: x for x in new.collect()}, new
    assert more.keys() - kept["language"].keys() == {4, 5, 6, 34}
    assert kept["language"].keys() - kept["near duplicates"].keys() == {2, 3, 31, 33}
    assert kept["near duplicates"].keys() - kept["benchmark passages"].keys() == {50}
    changed = kept["personal data"][51]
    assert changed.text == "write to [EMAIL] for more about rivers" and changed.n_chars == len(changed.text)
    assert kept["token ids"].keys() == kept["personal data"].keys()
    assert docs.count() == len(kept["token ids"])
    assert corpus_pipeline.run(spark, scratch_dir).count() == len(kept["token ids"])
