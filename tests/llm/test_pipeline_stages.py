import corpus_pipeline
from ledgerline.llm import exact_dedup


def test_stages_follow_each_other(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, before, odd).checkpoint()
        assert after.columns == docs.columns
        assert after.exceptAll(before).count() == 0 and 0 < after.count() < before.count(), name
        before = after
    assert exact_dedup.find_exact_copies(before).where("not kept").count() == 0
    mixed = corpus_pipeline.STAGES[3][1](spark, before, odd)
    dealt = corpus_pipeline.STAGES[4][1](spark, mixed, odd)
    assert dealt.count() == mixed.count() and dealt.columns == [*docs.columns, "shard", "slot"]


def test_rows_with_repeated_or_missing_ids(spark, odd):
    first, second = "one text of some length that was loaded twice", "another text that shares its number with the first"  # made up
    leak = spark.read.parquet(f"{odd}/benchmark.parquet").where("length(text) > 100").first().text
    rows = spark.createDataFrame([(1, first), (1, first), (1, second), (None, second), (None, leak), (2, leak), (2, "clean"), (None, "x y")],
                                 "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, rows, odd)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, first), (1, second), (2, leak), (2, "clean"), (None, "x y")], key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, rows, odd)
    assert clean.where(clean.text == leak).count() == 0 and clean.count() == 6
