import corpus_pipeline
from rows import SCHEMA, documents, words


def stored(spark, folder, table):
    """The table as a stage gets it: read from files."""
    table.write.parquet(str(folder))
    return spark.read.parquet(str(folder))


def test_texts_that_share_only_word_pairs_stay(spark, tmp_path):
    base = words(3, 200, 5000)
    spread = list(base)
    spread[4::25] = words(4, len(spread[4::25]), 9000)
    copy = [*base[:-1], "other"]
    docs = stored(spark, tmp_path / "documents", documents(spark, [" ".join(text) for text in (base, spread, copy, base[:3])]))
    left = {row.text for row in corpus_pipeline.drop_near_copies(spark, docs, "").collect()}
    assert " ".join(spread) in left and " ".join(base[:3]) in left and len(left) == 3


def rows_with_ids(spark, folder, rows):
    return stored(spark, folder, spark.createDataFrame([(i, text, "en", "a", len(text)) for i, text in rows], SCHEMA).repartition(3))


def kept(stage, spark, docs, folder=""):
    return sorted(((row.doc_id, row.text) for row in stage(spark, docs, str(folder)).collect()), key=str)


def test_dedup_with_missing_and_repeated_ids(spark, tmp_path):
    """One row of each text stays, whatever its id."""
    a, b, c = (" ".join(words(k, 60, 5000)) for k in range(3))
    docs = rows_with_ids(spark, tmp_path / "documents", [(None, a), (None, a), (1, b), (1, b), (1, c), (2, b)])
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert sorted(text for _, text in kept(stage, spark, docs)) == sorted([a, b, c])


def test_mix_keeps_rows_without_id(spark, tmp_path):
    docs = rows_with_ids(spark, tmp_path / "documents", [(None, " ".join(words(k, 20))) for k in range(30)])
    assert {text for _, text in kept(corpus_pipeline.mix_sources, spark, docs)} == {row.text for row in docs.collect()}


def test_toxic_rows_go_whatever_their_id(spark, tmp_path):
    # "zzgrumpf" is an insult made up for this test.
    text = lambda k, toxic: " ".join([*words(k, 30), *["zzgrumpf"] * toxic])
    rows = [(k, text(k, k % 2)) for k in range(200)] + [(None, text(900, 1)), (None, text(901, 0)), (0, text(902, 1))]
    docs = rows_with_ids(spark, tmp_path / "documents", rows)
    spark.createDataFrame([(k, k % 2) for k in range(1, 200)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert kept(corpus_pipeline.drop_toxic, spark, docs, tmp_path) == sorted(
        ((i, text) for i, text in rows if "zzgrumpf" not in text), key=str)
