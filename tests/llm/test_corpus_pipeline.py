"""Stages of the corpus pipeline on small tables."""

import corpus_pipeline


def test_texts_that_share_an_id_are_told_apart(spark):
    # invented texts; 7 is the id of three unrelated ones
    a, b, c = ("".join(f"{w}{i} " for i in range(30)) for w in ("oak", "elm", "fir"))
    rows = [(7, a), (7, b), (7, c), (7, c), (3, a), (9, b), (None, a), (None, a)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, table, "").collect()]
    assert sorted(got, key=str) == sorted([(3, a), (7, b), (7, c), (None, a), (None, a)], key=str)
