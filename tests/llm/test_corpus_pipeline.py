"""Stages of the corpus pipeline on made-up rows whose ids repeat or are missing."""

import corpus_pipeline


def test_one_row_of_each_group_stays_whatever_the_ids(spark, documents):
    words = lambda k, n=40: " ".join(f"w{k}x{i}" for i in range(n))
    rows = [(1, words(1)), (1, words(1)), (None, words(2)), (None, words(2)), (5, words(3)), (3, words(3)), (None, words(3)),
            (7, words(3)), (7, words(4)), (9, words(5)), (9, words(5) + " more"), (8, words(5) + " else"), (None, words(6))]
    kept = lambda docs: sorted((r.doc_id or 0, r.text) for r in docs.collect())
    docs = corpus_pipeline.without_copies(spark, documents(rows).repartition(3), "")
    near = [(8, words(5) + " else"), (9, words(5)), (9, words(5) + " more")]
    want = [(0, words(2)), (0, words(6)), (1, words(1)), (3, words(3)), (7, words(4))]
    assert kept(docs) == sorted(want + near)
    docs = corpus_pipeline.without_near_copies(spark, docs, "")
    assert kept(docs) == sorted(want + near[:1])
    assert docs.columns == documents([]).columns
