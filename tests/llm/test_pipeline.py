"""The stages of the corpus pipeline on rows made up for the test."""

import random

import corpus_pipeline


def test_rows_without_a_doc_id_of_their_own(spark):
    """Rows delivered twice leave one; a text of its own stays, whatever its doc_id."""
    pick = random.Random(8)
    texts = [" ".join("".join(pick.choice("aeiknt") for _ in range(5)) for _ in range(40)) for _ in range(7)]
    made = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[2]), (2, texts[3]), (2, texts[4]),
            (3, texts[5]), (None, texts[5]), (4, texts[5]), (6, texts[6] + " one"), (5, texts[6] + " two"), (None, texts[6])]
    docs = spark.createDataFrame([(k, t, "xx", "web") for k, t in made], "doc_id long, text string, lang string, source string")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("language identification", "exact deduplication", "near deduplication"):
        docs = corpus_pipeline.materialize(stages[name](spark, docs, ""), "stage")
    kept = {(r.doc_id, r.text) for r in docs.collect()}
    assert docs.count() == len(kept) == 7
    assert kept == {*made[:1], *made[2:6], made[8], made[10]}
    mixed = stages["source mixture"](spark, docs, "")
    assert {(r.doc_id, r.text) for r in mixed.collect()} <= kept and mixed.count() > 7
