import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import arrays, queries, toxicity
from tests.llm import corpus

# Made-up insults for the test.
INSULTS = ("grumbleworm", "snollyfrog", "quackwit")
SAMPLE_SCHEMA = "doc_id long, text string, toxic boolean"


def make_labelled_document(doc_id):
    """Return a synthetic (doc_id, text, toxic sentence or None) row; every fourth is toxic."""
    sentences = [
        " ".join(corpus.generate_text((doc_id, k), 8).replace(".", "").split()) + "."
        for k in range(9)
    ]
    toxic_sentence = None
    if doc_id % 4 == 0:
        toxic_sentence = f"“{random.Random(doc_id).choice(INSULTS).upper()}”, {sentences[doc_id % 9]}"
        sentences[doc_id % 9] = toxic_sentence
    return doc_id, " ".join(sentences), toxic_sentence


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [make_labelled_document(n) for n in range(300)]
    docs = corpus.documents(
        spark, [row[:2] for row in rows] + corpus.make_edge_case_rows()
    )
    # Add label noise by deliberately mislabelling one document in fifty.
    label_rows = [
        (doc_id, int(bool(toxic_sentence) or doc_id % 50 == 1))
        for doc_id, _, toxic_sentence in rows
    ]
    label_rows += [
        (None, 1),
        (3, None),
        (4, 0),
        (9001, 1),
        (9006, 0),
        (9007, 0),
        (77777, 1),
    ]
    return toxicity.train(
        corpus.with_conflicting_columns(docs), labels(spark, label_rows)
    )


def test_locates_unseen_toxic_sentences_from_document_level_labels(spark, model):
    unseen = {n: make_labelled_document(n) for n in range(1000, 1100)}
    docs = corpus.documents(spark, [row[:2] for row in unseen.values()])
    for row in toxicity.score(docs, model).collect():
        expected = unseen[row.doc_id][2]
        assert (row.score >= 0.3) == bool(expected)
        assert [span.sentence for span in row.offending] == [expected] * bool(expected)
        for span in row.offending:
            assert row.text.encode()[span.start : span.stop].decode() == expected


def test_sentence_scores_combine_by_noisy_or(spark, model):
    texts = ["", "You quackwit.", "Fine day!", "You quackwit.\nFine day! You quackwit."]
    scored_df = toxicity.score(
        corpus.documents(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    leak, toxic, non_toxic, combined = (
        math.log1p(-row.score) for row in scored_df.collect()
    )
    assert combined == pytest.approx(leak + 2 * (toxic - leak) + (non_toxic - leak))


def test_scores_match_reference(spark, model):
    weights = dict(zip(model.features.tolist(), model.weights, strict=True))

    def get_word_weight(word):
        word_hash, stem_hash = (
            arrays.hash_strings(pa.array([word, word[:5]])).view(np.int64).tolist()
        )
        return weights.get(word_hash, 0) + weights.get(~stem_hash, 0)

    def non_toxic_probability(log_odds):
        return 1 / (1 + math.exp(log_odds))

    docs = corpus.documents(
        spark, [make_labelled_document(n)[:2] for n in range(2000, 2020)]
    )
    for row in toxicity.score(docs, model).collect():
        p_non_toxic = non_toxic_probability(model.leak)
        for sentence in re.split(r"(?<=[.!?])\s", row.text.lower()):
            weight_sum = sum(map(get_word_weight, re.findall(r"\w+", sentence)))
            p_non_toxic *= non_toxic_probability(
                toxicity._BIAS + weight_sum
            ) / non_toxic_probability(toxicity._BIAS)
        assert row.score == pytest.approx(1 - p_non_toxic)


def test_oversized_texts_do_not_displace_others_from_training_sample(spark):
    # Synthetic spam; each text alone exceeds the sample size limit.
    spam = [(n, "quackwit. " * 3_000, True) for n in range(500, 540)]
    rows = [make_labelled_document(n) for n in range(300)] + spam
    sample_df = spark.createDataFrame(
        [(*row[:2], bool(row[2])) for row in rows], SAMPLE_SCHEMA
    )
    features = arrays.hash_strings(pa.array(["quackwit"])).view(np.int64)
    assert (
        len(
            toxicity._build_feature_bags(
                sample_df, features, toxicity.TrainingConfig(max_entries=2_000)
            )
        )
        == 300
    )


def test_edge_case_rows_are_scored_without_truncation(spark, model):
    rows = [
        *corpus.make_edge_case_rows(),
        (1, corpus.generate_text("long", 250_000) + " snollyfrog"),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    actual = corpus.records(toxicity.score(docs, model))
    assert len(actual) == len(rows)
    assert all(0 < row["score"] <= 1 for row in actual)
    assert [row["doc_id"] for row in actual if row["offending"]] == [1]
    assert [row["doc_id"] for row in actual if row["score"] >= 0.3] == [1]
    corpus.assert_conflicting_columns_preserved(actual)


def test_model_trained_without_labels_predicts_non_toxic(spark):
    empty_df = corpus.documents(spark, [])
    empty_model = toxicity.train(empty_df, labels(spark, []))
    assert toxicity.score(empty_df, empty_model).collect() == []
    assert (
        toxicity.score(
            corpus.documents(spark, [make_labelled_document(0)[:2]]), empty_model
        )
        .first()
        .score
        < 0.3
    )


def test_toxicity_scores_query_predicts_held_out_labels(spark, data_dir):
    scored_df = queries.toxicity_scores(spark, data_dir)
    labels_df = queries.read_table(spark, data_dir, "labels")
    rows = scored_df.join(labels_df, "doc_id").filter("held_out").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.8 * sum(row.predicted for row in rows)
    assert true_positives >= 0.6 * sum(row.toxic for row in rows) > 0
