import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import arrays, masked_lm, queries
from barloom.llm.window_network import WindowNetwork
from barloom.llm.word_order import WordOrder
from tests.llm import corpus

TRAINING_CONFIG = masked_lm.TrainingConfig(steps=2, shard_words=60_000)


def generate_sequential_text(seed, num_words=200):
    """Generate text by advancing one or two words at a time through a cyclic vocabulary."""
    rng = random.Random(seed)
    return " ".join(
        f"w{n % 20}" for n in np.cumsum(rng.choices([1, 2], k=num_words)) + seed
    )


def shuffled(text):
    return " ".join(random.Random(0).sample(text.split(), len(text.split())))


@pytest.fixture(scope="module")
def rows():
    return [(n, generate_sequential_text(n)) for n in range(1200)]


@pytest.fixture(scope="module")
def model(spark, rows):
    return masked_lm.train(corpus.documents(spark, rows), TRAINING_CONFIG)


def test_predicts_unseen_text_from_bidirectional_context(spark, model):
    texts = [
        generate_sequential_text(5000, 2000),
        shuffled(generate_sequential_text(5000, 2000)),
    ]
    scored_df = masked_lm.score(corpus.documents(spark, enumerate(texts)), model)
    ordered_row, shuffled_row = scored_df.sort("doc_id").collect()
    # With unidirectional context, no model can achieve a perplexity below 2.
    assert ordered_row.pseudo_perplexity < 1.9
    assert shuffled_row.pseudo_perplexity > 20


def test_probabilities_sum_to_one_and_do_not_depend_on_masked_word(model):
    ranks = np.arange(model.order.last + 1)
    network = model.network
    targets = (
        np.full(len(ranks), 2),
        model.order.classes(ranks),
        model.order.paths(ranks),
    )
    predictions = [
        network.log_probabilities(
            model.parameters, np.array([3, 1, masked_id, 5, 9]), *targets
        )
        for masked_id in (4, 7)
    ]
    assert np.array_equal(*predictions)
    assert np.exp(predictions[0]).sum() == pytest.approx(1, abs=1e-5)


def reference_log_probability(model, context_ids, rank):
    """Compute a word's log probability given its context, using hierarchical softmax.

    The class probability is multiplied by each branch probability on the path to the word.
    """
    layers = model.network.layers(model.parameters.astype(float))
    order = model.order
    hidden = (
        layers.hidden @ layers.embeddings[context_ids].ravel()
        + layers.hidden_bias[:, 0]
    )
    hidden = np.maximum(hidden, 0)
    exp_logits = np.exp(layers.output @ hidden + layers.output_bias[:, 0])
    class_id = sum(bound <= rank for bound in order.bounds) - 1
    probability, (low, high) = (
        exp_logits[class_id] / exp_logits.sum(),
        order.bounds[class_id : class_id + 2],
    )
    while high - low > 1:
        middle = (low + high) // 2
        left, right = np.diff(order.mass_before([low, middle, high]))
        node_weights = layers.forks[middle % len(layers.forks)]
        right *= np.exp(node_weights @ layers.projection @ hidden)
        probability *= (left if rank < middle else right) / (left + right)
        low, high = (low, middle) if rank < middle else (middle, high)
    return math.log(probability)


def test_scores_match_per_word_reference(spark, rows):
    config = replace(TRAINING_CONFIG, network=WindowNetwork(classes=6))
    trained_model = masked_lm.train(corpus.documents(spark, rows[:300]), config)
    assert trained_model.network.layers(trained_model.parameters).forks.any()
    vocabulary = trained_model.vocabulary
    for row in masked_lm.score(
        corpus.documents(spark, rows[300:305]), trained_model
    ).collect():
        hashes = arrays.hash_strings(pa.array(row.text.split())).view(np.int64)
        vocab_indices = [
            vocabulary.hashes.tolist().index(word_hash) for word_hash in hashes
        ]
        input_ids = np.array([0, 0, *vocabulary.inputs[vocab_indices], 0, 0])
        expected = sum(
            reference_log_probability(
                trained_model, input_ids[[i, i + 1, i + 3, i + 4]], rank
            )
            for i, rank in enumerate(vocabulary.ranks[vocab_indices])
        )
        assert row.pseudo_log_likelihood == pytest.approx(expected, rel=1e-4)


def test_training_step_matches_numerical_gradient():
    network = WindowNetwork(1, 6, 3, 5, 4)
    rng = np.random.default_rng(0)
    initial_params = rng.normal(0, 0.5, len(network.initial(np.ones(4), 0)))
    example = (np.array([1, 2, 3]), np.array([1]), np.array([2]))
    updated_params = initial_params.copy()
    network.learn(updated_params, *example, rate=1.0)
    central_diffs = [
        network.log_probabilities(initial_params + delta, *example)
        - network.log_probabilities(initial_params - delta, *example)
        for delta in 1e-5 * np.eye(len(initial_params))
    ]
    assert updated_params - initial_params == pytest.approx(
        np.ravel(central_diffs) / 2e-5, abs=1e-5
    )


def test_training_step_matches_numerical_gradient_with_hierarchical_softmax():
    network = WindowNetwork(1, 6, 3, 5, 4)
    rng = np.random.default_rng(0)
    initial_params = rng.normal(0, 0.5, len(network.initial(np.ones(4), 0)))
    order = WordOrder.of(np.zeros(2), np.array([5, 1]), np.array([3, 8]), 4)
    word_rank = np.array([3])
    example = (np.array([1, 2, 3]), np.array([1]), order.classes(word_rank))
    updated_params = initial_params.copy()
    paths = order.paths(word_rank)
    network.learn(updated_params, *example, 1.0, paths)
    central_diffs = [
        network.log_probabilities(initial_params + delta, *example, paths)
        - network.log_probabilities(initial_params - delta, *example, paths)
        for delta in 1e-5 * np.eye(len(initial_params))
    ]
    assert network.layers(updated_params - initial_params).forks.any()
    assert updated_params - initial_params == pytest.approx(
        np.ravel(central_diffs) / 2e-5, abs=1e-5
    )


def test_context_distinguishes_words_in_same_class(spark, rows):
    # With four classes there is one per word shape, and all these words have the same shape.
    config = replace(TRAINING_CONFIG, network=WindowNetwork(classes=4), vocabulary=0)
    trained_model = masked_lm.train(corpus.documents(spark, rows), config)
    texts = [
        generate_sequential_text(5000, 2000),
        shuffled(generate_sequential_text(5000, 2000)),
    ]
    scored_df = masked_lm.score(
        corpus.documents(spark, enumerate(texts)), trained_model
    )
    ordered_row, shuffled_row = scored_df.sort("doc_id").collect()
    # A unigram model would give both texts a perplexity of 20.
    assert ordered_row.pseudo_perplexity < 5
    assert shuffled_row.pseudo_perplexity > 20


def test_training_does_not_depend_on_partitioning(spark, rows, model):
    retrained_model = masked_lm.train(
        corpus.documents(spark, rows[::-1], partitions=7), TRAINING_CONFIG
    )
    assert np.array_equal(retrained_model.parameters, model.parameters)


def test_training_and_scoring_handle_edge_case_rows(spark):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )
    trained_model = masked_lm.train(docs, replace(TRAINING_CONFIG, vocabulary=500))
    actual = corpus.records(masked_lm.score(docs, trained_model))
    assert len(actual) == len(corpus.make_edge_case_rows())
    for row in actual:
        assert row["n_words"] == len(corpus.split_words(row["text"]))
        if row["n_words"]:
            assert -math.inf < row["pseudo_log_likelihood"] < 0
        else:
            assert (row["pseudo_log_likelihood"], row["pseudo_perplexity"]) == (0, None)
    first, second = (
        row["pseudo_log_likelihood"] for row in actual if row["doc_id"] == 9006
    )
    assert first == pytest.approx(second)
    corpus.assert_conflicting_columns_preserved(actual)


def test_words_beyond_vocabulary_limit_keep_individual_counts(spark):
    docs = corpus.documents(spark, [(n, f"w{n} " * n) for n in range(1, 41)])
    unigram_model = masked_lm.train(
        docs, replace(TRAINING_CONFIG, vocabulary=5, epochs=0)
    )
    eval_df = corpus.documents(spark, [(n, f"w{n}") for n in range(41)])
    actual = masked_lm.score(eval_df, unigram_model).sort("doc_id").collect()
    counts = np.array([1, *range(1, 41)])
    expected = np.log(counts / counts.sum())
    assert [row.pseudo_log_likelihood for row in actual] == pytest.approx(
        expected, abs=1e-5
    )


def test_in_memory_and_join_based_vocabulary_lookups_give_same_scores(spark):
    rows = [(n, corpus.generate_text(n % 50, 200)) for n in range(60)]
    docs = corpus.documents(spark, [*rows, rows[0], (None, rows[1][1]), (99, None)])
    config = replace(TRAINING_CONFIG, network=WindowNetwork(inputs=16))
    in_memory_scores = masked_lm.score(docs, masked_lm.train(docs, config))
    join_scores = masked_lm.train_and_score(docs, replace(config, vocabulary=30))
    expected, actual = (
        [row.pseudo_log_likelihood for row in scored_df.sort("doc_id").collect()]
        for scored_df in (in_memory_scores, join_scores)
    )
    assert actual == pytest.approx(expected)


def test_handles_empty_corpus(spark):
    empty_df = corpus.documents(spark, [])
    untrained_model = masked_lm.train(empty_df)
    assert masked_lm.score(empty_df, untrained_model).collect() == []
    scored_df = masked_lm.score(
        corpus.documents(spark, [(1, "any word")]), untrained_model
    )
    assert scored_df.first().pseudo_perplexity == pytest.approx(1)


def test_pseudo_likelihoods_query_outperforms_unigram_baseline(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents").collect()
    counts = Counter(word for doc in docs for word in corpus.split_words(doc.text))
    total = counts.total()
    unigram_log_likelihood = sum(
        count * math.log(count / total) for count in counts.values()
    )
    actual = queries.pseudo_likelihoods(spark, data_dir).collect()
    assert (len(actual), sum(row.n_words for row in actual)) == (len(docs), total)
    assert (
        sum(row.pseudo_log_likelihood for row in actual)
        > unigram_log_likelihood + 0.1 * total
    )
