import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from barloom.llm import mixing, queries
from barloom.llm.mixing import MixConfig
from tests.llm import corpus


def weights(spark, *rows):
    return spark.createDataFrame(list(rows), "source string, weight double")


def test_allocation_redistributes_excess_over_cap():
    shares = mixing.allocate_by_weight(
        100, np.array([6.0, 3, 1, 0]), np.array([10.0, 50, 99, 99])
    )
    assert shares.tolist() == pytest.approx([10, 50, 40, 0])
    assert mixing.allocate_by_weight(100, np.ones(2), np.array([1.0, 2])).tolist() == [
        1,
        2,
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_blocks_are_permuted(size):
    permutations = [
        mixing.permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or permutations[0] != permutations[1]


def test_split_quotas_is_exact_and_consistent_across_shard_ranges():
    quotas = np.array([5000, 0, 1, 333, 1200])
    splits = list(mixing.split_quotas(quotas, 37, range(37), seed=3))
    counts = np.array([allocation for _, _, allocation in splits])
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert np.ptp(counts.sum(axis=1)) <= 1
    assert np.array_equal(
        [offsets for _, offsets, _ in splits], counts.cumsum(axis=0) - counts
    )
    subrange_counts = [
        allocation
        for _, _, allocation in mixing.split_quotas(quotas, 37, range(11, 20), seed=3)
    ]
    assert np.array_equal(subrange_counts, counts[11:20])


def test_shard_counts_follow_hypergeometric_distribution():
    trials = (
        mixing.split_quotas(np.array([30, 70]), 5, range(3, 4), seed)
        for seed in range(3000)
    )
    samples = [allocation[0] for splits in trials for _, _, allocation in splits]
    assert np.mean(samples) == pytest.approx(20 * 0.3, rel=0.02)
    assert np.var(samples) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.1)


def test_hypergeometric_sampling_is_exact_and_unbiased_for_trillions_of_blocks():
    counts = np.array([3, 0, 7]) * 10**12
    rng = np.random.default_rng(0)
    samples = np.array(
        [mixing.sample_hypergeometric(rng, counts, 5 * 10**12) for _ in range(3000)]
    )
    assert (samples.sum(axis=1) == 5 * 10**12).all() and not samples[:, 1].any()
    variance = 5e12 * 0.3 * 0.7 * 0.5
    assert samples[:, 0].mean() == pytest.approx(
        1.5e12, abs=4 * np.sqrt(variance / 3000)
    )
    assert samples[:, 0].var() == pytest.approx(variance, rel=0.1)


def test_mix_preserves_rows_differing_by_one_microsecond(spark):
    columns = [
        "1L AS doc_id",
        "'a b' AS text",
        "'web' AS source",
        "timestamp_micros(id) AS seen",
    ]
    mixed_df = mixing.mix(
        spark.range(2).selectExpr(*columns), weights(spark, ("web", 1.0))
    )
    assert sorted(row.seen.microsecond for row in mixed_df.collect()) == [0, 1]


def test_mix_meets_exact_word_targets_with_edge_case_rows(spark):
    rows = [
        (n, corpus.generate_text(n, 5 + n % 40), "en", "hot" if n % 4 else "rare")
        for n in range(3000)
    ]
    rows += [(5000, "never taken", "en", "unweighted"), *corpus.make_edge_case_rows()]
    weights_df = weights(
        spark, ("hot", 1.0), ("rare", 9.0), ("web", 4.0), (None, 1.0), (None, None)
    )
    config = MixConfig(
        volume=1.5, max_epochs=2, cut_to_target=True, block_words=500, shard_blocks=40
    )

    def run_mix(num_partitions):
        docs = corpus.with_conflicting_columns(
            corpus.documents(spark, rows, num_partitions)
        )
        return corpus.records(mixing.mix(docs, weights_df, config))

    actual = run_mix(3)
    source_sizes = Counter()
    sampled_words = Counter()
    for row in rows:
        source_sizes[(*row, "en", "web")[3]] += len(corpus.split_words(row[1]))
    for row in actual:
        assert row["taken"] == len(corpus.split_words(row["text"])) > 0
        sampled_words[row["source"]] += row["taken"]
    remaining = (
        1.5 * source_sizes.total() - 2 * source_sizes["rare"] - 2 * source_sizes[None]
    )
    capped_targets = {"rare": 2 * source_sizes["rare"], None: 2 * source_sizes[None]}
    assert sampled_words == pytest.approx(
        {**capped_targets, "hot": remaining / 5, "web": 4 * remaining / 5}, abs=0.5
    )
    assert (
        max(Counter(row["doc_id"] for row in actual if row["source"] != "web").values())
        == 2
    )
    corpus.assert_conflicting_columns_preserved(actual)

    def group_by_shard(records):
        runs = [
            (shard, list(group))
            for shard, group in groupby(records, lambda row: row["shard"])
        ]
        assert len(runs) == len(dict(runs)) > 10
        return dict(runs)

    assert group_by_shard(actual) == group_by_shard(run_mix(7))


def test_untruncated_mix_is_within_half_a_document_of_target(spark):
    rows = [(n, corpus.generate_text(n, 100), "en", "ab"[n % 2]) for n in range(40)]
    docs = corpus.documents(spark, rows)
    weights_df = weights(spark, ("a", 1.0), ("b", 2.0))
    plan = mixing.plan_mix(docs, weights_df, MixConfig(volume=0.5)).collect()
    assert len(plan) == 40
    assert Counter(row.source for row in plan if row.taken) == {"a": 7, "b": 13}
    assert {(row.taken, row.shard is None) for row in plan} == {(0, True), (100, False)}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_mix_returns_no_rows_for_empty_or_blank_input(spark, rows):
    assert (
        mixing.mix(
            corpus.documents(spark, rows), weights(spark, ("web", 1.0))
        ).collect()
        == []
    )


def test_source_mix_query_counts_words_in_shuffled_output(spark, tmp_path):
    rows = [
        (n, corpus.generate_text(n, 5 + n % 40), "en", "abc"[n % 3]) for n in range(90)
    ]
    rows += corpus.make_edge_case_rows()
    corpus.documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.source_mix(spark, str(tmp_path))
    actual = result_df.collect()
    executed_plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Sort \[shard#.*shuffle_key#", executed_plan)

    docs = queries.read_table(spark, str(tmp_path), "documents")
    plan_by_doc = defaultdict(list)
    for row in mixing.plan_mix(
        docs, queries.assign_source_weights(docs), queries.MIX_CONFIG
    ).collect():
        plan_by_doc[row.doc_id, bytes(row.row_key), row.copy] += (
            [row] if row.taken else []
        )
    assert len(actual) == len(rows)
    assert Counter((row.doc_id, row.taken, *row.shards) for row in actual) == Counter(
        (
            doc_id,
            sum(row.taken for row in plan_rows),
            *sorted(row.shard for row in plan_rows),
        )
        for (doc_id, *_), plan_rows in plan_by_doc.items()
    )


def test_source_mix_query_meets_source_targets(spark, small_data_dir):
    actual = queries.source_mix(spark, small_data_dir).collect()
    by_source = defaultdict(list)
    docs = queries.read_table(spark, small_data_dir, "documents").collect()
    word_counts = {doc.doc_id: len(corpus.split_words(doc.text)) for doc in docs}
    assert {row.doc_id: row.size for row in actual} == word_counts
    for row in actual:
        assert row.taken <= 2 * row.size
        by_source[row.source].append(row)
    first_rows = [by_source[source][0] for source in sorted(by_source)]
    assert sum(row.target for row in first_rows) == pytest.approx(
        1.5 * sum(row.size for row in actual)
    )
    words_per_weight = max(
        row.target / (3, 1, 2)[n % 3] for n, row in enumerate(first_rows)
    )
    for n, first in enumerate(first_rows):
        assert first.target == pytest.approx(
            min(words_per_weight * (3, 1, 2)[n % 3], 2 * first.source_size)
        )
        assert (
            abs(sum(row.taken for row in by_source[first.source]) - first.target) <= 0.5
        )
