import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from barloom.llm import jaccard, queries, queries_sql
from barloom.llm.components import connected_components
from barloom.llm.jaccard import Similarity
from tests.compare import assert_matches_sql
from tests.llm import corpus


def shingles(text, size):
    words = corpus.split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_edges(sets, similarity):
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            yield a, b


def brute_force_components(rows, similarity):
    sets = [shingles(row[1], similarity.shingle_words) for row in rows]
    components = [{n} for n in range(len(rows))]
    for a, b in brute_force_edges(sets, similarity):
        merged = components[a] | components[b]
        for n in merged:
            components[n] = merged
    component_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        zip((row[0] for row in rows), map(len, sets), component_ids, strict=True)
    )


def assert_matches_brute_force(spark, rows, similarity):
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    actual = corpus.records(jaccard.link_similar(docs, similarity))
    triples = Counter(
        (row["doc_id"], row["n_shingles"], row["component_id"]) for row in actual
    )
    assert triples == brute_force_components(rows, similarity)
    corpus.assert_conflicting_columns_preserved(actual)
    return {row["doc_id"]: row["component_id"] for row in actual}


def test_components_for_duplicates_chains_borderline_pairs_and_edge_cases(spark):
    words = corpus.split_words(corpus.generate_text("chain", 600))
    borderline = [("a", 104), ("a", 84), ("b", 104), ("b", 83)]
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in borderline
    ]
    texts += ["Two Words", "two\twords", "É x", "é x"]
    texts += [" ".join(words[i : i + 104]) for i in range(0, 400, 10)]
    texts += [
        corpus.edited(corpus.generate_text("loose", 150), n, n % 5) for n in range(150)
    ]
    texts += [
        f"{corpus.generate_text('common', 90)} {corpus.generate_text(n, n)}"
        for n in range(60)
    ]
    rows = [*enumerate(texts), *corpus.make_edge_case_rows()]
    component_ids = assert_matches_brute_force(
        spark, rows, Similarity(block_tokens=8000)
    )
    assert [component_ids[n] for n in (1, 3, 5, 7, 47, 9002)] == [0, 3, 4, 7, 8, 9002]


@pytest.mark.parametrize("percent", [45, 70])
def test_links_do_not_depend_on_minhash_recall(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(4000 // percent - 35)]
    texts = [" ".join(rng.sample(vocabulary, rng.randint(1, 12))) for _ in range(400)]
    component_ids = assert_matches_brute_force(
        spark, list(enumerate(texts)), Similarity(1, percent, bands=1)
    )
    assert 20 < len(set(component_ids.values())) < 390


@pytest.mark.parametrize(
    "similarity", [Similarity(block_tokens=8000), Similarity(1, 45)]
)
def test_every_link_is_counted_once(spark, similarity):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(18)]
    texts = [
        corpus.edited(corpus.generate_text("loose", 150), n, n % 5) for n in range(120)
    ]
    texts += [" ".join(rng.sample(vocabulary, rng.randint(1, 12))) for _ in range(150)]
    rows = [
        *enumerate([*texts, *texts[::7], texts[1].swapcase()]),
        *corpus.make_edge_case_rows(),
    ]
    sets = [shingles(row[1], similarity.shingle_words) for row in rows]
    degrees = Counter(
        node for edge in brute_force_edges(sets, similarity) for node in edge
    )
    assert len(set(degrees.values())) > 5

    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    actual = corpus.records(jaccard.count_links(docs, similarity))
    expected = Counter((row[0], degrees[n]) for n, row in enumerate(rows))
    assert Counter((row["doc_id"], row["n_links"]) for row in actual) == expected
    corpus.assert_conflicting_columns_preserved(actual)


def make_templated_documents(num_docs):
    """Generate documents from one template, with a Jaccard similarity of about 0.55.

    Every 50th document is a near-duplicate of the previous one.
    """
    rng = random.Random(num_docs)
    template = corpus.split_words(corpus.generate_text("form", 200))
    docs = []
    for doc_id in range(num_docs):
        is_near_duplicate = doc_id % 50 == 49
        words = list(docs[-1] if is_near_duplicate else template)
        for position in rng.sample(
            range(8, 200, 16), rng.randint(1, 6) if is_near_duplicate else 12
        ):
            words[position] = f"field{rng.randrange(40)}"
        docs.append(words)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(docs)]


@pytest.fixture
def without_seeds(monkeypatch):
    def seed_singleton_components(sets, similarity):
        return sets.selectExpr("node", "size", "node AS component", "node AS rank")

    monkeypatch.setattr(jaccard, "_seed_components", seed_singleton_components)


def test_finds_and_counts_all_links_in_templated_documents_without_seeding(
    spark, without_seeds
):
    rows = make_templated_documents(500)
    template = corpus.split_words(corpus.generate_text("form", 200))
    for prefix_length in range(0, 200, 5):
        words = (
            rows[prefix_length % 3][1].split()[:prefix_length]
            + template[prefix_length:]
        )
        rows.append((1000 + prefix_length, " ".join(words)))
    assert (
        400
        < len(set(assert_matches_brute_force(spark, rows, Similarity()).values()))
        < 500
    )

    sets = [shingles(text, 5) for _, text in rows]
    degrees = Counter(
        node for edge in brute_force_edges(sets, Similarity()) for node in edge
    )
    link_counts_df = jaccard.count_links(corpus.documents(spark, rows)).select(
        "doc_id", "n_links"
    )
    assert dict(link_counts_df.collect()) == {
        row[0]: degrees[n] for n, row in enumerate(rows)
    }


def test_templated_documents_avoid_all_pairs_comparison(spark, without_seeds):
    similarity, num_docs = Similarity(), 2000
    sets = jaccard._build_token_sets(
        corpus.documents(spark, make_templated_documents(num_docs)), similarity
    )
    candidates = jaccard._find_candidate_sets(
        sets, jaccard._seed_components(sets, similarity), similarity
    )
    pair_count = (F.count_if("asks") * F.count_if(~F.col("asks"))).alias("pairs")
    cells = jaccard._build_comparison_cells(candidates, similarity).agg(pair_count)
    assert candidates.count() == num_docs
    assert 0 < cells.agg(F.sum("pairs")).first()[0] < num_docs


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = corpus.generate_text(1, 200)
    rows = [
        (5, text),
        (3, corpus.edited(text, 1, 1)),
        (3, corpus.edited(text, 2, 1)),
        (None, text),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, rows + corpus.make_edge_case_rows())
    )
    deduped_df = jaccard.drop_near_duplicates(docs)
    actual = corpus.records(deduped_df)
    expected = [3, None, 9001, 9002, 9003, 9004, 9005, 9005, 9006, 9007]
    assert Counter(row["doc_id"] for row in actual) == Counter(expected)
    assert deduped_df.columns == docs.columns
    corpus.assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("operator", [jaccard.link_similar, jaccard.count_links])
def test_handles_empty_corpus(spark, operator):
    assert operator(corpus.documents(spark, [])).collect() == []


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(500), 500)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (900, 901), (7, 7)], "a long, b long"
    )
    roots = dict(connected_components(edges).collect())
    assert roots == {901: 900, **dict.fromkeys(range(1, 500), 0)}


def test_near_duplicates_query_matches_sql(spark, data_dir):
    actual = queries.near_duplicates(spark, data_dir)
    assert_matches_sql(actual, data_dir, queries_sql.NEAR_DUPLICATE_COMPONENTS)
