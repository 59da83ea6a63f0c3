"""Exact Jaccard self-join on word shingles using a token-group matrix, with connected components.

1. *Prune.* Duplicate texts are collapsed into one set. A set is dropped if too few of its smallest
   tokens are among the smallest of any other set; the prefix filter guarantees it has no link.
2. *Seed.* Each set is compared with the leaders of its MinHash buckets, which finds most links
   between near-duplicates. Sets that overlap too little with other components need no further work.
3. *Partition.* The remaining sets are assigned to *groups* of similar sets, keyed by a typical
   token. Sets that also have much rarer tokens, such as the fields of a template, form *subgroups*
   keyed by those. The union of all such fields would not give a useful bound.
4. *Bound.* The token-group matrix stores the union of each group's tokens and, separately, of each
   subgroup's. A set's overlap with those unions is an upper bound on its overlap with any member.
5. *Verify.* A set is compared only with the groups and subgroups whose bound allows a link.

Seeding and grouping are optimizations and never affect which links are found. Every known component
has a *rank*, higher for larger components, and a set only probes for links to higher ranks. Members
of a large component of near-duplicates therefore have no candidate groups. When counting links,
seeding is skipped and every set gets a unique rank, so that each link is found exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from barloom.llm import arrays
from barloom.llm.columns import bind, content_digest, text_or_empty
from barloom.llm.components import connected_components
from barloom.llm.execution import PassthroughColumns, prepare_skew_join, materialize
from barloom.llm.recurrence import (
    ROUTING_SCHEMA,
    filter_recurring,
    build_routing_columns,
)
from barloom.llm.shingles import (
    TokenSets,
    min_hash_bands,
    intersection_sizes,
    shingle_sets,
)
from barloom.session import broadcast_if_small, get_parallelism

Sizes = TypeVar("Sizes", np.ndarray, Column)

# Prefixes and probes are extended by one token per this many. That many more tokens must then
# match, which filters out unrelated texts that share phrases by chance.
_PREFIX_MARGIN, _PROBE_MARGIN = 8, 32
_BAND_ROWS = 2
# A token is rare in a set if the median document frequency is at least this many times its own.
_RARITY = 8
# Tokens above this document frequency stay in the group's union, which caps the lookups per key.
_MOST_RARE_HOLDERS = 1_024
# Minimum token count charged per set when sizing blocks, which also caps the rows per block.
_LEAST_WEIGHT = 256
_RANK_SHIFT = 56


@dataclass(frozen=True)
class Similarity:
    """Two texts link if their shingle sets satisfy ``100 * intersection >= percent * union``.

    ``bands`` and ``block_tokens`` tune seeding and task size; they never change the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 6
    block_tokens: int = 1 << 17

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.bands) < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingles and bands at least 1"
            )

    def needed(self, size: Sizes) -> Sizes:
        """Return the minimum token overlap that a set of this size needs to link to another."""
        scaled = size * self.percent + 99
        return F.floor(scaled / 100) if isinstance(size, Column) else scaled // 100

    def links(self, common: Sizes, size: Sizes, other_size: Sizes) -> Sizes:
        """Return whether two sets of these sizes sharing ``common`` tokens meet the threshold."""
        return (100 + self.percent) * common >= self.percent * (size + other_size)


def _prefix_margin(size: np.ndarray) -> np.ndarray:
    return 1 + size // _PREFIX_MARGIN


def _iter_shingle_chunks(
    batch: pa.RecordBatch, similarity: Similarity
) -> Iterator[tuple[pa.RecordBatch, TokenSets]]:
    for chunk in arrays.chunk_slices(
        pc.binary_length(batch["text"]).to_numpy(), arrays.CHUNK_BYTES
    ):
        yield batch[chunk], shingle_sets(batch["text"][chunk], similarity.shingle_words)


def _count_prefix_matches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Count, for each text, the prefix tokens that also occur in another text's prefix.

    If two sets share ``c`` tokens, the first ``size - c + m`` of each have ``m`` in common.
    """

    def emit_prefix_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, lengths = [], []
            for _, sets in _iter_shingle_chunks(batch, similarity):
                min_overlap = similarity.needed(sets.sizes)
                lengths.append(
                    np.minimum(
                        sets.sizes - min_overlap + _prefix_margin(min_overlap),
                        sets.sizes,
                    )
                )
                row_indices, positions = arrays.expand_segments(lengths[-1])
                tokens.append(sets.tokens[sets.offsets[row_indices] + positions])
            row_indices = arrays.expand_segments(np.concatenate(lengths))[0]
            routing = build_routing_columns(
                np.concatenate(tokens),
                arrays.hash_strings(batch["digest"])[row_indices],
            )
            yield pa.record_batch(
                routing | {"digest": batch["digest"].take(row_indices)}
            )

    occurrences = texts.mapInArrow(
        emit_prefix_tokens, f"{ROUTING_SCHEMA}, digest binary"
    )
    return (
        filter_recurring(occurrences)
        .groupBy("digest")
        .agg(F.count("*").alias("matches"))
    )


def _build_token_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Build a ``node`` per distinct text, with tokens and bands if it passes the prefix filter."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in _iter_shingle_chunks(batch, similarity):
                min_matches = _prefix_margin(
                    similarity.needed(similarity.needed(sets.sizes))
                )
                is_eligible = rows["matches"].fill_null(0).to_numpy() >= min_matches
                tokens = sets.tokens[np.repeat(is_eligible, sets.sizes)]
                eligible_sets = TokenSets(
                    tokens, arrays.sizes_to_offsets(sets.sizes[is_eligible])
                )
                bands = min_hash_bands(
                    eligible_sets, similarity.bands, _BAND_ROWS
                ).ravel()
                yield pa.record_batch(
                    {
                        "digest": rows["digest"],
                        "first_id": rows["first_id"],
                        "size": sets.sizes,
                        "tokens": arrays.to_list_array(
                            tokens, arrays.sizes_to_offsets(is_eligible * sets.sizes)
                        ),
                        "bands": arrays.to_list_array(
                            bands,
                            arrays.sizes_to_offsets(is_eligible * similarity.bands),
                        ),
                    }
                )

    texts = (
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .groupBy(content_digest(F.col("text")).alias("digest"))
        .agg(F.min("doc_id").alias("first_id"), F.first("text").alias("text"))
    )
    matches = _count_prefix_matches(texts, similarity).hint("shuffle_hash")
    schema = (
        "digest binary, first_id long, size long, tokens array<long>, bands array<long>"
    )
    sets = texts.join(matches, "digest", "left").mapInArrow(tokenize, schema)
    return materialize(sets.withColumn("node", F.monotonically_increasing_id()))


def _with_root(rows: DataFrame, roots: DataFrame, node: str, root: str) -> DataFrame:
    """Add the component root for the ``node`` column, defaulting to the node itself."""
    renamed = roots.select(F.col("node").alias(node), F.col("root").alias(root))
    return rows.join(renamed, node, "left").withColumn(root, F.coalesce(root, node))


def _seed_components(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each set an initial ``component`` and ``rank`` from its links to MinHash leaders."""
    buckets = sets.select("node", F.explode("bands").alias("band"))
    leaders = prepare_skew_join(
        buckets.groupBy("band").agg(F.min("node").alias("leader"))
    )
    pairs = (
        buckets.join(leaders, "band").select("node", "leader").filter("node != leader")
    )
    leader_sets = sets.selectExpr(
        "node AS leader", "tokens AS others", "size AS other_size"
    )
    overlap = F.size(F.array_intersect("tokens", "others")).cast("long")
    edges = (
        pairs.distinct()
        .hint("shuffle_hash")
        .join(sets.select("node", "tokens", "size"), "node")
        .join(leader_sets, "leader")
        .filter(similarity.links(overlap, F.col("size"), F.col("other_size")))
    )
    roots = connected_components(edges.select("node", "leader"))
    nodes = _with_root(sets.select("node", "size"), roots, "node", "component")
    rank = F.shiftleft(F.floor(F.log2(F.count("*"))), _RANK_SHIFT) + F.col("component")
    ranks = prepare_skew_join(nodes.groupBy("component").agg(rank.alias("rank")))
    return materialize(nodes.join(ranks, "component"))


def _median_doc_frequency(sorted_postings: Column) -> Column:
    return F.get(sorted_postings, F.shiftright(F.size(sorted_postings), 1))["holders"]


def _median_frequency_token(sorted_postings: Column) -> Column:
    """Return the smallest token whose document frequency is within 2x of the set's median.

    Near-duplicates select the same token unless an edit removes it. Their edits are too rare to be
    selected and boilerplate is too common, so any number of them falls into just a few groups.
    """

    def get_min_token_near(median: Column) -> Column:
        near_median = F.filter(
            sorted_postings,
            lambda entry: entry["holders"].between(median / 2, median * 2),
        )
        return F.array_min(near_median["token"])

    return bind(_median_doc_frequency(sorted_postings), get_min_token_near)


def _rare_bundles(sorted_postings: Column) -> Column:
    """Return the bundles of the rare tokens that distinguish a member from its group.

    Every set containing such a bundle may look up the member. The result is empty if those lookups
    would exceed the group's size, since comparing with the group's members is then cheaper.
    """

    def select_rare_bundles(median: Column) -> Column:
        def keep_if_cheaper(bundles: Column) -> Column:
            lookups = F.aggregate(
                bundles["holders"], F.lit(0).cast("long"), lambda acc, x: acc + x
            )
            return F.when(lookups <= median, bundles["bundle"]).otherwise(F.array())

        max_frequency = F.least(median / _RARITY, F.lit(_MOST_RARE_HOLDERS))
        rare_postings = F.filter(
            sorted_postings, lambda entry: entry["holders"] <= max_frequency
        )
        bundle_entries = F.transform(
            rare_postings, lambda entry: entry.dropFields("token", "top")
        )
        return bind(F.array_distinct(bundle_entries), keep_if_cheaper)

    return bind(_median_doc_frequency(sorted_postings), select_rare_bundles)


def _find_candidate_sets(
    sets: DataFrame, ranked_nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find the sets that overlap other components enough to link, with their shared ``tokens``.

    Tokens that occur in exactly the same sets, such as the shingles around one word, form a
    *bundle*, which the matrix stores once. ``upward`` lists the bundle of each token that also
    occurs at a higher rank, rarest first. Each set is also assigned its ``group``, its ``common``
    bundles and, if it has ``rare`` bundles, a ``subgroup``.
    """
    ranked_sets = sets.select("node", "tokens").join(
        ranked_nodes.hint("shuffle_hash"), "node"
    )
    cross_component_tokens = materialize(
        ranked_sets.select(F.explode("tokens").alias("token"), "node", "rank")
        .groupBy("token")
        .agg(
            F.min("rank").alias("low"),
            F.max("rank").alias("top"),
            F.count("*").alias("holders"),
            F.bit_xor(F.xxhash64("node")).alias("bundle"),
        )
        .filter(F.col("low") < F.col("top"))
        .drop("low")
    )
    posting = F.struct("holders", "bundle", "token", "top")
    candidates = (
        sets.select("node", F.explode("tokens").alias("token"))
        .join(cross_component_tokens.hint("shuffle_hash"), "token")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(posting)).alias("shared"))
        .join(ranked_nodes, "node")
        .filter(F.size("shared") >= similarity.needed(F.col("size")))
    )
    group_columns = {
        "tokens": F.col("shared.token"),
        "upward": F.filter("shared", lambda entry: entry["top"] > F.col("rank"))[
            "bundle"
        ],
        "group": _median_frequency_token(F.col("shared")),
        "rare": _rare_bundles(F.col("shared")),
    }
    subgroup_columns = {
        "common": F.array_except("shared.bundle", "rare"),
        "subgroup": F.when(F.size("rare") > 0, F.xxhash64("group", "rare")),
    }
    return materialize(
        candidates.withColumns(group_columns)
        .withColumns(subgroup_columns)
        .drop("shared")
    )


def build_token_group_matrix(members: DataFrame) -> DataFrame:
    """List the bundles per group and subgroup, with the max rank and size range of their sets.

    ``subgroup`` is null for common bundles, which apply to all members of the ``group``.
    """

    def explode_bundles(bundles_col: str, subgroup: Column) -> DataFrame:
        entry_columns = subgroup.alias("subgroup"), F.explode(bundles_col).alias(
            "bundle"
        )
        return members.select("group", "rank", "size", *entry_columns)

    return (
        explode_bundles("rare", F.col("subgroup"))
        .union(explode_bundles("common", F.lit(None)))
        .groupBy("bundle", "group", "subgroup")
        .agg(
            F.max("rank").alias("top"),
            F.min("size").alias("least"),
            F.max("size").alias("most"),
        )
    )


def _find_candidate_groups(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Find, for each set, the groups whose overlap bound allows a link to a higher rank.

    Only the set's rarest tokens are looked up in the matrix; the bound assumes that the rest match.
    A token present in every group therefore adds no cost. If a group's common tokens are not
    enough, the subgroups whose rare tokens make up the difference are returned instead.
    """
    min_overlap = similarity.needed(F.col("size"))
    n_upward = F.size("upward")
    probe_length = F.least(
        n_upward - min_overlap + 1 + F.floor(min_overlap / _PROBE_MARGIN), n_upward
    )
    probes = candidates.filter(n_upward >= min_overlap).select(
        *("node", "rank", "size"),
        (n_upward - probe_length).alias("assumed"),
        F.explode(F.slice("upward", 1, probe_length.cast("int"))).alias("bundle"),
    )
    probes = materialize(
        probes.groupBy(probes.columns).agg(F.count("*").alias("weight"))
    )
    matrix = materialize(build_token_group_matrix(candidates))
    size_filter = (F.col("most") >= min_overlap) & (
        similarity.needed(F.col("least")) <= F.col("size")
    )

    def compute_overlaps(probes: DataFrame, unions: DataFrame) -> DataFrame:
        return (
            probes.join(unions, "bundle")
            .filter((F.col("top") > F.col("rank")) & size_filter)
            .groupBy("node", "size", "assumed", "group", "subgroup")
            .agg(F.sum("weight").alias("found"), F.min("least").alias("least"))
        )

    def may_link(overlap: Column) -> Column:
        upper_bound = F.col("assumed") + overlap
        return similarity.links(
            upper_bound, F.col("size"), F.greatest("least", min_overlap)
        )

    overlap = F.col("found")
    groups = materialize(
        compute_overlaps(probes, matrix.filter("subgroup IS NULL")).select(
            "node",
            "group",
            overlap.alias("in_common"),
            may_link(overlap).alias("opens"),
        )
    )
    # This join outputs far more rows than it reads, so Spark would give it too few partitions.
    n_partitions = get_parallelism(probes.sparkSession)
    subgroup_matrix = matrix.filter("subgroup IS NOT NULL")
    repartitioned = (
        side.repartition(n_partitions, "bundle").hint("merge")
        for side in (probes, subgroup_matrix)
    )
    subgroups = (
        compute_overlaps(*repartitioned)
        .join(groups, ["node", "group"], "left")
        .fillna({"in_common": 0, "opens": False})
        .filter(~F.col("opens") & may_link(overlap + F.col("in_common")))
    )
    return (
        groups.filter("opens")
        .select("node", "group")
        .union(subgroups.select("node", "subgroup"))
    )


def _label_bipartite_components(
    link_matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a link matrix with the smallest row index in its component.

    A column with no links gets the number of rows as a sentinel.
    """
    n_rows = len(link_matrix)
    row_labels = np.arange(n_rows)
    while True:
        column_labels = np.where(link_matrix, row_labels[:, None], n_rows).min(axis=0)
        new_labels = np.minimum(
            row_labels, np.where(link_matrix, column_labels, n_rows).min(axis=1)
        )
        if (new_labels == row_labels).all():
            return row_labels, column_labels
        row_labels = new_labels[new_labels]


def _build_comparison_cells(
    candidates: DataFrame, similarity: Similarity
) -> GroupedData:
    """Build cells that each pair a block of a group's members with a block of its probe sets."""
    candidate_groups = materialize(_find_candidate_groups(candidates, similarity))
    probes = (
        candidates.drop("group")
        .join(candidate_groups, "node")
        .withColumn("asks", F.lit(True))
    )
    groups = prepare_skew_join(candidate_groups.select("group").distinct())
    memberships = candidates.withColumn(
        "group", F.explode(F.array_compact(F.array("group", "subgroup")))
    )
    members = memberships.join(groups, "group", "semi").withColumn("asks", F.lit(False))
    sides = materialize(
        probes.unionByName(members).drop("upward", "common", "rare", "subgroup")
    )
    is_probe = F.col("asks")
    weight = F.greatest(F.size("tokens"), F.lit(_LEAST_WEIGHT))
    grid_sizes = sides.groupBy("group").agg(
        *(
            F.least(
                F.ceil(F.sum(F.when(side, weight)) / similarity.block_tokens),
                F.count_if(side),
            ).alias(name)
            for side, name in ((is_probe, "rows"), (~is_probe, "columns"))
        )
    )

    def assign_blocks(is_hashed_side: Column, count_col: str) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64("node"), count_col))
        return F.explode(
            F.when(is_hashed_side, hashed_block).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    return (
        sides.join(broadcast_if_small(grid_sizes), "group")
        .withColumn("row", assign_blocks(is_probe, "rows"))
        .withColumn("column", assign_blocks(~is_probe, "columns"))
        .groupBy("group", "row", "column")
    )


def _split_probes_and_members(cell: pa.Table) -> tuple[pa.Table, pa.Table]:
    return cell.filter(cell["asks"]), cell.filter(pc.invert(cell["asks"]))


def _compute_link_matrix(
    probes: pa.Table, members: pa.Table, similarity: Similarity
) -> np.ndarray:
    sets = (
        TokenSets(*arrays.flatten_list_array(side["tokens"]))
        for side in (probes, members)
    )
    sizes = probes["size"].to_numpy()[:, None], members["size"].to_numpy()
    return similarity.links(intersection_sizes(*sets), *sizes)


def _find_component_edges(cells: GroupedData, similarity: Similarity) -> DataFrame:
    """Return component edges that preserve link connectivity, at most one per set and cell."""

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        probes, members = _split_probes_and_members(cell)
        if not len(probes) or not len(members):
            return pa.table(
                {"first": cell["component"][:0], "second": cell["component"][:0]}
            )
        labels = np.concatenate(
            _label_bipartite_components(
                _compute_link_matrix(probes, members, similarity)
            )
        )
        components = np.concatenate(
            [side["component"].to_numpy() for side in (probes, members)]
        )
        linked_indices = np.flatnonzero(
            (labels < len(probes)) & (labels != np.arange(len(labels)))
        )
        return pa.table(
            {
                "first": components[labels[linked_indices]],
                "second": components[linked_indices],
            }
        )

    return cells.applyInArrow(find_cell_edges, "first long, second long")


def _count_similar_docs(cells: GroupedData, similarity: Similarity) -> DataFrame:
    """Sum the ``copies`` of all other texts linked to each ``node``, without shuffling pairs."""

    def count_cell_links(cell: pa.Table) -> pa.Table:
        probes, members = _split_probes_and_members(cell)
        if not len(probes) or not len(members):
            return pa.table({"node": cell["node"][:0], "partners": cell["copies"][:0]})
        is_higher_rank = probes["rank"].to_numpy()[:, None] < members["rank"].to_numpy()
        link_matrix = _compute_link_matrix(probes, members, similarity) & is_higher_rank
        totals = [
            link_matrix @ members["copies"].to_numpy(),
            probes["copies"].to_numpy() @ link_matrix,
        ]
        nodes = [side["node"].to_numpy() for side in (probes, members)]
        return pa.table(
            {"node": np.concatenate(nodes), "partners": np.concatenate(totals)}
        )

    cell_counts = cells.applyInArrow(count_cell_links, "node long, partners long")
    return cell_counts.groupBy("node").agg(F.sum("partners").alias("partners"))


def _cluster_texts(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each distinct text's ``size``, ``first_id`` and cluster representative (``head``)."""
    sets = _build_token_sets(docs, similarity)
    eligible_sets = sets.filter(F.size("tokens") > 0)
    ranked_nodes = _seed_components(eligible_sets, similarity)
    cells = _build_comparison_cells(
        _find_candidate_sets(eligible_sets, ranked_nodes, similarity), similarity
    )
    edges = _find_component_edges(cells, similarity)
    initial_components = ranked_nodes.select("node", "component")
    roots = _with_root(
        initial_components, connected_components(edges), "component", "root"
    )

    texts = _with_root(
        sets.select("node", "digest", "first_id", "size"), roots, "node", "root"
    )
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "digest")
    representatives = prepare_skew_join(
        texts.groupBy("root").agg(F.min(sort_key).alias("head"))
    )
    return materialize(
        texts.join(representatives, "root").select("digest", "first_id", "size", "head")
    )


def _with_clusters(
    docs: DataFrame, passthrough: PassthroughColumns, similarity: Similarity
) -> DataFrame:
    keyed_df = passthrough.beside(
        own_id=F.col("doc_id").cast("long"), digest=content_digest(text_or_empty())
    )
    return keyed_df.join(
        _cluster_texts(docs, similarity).hint("shuffle_hash"), "digest"
    )


def link_similar(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Shingles come from ``shingles.shingle_sets`` and are compared by their 64-bit hashes. A text
    that is null or has no words has no shingles or links and forms its own component. Null ids are
    ignored unless all ids in the component are null. Rows sharing an id are linked only by text.
    """
    passthrough = PassthroughColumns(docs)
    component_id = F.when(F.col("size") > 0, F.col("head.first_id")).otherwise(
        F.col("own_id")
    )
    clustered_df = _with_clusters(docs, passthrough, similarity)
    return passthrough.restore(
        clustered_df, n_shingles=F.col("size"), component_id=component_id
    )


def count_links(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Add ``n_links``, the number of other rows that each row links to, including exact duplicates.

    Ids are ignored, so duplicate rows link to each other. A text that is null or has no words has
    no links. Exact duplicates add no comparisons, but every link between distinct texts is checked:
    unlike in ``link_similar``, the work is quadratic in the size of a near-duplicate cluster,
    though it runs in bounded blocks.
    """
    passthrough = PassthroughColumns(docs)
    keyed_df = passthrough.beside(digest=content_digest(text_or_empty()))
    digest_counts = materialize(
        keyed_df.groupBy("digest").agg(F.count("*").alias("copies"))
    )
    sets = _build_token_sets(docs, similarity)
    texts = sets.select("node", "digest", "size").join(digest_counts, "digest")
    ranked_nodes = texts.select("node", "size", "copies", F.col("node").alias("rank"))
    candidates = _find_candidate_sets(
        sets.filter(F.size("tokens") > 0), ranked_nodes, similarity
    )
    similar_counts = _count_similar_docs(
        _build_comparison_cells(candidates, similarity), similarity
    )

    total_links = F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
    n_links = F.when(F.col("size") > 0, total_links).otherwise(0).alias("n_links")
    link_counts = materialize(
        texts.join(similar_counts, "node", "left").select("digest", n_links)
    )
    return passthrough.restore(
        keyed_df.join(link_counts.hint("shuffle_hash"), "digest"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep only the row with the smallest id in each ``link_similar`` component, unchanged.

    Ties are broken by the smaller text digest. Rows with no words are all kept, except that rows
    with the same id and text are always deduplicated.
    """
    passthrough = PassthroughColumns(docs)
    is_representative = (F.col("digest") == F.col("head.digest")) & F.col(
        "own_id"
    ).eqNullSafe(F.col("first_id"))
    representatives = _with_clusters(docs, passthrough, similarity).filter(
        is_representative | (F.col("size") == 0)
    )
    return passthrough.restore(representatives.dropDuplicates(["digest", "own_id"]))
