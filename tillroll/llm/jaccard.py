"""Exact groups of near duplicates: a Jaccard self-join by T-occurrence search.

1. Documents with equal shingle sets are represented by one of them.
2. A census orders all shingles by rarity. Two similar sets share one of their rarest shingles, so
   most documents, whose rarest shingles are theirs alone, are finished here.
3. The holders of each such shingle elect a leader and meet in its circle. Every similar pair is in
   the circle of its rarest common shingle, so a set's rarer shingles count as unshared there. A set
   travels once for each leader, not once for each shingle, and only if it has enough left to share.
4. A circle is cut into tiles that fit in memory, and each is searched with DivideSkip. Sets that
   are connected already are skipped, so n near copies cost about n links, not n squared. So are
   sets whose bitmaps prove that they differ too much.
5. In a circle of several tiles, the sets outside its main component are searched in all tiles.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial, reduce
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    hash_ngrams,
    lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from tillroll.llm.blocks import BLOCK_BYTES, Blocks
from tillroll.llm.census import (
    TOKEN_MESSAGE_SCHEMA,
    TokenPartitioner,
    ballots,
    resolve_token_requests,
    lookup_token_responses,
)
from tillroll.llm.divide_skip import InvertedIndex
from tillroll.llm.frames import Columns, make_table_builder
from tillroll.llm.texts import Texts
from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup
from tillroll.session import shuffle_partitions
from tillroll.sources.scratch import materialize

TILE_SHINGLES = 1 << 19

_TILE_SETS = 1024
# Minimum tile fill factor, used when only a few sets must probe every partition of their group.
_MIN_TILE_FILL = 1 / 16
_WORD_BYTES = 6
_BITS_PER_SHINGLE = 6
_SETS_SCHEMA = "block long, row long, doc_id long, n_shingles long, digest binary"
# ``prefix`` holds the set's rarest tokens, excluding the ``n_own`` tokens unique to it. The first
# ``n_indexed`` of them are enough to find all similar sets of equal or greater size. ``frequency``
# is the frequency of the first prefix token.
_NODES_SCHEMA = (
    "node long, size long, n_own long, n_indexed long, frequency long, prefix array<long>, "
    "shingles binary"
)
_LINKS_SCHEMA = "leader long, a long, b long"


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity over ``width``-word shingles, with an inclusive ``threshold``."""

    width: int
    threshold: Fraction

    def sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle fingerprints and the count per text."""
        words = texts.lowered().words()
        # Pad each text so that one with fewer than ``width`` words still yields a shingle.
        pad_positions = np.repeat(words.offsets[1:], self.width - 1)
        hashes = hash_ngrams(np.insert(words.hashes(), pad_positions, 0), self.width)
        counts = np.maximum(words.counts - self.width + 1, words.counts > 0)
        hashes = hashes[
            concat_ranges(
                lengths_to_offsets(words.counts + self.width - 1)[:-1], counts
            )
        ]
        for start, end in pairwise(lengths_to_offsets(counts).tolist()):
            hashes[start:end].sort()
        text_ids = lengths_to_segment_ids(counts)
        run_starts, _ = find_runs(text_ids, hashes)
        return hashes[run_starts], np.bincount(
            text_ids[run_starts], minlength=len(counts)
        )

    def overlap_needed(self, size: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for two sets of these sizes to be similar."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-numerator * (size + other) // (numerator + denominator))

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a similar set, which is also a lower bound on the overlap."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-numerator * size // denominator)

    def largest_partner(self, size: np.ndarray | Column, n_own: np.ndarray | Column):
        """Return the maximum size of a similar set, given ``n_own`` unshared shingles."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (size - n_own) * (numerator + denominator) / numerator - size


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Group documents into the connected components of their similarity graph.

    Each document is represented by its distinct ``width``-word shingles after ASCII lowercasing; a
    shorter text yields one shingle. Two sets are similar if their Jaccard index is at least
    ``threshold``. Comparing shingles by 64-bit fingerprints is the only approximation.

    Adds ``n_shingles``, ``component_id`` (the group's smallest id, null only if all ids are) and
    ``is_first``, which is true for exactly one row per group, a row with that id. A null text or
    one without words forms its own group; duplicate rows with words share a group.
    Other columns pass through unless an output column has the same name. Empty input gives empty
    output. ``block_bytes`` and ``tile_shingles`` affect only partitioning, not the result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    similarity = Similarity(width, Fraction(threshold).limit_denominator(10**6))
    blocks = Blocks.of(docs, block_bytes)

    set_summaries = materialize(
        blocks.map(partial(_summarise_shingle_sets, similarity), _SETS_SCHEMA)
    )
    row_key = F.struct("row", "block")
    representatives = materialize(
        set_summaries.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min(row_key).alias("first"))
        .select("digest", F.col("first.row").alias("node"), "first.block")
    )
    nodes = _build_candidate_nodes(
        blocks, representatives.select("block", "node"), similarity
    )
    components = _find_similarity_components(nodes, similarity, tile_shingles)

    rows = lookup(set_summaries, representatives.drop("block"), "digest", "left")
    rows = lookup(
        rows.withColumn("node", F.coalesce("node", "row")), components, "node", "left"
    )
    rows = materialize(
        rows.withColumn("component", F.coalesce("component", "node")).drop("digest")
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "row")
    first_rows = rows.groupBy("component").agg(F.min(sort_key).alias("first"))
    memberships = lookup(rows, first_rows, "component").select(
        "block",
        "row",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("first.row") == F.col("row")).alias("is_first"),
    )
    return blocks.annotate(
        memberships,
        _sort_memberships_by_row,
        "n_shingles long, component_id long, is_first boolean",
    )


def _summarise_shingle_sets(
    similarity: Similarity, block: int, documents: pa.Table
) -> Columns:
    shingles, sizes = similarity.sets(Texts.of(documents["text"]))
    spans = pairwise(lengths_to_offsets(sizes).tolist())
    digests = [
        blake2b(shingles[start:end], digest_size=16).digest() for start, end in spans
    ]
    id_columns = {name: documents[name] for name in ("block", "row", "doc_id")}
    return id_columns | {"n_shingles": sizes, "digest": pa.array(digests, pa.binary())}


def _sort_memberships_by_row(documents: pa.Table, memberships: pa.Table) -> Columns:
    memberships = memberships.sort_by("row")
    return dict(zip(memberships.column_names, memberships.columns, strict=True))


def _build_candidate_nodes(
    blocks: Blocks, representatives: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the distinct sets that share at least one of their prefix tokens with another set."""
    partitioner = TokenPartitioner.sized_for(blocks.n_bytes / _WORD_BYTES)

    def get_shingle_sets(
        documents: pa.Table, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = np.sort(messages["node"].drop_null().to_numpy())
        texts = documents["text"].take(
            np.searchsorted(documents["row"].to_numpy(), rows)
        )
        return rows, *similarity.sets(Texts.of(texts))

    def count_tokens(block: int, documents: pa.Table, messages: pa.Table) -> Columns:
        tokens = np.sort(partitioner.tokens(get_shingle_sets(documents, messages)[1]))
        run_starts, counts = find_runs(tokens)
        return ballots(block, tokens[run_starts], counts)

    def sum_shared_frequencies(token_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        total = np.minimum(np.bincount(token_ids, counts), np.iinfo(np.int32).max)
        return np.where(total > 1, total, 0)

    def build_prefixes(block: int, documents: pa.Table, messages: pa.Table) -> Columns:
        rows, shingles, sizes = get_shingle_sets(documents, messages)
        tokens = partitioner.tokens(shingles)
        frequency = lookup_token_responses(
            tokens, messages.filter(messages["keys"].is_valid())
        )
        return _compute_prefixes(similarity, rows, shingles, sizes, tokens, frequency)

    responses = resolve_token_requests(
        blocks.join(representatives, count_tokens, TOKEN_MESSAGE_SCHEMA),
        sum_shared_frequencies,
    )
    messages = responses.unionByName(representatives, allowMissingColumns=True)
    return materialize(blocks.join(messages, build_prefixes, _NODES_SCHEMA))


def _compute_prefixes(
    similarity: Similarity,
    rows: np.ndarray,
    shingles: np.ndarray,
    sizes: np.ndarray,
    tokens: np.ndarray,
    frequency: np.ndarray,
) -> Columns:
    n_own = np.bincount(
        lengths_to_segment_ids(sizes)[frequency == 0], minlength=len(sizes)
    )
    n_prefix = sizes - similarity.smallest_partner(sizes) + 1 - n_own
    starts = lengths_to_offsets(sizes)[:-1]
    rows, starts, sizes, n_own, n_prefix = (
        values[(n_prefix > 0) & (sizes > 0)]
        for values in (rows, starts, sizes, n_own, n_prefix)
    )
    shingle_indices = concat_ranges(starts, sizes)
    frequency_order = shingle_indices[
        np.lexsort(
            (
                tokens[shingle_indices],
                frequency[shingle_indices],
                lengths_to_segment_ids(sizes),
            )
        )
    ]
    first_shared = lengths_to_offsets(sizes)[:-1] + n_own
    prefixes = tokens[frequency_order[concat_ranges(first_shared, n_prefix)]]
    packed = [
        shingles[start : start + size].tobytes()
        for start, size in zip(starts, sizes, strict=True)
    ]
    return {
        "node": rows,
        "size": sizes,
        "n_own": n_own,
        "n_indexed": sizes - similarity.overlap_needed(sizes, sizes) + 1 - n_own,
        "frequency": frequency[frequency_order[first_shared]],
        "prefix": lists(prefixes, n_prefix),
        "shingles": pa.array(packed, pa.binary()),
    }


def _build_candidate_groups(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(leader, node, size, n_own)`` for sets that may have a match in each candidate group.

    A token's leader is the most typical set containing it; among near duplicates, the original.

    Here ``n_own`` counts all shingles rarer than the first token that assigns the set to the group;
    pairs sharing one of those are compared in another group. In a large group of near duplicates
    few edits are unique, so counting only globally unique shingles would prune nothing.
    """
    postings = nodes.select("*", F.posexplode("prefix").alias("place", "token"))
    leader_sort_key = F.struct(
        F.col("n_own") / F.col("size"), -F.col("frequency"), "node"
    )
    candidate = F.when(F.col("place") < F.col("n_indexed"), leader_sort_key)
    leaders = (
        postings.groupBy("token")
        .agg(F.min(candidate)["node"].alias("leader"), F.count("*").alias("holders"))
        .filter(F.col("leader").isNotNull() & (F.col("holders") > 1))
    )
    members = materialize(
        lookup(postings, leaders, "token")
        .groupBy("leader", "node", "size")
        .agg(F.min(F.col("n_own") + F.col("place")).alias("n_own"))
    )
    min_sizes = members.groupBy("leader").agg(F.min("size").alias("smallest"))
    passes_size_filter = F.col("smallest") <= similarity.largest_partner(
        F.col("size"), F.col("n_own")
    )
    return materialize(
        lookup(members, min_sizes, "leader").filter(passes_size_filter).drop("smallest")
    )


def _find_similarity_components(
    nodes: DataFrame, similarity: Similarity, tile_shingles: int
) -> DataFrame:
    """Return ``(node, component)`` for each set that is similar to at least one other set."""
    search = partial(_search, nodes, similarity)
    members = _partition_groups(
        _build_candidate_groups(nodes, similarity), tile_shingles, fill=_MIN_TILE_FILL
    )

    # The component roots found in a group's tiles are compared with each other in the next pass.
    edges, active_members = [], members
    while not edges or not active_members.isEmpty():
        leaders = active_members.withColumns(
            {"node": F.col("leader"), "n_own": F.lit(0)}
        )
        assignments = leaders.union(active_members).groupBy("leader", "part", "node")
        assignments = assignments.agg(F.min("n_own").alias("n_own"))
        edges.append(
            search(_assign_tiles(assignments, F.lit(0), asks=True, listed=True))
        )
        roots = edges[-1].select("leader", F.col("b").alias("node")).distinct()
        pending_members = active_members.filter(
            (F.col("parts") > 1) & (F.col("node") != F.col("leader"))
        )
        active_members = _partition_groups(
            lookup(pending_members, roots, ["leader", "node"]), tile_shingles
        )
    components = _find_star_components(reduce(DataFrame.union, edges))

    multi_tile_members = _with_component_label(
        members.filter(F.col("parts") > 1), "node", components, "component"
    )
    cross_tile_edges = search(
        _assign_unmatched_to_tiles(
            materialize(multi_tile_members), similarity, tile_shingles
        )
    )
    for endpoint in ("a", "b"):
        cross_tile_edges = _with_component_label(
            cross_tile_edges, endpoint, components, endpoint
        )
    merged = _find_star_components(
        materialize(cross_tile_edges.filter(F.col("a") != F.col("b")))
    )
    return (
        _with_component_label(components, "component", merged, "component")
        .union(merged)
        .distinct()
    )


def _find_star_components(edges: DataFrame) -> DataFrame:
    """Find connected components by contracting each star to its root, then connecting the roots."""
    endpoints = edges.select("a", "b").union(edges.select("b", F.lit(None)))
    roots = endpoints.groupBy("a").agg(F.coalesce(F.min("b"), "a"))
    roots = materialize(roots.toDF("node", "component"))
    for endpoint in ("a", "b"):
        edges = _with_component_label(edges, endpoint, roots, endpoint)
    root_components = connected_components(edges.select("a", "b"))
    return materialize(
        _with_component_label(roots, "component", root_components, "component")
    )


def _assign_unmatched_to_tiles(
    members: DataFrame, similarity: Similarity, tile_shingles: int
) -> DataFrame:
    """Assign sets outside a group's largest component to every size-compatible partition.

    The group is repartitioned so each partition is as large as its unmatched sets combined. A few
    such sets are spread over many tasks; many are replicated to as few partitions as memory allows.
    """
    component_sizes = members.groupBy("leader", "component").agg(
        F.sum("size").alias("shingles")
    )
    largest = F.max(F.struct("shingles", "component"))["component"]
    main_components = component_sizes.groupBy("leader").agg(largest.alias("main"))
    unmatched = lookup(members, main_components, "leader").filter(
        F.col("component") != F.col("main")
    )
    unmatched = _partition_groups(unmatched, tile_shingles).withColumnRenamed(
        "part", "turn"
    )
    fill_factors = unmatched.groupBy("leader").agg(
        _tile_count(tile_shingles).alias("fill")
    )
    members = _partition_groups(
        lookup(members, fill_factors, "leader"), tile_shingles, fill=F.max("fill")
    )

    max_match_size = similarity.largest_partner(F.col("size"), F.col("n_own"))
    partition_bounds = members.groupBy("leader", "part").agg(
        F.min("size").alias("smallest"), F.max(max_match_size).alias("limit")
    )
    probes = materialize(
        lookup(unmatched, partition_bounds, "leader")
        .filter(
            (F.col("smallest") <= max_match_size) & (F.col("size") <= F.col("limit"))
        )
        .select("leader", "part", "turn", "node", "n_own")
    )
    indexed_members = lookup(
        members, probes.drop("node", "n_own").distinct(), ["leader", "part"]
    )
    return _assign_tiles(probes, F.col("turn"), asks=True, listed=False).union(
        _assign_tiles(indexed_members, F.col("turn"), asks=False, listed=True)
    )


def _tile_count(tile_shingles: int) -> Column:
    """Return an aggregate for the fractional number of tiles a group of sets would fill."""
    return F.sum(F.greatest(F.col("size") / tile_shingles, F.lit(1 / _TILE_SETS)))


def _partition_groups(
    members: DataFrame, tile_shingles: int, fill: Column | float = 1.0
) -> DataFrame:
    """Hash-partition each group at tile fill factor ``fill``, at most one partition per four sets."""
    fill = F.greatest(F.least(F.lit(fill), F.lit(1.0)), F.lit(_MIN_TILE_FILL))
    n_partitions = F.ceil(F.least(_tile_count(tile_shingles) / fill, F.count("*") / 4))
    partition_counts = members.groupBy("leader").agg(n_partitions.alias("parts"))
    with_counts = lookup(
        members.select("leader", "node", "size", "n_own"), partition_counts, "leader"
    )
    return materialize(
        with_counts.withColumn("part", F.pmod(F.xxhash64("node", "parts"), "parts"))
    )


def _assign_tiles(
    rows: DataFrame, probe_batch: Column, asks: bool, listed: bool
) -> DataFrame:
    """Key sets by tile ``(leader, part, turn)``; ``asks`` flags queries, ``listed`` indexed sets."""
    role_flags = [F.lit(asks).alias("asks"), F.lit(listed).alias("listed")]
    return rows.select(
        "leader",
        "part",
        probe_batch.cast("long").alias("turn"),
        "node",
        "n_own",
        *role_flags,
    )


def _with_component_label(
    rows: DataFrame, node: str, components: DataFrame, label: str
) -> DataFrame:
    """Set column ``label`` to the component of column ``node``, defaulting to the node's own id."""
    joined = lookup(rows, components.toDF(node, "known"), node, "left")
    return joined.withColumn(label, F.coalesce("known", node)).drop("known")


def _search(nodes: DataFrame, similarity: Similarity, seats: DataFrame) -> DataFrame:
    build_edge_table = make_table_builder(_LINKS_SCHEMA)
    tile_keys = ["leader", "part", "turn"]
    return materialize(
        lookup(seats, nodes.select("node", "size", "shingles"), "node")
        .repartition(shuffle_partitions(seats), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda rows: build_edge_table(_search_tile(similarity, rows)), _LINKS_SCHEMA
        )
    )


def _search_tile(similarity: Similarity, tile: pa.Table) -> Columns:
    """Return edges from each set to the first set of its connected component within the tile."""
    tile = tile.sort_by(
        [("listed", "descending"), ("n_own", "ascending"), ("node", "ascending")]
    )
    node, size, n_own, is_query, is_indexed = (
        tile[name].to_numpy() for name in ("node", "size", "n_own", "asks", "listed")
    )
    shingles = np.frombuffer(Texts.of(tile["shingles"]).data, np.uint64)
    offsets = lengths_to_offsets(size)
    max_match_size = similarity.largest_partner(size, n_own)
    get_index = cache(
        lambda: InvertedIndex(shingles[: offsets[is_indexed.sum()]], size[is_indexed])
    )
    bitmaps = _parity_bitmaps(shingles, size)

    positions = np.arange(len(tile))
    labels = positions.copy()
    for query in np.flatnonzero(is_query):
        is_candidate = (
            is_indexed
            & (positions < query)
            & (size <= max_match_size[query])
            & (size[query] <= max_match_size)
        )
        min_overlap = similarity.overlap_needed(size, size[query])
        hamming_distance = np.bitwise_count(bitmaps[is_candidate] ^ bitmaps[query]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate[np.flatnonzero(is_candidate)] = (
            hamming_distance <= (size + size[query] - 2 * min_overlap)[is_candidate]
        )
        if not is_candidate.any():
            continue
        query_shingles = shingles[offsets[query] : offsets[query + 1]]
        for match in get_index().search(query_shingles, min_overlap, is_candidate):
            is_connected = (labels == labels[match]) | (labels == labels[query])
            labels[is_connected] = min(labels[match], labels[query])
            is_candidate &= ~is_connected
    non_roots = np.flatnonzero(labels != positions)
    return {
        "leader": tile["leader"].take(non_roots),
        "a": node[non_roots],
        "b": node[labels[non_roots]],
    }


def _parity_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a bitmap of 64-bit words for each set, toggling one bit per shingle.

    Shared shingles cancel out, so the Hamming distance is a lower bound on the symmetric difference.
    Based on Sandes, Teodoro and Melo, "Bitmap filter" (Information Systems, 2020).
    """
    n_bits = 64 * (int(sizes.mean()) * _BITS_PER_SHINGLE // 64 + 1)
    flip_counts = np.zeros(len(sizes) * n_bits, np.uint8)
    np.add.at(
        flip_counts,
        lengths_to_segment_ids(sizes) * n_bits + (shingles % n_bits).astype(np.int64),
        np.uint8(1),
    )
    return np.packbits(flip_counts & 1).view(np.uint64).reshape(len(sizes), -1)
