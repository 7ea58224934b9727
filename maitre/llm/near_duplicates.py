"""Clusters near duplicates with b-bit MinHash, verifying every edge on the full shingle sets.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Nodes that share an LSH band key are candidates. Buckets with the same minimum node are merged
   into a neighbourhood, so each pair is compared about once rather than once per band.
3. Each neighbourhood is hash-partitioned into blocks of bounded size. Within a block, candidates
   are filtered by signature similarity and verified on the full sets, and only edges that merge two
   components are emitted. Nearly all neighbourhoods need no further work.
4. In a multi-block neighbourhood, most nodes now belong to one component. The rest are compared
   against all blocks, after pruning nodes with too many unique shingles to reach the threshold,
   which is typical of documents that only share boilerplate. Bucket sizes are never capped.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    nvl,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from maitre.llm.arrays import (
    sizes_to_bounds,
    group_sums,
    to_list_array,
    concat_ranges,
    mix64,
)
from maitre.llm.documents import (
    ID_ONLY,
    document_fingerprint,
    pack_columns,
    split_candidates,
    unpack_columns,
)
from maitre.llm.minhash import MinHash
from maitre.llm.tasks import Columns, map_texts
from maitre.operators.components import connected_components
from maitre.operators.joins import skew_join
from maitre.runtime.limits import ConfigurableLimit
from maitre.runtime.scratch import materialize

# Approximate maximum shingles per block. A fixed overhead per node also bounds the node count.
BLOCK_SHINGLES = ConfigurableLimit("spark.maitre.maxBlockShingles", 1_000_000)
_NODE_OVERHEAD = 1_000


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicate documents.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Each document is represented
    by its distinct shingles; a text shorter than one shingle counts as a single shingle. Two
    documents match if their Jaccard similarity is at least ``threshold``. Adds ``n_shingles``,
    ``component_id`` (the component's minimum ``doc_id``) and ``is_first``, true for that document.

    Text that is null or has no words has an empty set and matches nothing. Null ids sort last, so
    ``component_id`` is null only if the component has no other id. Different texts with the same id
    are separate documents, of which one ranks first. Duplicate rows count as one document and get
    the same result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    sketches = materialize(
        _compute_sketches(
            pack_columns(docs, keep, document_fingerprint(), "text"), minhash
        )
    )
    sort_key = struct(isnull("identity.doc_id").alias("no_id"), "identity")
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(struct(sort_key.alias("rank"), "row")).alias("first"))
        .select("digest", "first.rank", col("first.row").alias("node"))
    )
    members = materialize(_build_neighbourhoods(sketches, nodes))
    components = _find_components(
        members,
        _compute_candidate_shingles(docs, nodes, members, minhash),
        threshold,
        minhash,
    )

    matched_nodes = nodes.join(components, "node")
    canonical_docs = matched_nodes.groupBy("component").agg(
        F.min("rank").alias("leader")
    )
    canonical_by_node = skew_join(components, canonical_docs, "component")
    canonical_by_digest = nodes.join(canonical_by_node, "node", "left").selectExpr(
        "digest", "coalesce(leader, rank) AS first"
    )
    canonical_key = coalesce("first.identity", "identity")
    return unpack_columns(
        skew_join(sketches, canonical_by_digest, "digest").select(
            "kept",
            "n_shingles",
            canonical_key["doc_id"].alias("component_id"),
            (canonical_key == col("identity")).alias("is_first"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` component, preserving all columns."""
    texts = docs.select("doc_id", "text", document_fingerprint())
    duplicate_keys = materialize(
        group_near_duplicates(texts, threshold, minhash, keep=["identity"])
        .groupBy("identity", "is_first")
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    candidates, non_candidates = split_candidates(
        pack_columns(docs, docs.columns, "doc_id", "text"), duplicate_keys
    )
    candidates = candidates.select("identity", "kept")
    unique_rows = skew_join(candidates, duplicate_keys, "identity", "left_anti")
    result = non_candidates.select("kept").union(unique_rows.select("kept"))
    if not (canonical_keys := duplicate_keys.filter("is_first")).isEmpty():
        canonical_rows = skew_join(candidates, canonical_keys, "identity", "left_semi")
        window = Window.partitionBy("identity").orderBy(xxhash64(to_json("kept")))
        deduped = canonical_rows.withColumn("place", row_number().over(window)).filter(
            "place = 1"
        )
        result = result.union(deduped.select("kept"))
    return unpack_columns(result)


def _to_int64_lists(matrix: np.ndarray) -> pa.Array:
    return to_list_array(
        matrix.ravel().view(np.int64), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set ``digest`` and LSH band keys."""

    def sketch_batch(texts: pa.Array) -> Columns:
        hashes, bounds = minhash.shingle_sets(texts)
        digest_halves = [
            group_sums(values, bounds) for values in (hashes, mix64(hashes))
        ]
        digests = pa.py_buffer(np.stack(digest_halves, axis=1))
        return {
            "n_shingles": np.diff(bounds),
            "digest": pa.Array.from_buffers(pa.binary(16), len(texts), [None, digests]),
            "bands": _to_int64_lists(minhash.band_keys(minhash.minima(hashes, bounds))),
        }

    sketches = map_texts(
        texts, sketch_batch, "n_shingles bigint, digest binary, bands array<bigint>"
    )
    return sketches.withColumn("row", monotonically_increasing_id())


def _build_neighbourhoods(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each neighbourhood's ``node`` members, keyed by its minimum node, ``pivot``."""
    node_bands = (
        rows.withColumnRenamed("row", "node")
        .join(nodes, "node", "left_semi")
        .select("node", explode("bands").alias("band"))
    )
    buckets = (
        node_bands.groupBy("band")
        .agg(F.min("node").alias("pivot"), count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    return (
        skew_join(node_bands, buckets, "band", "inner")
        .select("pivot", "node")
        .distinct()
    )


def _compute_candidate_shingles(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute ``shingles`` and ``signature`` only for nodes that are in a candidate pair."""

    def shingle_batch(texts: pa.Array) -> Columns:
        hashes, bounds = minhash.shingle_sets(texts)
        return {
            "n_shingles": np.diff(bounds),
            "shingles": to_list_array(hashes.view(np.int64), bounds),
            "signature": _to_int64_lists(
                minhash.signatures(minhash.minima(hashes, bounds))
            ),
        }

    candidate_nodes = materialize(
        nodes.join(members, "node", "left_semi").select("rank.identity", "node")
    )
    candidate_docs, _ = split_candidates(docs.select("doc_id", "text"), candidate_nodes)
    texts = (
        skew_join(candidate_docs, candidate_nodes, "identity", "inner")
        .select("node", "text")
        .distinct()
    )
    schema = "n_shingles bigint, shingles array<bigint>, signature array<bigint>"
    return materialize(map_texts(texts, shingle_batch, schema))


def _find_components(
    members: DataFrame, sets: DataFrame, threshold: float, minhash: MinHash
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    member_sizes = skew_join(members, sets.select("node", "n_shingles"), "node")
    with_block_counts = materialize(
        _with_block_count(member_sizes, "blocks", lit(True))
    )
    # Replicate the pivot to every block so that a dense cluster ends up as one component.
    block_ids = when(expr("node = pivot"), _all_blocks("blocks")).otherwise(
        array(_assigned_block("blocks"))
    )
    tiles = with_block_counts.select(
        "pivot", "node", explode(block_ids).alias("block")
    ).selectExpr(
        "struct(pivot, block) AS tile",
        "node",
        "node AS component",
        "true AS asks",
        "true AS answers",
    )
    edges = materialize(_confirm(tiles, sets, threshold, minhash))
    components = connected_components(edges)
    if (multi_block_members := with_block_counts.filter("blocks > 1")).isEmpty():
        return components
    tiles = _build_remaining_tiles(
        multi_block_members.drop("blocks"), components, sets, threshold
    )
    return connected_components(edges.union(_confirm(tiles, sets, threshold, minhash)))


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Build tiles comparing nodes outside a neighbourhood's largest component to all its nodes."""
    pruned_nodes = (
        sets.join(members, "node", "left_semi")
        .select("node", "n_shingles", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            *(F.min(name).alias(name) for name in ("node", "n_shingles")),
            count("*").alias("n"),
        )
        .filter("n = 1")
        .groupBy("node", "n_shingles")
        .count()
        .filter(col("n_shingles") - col("count") < floor(col("n_shingles") * threshold))
    )
    candidates = skew_join(members, pruned_nodes.select("node"), "node", "left_anti")
    labelled = materialize(
        skew_join(candidates, components, "node").withColumn(
            "component", nvl("component", "node")
        )
    )
    largest_components = (
        labelled.groupBy("pivot", "component")
        .count()
        .groupBy("pivot")
        .agg(max_by("component", struct("count", "component")).alias("main"))
    )
    is_query = col("component") != col("main")
    with_block_counts = _with_block_count(
        skew_join(labelled, largest_components, "pivot"), "rows", is_query
    )
    with_block_counts = materialize(
        _with_block_count(with_block_counts.filter("rows > 0"), "columns", lit(True))
    )
    queries = with_block_counts.filter(is_query).withColumns(
        {"row": _assigned_block("rows"), "asks": lit(True)}
    )
    targets = with_block_counts.withColumns(
        {"column": _assigned_block("columns"), "asks": lit(False)}
    )
    return (
        queries.withColumn("column", explode(_all_blocks("columns")))
        .unionByName(targets.withColumn("row", explode(_all_blocks("rows"))))
        .selectExpr("struct(pivot, row, column) AS tile", "node", "component", "asks")
        .withColumn("answers", ~col("asks"))
    )


def _with_block_count(members: DataFrame, name: str, counted: Column) -> DataFrame:
    """Add the number of blocks each neighbourhood needs for the members matching ``counted``."""
    total_size = F.sum(when(counted, col("n_shingles") + _NODE_OVERHEAD).otherwise(0))
    n_blocks = least(
        ceil(total_size / BLOCK_SHINGLES.of(members.sparkSession)), count_if(counted)
    )
    return skew_join(
        members, members.groupBy("pivot").agg(n_blocks.alias(name)), "pivot"
    )


def _assigned_block(block_count_col: str) -> Column:
    return pmod(xxhash64("node", "pivot"), col(block_count_col))


def _all_blocks(block_count_col: str) -> Column:
    return expr(f"sequence(0L, {block_count_col} - 1)")


def _confirm(
    tiles: DataFrame, sets: DataFrame, threshold: float, minhash: MinHash
) -> DataFrame:
    """Verify candidate pairs and return a spanning forest of edges (``a``, ``b``) per tile.

    Edges run from query nodes (``asks``) to target nodes (``answers``).
    """
    threshold_ratio = Fraction(str(threshold)).limit_denominator(1_000_000)
    min_estimate = minhash.lowest_estimate(threshold)

    def find_edges(tile: pa.Table) -> pa.Table:
        node_ids = tile["node"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        components, is_target = (
            tile[name].to_numpy().copy() for name in ("component", "answers")
        )
        shingles = tile["shingles"].combine_chunks().flatten().to_numpy()
        bounds = sizes_to_bounds(sizes)
        signatures = tile["signature"].combine_chunks().flatten().to_numpy()
        signatures = signatures.view(np.uint64).reshape(len(node_ids), -1)
        vocabulary, codes = np.unique(shingles, return_inverse=True)
        last_query = np.full(len(vocabulary), -1, np.int32)
        edges = []
        for query in np.flatnonzero(tile["asks"]):
            is_target[query] = False
            targets = np.flatnonzero(is_target & (components != components[query]))
            estimates = minhash.similarity(signatures[query], signatures[targets])
            targets = targets[estimates >= min_estimate]
            if not len(targets):
                continue
            last_query[codes[bounds[query] : bounds[query + 1]]] = query
            is_shared = (
                last_query[codes[concat_ranges(bounds[targets], sizes[targets])]]
                == query
            )
            intersection = group_sums(
                is_shared.astype(np.int64), sizes_to_bounds(sizes[targets])
            )
            union = sizes[query] + sizes[targets] - intersection
            targets = targets[
                intersection * threshold_ratio.denominator
                >= union * threshold_ratio.numerator
            ]
            matched_components, first_indices = np.unique(
                components[targets], return_index=True
            )
            edges += [
                (node_ids[query], node_ids[target]) for target in targets[first_indices]
            ]
            components[np.isin(components, matched_components)] = components[query]
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"a": src, "b": dst})

    return (
        skew_join(tiles, sets, "node")
        .groupBy("tile")
        .applyInArrow(find_edges, "a bigint, b bigint")
    )
