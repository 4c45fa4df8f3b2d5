"""Approximate search over quantized embeddings, with a shortlist reranked by exact cosine similarity.

Records are numbered by cluster, with similar clusters adjacent, and a tile is a range of these positions (the
``place`` column). Each query is quantized to int8 and sent once to every tile containing a cluster it probes, where
it is scored against codes only. Its full embedding is then sent once to every tile holding part of its shortlist, so
no embedding is shuffled per pair. The number of probes is estimated on a sample of the queries; no model is fitted.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, expr, from_json, lit

from tablewright.functions.catalog_fields import EMBEDDING_DIM, is_valid_embedding
from tablewright.functions.draws import uniform
from tablewright.functions.packing import pack_array, unpack_array
from tablewright.operators.joins import broadcast_if_small
from tablewright.operators.ordering import with_row_number, top_n_per_group
from tablewright.operators.parcels import by_value
from tablewright.operators.quantizer import Quantizer, get_cluster_ids, l2_normalize
from tablewright.operators.tiles import (
    MAX_MATRIX_ENTRIES,
    Matches,
    to_matrix,
    to_binary_array,
    map_tiles,
    iter_slices,
    split_skewed_tiles,
)
from tablewright.runtime import materialize_as_parquet, run_concurrently

_WRITE_KEY = ("record_id", "write_id")
_CODED_AT_ONCE, _PAIRS_AT_ONCE = 2048, 128
_NO_FIND = np.iinfo(np.int64).min
_PLACE_BITS = 2**32 - 1

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CodeSearchConfig:
    """Settings for quantized search, which returns the top ``k`` of ``shortlist`` candidates per query.

    Unless ``visits`` is set, the number of probes is tuned to reach ``recall`` on the top codes of ``sampled_lookups``
    queries. A query always probes enough clusters to fill its shortlist. A task holds ``tile_codes`` codes, or
    ``tile_records`` full embeddings, at a time. Tiles probed by more than ``tile_lookups`` queries are replicated.
    """

    k: int = 5
    shortlist: int = 30
    recall: float = 0.98
    sampled_lookups: int = 256
    visits: int | None = None
    tile_records: int = 2**14
    tile_lookups: int = 2**16
    tile_codes: int = 2**18


def with_codes(records_df: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Replace each row's ``embedding``, which must be valid, with its ``code`` and the ``cluster`` id encoded in it."""
    quantizer_bc = records_df.sparkSession.sparkContext.broadcast(vars(quantizer))

    @arrow_udf("binary")
    def encode(embeddings):
        chunks = iter_slices(l2_normalize(to_matrix(embeddings)), _CODED_AT_ONCE)
        return to_binary_array(
            np.concatenate(list(map(Quantizer(**quantizer_bc.value).encode, chunks)))
        )

    encoded_df = records_df.withColumn("code", encode("embedding")).drop("embedding")
    return encoded_df.withColumn(
        "cluster", expr("int(conv(hex(substr(code, 1, 2)), 16, 10))")
    )


def search_codes(
    queries_df: DataFrame,
    codes_df: DataFrame,
    records_df: DataFrame,
    quantizer: Quantizer,
    config: CodeSearchConfig = CodeSearchConfig(),
) -> DataFrame:
    """Return the top matches for each query with a valid embedding, breaking ties by smallest record id.

    The output columns are ``lookup_id``, ``rank``, ``record_id``, ``write_id`` and ``score``. ``codes_df`` and
    ``records_df`` hold the same record versions, quantized and at full precision respectively.
    """
    spark, quantizer_bc = (
        queries_df.sparkSession,
        queries_df.sparkSession.sparkContext.broadcast(vars(quantizer)),
    )
    queries_df, codes_df = run_concurrently(
        spark,
        lambda: materialize_as_parquet(
            queries_df.where(is_valid_embedding()).select("lookup_id", "embedding")
        ),
        lambda: materialize_as_parquet(codes_df.select(*_WRITE_KEY, "cluster", "code")),
    )
    cluster_sizes = np.zeros(len(quantizer.centres), np.int64)
    cluster_order = _order_clusters_by_proximity(quantizer)
    for cluster, count in codes_df.groupBy("cluster").count().collect():
        cluster_sizes[cluster] = count
    shortlist_size = max(config.shortlist, config.k)
    num_probes = config.visits or _estimate_num_probes(
        queries_df, codes_df, quantizer, quantizer_bc, config
    )
    log.info(
        "Each lookup visits at least %d of %d clusters", num_probes, len(cluster_sizes)
    )

    cluster_ranks = np.argsort(cluster_order)
    cluster_rank_col = from_json(lit(str(cluster_ranks.tolist())), "array<int>")[
        col("cluster")
    ]
    start_offsets = cluster_sizes[cluster_order].cumsum()[cluster_ranks] - cluster_sizes
    tile_ranges = (
        np.stack([start_offsets, start_offsets + cluster_sizes - 1])
        // config.tile_codes
    )
    codes_df, routed_df = run_concurrently(
        spark,
        lambda: with_row_number(
            codes_df.withColumn("turn", cluster_rank_col),
            ["turn", "record_id"],
            "place",
        ),
        lambda: materialize_as_parquet(
            _route_lookups(
                queries_df,
                quantizer_bc,
                cluster_sizes,
                tile_ranges,
                num_probes,
                shortlist_size,
            )
        ),
    )
    max_queries_per_tile = min(
        config.tile_lookups,
        max(
            queries_df.count() // spark.sparkContext.defaultParallelism, _CODED_AT_ONCE
        ),
    )
    shortlists_df = materialize_as_parquet(
        _build_shortlists(
            routed_df,
            codes_df,
            quantizer_bc,
            shortlist_size,
            config.tile_codes,
            max_queries_per_tile,
        )
    )
    records_df = records_df.select(*_WRITE_KEY, "embedding").join(
        broadcast_if_small(codes_df.select(*_WRITE_KEY, "place")), [*_WRITE_KEY]
    )
    scored_df = _rescore_shortlists(
        shortlists_df, routed_df, records_df, config.tile_records, max_queries_per_tile
    )
    top_k_df = top_n_per_group(
        scored_df, ["lookup_id"], [desc("score"), "record_id"], config.k
    )
    return top_k_df.select("lookup_id", "rank", *_WRITE_KEY, "score")


def _estimate_num_probes(
    queries_df: DataFrame,
    codes_df: DataFrame,
    quantizer: Quantizer,
    quantizer_bc: Broadcast,
    config: CodeSearchConfig,
) -> int:
    """Estimate the number of probes needed for the target recall by scoring a bounded query sample against all codes."""
    sample = (
        queries_df.orderBy(uniform("lookup_id", "visits"), "lookup_id")
        .limit(config.sampled_lookups)
        .toArrow()
    )
    query_vectors = l2_normalize(to_matrix(sample["embedding"]))

    def top_k_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_slices(to_matrix(batch["code"]), config.tile_records)
        ):
            query_idx, code_idx, scores = _select_top_k(
                query_vectors @ Quantizer(**quantizer_bc.value).decode(chunk).T,
                config.k,
            )
            yield pa.record_batch(
                {
                    "lookup": query_idx,
                    "cluster": get_cluster_ids(chunk)[code_idx],
                    "score": scores,
                }
            )

    candidates_df = codes_df.select("code").mapInArrow(
        top_k_per_chunk, "lookup long, cluster int, score double"
    )
    top_matches = top_n_per_group(
        candidates_df, ["lookup"], [desc("score"), "cluster"], config.k
    ).toArrow()
    cluster_ranks = np.argsort(quantizer.clusters_by_distance(query_vectors), axis=1)
    required_probes = (
        np.sort(
            cluster_ranks[
                top_matches["lookup"].to_numpy(), top_matches["cluster"].to_numpy()
            ]
        )
        + 1
    )
    return (
        int(required_probes[math.ceil(config.recall * len(required_probes)) - 1])
        if len(required_probes)
        else 1
    )


def _order_clusters_by_proximity(quantizer: Quantizer) -> np.ndarray:
    """Order the clusters greedily, so that each is followed by its nearest unvisited neighbor."""
    centroids = l2_normalize(quantizer.centres)
    order = [0]
    similarities = centroids @ centroids.T
    while len(order) < len(centroids):
        similarities[:, order[-1]] = -np.inf
        order.append(similarities[order[-1]].argmax())
    return np.array(order)


def _route_lookups(
    queries_df: DataFrame,
    quantizer_bc: Broadcast,
    cluster_sizes: np.ndarray,
    tile_ranges: np.ndarray,
    num_probes: int,
    shortlist_size: int,
) -> DataFrame:
    """Return each query's int8 ``vector``, full ``packed`` embedding, non-empty ``clusters`` to probe and their ``tiles``.

    ``tile_ranges`` holds the first and last tile of each cluster.
    """

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk for batch in batches for chunk in iter_slices(batch, _CODED_AT_ONCE)
        ):
            vectors = l2_normalize(to_matrix(batch["embedding"]))
            order = Quantizer(**quantizer_bc.value).clusters_by_distance(vectors)
            ordered_sizes = cluster_sizes[order]
            probe_mask = (ordered_sizes > 0) & (
                (np.arange(len(cluster_sizes)) < num_probes)
                | (ordered_sizes.cumsum(axis=1) - ordered_sizes < shortlist_size)
            )
            quantized = np.rint(
                127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)
            ).astype(np.int8)
            # Build a difference array per query: +1 at each probed cluster's first tile and -1 after its last.
            deltas, (first_tile, last_tile) = (
                np.zeros((len(batch), tile_ranges.max() + 2), np.int32),
                tile_ranges[:, order[probe_mask]],
            )
            np.add.at(deltas, (probe_mask.nonzero()[0], first_tile), 1)
            np.add.at(deltas, (probe_mask.nonzero()[0], last_tile + 1), -1)
            tile_mask = deltas.cumsum(axis=1) > 0
            yield pa.record_batch(
                {
                    "lookup_id": batch["lookup_id"],
                    "vector": to_binary_array(quantized),
                    "packed": [
                        pack_array(row, "zstd") for row in _to_embedding_matrix(batch)
                    ],
                    "clusters": _masked_rows_to_lists(
                        order[probe_mask].astype(np.int16), probe_mask
                    ),
                    "tiles": _masked_rows_to_lists(tile_mask.nonzero()[1], tile_mask),
                }
            )

    routing_schema = (
        "vector binary, packed binary, clusters array<short>, tiles array<long>"
    )
    return queries_df.mapInArrow(
        route_batches,
        f"{queries_df.select('lookup_id').schema.toDDL()}, {routing_schema}",
    )


def _build_shortlists(
    routed_df: DataFrame,
    codes_df: DataFrame,
    quantizer_bc: Broadcast,
    shortlist_size: int,
    tile_codes: int,
    max_queries_per_tile: int,
) -> DataFrame:
    """For each ``lookup_id``, return the positions (``places``) of the top-scoring codes in its probed clusters."""

    def scan_tile(
        tile_batch: pa.RecordBatch, query_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        quantizer = Quantizer(**quantizer_bc.value)
        codes = to_matrix(tile_batch["vector"])
        positions = tile_batch["place"].to_numpy()
        indices_by_cluster = dict(by_value(get_cluster_ids(codes)))
        for batch in query_batches:
            query_vectors = to_matrix(batch["vector"]).view(np.int8)
            query_idx = _list_parent_indices(batch["clusters"])
            top_keys = np.full((len(batch), shortlist_size), _NO_FIND)
            for cluster, probe_idx in by_value(batch["clusters"].flatten().to_numpy()):
                for code_idx in iter_slices(
                    indices_by_cluster.get(cluster, ()), _CODED_AT_ONCE
                ):
                    decoded = quantizer.decode(codes[code_idx]).T
                    for rows in iter_slices(
                        query_idx[probe_idx],
                        min(MAX_MATRIX_ENTRIES // len(code_idx), _CODED_AT_ONCE),
                    ):
                        # Pack each candidate into one int64 key that sorts by score, with ties going to the lower index.
                        sort_keys = (
                            _to_sortable_ints(
                                query_vectors[rows].astype(np.float32) @ decoded
                            )
                            << 32
                            | _PLACE_BITS - code_idx
                        )
                        top_keys[rows] = np.partition(
                            np.hstack([top_keys[rows], sort_keys]),
                            -shortlist_size,
                            axis=1,
                        )[:, -shortlist_size:]
            valid_mask = top_keys != _NO_FIND
            scores = (top_keys[valid_mask] >> 32).astype(np.int32)
            top_positions = positions[~top_keys[valid_mask] & _PLACE_BITS]
            list_columns = {
                "costs": _masked_rows_to_lists(~scores, valid_mask),
                "places": _masked_rows_to_lists(top_positions, valid_mask),
            }
            yield pa.record_batch({"lookup_id": batch["lookup_id"]} | list_columns)

    tiled_codes_df = codes_df.selectExpr(
        f"place DIV {tile_codes} AS tile", "code AS vector", "place"
    )
    probes_df = routed_df.selectExpr(
        "explode(tiles) AS tile", "vector", "lookup_id", "clusters"
    )
    schema = f"lookup_id {dict(routed_df.dtypes)['lookup_id']}, costs array<int>, places array<long>"
    candidates_df = map_tiles(
        *split_skewed_tiles(
            tiled_codes_df, probes_df, "lookup_id", max_queries_per_tile
        ),
        "place",
        scan_tile,
        schema,
    )
    merge_expr = f"slice(sort_array(flatten(collect_list(arrays_zip(costs, places)))), 1, {shortlist_size}).places AS places"
    return (
        candidates_df.repartition("lookup_id")
        .groupBy("lookup_id")
        .agg(expr(merge_expr))
    )


def _to_sortable_ints(scores: np.ndarray) -> np.ndarray:
    """Map float32 scores to order-preserving integers in the 32-bit range."""
    bits = scores.view(np.int32)
    return (bits ^ (bits >> 31 & 2**31 - 1)).astype(np.int64)


def _masked_rows_to_lists(values: np.ndarray, mask: np.ndarray) -> pa.ListArray:
    """Group the flat ``values`` of the cells selected by ``mask`` into one list per row."""
    return pa.ListArray.from_arrays(
        np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32), values
    )


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _to_embedding_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["embedding"].flatten().to_numpy().reshape(len(batch), EMBEDDING_DIM)


def _select_top_k(scores: np.ndarray, k: int) -> Matches:
    k = min(k, scores.shape[1])
    rows = np.repeat(np.arange(len(scores)), k)
    columns = np.argpartition(-scores, k - 1)[:, :k].ravel()
    return rows, columns, scores[rows, columns].astype(np.float64)


def _rescore_shortlists(
    shortlists_df: DataFrame,
    routed_df: DataFrame,
    records_df: DataFrame,
    tile_records: int,
    max_queries_per_tile: int,
) -> DataFrame:
    """Compute the exact cosine ``score`` of each query's shortlisted records, skipping positions with no record."""

    def score_tile(
        tile_batch: pa.RecordBatch, query_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        positions = tile_batch["place"].to_numpy()
        record_vectors = _to_embedding_matrix(tile_batch)
        for chunk in (
            chunk
            for batch in query_batches
            for chunk in iter_slices(batch, _CODED_AT_ONCE)
        ):
            query_vectors = np.array(
                [unpack_array(packed.as_buffer()) for packed in chunk["packed"]]
            )
            candidate_positions = chunk["places"].flatten().to_numpy()
            record_idx = np.searchsorted(positions, candidate_positions).clip(
                max=len(positions) - 1
            )
            query_idx, record_idx = (
                idx[positions[record_idx] == candidate_positions]
                for idx in (_list_parent_indices(chunk["places"]), record_idx)
            )
            scores = np.empty(len(query_idx))
            for pair_idx in iter_slices(np.arange(len(query_idx)), _PAIRS_AT_ONCE):
                left, right = query_vectors[query_idx[pair_idx]].astype(
                    np.float64
                ), record_vectors[record_idx[pair_idx]].astype(np.float64)
                dot_products = [
                    (a * b).sum(axis=1)
                    for a, b in ((left, right), (left, left), (right, right))
                ]
                scores[pair_idx] = dot_products[0] / np.sqrt(
                    dot_products[1] * dot_products[2]
                )
            key_columns = {
                name: tile_batch[name].take(record_idx) for name in _WRITE_KEY
            }
            yield pa.record_batch(
                {
                    "lookup_id": chunk["lookup_id"].take(query_idx),
                    **key_columns,
                    "score": scores,
                }
            )

    tile_expr = f"explode(array_distinct(transform(places, place -> place DIV {tile_records}))) AS tile"
    tiled_queries_df = shortlists_df.join(
        routed_df.select("lookup_id", "packed").hint("merge"), "lookup_id"
    ).selectExpr("*", tile_expr)
    probes_df = tiled_queries_df.withColumn(
        "places", expr(f"filter(places, place -> place DIV {tile_records} = tile)")
    )
    tiled_records_df = records_df.where("embedding IS NOT NULL").selectExpr(
        "*", f"place DIV {tile_records} AS tile"
    )
    split_dfs = split_skewed_tiles(
        tiled_records_df,
        probes_df,
        "lookup_id",
        max_queries_per_tile,
        shortlists_df.selectExpr(tile_expr, "1 AS points"),
    )
    dtypes = dict(routed_df.dtypes + records_df.dtypes)
    schema = (
        ", ".join(f"{name} {dtypes[name]}" for name in ("lookup_id", *_WRITE_KEY))
        + ", score double"
    )
    return map_tiles(*split_dfs, "place", score_tile, schema)
