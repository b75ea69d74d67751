"""Near-duplicate detection using bottom-k MinHash with exact verification.

1. Sketch each document as its k smallest shingle hashes, and deduplicate identical shingle sets.
2. Apply prefix filtering. Near duplicates share most of their sketches, so they must share one of
   the rarer values. Indexing only those values keeps boilerplate from making every pair a
   candidate. Posting lists with the same smallest id are merged into one bucket (column `circle`).
3. Compare each bucket in bounded-size tiles: filter on the sketch estimate, then verify on the full
   shingle sets. A tile emits at most one edge per document rather than all matching pairs.
4. Compare a large bucket against its centre (most typical member) first, which resolves large
   groups of near duplicates in linear time. Then compare the unmatched members with all others.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldstore.llm.components import connected_components
from coldstore.llm.corpus import (
    select_id_and_text,
    read_documents,
    unpack_other_columns,
    pack_other_columns,
)
from coldstore.llm.sketches import SimilarityConfig, find_connected_components
from coldstore.llm.storage import materialize_parquet
from coldstore.llm.texts import to_list_array, lengths_to_offsets, slice_batches
from coldstore.llm.workers import Batches, map_batches
from coldstore.operators.joins import join_lookup

# A tile pairs two blocks of a bucket. A block has about this many documents, fewer if they're long.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 500_000

_TILE_KEY = ["circle", "low_block", "high_block"]


def find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the group's smallest id) and `kept` for each `doc_id`.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text shorter than a
    shingle counts as one shingle. A null or blank text has no shingles and forms its own group.
    Rows with the same id count as one document, represented by the text with the most shingles.
    Rows with a null id are dropped, and other columns are ignored.
    """
    texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    sketches = materialize_parquet(_compute_sketches(texts, similarity))
    distinct_docs = materialize_parquet(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("set_hash")
        .agg(
            F.min(F.struct("doc_id", "text_hash", "n_shingles", "sketch")).alias(
                "first"
            )
        )
        .select("set_hash", "first.*")
    )
    roots = _SimilaritySearch(distinct_docs, texts, similarity, block_documents).roots()
    groups = distinct_docs.join(roots, "doc_id", "left").select(
        "set_hash", F.coalesce("root", "doc_id").alias("root")
    )
    members = sketches.select("doc_id", "n_shingles", "set_hash")
    component_id = F.coalesce("root", "doc_id")
    return members.join(materialize_parquet(groups), "set_hash", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each duplicate group, preserving all columns.

    Rows with the same id are deduplicated to the longest text. Rows with a null id are all kept.
    """
    rows = pack_other_columns(docs)
    canonical_ids = (
        find_duplicate_groups(docs, similarity).filter("kept").select("doc_id")
    )
    longest_first = Window.partitionBy("doc_id").orderBy(
        F.octet_length("text").desc(), "text"
    )
    deduplicated = (
        rows.join(canonical_ids, "doc_id", "left_semi")
        .withColumn("place", F.row_number().over(longest_first))
        .filter(F.col("place") == 1)
        .drop("place")
    )
    return unpack_other_columns(
        deduplicated.unionByName(rows.filter(F.col("doc_id").isNull())), docs
    )


class _SimilaritySearch:
    """Similarity self-join over documents with distinct shingle sets."""

    def __init__(
        self,
        distinct_docs: DataFrame,
        texts: DataFrame,
        similarity: SimilarityConfig,
        block_documents: int,
    ):
        self.similarity = similarity
        self.block_documents = block_documents
        assignments = materialize_parquet(_assign_buckets(distinct_docs, similarity))
        buckets = assignments.groupBy("circle").agg(
            F.count("*").alias("size"),
            self._blocks(F.lit(True)).alias("blocks"),
            F.max_by("doc_id", F.struct("typicality", "doc_id")).alias("centre"),
        )
        buckets = materialize_parquet(buckets.filter(F.col("size") > 1))
        self.members = join_lookup(assignments, buckets, ["circle"])
        self.sketches = materialize_parquet(
            distinct_docs.join(self.members, "doc_id", "left_semi")
        )
        candidate_keys = self.sketches.select("doc_id", "text_hash")
        candidate_texts = join_lookup(
            texts, candidate_keys, candidate_keys.columns, "left_semi"
        )
        self.texts = materialize_parquet(
            candidate_texts.select("doc_id", "text").distinct()
        )

    def roots(self) -> DataFrame:
        """Map each matched `doc_id` to `root`, the smallest id in its connected component."""
        is_centre = F.col("doc_id") == F.col("centre")
        roots = connected_components(
            self._links(self.members.withColumn("probe", is_centre))
        )
        large_bucket_members = self.members.filter(F.col("blocks") > 1)
        if large_bucket_members.isEmpty():
            return roots
        remaining_edges = self._links(self._left_over(large_bucket_members, roots))
        return connected_components(roots.unionByName(remaining_edges))

    def _left_over(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Return members that can still match; `probe` marks those not in the centre's group."""
        with_roots = join_lookup(
            join_lookup(members, roots, ["doc_id"], "left"),
            roots.toDF("centre", "centre_root"),
            ["centre"],
            "left",
        )
        is_probe = F.coalesce("root", "doc_id") != F.coalesce("centre_root", "centre")
        max_overlap = F.col("n_shingles") - F.coalesce("own_shingles", F.lit(0))
        return materialize_parquet(
            with_roots.join(self._own_shingles(members), "doc_id", "left")
            .filter(
                100 * max_overlap >= self.similarity.min_percent * F.col("n_shingles")
            )
            .select("circle", "doc_id", "n_shingles", is_probe.alias("probe"))
        )

    def _own_shingles(self, members: DataFrame) -> DataFrame:
        """Count the shingles unique to each member. A member with too many cannot match."""
        texts = self.texts.join(members, "doc_id", "left_semi")
        explode_shingles = partial(_shingle_batches, self.similarity)
        return (
            map_batches(texts, explode_shingles, "doc_id long, shingle long")
            .groupBy("shingle")
            .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
            .filter(F.col("holders") == 1)
            .groupBy("doc_id")
            .agg(F.count("*").alias("own_shingles"))
        )

    def _links(self, members: DataFrame) -> DataFrame:
        """Return edges that connect each `probe` to all its near duplicates in the bucket."""
        similarity = self.similarity
        candidates = (
            self._tiles(members)
            .join(self.sketches.select("doc_id", "n_shingles", "sketch"), "doc_id")
            .groupBy(_TILE_KEY)
            .applyInArrow(
                lambda tile: _filter_candidates(similarity, tile),
                "circle long, low_block int, high_block int, doc_id long",
            )
        )
        by_tile = candidates.join(self.texts, "doc_id").groupBy(_TILE_KEY)
        return by_tile.applyInArrow(
            lambda tile: _verify_links(similarity, tile), "doc_id long, root long"
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Hash probes and non-probes into blocks, and pair each probe block with all others."""
        is_probe = F.col("probe")
        probe_blocks = F.col("probing")
        non_probe_blocks = F.col("resting")
        block_counts = members.groupBy("circle").agg(
            self._blocks(is_probe).alias("probing"),
            F.coalesce(self._blocks(~is_probe), F.lit(1)).alias("resting"),
        )
        id_hash = F.xxhash64("doc_id")
        block = F.when(is_probe, F.pmod(id_hash, probe_blocks)).otherwise(
            probe_blocks + F.pmod(id_hash, non_probe_blocks)
        )
        paired_blocks = F.sequence(
            F.lit(0),
            F.when(is_probe, probe_blocks + non_probe_blocks).otherwise(probe_blocks)
            - 1,
        )
        return (
            join_lookup(
                members,
                materialize_parquet(block_counts.filter(probe_blocks > 0)),
                ["circle"],
            )
            .select(
                "circle",
                "doc_id",
                block.cast("int").alias("own"),
                F.explode(paired_blocks),
            )
            .filter(F.col("own") != F.col("col"))
            .select(
                "circle",
                F.least("own", "col").alias("low_block"),
                F.greatest("own", "col").alias("high_block"),
                "doc_id",
            )
        )

    def _blocks(self, condition: Column) -> Column:
        """Count the blocks needed for a bucket's members matching `condition`; null if none do."""
        weight = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // self.block_documents))
        return F.ceil(F.sum(F.when(condition, weight)) / BLOCK_SHINGLES).cast("int")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    schema = "doc_id long, text_hash long, n_shingles long, set_hash binary, sketch array<long>"
    max_by_shingles = F.max(F.struct("n_shingles", "text_hash", "set_hash", "sketch"))
    sketches = map_batches(texts, partial(_sketch_batches, similarity), schema)
    return (
        sketches.groupBy("doc_id")
        .agg(max_by_shingles.alias("fullest"))
        .select("doc_id", "fullest.*")
    )


def _assign_buckets(
    distinct_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per document and bucket, with the `typicality` used to select centres."""
    sketch_values = distinct_docs.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    posting_stats = materialize_parquet(
        sketch_values.groupBy("value")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("circle"))
        .filter(F.col("holders") > 1)
    )
    # Both sides are materialized, so adaptive query execution can split skewed join partitions.
    shared_values = (
        sketch_values.join(posting_stats, "value")
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "value", "circle"))).alias(
                "lists"
            ),
            F.sum("holders").alias("typicality"),
        )
    )
    # A match shares `min_overlap` values, so the `min_overlap - 1` most frequent can be skipped.
    sketch_length = F.least("n_shingles", F.lit(similarity.sketch_size))
    min_overlap = F.ceil(sketch_length * similarity.least_estimate).cast("int")
    prefix_buckets = F.slice(
        "lists.circle", 1, F.greatest(F.size("lists") - min_overlap + 1, F.lit(0))
    )
    bucket = F.explode(F.array_distinct(prefix_buckets)).alias("circle")
    return shared_values.select("doc_id", "n_shingles", "typicality", bucket)


def _sketch_batches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for docs in slice_batches(batches):
        shingle_sets = list(similarity.shingle_sets(docs))
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        bottom_k = np.concatenate(
            [shingles[: similarity.sketch_size] for shingles in shingle_sets]
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "text_hash": docs["text_hash"],
                "n_shingles": sizes,
                "set_hash": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "sketch": to_list_array(
                    bottom_k,
                    lengths_to_offsets(np.minimum(sizes, similarity.sketch_size)),
                ),
            }
        )


def _shingle_batches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for docs in slice_batches(batches):
        shingle_sets = list(similarity.shingle_sets(docs))
        ids = np.repeat(
            docs["doc_id"].to_numpy(), [len(shingles) for shingles in shingle_sets]
        )
        yield pa.record_batch({"doc_id": ids, "shingle": np.concatenate(shingle_sets)})


def _filter_candidates(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    column = tile["sketch"].combine_chunks()
    values = column.values.to_numpy()
    sketches = [
        values[start:end] for start, end in pairwise(column.offsets.to_pylist())
    ]
    is_candidate_pair = similarity.plausible(sketches, tile["n_shingles"].to_numpy())
    return tile.select([*_TILE_KEY, "doc_id"]).filter(is_candidate_pair.any(axis=1))


def _verify_links(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    roots = ids[
        find_connected_components(
            similarity.linked(list(similarity.shingle_sets(tile)))
        )
    ]
    return pa.table({"doc_id": ids[roots < ids], "root": roots[roots < ids]})


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group at 80% similarity over four-word shingles."""
    return find_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )
