"""Cluster near-duplicate documents with an exact n-gram Jaccard self-join.

Matches are found and verified by the R-tree in :mod:`barmill.llm.count_tree`. Each tree is local to
one task, so this module decides which sets to co-locate. No step introduces false negatives:

1. Filter out documents with too many unique shingles to match, counting under a third of all
   shingles. This removes most of a corpus.
2. Deduplicate identical sets.
3. Apply prefix filtering (Bayardo, Ma and Srikant, 2007): matching sets share one of their rarest
   shingles, so the sets containing such a shingle form a block. Blocks with the same minimum
   member are merged into one bucket.
4. Split buckets into pieces and self-join each piece. This merges a large cluster of near
   duplicates in linear time.
5. If a split bucket still contains multiple components, join its pieces with each other, skipping
   pairs of pieces that both belong to the largest component.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.errors import SettingsError
from barmill.llm.corpus import deduplicate_by_id
from barmill.llm.count_tree import cluster_similar_sets
from barmill.llm.kernels import apply_text_kernel, counts_to_offsets
from barmill.llm.shingles import shingle_sets
from barmill.llm.tiles import TILE_COLUMNS, into_tiles
from barmill.operators.graph import connected_components
from barmill.operators.joins import find_hot_keys, lookup_join
from barmill.storage import materialize

# The prefilter checks for 1/N of the shared shingles required for a match.
_SHINGLE_SAMPLE_STRIDE = 8
# One in N members is replicated to a second piece to connect a cluster across pieces.
_CROSS_PIECE_SAMPLE_STRIDE = 16
# Sentinel greater than any real document frequency.
_UNCOUNTED = 2**48


@dataclass(frozen=True)
class PieceSize:
    """Approximate limits on the sets and shingles per piece. Each task holds two pieces."""

    sets: int = 1024
    shingles: int = 1_000_000

    def load(self) -> Column:
        """Return the fraction of a piece's capacity used by a set of size ``n_shingles``."""
        fraction = F.greatest(F.col("n_shingles") / self.shingles, F.lit(1 / self.sets))
        return F.least(fraction, F.lit(1.0))


def jaccard_groups(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    piece: PieceSize = PieceSize(),
) -> DataFrame:
    """Cluster documents whose shingle sets have Jaccard similarity of at least ``percent`` / 100.

    A shingle is ``width`` ASCII-lowercased words, or all the words of a shorter text. The threshold
    is inclusive. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the
    connected component.

    Texts are never truncated. Texts that are null or contain no words never match. Rows with a null
    ``doc_id`` are dropped, duplicate ids resolve to the greatest text, and other columns are not
    read.
    """
    if width < 1 or not 0 < percent <= 100:
        raise SettingsError(
            "the width must be 1 or more, and the percentage from 1 to 100"
        )
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("bigint"), "text"))
    singletons = materialize(
        _find_singletons(_build_shingle_sets(docs, width), percent)
    )
    candidates = _build_shingle_sets(
        lookup_join(docs, singletons.select("doc_id"), ["doc_id"], "left_anti"), width
    )

    digest = F.struct(
        *[F.xxhash64(F.lit(salt), "shingles").alias(salt) for salt in ("a", "b")]
    )
    candidates = materialize(
        candidates.withColumn("digest", F.when(F.col("n_shingles") > 0, digest))
    )
    canonical_ids = materialize(
        candidates.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"))
    )
    sets = candidates.select(F.col("doc_id").alias("set_id"), "n_shingles", "shingles")
    sets = lookup_join(sets, canonical_ids.select("set_id"), ["set_id"], "left_semi")
    components = _connected_components(
        sets, materialize(_build_prefix_buckets(sets, percent)), percent, piece
    )

    component_id = F.coalesce("label", "set_id", "doc_id").alias("component_id")
    return (
        lookup_join(candidates.drop("shingles"), canonical_ids, ["digest"], "left")
        .transform(lookup_join, components, ["set_id"], "left")
        .select("doc_id", "n_shingles", component_id)
        .union(singletons.select("doc_id", "n_shingles", "doc_id"))
    )


def _build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    shingles = apply_text_kernel(
        partial(shingle_sets, width=width), "array<bigint>"
    ).alias("shingles")
    sets = docs.select("doc_id", shingles)
    return sets.withColumn("n_shingles", F.size("shingles").cast("bigint"))


def _ceil_fraction(size: Column, numerator: int, denominator: int) -> Column:
    """Return ``size * numerator / denominator``, rounded up."""
    return F.floor((size * numerator + denominator - 1) / denominator)


def _find_singletons(sets: DataFrame, percent: int) -> DataFrame:
    """Return the ``doc_id`` and ``n_shingles`` of documents that provably have no match.

    In a matching pair, each set has at most ``slack`` shingles that the other lacks, so its prefix
    of ``slack + k`` shingles in hash order contains the first ``k`` shared ones. Taking the smaller
    ``k`` of the two sets, those shingles therefore occur at least twice across all prefixes.
    """

    def min_prefix_overlap(size: Column) -> Column:
        return _ceil_fraction(size, percent, 100 * _SHINGLE_SAMPLE_STRIDE)

    size = F.col("n_shingles")
    min_match_size = _ceil_fraction(size, percent, 100)
    prefix_length = size - min_match_size + min_prefix_overlap(size)
    prefix = F.slice("shingles", 1, prefix_length.cast("int"))
    return (
        sets.select("doc_id", "n_shingles", F.explode(prefix).alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*"), F.min("doc_id"), F.min("n_shingles"))
        .toDF("shingle", "holders", "doc_id", "n_shingles")
        .filter(F.col("holders") == 1)
        .groupBy("doc_id", "n_shingles")
        .agg(F.count("*").alias("own"))
        .filter(prefix_length - F.col("own") < min_prefix_overlap(min_match_size))
        .drop("own")
    )


def _shared_shingles_by_frequency(sets: DataFrame) -> DataFrame:
    """Return the shingles each set shares with other sets, sorted by ascending frequency.

    Hot shingles would overload a task, so they skip the exact count and sort last. This is safe
    because correctness only requires that all sets use the same ordering.
    """
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    hot_keys = sets.sparkSession.createDataFrame(
        find_hot_keys(postings, F.col("shingle"))
    )
    window = Window.partitionBy(
        "shingle", F.when(F.col("heat").isNotNull(), F.col("set_id"))
    )
    return (
        postings.join(F.broadcast(hot_keys.toDF("shingle", "heat")), "shingle", "left")
        .withColumn(
            "holders", F.coalesce(F.col("heat") + _UNCOUNTED, F.count("*").over(window))
        )
        .filter(F.col("holders") > 1)
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias(
                "by_rarity"
            )
        )
    )


def _build_prefix_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``bucket``, ``set_id`` and ``n_shingles``, such that matching sets share a bucket.

    With shingles sorted by ascending frequency, the suffix starting at a pair's first shared
    shingle contains their entire overlap. That suffix must therefore be at least as long as the
    required overlap, which gives a tighter bound for the smaller set.
    """
    size = F.col("n_shingles")
    suffix_length = F.size("by_rarity") - F.col("place")
    prefixes = materialize(
        _shared_shingles_by_frequency(sets)
        .join(sets.select("set_id", "n_shingles"), "set_id")
        .select("*", F.posexplode("by_rarity.shingle").alias("place", "shingle"))
        .filter(suffix_length >= _ceil_fraction(size, percent, 100))
        .withColumn(
            "may_be_smaller",
            suffix_length >= _ceil_fraction(size, 2 * percent, 100 + percent),
        )
        .drop("by_rarity", "place")
    )
    blocks = materialize(
        prefixes.groupBy("shingle")
        .agg(F.min(F.when(F.col("may_be_smaller"), F.col("set_id"))), F.count("*"))
        .toDF("shingle", "bucket", "members")
        .filter(F.col("bucket").isNotNull() & (F.col("members") > 1))
        .drop("members")
    )
    members = lookup_join(prefixes, blocks, ["shingle"])
    return members.select("bucket", "set_id", "n_shingles").distinct()


def _connected_components(
    sets: DataFrame, members: DataFrame, percent: int, piece: PieceSize
) -> DataFrame:
    """Return the ``set_id`` and component ``label`` of every set that has a match."""
    piece_counts = members.groupBy("bucket").agg(
        F.ceil(F.sum(piece.load())).alias("pieces")
    )
    split_buckets = materialize(piece_counts.filter(F.col("pieces") > 1))
    edges = materialize(
        _find_spanning_edges(
            _build_intra_piece_tiles(members, split_buckets), sets, percent
        )
    )
    components = connected_components(edges).toDF("set_id", "label")

    unresolved = lookup_join(members, split_buckets, ["bucket"], "left_semi")
    unresolved = lookup_join(unresolved, components, ["set_id"], "left")
    unresolved = unresolved.withColumn("label", F.coalesce("label", "set_id"))
    tiles = materialize(_build_cross_piece_tiles(unresolved, piece))
    if (
        tiles.isEmpty()
        or (
            cross_edges := materialize(_find_spanning_edges(tiles, sets, percent))
        ).isEmpty()
    ):
        return components
    return connected_components(cross_edges.union(components)).toDF("set_id", "label")


def _build_intra_piece_tiles(members: DataFrame, split_buckets: DataFrame) -> DataFrame:
    piece_id = F.pmod(F.xxhash64("bucket", "set_id"), F.coalesce("pieces", F.lit(1)))
    replicate = (piece_id > 0) & (
        F.xxhash64("set_id", "bucket") % _CROSS_PIECE_SAMPLE_STRIDE == 0
    )
    piece_ids = F.when(replicate, F.array(piece_id, F.floor(piece_id / 2))).otherwise(
        F.array(piece_id)
    )
    return (
        lookup_join(members, split_buckets, ["bucket"], "left")
        .withColumn("piece", F.explode(piece_ids))
        .withColumns(
            {"label": F.col("set_id")} | dict.fromkeys(TILE_COLUMNS, F.col("piece"))
        )
    )


def _build_cross_piece_tiles(members: DataFrame, piece: PieceSize) -> DataFrame:
    """Re-split and tile multi-component buckets, numbering the largest component's pieces last."""
    mixed_buckets = materialize(
        members.groupBy("bucket", "label")
        .agg(F.sum(piece.load()).alias("load"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("groups"),
            F.max_by("label", "load").alias("largest"),
            F.ceil(F.max("load")).alias("major"),
            F.ceil(F.sum("load") - F.max("load")).alias("minor"),
        )
        .filter(F.col("groups") > 1)
    )
    in_largest = F.col("label") == F.col("largest")
    n_minor = F.col("minor")
    id_hash = F.xxhash64("set_id")
    return into_tiles(
        lookup_join(members, mixed_buckets, ["bucket"]),
        piece=F.when(in_largest, n_minor + F.pmod(id_hash, "major")).otherwise(
            F.pmod(id_hash, n_minor)
        ),
        partners=F.when(in_largest, n_minor).otherwise(n_minor + F.col("major")),
    )


def _find_spanning_edges(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return ``left, right`` edges between labels that span each tile's connected components."""

    def join_tile(tile: pa.Table) -> pa.Table:
        shingles = tile["shingles"].combine_chunks()
        labels = tile["label"].to_numpy()
        offsets = counts_to_offsets(shingles.value_lengths().to_numpy())[1:-1]
        new_labels = cluster_similar_sets(
            np.split(shingles.flatten().to_numpy(), offsets), labels, percent
        )
        changed = new_labels != labels
        left, first_idx = np.unique(labels[changed], return_index=True)
        return pa.table({"left": left, "right": new_labels[changed][first_idx]})

    return (
        tiles.select("bucket", *TILE_COLUMNS, "set_id", "label")
        .join(sets.select("set_id", "shingles"), "set_id")
        .groupBy("bucket", *TILE_COLUMNS)
        .applyInArrow(join_tile, "left bigint, right bigint")
    )
