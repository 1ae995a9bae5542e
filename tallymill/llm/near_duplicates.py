"""Detect near-duplicate documents with fast similarity sketches, LSH banding and exact verification.

All texts are sketched in one pass, after which only candidate texts are shuffled. Exact duplicates
count once. Buckets are neither capped nor expanded into all pairs:

1. Each bucket member is verified against the bucket's pivot. This resolves a group of near
   duplicates of any size in linear time.
2. Some buckets still contain several groups, mostly because of boilerplate. A text is pruned if
   too few of its shingles occur in other groups for it to reach the similarity threshold.
3. The remaining candidates are verified in size-limited tiles, which return only a spanning forest.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from tallymill.llm.arrays import union_components
from tallymill.llm.components import connected_components
from tallymill.llm.rows import (
    fingerprint,
    map_texts,
    deduplicate_by_fingerprint,
    pack_row,
    unpack_row,
    utf8,
)
from tallymill.llm.shingles import (
    are_similar,
    band_keys,
    shingle_hashes,
    similarity_matrix,
    similarity_sketches,
)
from tallymill.operators.joins import broadcast_if_small, is_small, null_safe_join
from tallymill.sources.scratch import ScratchTables


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are split into words on ASCII whitespace, with ASCII letters lowercased. Two texts match
    if the Jaccard similarity of their shingle sets (``shingle_words`` consecutive words each) is at
    least ``threshold``. The number of bands, of ``band_size`` bins each, is chosen so that a pair
    exactly at the threshold is missed with probability ``miss_rate``; more similar pairs are missed
    far less often. Each side of a tile holds about ``tile_shingles`` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_size: int = 5
    miss_rate: float = 1e-6
    tile_shingles: int = 2**17

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                "the threshold must be in (0, 1] and the miss rate in (0, 1)"
            )
        if min(self.shingle_words, self.band_size, self.tile_shingles) < 1:
            raise ValueError("shingles, bands and tiles must have a positive size")

    @property
    def n_bands(self) -> int:
        band_miss_rate = 1 - self.threshold**self.band_size
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each ``doc_id, text`` input row.

    ``component_id`` is the smallest ID in the row's connected component, and ``kept`` is true if it
    equals ``doc_id``. A text shorter than one shingle counts as a single shingle. Null, empty and
    blank texts have no shingles and never match. Duplicate rows get the same result. Rows with null
    IDs can match, but ``component_id`` is null only if the component has no other ID.
    """
    scratch = ScratchTables(docs.sparkSession, "near-duplicates")
    sketches = scratch.keep(_compute_sketches(docs, config))
    groups = scratch.keep(_find_duplicate_groups(docs, sketches, config, scratch))
    scratch.release_all_but(sketches, groups)
    component = expr("if(leads IS NULL, doc_id, component_id)")
    return sketches.join(broadcast_if_small(groups), "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest ID in each group of near duplicates.

    Identical rows are reduced to one. Rows with no words belong to no group and are all kept.
    """
    scratch = ScratchTables(docs.sparkSession, "near-duplicates")
    sketches = scratch.keep(_compute_sketches(docs, config))
    groups = broadcast_if_small(
        scratch.finish(_find_duplicate_groups(docs, sketches, config, scratch))
    )
    rows = pack_row(docs, fingerprint=fingerprint(utf8())).join(
        groups, "fingerprint", "left"
    )
    representatives = rows.filter(
        "leads AND row.doc_id <=> component_id"
    ).dropDuplicates(["fingerprint"])
    return unpack_row(rows.filter("leads IS NULL").unionByName(representatives))


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id, fingerprint, n_shingles, buckets`` for each row."""
    shingle_words = config.shingle_words
    n_bands = config.n_bands
    band_size = config.band_size

    def sketch_batch(texts: list[bytes]) -> list[tuple]:
        shingle_sets = shingle_hashes(texts, shingle_words)
        keys = band_keys(
            similarity_sketches(shingle_sets, n_bands * band_size), n_bands
        )
        return [
            (len(shingles), buckets if len(shingles) else [])
            for shingles, buckets in zip(shingle_sets, keys)
        ]

    sketch_col = map_texts(
        utf8(), sketch_batch, "n_shingles bigint, buckets array<bigint>"
    )
    rows = docs.select(
        "doc_id", fingerprint(utf8()).alias("fingerprint"), sketch_col.alias("sketch")
    )
    return rows.select("doc_id", "fingerprint", "sketch.*")


def _find_duplicate_groups(
    docs: DataFrame,
    sketches: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Return ``fingerprint, component_id, leads`` for each text with an exact or near duplicate."""
    scratch.size_by(sketches)
    non_pivots = _non_pivot_members(sketches, scratch)
    candidates = non_pivots.select(
        explode(array("fingerprint", "pivot")).alias("fingerprint")
    )
    contents = docs.select(
        fingerprint(utf8()).alias("fingerprint"), utf8().alias("content")
    )
    texts = scratch.keep(deduplicate_by_fingerprint(contents, candidates))

    components = connected_components(
        _find_pivot_edges(non_pivots, texts, config), scratch
    )
    unresolved = _find_unresolved_members(
        non_pivots, components, texts, config, scratch
    )
    if not unresolved.isEmpty():
        edges = _find_tile_edges(unresolved, texts, config)
        components = connected_components(components.union(edges), scratch)

    by_fingerprint = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    members = (
        by_fingerprint.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .select(
            "fingerprint",
            "doc_id",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "fingerprint")
    representatives = members.groupBy("component").agg(F.min(sort_key).alias("leader"))
    return null_safe_join(members, representatives, ["component"]).selectExpr(
        "fingerprint",
        "leader.doc_id AS component_id",
        "fingerprint = leader.fingerprint AS leads",
    )


def _non_pivot_members(sketches: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return ``bucket, fingerprint, n_shingles, pivot`` for every non-pivot bucket member."""
    entries = sketches.select(
        explode("buckets").alias("bucket"), "fingerprint", "n_shingles"
    )
    shared_buckets = scratch.keep(
        entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    join_hint = (
        "broadcast"
        if is_small(shared_buckets.withColumn("pivot", lit(bytes(16))))
        else "merge"
    )
    members = entries.join(shared_buckets.hint(join_hint), "bucket", "semi").distinct()
    pivots = members.groupBy("bucket").agg(F.min("fingerprint").alias("pivot"))
    joined = null_safe_join(members, pivots.hint(join_hint), ["bucket"])
    return scratch.keep(joined.filter("fingerprint != pivot"))


def _find_pivot_edges(
    non_pivots: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``fingerprint, pivot`` pairs that meet the similarity threshold."""
    shingle_words = config.shingle_words
    threshold = config.ratio

    @arrow_udf("boolean")
    def verify_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        matches = [
            are_similar(a.as_py(), b.as_py(), shingle_words, threshold)
            for a, b in zip(left, right)
        ]
        return pa.array(matches, pa.bool_())

    pairs = non_pivots.select("fingerprint", "pivot").distinct()
    pairs = pairs.join(texts, "fingerprint").join(
        texts.toDF("pivot", "pivot_content"), "pivot"
    )
    return pairs.filter(verify_pairs("content", "pivot_content")).select(
        "fingerprint", "pivot"
    )


def _find_unresolved_members(
    non_pivots: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Return non-pivot members, with ``component``, that may match another component in their bucket."""
    members = (
        non_pivots.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .withColumn("component", coalesce("component", "fingerprint"))
        .drop("pivot")
    )
    members = scratch.keep(_filter_multi_component_keys(members, "bucket"))
    if members.isEmpty():
        return members

    shingle_words = config.shingle_words
    threshold = config.ratio
    shingles_col = map_texts(
        col("content"),
        lambda chunk: [
            hashes.view(np.int64) for hashes in shingle_hashes(chunk, shingle_words)
        ],
        "array<bigint>",
    )
    candidates = members.drop("bucket").distinct().join(texts, "fingerprint")
    candidates = scratch.keep(
        candidates.withColumn("shingles", shingles_col).drop("content")
    )
    shingles = candidates.withColumn("shingle", explode("shingles")).drop("shingles")
    overlap_counts = (
        _filter_multi_component_keys(shingles, "shingle")
        .groupBy("fingerprint", "n_shingles")
        .count()
    )
    eligible = overlap_counts.filter(
        f"count * {threshold.denominator} >= n_shingles * {threshold.numerator}"
    )
    return scratch.keep(
        members.join(eligible.select("fingerprint"), "fingerprint", "semi")
    )


def _filter_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` value occurs in more than one component."""
    component_hash = xxhash64("component")
    keys = df.groupBy(key).agg(
        (F.min(component_hash) != F.max(component_hash)).alias("is_mixed")
    )
    return null_safe_join(df, keys.filter("is_mixed").select(key), [key], "semi")


def _find_tile_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between components that span all matches within each bucket."""
    shingle_words = config.shingle_words
    threshold = config.ratio

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        encoded = tile["component"].combine_chunks().dictionary_encode()
        components = encoded.dictionary
        component_indices = encoded.indices.to_numpy()
        left, right = np.nonzero(
            similarity_matrix(tile["content"].to_pylist(), shingle_words, threshold)
        )
        labels = np.arange(len(components))
        union_components(labels, component_indices[left], component_indices[right])
        edges = pa.table({"node": components, "component": components.take(labels)})
        return edges.filter(labels != np.arange(len(components)))

    tiles = _assign_tiles(members, config.tile_shingles).join(texts, "fingerprint")
    return tiles.groupBy("tile").applyInArrow(
        find_spanning_edges, "node binary, component binary"
    )


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Return ``tile, fingerprint, component`` so every unconnected pair in a bucket shares a tile.

    Each bucket is split into parts, and a tile is a pair of parts. Parts of the bucket's largest
    component need not be compared with each other. Buckets with identical members share tiles.
    """
    # Count each text as at least 1/512 of a part, which also limits the number of texts per tile.
    load = greatest(col("n_shingles") / tile_shingles, lit(1 / 512))
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum(least(load, lit(1)).cast("decimal(7, 6)")).alias("load"),
        bit_xor(xxhash64("fingerprint")).alias("roster"),
    )
    bucket_layouts = component_loads.groupBy("bucket").agg(
        F.max(struct("load", "component"))["component"].alias("largest"),
        ceil(F.max("load")).cast("int").alias("n_major"),
        ceil(F.sum("load") - F.max("load")).cast("int").alias("n_minor"),
        bit_xor("roster").alias("roster"),
    )
    parts = null_safe_join(
        members, bucket_layouts.filter("n_minor > 0"), ["bucket"]
    ).selectExpr(
        "fingerprint",
        "component",
        "roster",
        """if(component = largest, n_minor + pmod(hash(fingerprint), n_major),
              pmod(hash(fingerprint), n_minor)) AS part""",
        "explode(sequence(0, n_minor + if(component = largest, 0, n_major) - 1)) AS other",
    )
    tile_id = xxhash64("roster", least("part", "other"), greatest("part", "other"))
    return parts.select(tile_id.alias("tile"), "fingerprint", "component").distinct()
