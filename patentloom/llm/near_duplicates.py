"""Group near-duplicate documents using MinHash LSH, with exact verification of candidate pairs.

A skewed bucket may hold a third of the corpus, so a naive self-join is avoided. Only pairs that
could still merge two groups are compared, in three passes:

1. Compare every member with the smallest id in its bucket. This links nearly all duplicates.
2. In buckets that still hold several groups, compare each member outside the largest group with a
   small sample of members, and verify the closest match.
3. In buckets that remain unresolved, compare the members outside the largest group with all other
   members in a tiled join. Shingles are shuffled to each tile, and only one edge is emitted per
   pair of groups. After this pass, no pair that shares a bucket can change the result.

Candidate pairs are filtered by signature and then verified against their full shingle sets.
"""

from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.fields import named
from patentloom.llm.batches import derive_columns, sanitize_text
from patentloom.llm.minhash import SKETCH_CHUNK_SIZE, SKETCH_COLUMNS, MinHash
from patentloom.llm.stars import find_connected_components
from patentloom.operators.frames import union_with_label, make_temp_column_name
from patentloom.operators.joins import semi_join, adaptive_broadcast_join, skew_join
from patentloom.sources.scratch import materialize, materialize_counted, release

DEFAULT_MINHASH = MinHash()

# Approximate number of bucket members per tile in the second and third passes.
_PROBE_TILE = 16
_FULL_TILE = 512


def find_near_duplicate_groups(
    documents: DataFrame,
    minhash: MinHash = DEFAULT_MINHASH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (<id>, n_shingles, component_id, kept, n_rows), one row per distinct integer id.

    `component_id` is the smallest id in the connected component, and that document is `kept`.

    Null or wordless texts have no shingles and match nothing. Rows with a null id are dropped.
    Rows that share an id are treated as one document and counted in `n_rows`; if their texts
    differ, the one with the smallest hash is used. Other columns are ignored, texts are never
    truncated, and empty input produces empty output.
    """
    texts = documents.select(
        named(id_column).cast("bigint").alias("doc"),
        _text_fingerprint(text_column).alias("version"),
        sanitize_text(text_column).alias("text"),
    ).where(F.isnotnull("doc"))
    sketches = materialize(_compute_sketches(texts, minhash))
    unique_sketches = materialize(_deduplicate_sketches(sketches))
    roots = _find_duplicate_components(unique_sketches, texts, minhash)

    digest_roots = skew_join(
        unique_sketches, roots.toDF("doc", "root"), "doc", "left"
    ).select(F.hex("digest").alias("digest"), F.coalesce("root", "doc").alias("root"))
    grouped = skew_join(
        sketches.withColumn("digest", F.hex("digest")), digest_roots, "digest", "left"
    )
    component_id = F.coalesce("root", "doc")
    return grouped.select(
        F.col("doc").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc")).alias("kept"),
        "n_rows",
    )


def remove_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = DEFAULT_MINHASH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one full row for each document that `find_near_duplicate_groups` marks as kept."""
    join_key = make_temp_column_name(documents, "key")
    is_kept = F.col("kept")
    groups = find_near_duplicate_groups(documents, minhash, id_column, text_column)
    duplicates = materialize(
        groups.where(~is_kept | (F.col("n_rows") > 1)).select(
            named(id_column).alias(join_key), is_kept
        )
    )
    keyed = documents.withColumn(join_key, named(id_column).cast("bigint")).where(
        F.isnotnull(join_key)
    )
    unique_rows = adaptive_broadcast_join(
        keyed, duplicates.select(join_key), join_key, "left_anti"
    ).drop(join_key)
    repeated_ids = duplicates.where(is_kept).select(join_key)
    if repeated_ids.isEmpty():
        return unique_rows
    row_struct = F.struct(*map(named, documents.columns))
    canonical_row = F.min_by(
        row_struct,
        F.struct(_text_fingerprint(text_column), F.xxhash64(F.to_json(row_struct))),
    )
    repeated_rows = adaptive_broadcast_join(keyed, repeated_ids, join_key, "left_semi")
    return unique_rows.union(
        repeated_rows.groupBy(join_key).agg(canonical_row.alias("row")).select("row.*")
    )


def _text_fingerprint(text_column: str) -> Column:
    """Hash the text to distinguish between rows that share an id."""
    return F.xxhash64(named(text_column))


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute one MinHash sketch per document id."""
    sketches = derive_columns(
        texts,
        ["text"],
        SKETCH_COLUMNS,
        minhash.sketch,
        ["doc", "version"],
        SKETCH_CHUNK_SIZE,
    )
    aggregations = [
        F.min_by(name, "version").alias(name) for name in sketches.columns[1:]
    ]
    return sketches.groupBy("doc").agg(*aggregations, F.count("*").alias("n_rows"))


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep the smallest id per distinct shingle set, so exact duplicates are never compared."""
    columns = ("doc", "version", "buckets", "signature")
    non_empty = sketches.where(F.isnotnull("digest"))
    return non_empty.groupBy("digest").agg(
        *[F.min_by(name, "doc").alias(name) for name in columns]
    )


def _find_duplicate_components(
    unique_sketches: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return (node, root) for each document whose connected component contains a smaller id."""
    buckets = _SharedBuckets.of(unique_sketches, texts, minhash)
    roots = find_connected_components(buckets.confirmed(buckets.pairs_with_least()))
    members = buckets.members
    for generate_pairs in (buckets.probing_pairs, buckets.remaining_pairs):
        members, unresolved_count = materialize_counted(
            _find_unresolved_buckets(members, roots)
        )
        if not unresolved_count:
            break
        edges, edge_count = materialize_counted(
            buckets.confirmed(generate_pairs(members))
        )
        if edge_count:
            previous_roots = roots
            roots = find_connected_components(roots.union(edges))
            release(previous_roots)
    release(buckets.members, buckets.sketches, buckets.texts)
    return roots


def _find_unresolved_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one group.

    Each row has its `group`, plus the bucket's `size`, largest group (`main`) and number of
    members outside that group (`outsiders`).
    """
    with_roots = skew_join(members, roots.toDF("doc", "root"), "doc", "left")
    labelled = with_roots.select(
        "bucket", "band", "doc", F.coalesce("root", "doc").alias("group")
    )
    bucket_stats = (
        labelled.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "group"))["group"].alias("main"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    return skew_join(labelled, bucket_stats.where(F.col("outsiders") > 0), "bucket")


@dataclass(frozen=True)
class _SharedBuckets:
    """Documents that share an LSH bucket, with the sketches and texts needed to compare them.

    Attributes:
        members: (bucket, band, doc, least), where `least` is the smallest id in the bucket.
        sketches: (doc, buckets, signature).
        texts: (doc, text).
    """

    members: DataFrame
    sketches: DataFrame
    texts: DataFrame
    minhash: MinHash

    @classmethod
    def of(
        cls, unique_sketches: DataFrame, texts: DataFrame, minhash: MinHash
    ) -> "_SharedBuckets":
        exploded = unique_sketches.select(
            "doc", F.posexplode("buckets").alias("band", "bucket")
        )
        id_bounds = F.min("doc").alias("least"), F.max("doc").alias("top")
        id_ranges = exploded.groupBy("bucket").agg(*id_bounds)
        shared_buckets = id_ranges.where(F.col("least") < F.col("top")).drop("top")
        members = materialize(
            adaptive_broadcast_join(exploded, shared_buckets, "bucket")
        )
        member_ids = members.select("doc").distinct()
        sketches = materialize(
            adaptive_broadcast_join(
                unique_sketches.drop("digest"), member_ids, "doc", "left_semi"
            )
        )
        join_keys = ["doc", "version"]
        member_texts = adaptive_broadcast_join(
            texts, sketches.select(join_keys), join_keys, "left_semi"
        ).select("doc", "text")
        return cls(
            members,
            sketches,
            materialize(member_texts.dropDuplicates(["doc"])),
            minhash,
        )

    def pairs_with_least(self) -> DataFrame:
        """Pass 1: pair each member with the smallest id in its bucket if their signatures agree."""
        pairs = self.members.select("doc", F.col("least").alias("other")).distinct()
        with_signatures = _join_pair_values(
            pairs.where("doc != other"), self.sketches, "signature"
        )
        signatures_agree = self.minhash.signatures_agree(
            F.col("signature"), F.col("other_signature")
        )
        return with_signatures.where(signatures_agree).select("doc", "other")

    def probing_pairs(self, unresolved: DataFrame) -> DataFrame:
        """Pass 2: per band, pair each member outside the main group with its nearest in a random tile."""
        members = self._signed(unresolved).withColumn(
            "tile", _assign_tile("size", _PROBE_TILE)
        )
        probes = members.where("group != main").alias("guest")
        candidates = probes.join(members.alias("host"), self._promising("tile"))
        signature_xor = F.zip_with(
            "guest.signature", "host.signature", lambda a, b: a.bitwiseXOR(b)
        )
        hamming_distance = F.aggregate(
            signature_xor, F.lit(0), lambda acc, bits: acc + F.bit_count(bits)
        )
        nearest = F.min(F.struct(hamming_distance, F.col("host.doc")))["doc"].alias(
            "other"
        )
        return (
            candidates.groupBy("guest.doc", "guest.band")
            .agg(nearest)
            .drop("band")
            .distinct()
        )

    def remaining_pairs(self, unresolved: DataFrame) -> DataFrame:
        """Pass 3: return one similar pair, if any exists, for every two groups that share a bucket."""
        members = self._signed(unresolved)
        probes = members.where("group != main").select(
            "*",
            _assign_tile("outsiders", _FULL_TILE).alias("guest_tile"),
            _explode_tiles("size", _FULL_TILE).alias("host_tile"),
        )
        targets = members.select(
            "*",
            _explode_tiles("outsiders", _FULL_TILE).alias("guest_tile"),
            _assign_tile("size", _FULL_TILE).alias("host_tile"),
        )
        probes = probes.alias("guest")
        targets = targets.alias("host")
        # Compare each pair only once: in one order, and in the first band that they share.
        is_candidate = (
            F.expr("host.group = host.main OR host.doc < guest.doc")
            & self._promising("guest_tile", "host_tile")
            & ~F.arrays_overlap(
                F.slice("guest.buckets", 1, F.col("guest.band")), "host.buckets"
            )
        )
        sides = {
            "guest": probes.join(targets, is_candidate, "left_semi"),
            "host": targets.join(probes, is_candidate, "left_semi"),
        }
        candidates = materialize(union_with_label("side", sides))
        texts = semi_join(self.texts, candidates, "doc")
        hash_shingles = self.minhash.shingle_hashes
        shingle_sets = materialize(
            derive_columns(
                texts, ["text"], "shingles array<bigint>", hash_shingles, ["doc"]
            )
        )
        probes, targets = (
            skew_join(
                candidates.where(F.col("side") == side), shingle_sets, "doc"
            ).alias(side)
            for side in sides
        )
        is_similar = self.minhash.hashes_agree(
            F.col("guest.shingles"), F.col("host.shingles")
        )
        min_pair = F.min(F.struct("guest.doc", F.col("host.doc").alias("other"))).alias(
            "pair"
        )
        grouped_matches = probes.join(targets, is_candidate & is_similar).groupBy(
            "guest.group", "host.group"
        )
        return grouped_matches.agg(min_pair).select("pair.*")

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Return the (doc, other) pairs whose full shingle sets are similar."""
        minhash = self.minhash

        def compare_texts(texts: pa.Array, other_texts: pa.Array) -> list[list[bool]]:
            get_shingles = lru_cache(maxsize=4)(minhash.shingles)
            shingle_pairs = zip(
                map(get_shingles, texts.to_pylist()),
                map(get_shingles, other_texts.to_pylist()),
            )
            return [[minhash.are_similar(left, right) for left, right in shingle_pairs]]

        with_texts = _join_pair_values(pairs, self.texts, "text")
        compared = derive_columns(
            with_texts,
            ["text", "other_text"],
            "linked boolean",
            compare_texts,
            pairs.columns,
        )
        return compared.where("linked").drop("linked")

    def _signed(self, members: DataFrame) -> DataFrame:
        return skew_join(
            members, self.sketches.select("doc", "buckets", "signature"), "doc"
        )

    def _promising(self, *tile_columns: str) -> Column:
        """Build the join condition: same bucket and tile, different groups, similar signatures."""
        condition = F.col("guest.group") != F.col("host.group")
        for name in ("bucket", *tile_columns):
            condition &= F.col(f"guest.{name}") == F.col(f"host.{name}")
        signatures = F.col("guest.signature"), F.col("host.signature")
        return condition & self.minhash.signatures_agree(*signatures)


def _join_pair_values(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Add `column` and `other_<column>` to (doc, other) pairs."""
    lookup = values.select("doc", column)
    return skew_join(
        skew_join(pairs, lookup, "doc"),
        lookup.toDF("other", f"other_{column}"),
        "other",
    )


def _assign_tile(count: str, tile_rows: int) -> Column:
    return F.pmod(F.xxhash64("doc", "bucket"), F.ceil(F.col(count) / tile_rows))


def _explode_tiles(count: str, tile_rows: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.ceil(F.col(count) / tile_rows) - 1))
