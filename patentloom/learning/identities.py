"""Entity resolution for inventor records, using probabilistic record linkage.

A *profile* is all records with the same id, or a single record without an id. Its match *features*
(the `clue` column, with their type in `kind`) are its locations, companies and top co-inventors: on
each patent, the other inventor with the most records.

Profiles with compatible names are scored following Fellegi and Sunter (1969): a shared name or
feature has a higher weight the rarer it is, and a feature type that both have but disagree on has a
negative weight. Agreement rates for true matches are estimated from the source ids.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.functions.text import folded
from patentloom.model.cleaning import FIRST_NAME, LAST_NAME
from patentloom.model.corpus import Corpus
from patentloom.operators.dedup import keep_last_per_key
from patentloom.operators.frames import (
    all_not_null,
    select_non_null,
    union_by_name,
    union_with_label,
)
from patentloom.operators.joins import adaptive_broadcast_join, skew_join, tiled_join
from patentloom.operators.partitions import Partitioner
from patentloom.operators.ranking import top_two_per_group
from patentloom.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)

# Prior odds that a profile, with or without an id, belongs to a person known under another id.
SPLIT_ID_ODDS = 0.01
MISSING_ID_ODDS = 3.0

# Location, company and co-inventors are correlated, so only the strongest feature gets full weight.
EXTRA_FEATURE_WEIGHT = 0.5

# Minimum match odds required to link two profiles.
MIN_LINK_ODDS = 9.0

# A cannot-link constraint, not a scored feature: profiles on the same patent are different people.
SAME_PATENT = "patent"

_FEATURES_PER_RECORD = 4
_ID, _RECORD = "id:", "record:"
_NAME_COLUMNS = ("first", "last")


def resolve_inventor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each inventor record to a person, merging split ids and filling in missing ones.

    Returns (line_no, patent_id, inventor_id, person_id, resolution). `person_id` is the id under
    which the person has the most records. `resolution` is 'kept' if that is the record's source id,
    'merged' if the source id differs, 'filled' if it was missing, and 'unresolved', with a null
    `person_id`, if it was missing and no match was found.
    """
    corpus = Corpus.open(spark, data_dir)
    source_id = F.col("inventor_id")
    profile_key = F.coalesce(
        F.concat(F.lit(_ID), source_id), F.concat(F.lit(_RECORD), "line_no")
    )
    records = corpus.raw("raw_inventors").withColumn("profile", profile_key)

    # Most steps group or join by profile, so partition the large tables by it once and reuse them.
    with Partitioner(spark, _FEATURES_PER_RECORD * records.count()) as partitioner:
        partitioned_records = partitioner.keep(
            _with_location_feature(records, corpus.places), "profile"
        )
        profiles = partitioner.keep(_build_profiles(partitioned_records), "profile")
        features = _build_match_features(
            corpus, partitioned_records, profiles, partitioner
        )
        partitioner.drop(partitioned_records)
        num_profiles = profiles.count()
        candidates = _with_name_odds(
            _generate_candidate_pairs(profiles, features, partitioner),
            profiles,
            num_profiles,
        )
        comparisons = _compare_candidates(
            materialize(_promising(candidates)), features, partitioner
        )
        evidence = comparisons.join(
            F.broadcast(_estimate_agreement_rates(profiles, features, partitioner)),
            "kind",
        )
        links = _resolve_clusters(
            _select_best_links(evidence, num_profiles), features, partitioner
        )

    person_id = F.coalesce(F.substr("anchor", F.lit(len(_ID) + 1)), source_id)
    resolution = (
        F.when(person_id.isNull(), "unresolved")
        .when(source_id.isNull(), "filled")
        .when(person_id != source_id, "merged")
        .otherwise("kept")
    )
    return skew_join(records, links, "profile", "left").select(
        "line_no",
        "patent_id",
        source_id,
        person_id.alias("person_id"),
        resolution.alias("resolution"),
    )


def _hash_feature(feature_type: str, value: Column) -> Column:
    """Hash a feature type together with its value, or return null if the value is null."""
    return F.when(value.isNotNull(), F.xxhash64(F.lit(feature_type), value)).alias(
        feature_type
    )


def _with_location_feature(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each record's profile, patent and names, with its hashed location as `place`."""
    location_key = F.coalesce(F.concat("city", F.lit("/"), "country"), "location_id")
    base_cols = ["profile", "patent_id", FIRST_NAME, LAST_NAME]
    joined = adaptive_broadcast_join(
        records.select(*base_cols, "location_id"), locations, "location_id", "left"
    )
    return joined.select(*base_cols, _hash_feature("place", location_key))


def _build_profiles(records: DataFrame) -> DataFrame:
    """Return (profile, records, first, last), using the most frequent complete name, normalized."""
    name_counts = records.groupBy("profile", FIRST_NAME, LAST_NAME).count()
    is_complete = F.isnotnull(FIRST_NAME) & F.isnotnull(LAST_NAME)
    canonical_name = F.max(
        F.struct(is_complete, "count", F.length(FIRST_NAME), FIRST_NAME, LAST_NAME)
    )
    return name_counts.groupBy("profile").agg(
        F.sum("count").alias("records"),
        folded(canonical_name[FIRST_NAME]).alias("first"),
        folded(canonical_name[LAST_NAME]).alias("last"),
    )


def _build_match_features(
    corpus: Corpus, records: DataFrame, profiles: DataFrame, partitioner: Partitioner
) -> DataFrame:
    """Return (profile, kind, clue, mentions), co-partitioned with `records` and `profiles`."""
    profile_patents = select_non_null(records, "profile", "patent_id").distinct()
    patent_inventors = partitioner.keep(
        partitioner.join(profile_patents, profiles.drop(*_NAME_COLUMNS), "profile"),
        "patent_id",
    )
    with_top_two = partitioner.join(
        patent_inventors,
        top_two_per_group(patent_inventors, "patent_id", "records", "profile"),
        "patent_id",
    )
    top_coinventor = F.coalesce(
        F.nullif("best.profile", "profile"), "runner_up.profile"
    )
    assignees = corpus.company_links.select(
        "patent_id", _hash_feature("company", F.col("company_id"))
    )
    features_by_type = {
        "place": records.select("profile", "place"),
        "company": tiled_join(patent_inventors.drop("records"), assignees, "patent_id"),
        "partner": with_top_two.select(
            "profile", _hash_feature("partner", top_coinventor)
        ),
        SAME_PATENT: profile_patents.select(
            "profile", _hash_feature(SAME_PATENT, F.col("patent_id"))
        ),
    }
    counts_by_type = {
        feature_type: partitioner.by(
            select_non_null(df, "profile", F.col(feature_type).alias("clue")), "profile"
        )
        .groupBy("profile", "clue")
        .agg(F.count("*").alias("mentions"))
        for feature_type, df in features_by_type.items()
    }
    features = partitioner.keep(union_with_label("kind", counts_by_type), "profile")
    partitioner.drop(patent_inventors)
    return features


def _estimate_agreement_rates(
    profiles: DataFrame, features: DataFrame, partitioner: Partitioner
) -> DataFrame:
    """Return (kind, agreement): per feature type, how often a value recurs within the same id."""
    mentions = F.col("mentions")
    profile_counts = features.groupBy("profile", "kind").agg(
        F.sum(mentions).alias("mentions"),
        F.sum(F.when(mentions > 1, mentions).otherwise(0)).alias("recurring"),
    )
    multi_record_counts = partitioner.having(
        profile_counts, profiles.where(F.col("records") > 1), "profile"
    )
    smoothed_rate = (F.sum("recurring") + 1) / (F.sum(mentions) + 2)
    return multi_record_counts.groupBy("kind").agg(smoothed_rate.alias("agreement"))


def _build_name_variants(profiles: DataFrame) -> DataFrame:
    """Explode each profile into its name variants: the original first name and its initial."""
    variants = F.array_distinct(F.array("first", F.left("first", F.lit(1))))
    return (
        profiles.where(all_not_null(_NAME_COLUMNS))
        .withColumn("form", F.explode(variants))
        .withColumns(
            {"is_own": F.col("form") == F.col("first"), "first": F.col("form")}
        )
        .drop("form")
    )


def _generate_candidate_pairs(
    profiles: DataFrame, features: DataFrame, partitioner: Partitioner
) -> DataFrame:
    """Return (profile, anchor, first, last, hinted), pairing profiles with higher-ranked ids.

    Blocking avoids comparing all pairs with the same name. Ids are ranked by record count, and a
    profile is paired only with the top id for its name and the top id in each of its
    (name, feature) blocks. `hinted` is true if the pair shares a feature.
    """
    # All variants of a name share an initial, so a profile's rows land in the same partition.
    partition_cols = ["last", "initial"]
    named_profiles = profiles.where(all_not_null(_NAME_COLUMNS)).withColumn(
        "initial", F.left("first", F.lit(1))
    )
    name_window = Window.partitionBy(*partition_cols, "first")
    is_ambiguous = (F.count("*").over(name_window) > 1) & F.bool_or("is_own").over(
        name_window
    )
    variants = _build_name_variants(
        partitioner.by(named_profiles, *partition_cols)
    ).withColumn("contested", is_ambiguous)
    ambiguous_names = materialize(variants.where("contested").drop("contested"))
    blocking_features = features.where(F.col("kind") != SAME_PATENT).select(
        "profile", "clue"
    )
    blocks = union_by_name(
        [
            partitioner.join(blocking_features, ambiguous_names, "profile"),
            ambiguous_names,
        ]
    )

    has_id = F.col("profile").startswith(_ID)
    rank_key = F.struct("records", "profile")
    best_anchor = F.max(F.when(has_id, rank_key)).over(
        Window.partitionBy(*partition_cols, "first", "clue")
    )
    return (
        partitioner.by(blocks, *partition_cols)
        .withColumn("best", best_anchor)
        .where("is_own")
        .where(F.when(has_id, F.col("best") > rank_key).otherwise(F.isnotnull("best")))
        .groupBy(
            "profile", F.col("best.profile").alias("anchor"), *partition_cols, "first"
        )
        .agg((F.count("clue") > 0).alias("hinted"))
        .drop("initial")
    )


def _with_name_odds(
    candidates: DataFrame, profiles: DataFrame, num_profiles: int
) -> DataFrame:
    """Return (profile, anchor, hinted, name_odds): prior odds / expected chance name matches."""
    first_name_counts = (
        _build_name_variants(profiles)
        .groupBy("first")
        .agg(F.count("*").alias("firsts"))
    )
    last_name_counts = profiles.groupBy("last").agg(F.count("*").alias("lasts"))
    expected_matches = F.col("firsts") / num_profiles * F.col("lasts")
    prior_odds = F.when(F.col("profile").startswith(_ID), SPLIT_ID_ODDS).otherwise(
        MISSING_ID_ODDS
    )
    with_counts = skew_join(
        skew_join(candidates, first_name_counts, "first"), last_name_counts, "last"
    )
    return with_counts.select(
        "profile",
        "anchor",
        "hinted",
        (prior_odds / expected_matches).alias("name_odds"),
    )


def _promising(candidates: DataFrame) -> DataFrame:
    """Keep pairs that can reach `MIN_LINK_ODDS`, through a shared feature or on the name alone."""
    name_meets_threshold = F.log("name_odds") >= math.log(MIN_LINK_ODDS)
    return candidates.where(F.col("hinted") | name_meets_threshold).drop("hinted")


def _compare_candidates(
    candidates: DataFrame, features: DataFrame, partitioner: Partitioner
) -> DataFrame:
    """Return the rarest shared value's frequency (`holders`) per pair and feature type both have.

    A shared patent rules out a match regardless of frequency, so it is not counted and reports 0.
    """
    feature_types = features.groupBy("profile").agg(F.collect_set("kind").alias("ours"))
    candidates_with_types = partitioner.join(feature_types, candidates, "profile")
    common_types = partitioner.join(
        feature_types.toDF("anchor", "theirs"), candidates_with_types, "anchor"
    ).select(
        *candidates.columns,
        F.explode(F.array_intersect("ours", "theirs")).alias("kind")
    )

    pairs = candidates.select("profile", "anchor")
    anchor_features = partitioner.having(
        features.select(F.col("profile").alias("anchor"), "clue"), pairs, "anchor"
    )
    feature_window = Window.partitionBy("anchor", "clue")
    shared_features = (
        partitioner.by(
            union_by_name(
                [partitioner.join(features, pairs, "profile"), anchor_features]
            ),
            "anchor",
        )
        .withColumn("shared", F.bool_or(F.isnull("profile")).over(feature_window))
        .where(F.col("shared") & F.isnotnull("profile"))
    )
    frequencies = features.where(F.col("kind") != SAME_PATENT).groupBy("clue").count()
    min_frequencies = (
        skew_join(shared_features, frequencies, "clue", "left")
        .groupBy("profile", "anchor", "kind")
        .agg(F.coalesce(F.min("count"), F.lit(0)).alias("holders"))
    )
    return common_types.join(min_frequencies, ["profile", "anchor", "kind"], "left")


def _select_best_links(evidence: DataFrame, num_profiles: int) -> DataFrame:
    """Return (profile, anchor, log_odds) for each profile's best match reaching `MIN_LINK_ODDS`."""
    agrees = F.isnotnull("holders")
    agreement_rate = F.col("agreement")
    is_constraint = F.col("kind") == SAME_PATENT
    likelihood_ratio = F.when(
        agrees, agreement_rate * num_profiles / F.col("holders")
    ).otherwise(1 - agreement_rate)
    weight = F.when(~is_constraint, F.log(likelihood_ratio))
    combined_weight = F.max(weight) + EXTRA_FEATURE_WEIGHT * (
        F.sum(weight) - F.max(weight)
    )
    scored_pairs = evidence.groupBy("profile", "anchor").agg(
        (F.log(F.max("name_odds")) + F.coalesce(combined_weight, F.lit(0.0))).alias(
            "log_odds"
        ),
        F.bool_or(is_constraint & agrees).alias("vetoed"),
    )
    matches = scored_pairs.where(
        ~F.col("vetoed") & (F.col("log_odds") >= math.log(MIN_LINK_ODDS))
    )
    return keep_last_per_key(matches, "profile", ["log_odds", "anchor"]).drop("vetoed")


def _resolve_clusters(
    links: DataFrame, features: DataFrame, partitioner: Partitioner
) -> DataFrame:
    """Return (profile, anchor) with cluster roots as anchors, without merging co-inventors.

    Two ids on the same patent may link transitively to the same person. Keep the one with the
    highest-scoring link, drop the others' links, and repeat until no conflicts remain.
    """
    has_id = F.col("profile").startswith(_ID)
    profile_patents = features.where((F.col("kind") == SAME_PATENT) & has_id).select(
        "profile", "clue"
    )
    priority = F.struct(F.coalesce("log_odds", F.lit(math.inf)), "profile")
    while True:
        links = materialize(links)
        roots = _resolve_link_roots(links)
        linked_profiles = roots.select(
            F.explode(F.array("profile", "anchor")).alias("profile")
        )
        assignments = partitioner.join(
            partitioner.having(profile_patents, linked_profiles, "profile"),
            roots,
            "profile",
            "left",
        ).select(
            "profile",
            "clue",
            F.coalesce("anchor", "profile").alias("person"),
            priority.alias("claim"),
        )
        max_priority = F.max("claim").alias("best")
        profile_count = F.count("*").alias("rivals")
        conflicts = (
            assignments.groupBy("clue", "person")
            .agg(max_priority, profile_count)
            .where("rivals > 1")
        )
        rejected_assignments = skew_join(
            assignments, conflicts, ["clue", "person"]
        ).where("claim < best")
        rejected_profiles, num_rejected = materialize_counted(
            rejected_assignments.select("profile").distinct()
        )
        if not num_rejected:
            return roots.drop("log_odds")
        links = links.join(rejected_profiles, "profile", "left_anti")


def _resolve_link_roots(links: DataFrame) -> DataFrame:
    """Find link roots by pointer doubling. Links point to higher-ranked ids, so cannot cycle."""
    links, num_updated = materialize_counted(links)
    while num_updated:
        next_hops = links.select("profile", "anchor").toDF("anchor", "next")
        joined = skew_join(links, next_hops, "anchor", "left")
        joined, num_updated = materialize_measured(joined, F.count("next"))
        links = joined.select(
            "profile", "log_odds", F.coalesce("next", "anchor").alias("anchor")
        )
    return links
