"""Incrementally maintain the company leaderboard from a stream of assignee records."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patentloom.concurrency import run_concurrently
from patentloom.functions.text import coalesce_unknown
from patentloom.model import cleaning
from patentloom.operators.dedup import keep_first_per_key
from patentloom.operators.frames import union_by_name
from patentloom.operators.joins import skew_join
from patentloom.operators.ranking import COUNT, top_n_with_position
from patentloom.sources.scratch import materialize, scratch_scope
from patentloom.sources.versioned import VersionedTable
from patentloom.streaming.base import LiveTable
from patentloom.streaming.links import LinkStore


class LiveCompanyLeaderboard(LiveTable):
    """Maintains the top ten company names by number of linked patents.

    A late record can rename a company, moving its patents to a name that may already count some of
    them. The links are therefore stored, and each batch recounts only the affected patents: those
    with a new link or a renamed company. Links are bucketed both by patent and by company, so a
    lookup on either key reads only the relevant buckets.
    """

    @cached_property
    def _companies(self) -> VersionedTable:
        schema = "company_id string, name string, line_no bigint, renamed boolean"
        return self._table("companies", schema, ["company_id"])

    @cached_property
    def _by_patent(self) -> LinkStore:
        return self._links("patent_id", "company_id")

    @cached_property
    def _by_company(self) -> LinkStore:
        return self._links("company_id", "patent_id")

    @cached_property
    def _counts(self) -> VersionedTable:
        return self._table("counts", "name string, patent_count bigint", ["name"])

    @cached_property
    def _leaderboard(self) -> VersionedTable:
        return self._table(
            "leaderboard", "position int, name string, patent_count bigint"
        )

    def start(
        self, raw_assignees: DataFrame, raw_inventors: DataFrame
    ) -> StreamingQuery:
        """Start the query on a stream of assignee records; `raw_inventors` is a static table."""
        links = cleaning.build_patent_links(
            cleaning.inventor_records(raw_inventors), "inventor_id"
        )
        patents_with_inventors = materialize(links.select("patent_id").distinct())
        records = cleaning.assignee_records(raw_assignees).withColumn(
            "name", coalesce_unknown("name")
        )
        return self._for_each_batch(
            records, "append", partial(self._absorb, patents_with_inventors)
        )

    def read(self) -> DataFrame:
        return self._leaderboard.read()

    def _absorb(
        self, patents_with_inventors: DataFrame, batch: DataFrame, batch_id: int
    ) -> None:
        """Process a micro-batch idempotently: each step reads pinned versions and writes its own.

        DataFrames are materialized before being joined to a stored table. Spark then knows when
        they are small enough to broadcast, and scans the stored table without shuffling it.
        """
        with scratch_scope(self._spark):
            records = materialize(batch)
            links = skew_join(
                cleaning.build_patent_links(records, "company_id"),
                patents_with_inventors,
                "patent_id",
            )
            existing_links = self._by_patent.sharing_key(records, batch_id - 1)
            new_links = materialize(links.distinct().subtract(existing_links))
            upserts = [
                partial(
                    self._companies.upsert,
                    self._earlier_names(records, batch_id),
                    batch_id,
                ),
                partial(self._by_patent.add, new_links, batch_id),
                partial(self._by_company.add, new_links, batch_id),
            ]
            run_concurrently(self._spark, upserts)
            self._counts.upsert(self._changed_counts(new_links, batch_id), batch_id)
        counts = self._counts.read(batch_id).where(F.col(COUNT) > 0)
        self._leaderboard.replace(top_n_with_position(counts, "name"), batch_id)

    def _earlier_names(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Return companies that are new or whose record in this batch precedes the stored one."""
        stored = self._companies.matching(
            records.select("company_id").distinct(), batch_id - 1
        )
        return (
            keep_first_per_key(records.drop("patent_id"), "company_id")
            .join(
                stored.select("company_id", F.struct("*").alias("stored")),
                "company_id",
                "left",
            )
            .where("stored IS NULL OR line_no < stored.line_no")
            .withColumn("renamed", F.col("name") != F.col("stored.name"))
            .drop("stored")
        )

    def _changed_counts(self, new_links: DataFrame, batch_id: int) -> DataFrame:
        """Return updated patent counts for the company names whose count changed in this batch."""
        previous_version = batch_id - 1
        renamed = self._companies.changed(previous_version, batch_id).where("renamed")
        renamed_links = materialize(
            self._by_company.sharing_key(renamed, previous_version)
        )
        old_links = self._by_patent.sharing_key(
            union_by_name([new_links, renamed_links]), previous_version
        )

        def build_count_deltas(links: DataFrame, version: int, sign: int) -> DataFrame:
            named_links = skew_join(links, self._companies.read(version), "company_id")
            return named_links.select("name", "patent_id", F.lit(sign).alias("sign"))

        retractions = build_count_deltas(old_links, previous_version, -1)
        additions = build_count_deltas(
            union_by_name([old_links, new_links]), batch_id, 1
        )
        return (
            union_by_name([retractions, additions])
            .distinct()
            .groupBy("name")
            .agg(F.sum("sign").alias("change"))
            .where(F.col("change") != 0)
            .join(self._counts.read(previous_version), "name", "left")
            .select(
                "name", (F.coalesce(COUNT, F.lit(0)) + F.col("change")).alias(COUNT)
            )
        )
