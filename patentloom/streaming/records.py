"""Maintain clean tables and yearly counts from streams of raw records."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patentloom.concurrency import run_concurrently
from patentloom.functions.dates import FIRST_REPORT_YEAR
from patentloom.jobs.yearly_counts import refresh_counts, open_yearly_counts_table
from patentloom.model import cleaning
from patentloom.model.base import TABLE_SCHEMAS
from patentloom.operators.dedup import keep_first_per_key
from patentloom.operators.frames import union_by_name
from patentloom.operators.joins import tiled_join
from patentloom.operators.partitions import Partitioner
from patentloom.sources.scratch import scratch_scope
from patentloom.sources.versioned import VersionedTable
from patentloom.streaming.base import LiveTable, store_state


class LiveYearlyTrends(LiveTable):
    """Maintains patent counts for each year after 2000.

    Spark's state store holds the earliest record seen for each patent. When an earlier one arrives,
    the count for the patent's old year is decremented and that for its new year is incremented.
    """

    @cached_property
    def _counts(self) -> VersionedTable:
        return open_yearly_counts_table(self._spark, f"{self._folder}/yearly_counts")

    def start(self, raw_patents: DataFrame) -> StreamingQuery:
        """Start the query on a stream of patent records."""
        patents = self._table(
            "patent_years", "patent_id string, year int", ["patent_id"]
        )

        def process_batch(touched: DataFrame, batch_id: int) -> None:
            store_state(patents, touched, batch_id)
            refresh_counts(self._counts, patents)

        first_records = keep_first_per_key(
            cleaning.patent_records(raw_patents).select("patent_id", "year", "line_no"),
            "patent_id",
        )
        return self._for_each_batch(
            first_records.drop("line_no"), "update", process_batch
        )

    def read(self) -> DataFrame:
        counts = self._counts.read().select(
            "year", F.col("count_after").alias("patent_count")
        )
        return counts.where(
            (F.col("year") >= FIRST_REPORT_YEAR) & (F.col("patent_count") > 0)
        )


class LiveInventors(LiveTable):
    """Maintains the clean inventors table, keeping each inventor's first record in file order."""

    @cached_property
    def _inventors(self) -> VersionedTable:
        return self._table("inventors", TABLE_SCHEMAS["inventors"], ["inventor_id"])

    def start(
        self, raw_inventors: DataFrame, raw_locations: DataFrame
    ) -> StreamingQuery:
        """Start the query on a stream of inventor records; `raw_locations` is a static table."""
        locations = cleaning.build_location_table(raw_locations)

        def process_batch(touched: DataFrame, batch_id: int) -> None:
            enriched = cleaning.with_location(touched, locations).select(
                "inventor_id", "name", "country"
            )
            store_state(self._inventors, enriched, batch_id)

        records = cleaning.inventor_records(raw_inventors).drop("patent_id")
        return self._for_each_batch(
            keep_first_per_key(records, "inventor_id"), "update", process_batch
        )

    def read(self) -> DataFrame:
        return self._inventors.read()


class LiveRelationships(LiveTable):
    """Maintains the relationships table from inventor and assignee streams, in any arrival order.

    Both link types are stored. Each batch is compared with the stored links in its buckets in a
    single shuffle, which identifies the new links and the affected patents. Only the new links on
    each side are joined to the other side, using a tiled join, so no triple is emitted twice.
    """

    @cached_property
    def _triples(self) -> VersionedTable:
        return self._table(
            "patent_relationships", TABLE_SCHEMAS["patent_relationships"]
        )

    def start(
        self, raw_inventors: DataFrame, raw_assignees: DataFrame
    ) -> StreamingQuery:
        """Start the query on the inventor and assignee streams."""
        inventors = cleaning.build_patent_links(
            cleaning.inventor_records(raw_inventors), "inventor_id"
        )
        companies = cleaning.build_patent_links(
            cleaning.assignee_records(raw_assignees), "company_id"
        )
        return self._for_each_batch(
            union_by_name([inventors, companies]), "append", self._absorb
        )

    def read(self) -> DataFrame:
        return self._triples.read()

    def _absorb(self, batch: DataFrame, batch_id: int) -> None:
        stores = {
            id_column: self._links("patent_id", id_column)
            for id_column in ("inventor_id", "company_id")
        }

        def split_and_store_links(
            links: DataFrame, id_column: str
        ) -> tuple[DataFrame, DataFrame]:
            new_links = cleaning.build_patent_links(links.where("is_new"), id_column)
            stores[id_column].add(new_links, batch_id)
            return (
                cleaning.build_patent_links(links.where("NOT is_new"), id_column),
                new_links,
            )

        stored_links = union_by_name(
            store.near(batch, batch_id - 1) for store in stores.values()
        )
        combined_links = union_by_name(
            [stored_links.withColumn("stored", F.lit(True)), batch]
        )
        with scratch_scope(self._spark), Partitioner(
            self._spark, combined_links.count()
        ) as partitioner:
            affected_links = (
                partitioner.by(combined_links, "patent_id")
                .groupBy("patent_id", *stores)
                .agg((F.count("stored") == 0).alias("is_new"))
                .withColumn(
                    "grows", F.bool_or("is_new").over(Window.partitionBy("patent_id"))
                )
                .where("grows")
            )
            links = partitioner.keep(affected_links.drop("grows"), "patent_id")
            tasks = [
                partial(split_and_store_links, links, id_column) for id_column in stores
            ]
            (old_inventors, new_inventors), (old_companies, new_companies) = (
                run_concurrently(self._spark, tasks)
            )
            triples = [
                tiled_join(
                    new_inventors, old_companies.union(new_companies), "patent_id"
                ),
                tiled_join(old_inventors, new_companies, "patent_id"),
            ]
            self._triples.upsert(union_by_name(triples), batch_id)
