"""The data model interface used by reports, independent of the data source."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.functions.dates import FIRST_REPORT_YEAR
from patentloom.functions.text import UNKNOWN
from patentloom.model.cleaning import build_patent_links
from patentloom.operators.frames import union_by_name
from patentloom.operators.joins import intersect_keys, skew_join
from patentloom.operators.partitions import compute_task_count
from patentloom.sources import folders

TABLE_SCHEMAS = {
    "patents": "patent_id string, title string, abstract string, filing_date string, year int",
    "inventors": "inventor_id string, name string, country string",
    "companies": "company_id string, name string",
    "patent_relationships": "patent_id string, inventor_id string, company_id string",
}

# This much input holds about half a million links, or fewer for text files.
INPUT_BYTES_PER_TASK = 8 * 2**20


class PatentModel(ABC):
    """The four cleaned tables, and the base aggregates for all leaderboards and charts.

    Leaderboards count *linked* patents: those with both an inventor and a company, whether or not
    they appear in the patents table. Counts are grouped by name, so entities with the same name
    are merged and a patent they share is counted once.
    """

    # Whether the tables are persisted, so that reading one again does not rerun cleaning.
    is_stored = False

    @property
    @abstractmethod
    def patents(self) -> DataFrame:
        """One row per patent."""

    @property
    @abstractmethod
    def inventors(self) -> DataFrame:
        """One row per inventor."""

    @property
    @abstractmethod
    def companies(self) -> DataFrame:
        """One row per company."""

    @property
    @abstractmethod
    def patent_relationships(self) -> DataFrame:
        """One row per combination of patent, inventor and assignee company."""

    def tables(self) -> dict[str, DataFrame]:
        """Return the four tables, keyed by name."""
        return {name: getattr(self, name) for name in TABLE_SCHEMAS}

    @property
    def inventor_names(self) -> DataFrame:
        """One (inventor_id, name) row per inventor."""
        return self.inventors.select("inventor_id", "name")

    @property
    def known_countries(self) -> DataFrame:
        """One (inventor_id, country) row per inventor with a known country."""
        return _filter_known_country(self.inventors)

    def linked(self, id_column: str) -> DataFrame:
        """Return (patent_id, <id_column>) for linked patents, possibly with duplicates.

        `id_column` is either 'inventor_id' or 'company_id'.
        """
        return build_patent_links(self.patent_relationships, id_column)

    def complete_patents(self) -> DataFrame:
        """Return the `patent_id` of each linked patent that is also in the patents table."""
        return intersect_keys([self.patents, self.patent_relationships], "patent_id")

    def inventor_counts(self) -> DataFrame:
        """Return (name, patent_count) for each inventor name with a linked patent."""
        return self._linked_counts(self.inventor_names, "inventor_id", "name")

    def company_counts(self) -> DataFrame:
        """Return (name, patent_count) for each company name with a linked patent."""
        return self._linked_counts(self.companies, "company_id", "name")

    def country_counts(self, inventors: DataFrame | None = None) -> DataFrame:
        """Return (country, patent_count), counting a patent once per known inventor country."""
        inventor_countries = _filter_known_country(inventors or self.inventors)
        return self._linked_counts(inventor_countries, "inventor_id", "country")

    def entity_counts(
        self, inventors: DataFrame | None = None, companies: DataFrame | None = None
    ) -> DataFrame:
        """Return (entity, label, patent_count) for inventors, companies and countries.

        The three counts share their joins. Pass materialized `inventors` and `companies` to avoid
        cleaning them again.
        """
        return count_entities(
            self.linked("inventor_id"),
            inventors or self.inventors,
            self.linked("company_id"),
            companies or self.companies,
        )

    def _linked_counts(
        self, lookup_df: DataFrame, join_key: str, label: str
    ) -> DataFrame:
        return count_patents(
            skew_join(self.linked(join_key), lookup_df, join_key), label
        )


def _filter_known_country(inventors: DataFrame) -> DataFrame:
    return inventors.select("inventor_id", "country").where(F.col("country") != UNKNOWN)


def count_entities(
    inventor_links: DataFrame,
    inventors: DataFrame,
    company_links: DataFrame,
    companies: DataFrame,
) -> DataFrame:
    """Return (entity, label, patent_count) for each inventor name, known country and company name.

    Uses shuffle hash joins with the name tables as the build side. A sort-merge join would sort all
    links of the largest company in one task, because they compress so well that AQE does not detect
    the skew. Rows are deduplicated only after the shuffle, whose partition count scales with the
    input size.
    """
    inventor_patents = skew_join(
        inventor_links, inventors.hint("shuffle_hash"), "inventor_id"
    ).select(
        "patent_id",
        F.col("name").alias("inventor"),
        F.nullif("country", F.lit(UNKNOWN)).alias("country"),
    )
    company_patents = skew_join(
        company_links, companies.hint("shuffle_hash"), "company_id"
    ).select("patent_id", F.col("name").alias("company"))
    joined_dfs = inventor_patents, company_patents
    entity_patents = union_by_name(
        df.unpivot("patent_id", None, "entity", "label") for df in joined_dfs
    )
    input_bytes = folders.get_total_bytes(
        entity_patents.sparkSession, entity_patents.inputFiles()
    )
    num_partitions = compute_task_count(
        entity_patents.sparkSession, input_bytes, INPUT_BYTES_PER_TASK
    )
    repartitioned = entity_patents.where(F.isnotnull("label")).repartition(
        num_partitions, "label", "patent_id"
    )
    return count_patents(repartitioned, "entity", "label")


def count_patents(rows: DataFrame, *group_keys: str) -> DataFrame:
    """Count the distinct patents in each group as `patent_count`."""
    return rows.groupBy(*group_keys).agg(
        F.count_distinct("patent_id").alias("patent_count")
    )


def yearly_counts(patents: DataFrame, through: int | None = None) -> DataFrame:
    """Return (year, patent_count) from `FIRST_REPORT_YEAR` on, omitting years with no patents."""
    filtered = patents.where(F.col("year") >= FIRST_REPORT_YEAR)
    if through is not None:
        filtered = filtered.where(F.col("year") <= through)
    return filtered.groupBy("year").agg(F.count("*").alias("patent_count"))
