"""The data model as a lazily evaluated view over raw records."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from patentloom.functions.dates import ISO_DATE
from patentloom.functions.fields import named
from patentloom.model import cleaning
from patentloom.model.base import PatentModel
from patentloom.operators.dedup import keep_first_per_key
from patentloom.operators.frames import select_non_null
from patentloom.operators.joins import intersect_keys, semi_join
from patentloom.operators.ordering import head
from patentloom.sources.inputs import MissingInputError, read_input
from patentloom.sources.tsv import DEFAULT_FORMAT, TsvFormat

# Row limit for each input in a trial run. Locations are always read in full.
TRIAL_ROW_LIMITS = {
    "raw_patents": 100_000,
    "raw_inventors": 100_000,
    "raw_assignees": 50_000,
    "raw_cpc": 50_000,
    "raw_wipo": 50_000,
}


class Corpus(PatentModel):
    """A set of raw tables and the cleaned tables derived from them.

    Tables are loaded lazily, so an analysis needs only the inputs that it uses.
    """

    def __init__(
        self, read_table: Callable[[str], DataFrame], date_pattern: str = ISO_DATE
    ):
        """`read_table` returns a raw table by name, or raises `MissingInputError`."""
        self._read = cache(read_table)
        self._date_pattern = date_pattern

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        tsv_format: TsvFormat = DEFAULT_FORMAT,
        date_pattern: str = ISO_DATE,
    ) -> Corpus:
        """Open a corpus from a directory of raw Parquet tables or TSV files."""
        return cls(
            partial(read_input, spark, data_dir, tsv_format=tsv_format), date_pattern
        )

    def raw(self, table: str) -> DataFrame:
        """Return an uncleaned raw table by name."""
        return self._read(table)

    def optional(self, table: str) -> DataFrame | None:
        """Return a raw table, or None if it is missing. Other read errors propagate."""
        try:
            return self.raw(table)
        except MissingInputError:
            return None

    def with_raw(self, **overrides: DataFrame) -> Corpus:
        """Return a copy with the given raw tables replaced, for example after renaming a column."""
        return Corpus(
            lambda table: overrides[table] if table in overrides else self.raw(table),
            self._date_pattern,
        )

    def with_company_names_from(self, column: str) -> Corpus:
        """Return a copy that reads company names from a column with a non-standard header."""
        header = cleaning.COMPANY_NAME_HEADERS[0]
        assignees = self.raw("raw_assignees")
        return self.with_raw(raw_assignees=assignees.withColumn(header, named(column)))

    def heads(self, row_limits: Mapping[str, int]) -> Corpus:
        """Return a copy with the given tables limited to their first rows, for a trial run."""

        def read_with_limit(table: str) -> DataFrame:
            raw_df = self.raw(table)
            return (
                head(raw_df, row_limits[table]).drop("position")
                if table in row_limits
                else raw_df
            )

        return Corpus(read_with_limit, self._date_pattern)

    @cached_property
    def patent_records(self) -> DataFrame:
        """All patent records, with standardized column names."""
        return cleaning.patent_records(
            self.raw("raw_patents"), date_pattern=self._date_pattern
        )

    @cached_property
    def inventor_records(self) -> DataFrame:
        """All inventor records, with standardized column names."""
        return cleaning.inventor_records(self.raw("raw_inventors"))

    @cached_property
    def assignee_records(self) -> DataFrame:
        """All assignee records, with standardized column names."""
        return cleaning.assignee_records(self.raw("raw_assignees"))

    @cached_property
    def places(self) -> DataFrame:
        """The (location_id, city, country) lookup table."""
        return cleaning.build_location_table(self.raw("raw_locations"))

    @cached_property
    def patents(self) -> DataFrame:
        return cleaning.build_patent_table(self.patent_records)

    @cached_property
    def inventors(self) -> DataFrame:
        return cleaning.build_inventor_table(self.inventor_records, self.places)

    @cached_property
    def companies(self) -> DataFrame:
        return cleaning.build_company_table(self.assignee_records)

    @cached_property
    def patent_relationships(self) -> DataFrame:
        return cleaning.build_relationship_table(
            self.inventor_links if self._names_patents("raw_inventors") else None,
            self.company_links if self._names_patents("raw_assignees") else None,
        )

    @cached_property
    def inventor_names(self) -> DataFrame:
        return keep_first_per_key(self.inventor_records, "inventor_id").select(
            "inventor_id", "name"
        )

    @cached_property
    def inventor_links(self) -> DataFrame:
        """(patent_id, inventor_id), whether or not the patent has a company. May repeat."""
        return cleaning.build_patent_links(self.inventor_records, "inventor_id")

    @cached_property
    def company_links(self) -> DataFrame:
        """(patent_id, company_id) pairs, including patents with no inventor. Not deduplicated."""
        return cleaning.build_patent_links(self.assignee_records, "company_id")

    @cached_property
    def patent_years(self) -> DataFrame:
        """One (patent_id, year) row per patent; the year is 0 if the date is null or invalid."""
        return self.patents.select("patent_id", "year")

    @cached_property
    def patent_titles(self) -> DataFrame:
        """One (patent_id, year, title) row per patent; a missing title is null, not 'Unknown'."""
        return keep_first_per_key(self.patent_records, "patent_id").select(
            "patent_id", "year", "title"
        )

    @cached_property
    def patent_dates(self) -> DataFrame:
        """One (patent_id, granted) row per patent with a valid grant date."""
        return select_non_null(
            keep_first_per_key(self.patent_records, "patent_id"), "patent_id", "granted"
        )

    def cpc_codes(self, level: str) -> DataFrame:
        """Return the distinct (patent_id, <level>) pairs for a CPC level such as 'cpc_section'."""
        return select_non_null(self.raw("raw_cpc"), "patent_id", level).distinct()

    @cached_property
    def wipo_fields(self) -> DataFrame:
        """The distinct (patent_id, wipo_field_title) pairs."""
        return select_non_null(
            self.raw("raw_wipo"), "patent_id", "wipo_field_title"
        ).distinct()

    def linked(self, id_column: str) -> DataFrame:
        """Find linked patents with a semi-join to avoid the inventor-by-company join fan-out."""
        if not (
            self._names_patents("raw_inventors")
            and self._names_patents("raw_assignees")
        ):
            return super().linked(id_column)
        if id_column == "inventor_id":
            return semi_join(self.inventor_links, self.company_links, "patent_id")
        return semi_join(self.company_links, self.inventor_links, "patent_id")

    def complete_patents(self) -> DataFrame:
        tables = [self.patent_records, self.inventor_links, self.company_links]
        return intersect_keys(tables, "patent_id")

    def _names_patents(self, table: str) -> bool:
        return "patent_id" in self.raw(table).columns
