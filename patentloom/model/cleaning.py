"""Transformations from raw records to cleaned tables.

Records are deduplicated by id, keeping the entire first record in file order even if a later one is
more complete. Null ids are dropped. Fields are resolved through a `Layout`, so the same rules apply
to tables with the standard columns, files with other headers, and deliveries with mixed layouts.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.dates import ISO_DATE, strict_date
from patentloom.functions.fields import Layout, HeaderSuffix, TableLayout
from patentloom.functions.text import full_name, coalesce_unknown
from patentloom.operators.dedup import keep_first_per_key
from patentloom.operators.frames import select_non_null
from patentloom.operators.joins import skew_join, tiled_join

log = logging.getLogger(__name__)

# Defaults for values that are missing or invalid in the inputs.
ABSTRACT_PLACEHOLDER = "Abstract available"
UNTITLED_PREFIX = "Patent "
UNNAMED_PREFIX = "Inventor_"
INVALID_DATE_YEAR = 0
YEAR_WITHOUT_DATE_COLUMN = 2020

FIRST_NAME = "disambig_inventor_name_first"
LAST_NAME = "disambig_inventor_name_last"

# Company name headers in priority order, and the fallback column position if none is present.
COMPANY_NAME_HEADERS = ("raw_assignee_organization", HeaderSuffix("_organization"))
COMPANY_NAME_POSITION = 2


def patent_records(
    records: DataFrame, layout: Layout | None = None, date_pattern: str = ISO_DATE
) -> DataFrame:
    """Standardize patent records to (line_no, patent_id, title, granted, year)."""
    layout = layout or TableLayout(records)
    patent_id = layout.value("patent_id")
    default_title = F.concat(F.lit(UNTITLED_PREFIX), patent_id)
    grant_date = strict_date(layout.value("patent_date"), date_pattern)
    default_year = layout.if_named(
        ["patent_date"], F.lit(INVALID_DATE_YEAR), F.lit(YEAR_WITHOUT_DATE_COLUMN)
    )
    return _standardize_columns(
        records,
        patent_id=patent_id,
        title=layout.value("patent_title", "title", otherwise=default_title),
        granted=grant_date,
        year=F.coalesce(F.year(grant_date), default_year),
    )


def inventor_records(records: DataFrame, layout: Layout | None = None) -> DataFrame:
    """(line_no, patent_id, inventor_id, name, location_id) of every inventor record."""
    layout = layout or TableLayout(records)
    inventor_id = layout.value("inventor_id", 1)
    name = full_name(layout.value(FIRST_NAME), layout.value(LAST_NAME))
    default_name = F.concat(F.lit(UNNAMED_PREFIX), inventor_id)
    return _standardize_columns(
        records,
        patent_id=layout.value("patent_id"),
        inventor_id=inventor_id,
        name=layout.if_named([FIRST_NAME, LAST_NAME], name, default_name),
        location_id=layout.value("location_id"),
    )


def assignee_records(records: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Standardize assignee records to (line_no, patent_id, company_id, name).

    The name is null when the assignee is an individual.
    """
    if layout is None:
        layout = TableLayout(records)
        if not layout.find(*COMPANY_NAME_HEADERS) and (
            fallback_column := layout.find(COMPANY_NAME_POSITION)
        ):
            log.warning(
                "Company name taken by position, from column %s.", fallback_column
            )
    return _standardize_columns(
        records,
        patent_id=layout.value("patent_id"),
        company_id=layout.value("assignee_id", 1),
        name=layout.value(*COMPANY_NAME_HEADERS, COMPANY_NAME_POSITION),
    )


def build_location_table(raw_locations: DataFrame) -> DataFrame:
    """Return one (location_id, city, country) row per location. Missing values stay null."""
    layout = TableLayout(raw_locations)
    records = _standardize_columns(
        raw_locations,
        location_id=layout.value("location_id"),
        city=layout.value("disambig_city"),
        country=layout.value("disambig_country"),
    )
    return keep_first_per_key(records, "location_id").drop("line_no")


def _standardize_columns(records: DataFrame, **columns: Column) -> DataFrame:
    return records.select("line_no", *columns.values()).toDF("line_no", *columns)


def with_location(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the `city` and `country` of each row's location; the country is 'Unknown' if missing."""
    joined = skew_join(df, locations, "location_id", "left")
    return joined.withColumn("country", coalesce_unknown("country"))


def build_patent_table(records: DataFrame) -> DataFrame:
    """Build the `patents` table from `patent_records`."""
    return keep_first_per_key(records, "patent_id").select(
        "patent_id",
        coalesce_unknown("title").alias("title"),
        F.lit(ABSTRACT_PLACEHOLDER).alias("abstract"),
        F.col("granted").cast("string").alias("filing_date"),
        "year",
    )


def build_inventor_table(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Build the `inventors` table from `inventor_records`, using the first record's country."""
    inventors = with_location(keep_first_per_key(records, "inventor_id"), locations)
    return inventors.select("inventor_id", "name", "country")


def build_company_table(records: DataFrame) -> DataFrame:
    """Build the `companies` table from `assignee_records`."""
    return keep_first_per_key(records, "company_id").select(
        "company_id", coalesce_unknown("name").alias("name")
    )


def build_patent_links(records: DataFrame, id_column: str) -> DataFrame:
    """Return (patent_id, <id_column>) where both ids are non-null. Duplicates are kept."""
    return select_non_null(records, "patent_id", id_column)


def build_relationship_table(
    inventor_links: DataFrame | None, company_links: DataFrame | None
) -> DataFrame:
    """Build the `patent_relationships` table with every inventor-company pair of each patent.

    Pass None for an input that has no `patent_id` column. The table then contains the other side's
    links with a null in place of the missing id, so that its schema never changes.
    """
    if inventor_links is None and company_links is None:
        raise ValueError(
            "Neither the inventor nor the assignee input has a patent_id column."
        )
    null_id = F.lit(None).cast("string")
    if inventor_links is None:
        relationships = company_links.distinct().withColumn("inventor_id", null_id)
    elif company_links is None:
        relationships = inventor_links.distinct().withColumn("company_id", null_id)
    else:
        relationships = tiled_join(inventor_links, company_links, "patent_id")
    return relationships.select("patent_id", "inventor_id", "company_id")
