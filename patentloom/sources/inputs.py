"""Raw input tables in a data directory, stored as Parquet or TSV."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patentloom.concurrency import run_concurrently
from patentloom.sources import folders
from patentloom.sources.published import write_parquet
from patentloom.sources.tsv import DEFAULT_FORMAT, TsvFormat, read_tsv

# The standard schema of each raw table. `line_no` preserves file order.
RAW_SCHEMAS = {
    "raw_patents": (
        "line_no bigint, patent_id string, patent_type string, patent_date string, "
        "patent_title string, num_claims string"
    ),
    "raw_inventors": (
        "line_no bigint, patent_id string, inventor_sequence string, inventor_id string, "
        "disambig_inventor_name_first string, disambig_inventor_name_last string, "
        "location_id string"
    ),
    "raw_assignees": (
        "line_no bigint, patent_id string, assignee_sequence string, assignee_id string, "
        "raw_assignee_organization string, assignee_type string, location_id string"
    ),
    "raw_locations": (
        "line_no bigint, location_id string, disambig_city string, disambig_state string, "
        "disambig_country string, latitude string, longitude string"
    ),
    "raw_cpc": (
        "patent_id string, cpc_sequence string, cpc_section string, cpc_class string, "
        "cpc_subclass string, cpc_group string, cpc_type string"
    ),
    "raw_wipo": (
        "patent_id string, wipo_field_sequence string, wipo_field_id string, "
        "wipo_sector_title string, wipo_field_title string"
    ),
    "patent_updates": (
        "update_id bigint, patent_id string, change_type string, patent_date string, "
        "patent_title string, issued_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "delivery_lines": "line_no bigint, file_name string, line_text string",
}

# Upstream file names of the six bulk data files.
TSV_FILES = {
    "raw_patents": "g_patent.tsv",
    "raw_inventors": "g_inventor_disambiguated.tsv",
    "raw_assignees": "g_assignee_disambiguated.tsv",
    "raw_locations": "g_location_disambiguated.tsv",
    "raw_cpc": "g_cpc_current.tsv",
    "raw_wipo": "g_wipo_technology.tsv",
}

REQUIRED_INPUTS = ("raw_patents", "raw_inventors", "raw_assignees", "raw_locations")


class MissingInputError(FileNotFoundError):
    """Raised when a raw table is missing, as opposed to present but unreadable."""


def read_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    tsv_format: TsvFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Read `<table>.parquet` if it exists, otherwise fall back to the table's TSV file."""
    parquet_path = f"{data_dir}/{table}.parquet"
    if folders.exists(spark, parquet_path):
        return spark.read.parquet(parquet_path)
    if table not in TSV_FILES:
        raise MissingInputError(f"{data_dir} has no {table}.parquet")
    tsv_path = f"{data_dir}/{TSV_FILES[table]}"
    if not folders.exists(spark, tsv_path):
        raise MissingInputError(
            f"{data_dir} has neither {TSV_FILES[table]} nor {table}.parquet"
        )
    return read_tsv(spark, tsv_path, tsv_format)


def write_inputs(
    spark: SparkSession, data_dir: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write raw tables to `data_dir` as Parquet, in the layout that `read_input` expects."""
    writes = [
        partial(write_parquet, df, f"{data_dir}/{table}.parquet")
        for table, df in tables.items()
    ]
    run_concurrently(spark, writes)
