"""Read and write the named datasets in an output directory."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.concurrency import run_concurrently
from patentloom.model.base import TABLE_SCHEMAS
from patentloom.sources import folders, published
from patentloom.sources.scratch import new_scratch_path

CSV_SCHEMAS = {
    "clean_patents": TABLE_SCHEMAS["patents"],
    "clean_inventors": TABLE_SCHEMAS["inventors"],
    "clean_companies": TABLE_SCHEMAS["companies"],
    "top_inventors": "name string, patent_count bigint",
    "top_companies": "name string, patent_count bigint",
    "country_trends": "country string, patent_count bigint",
    "join_results": "patent_id string, title string, inventor_name string, company_name string",
    "cpc_analysis": "cpc_section string, count bigint",
    "wipo_analysis": "wipo_field_title string, patent_count bigint",
}

JSON_SCHEMAS = {
    "patent_report": """
        total_patents bigint, total_inventors bigint, total_companies bigint,
        top_inventors array<struct<name: string, patent_count: bigint>>,
        top_companies array<struct<name: string, patent_count: bigint>>,
        top_countries array<struct<country: string, patent_count: bigint>>,
        yearly_trends array<struct<year: int, patent_count: bigint>>
    """,
    "patent_records": """
        patent_id string, title string, year int,
        inventors array<struct<inventor_id: string, name: string>>,
        companies array<struct<company_id: string, name: string>>,
        cpc_sections array<string>
    """,
}

# Small reports are written as single files so that downstream tools can open them by name.
# All other outputs are directories of part files.
REPORT_FILES = {
    "top_inventors": "top_inventors.csv",
    "top_companies": "top_companies.csv",
    "country_trends": "country_trends.csv",
    "join_results": "join_results.csv",
    "cpc_analysis": "cpc_analysis.csv",
    "wipo_analysis": "wipo_analysis.csv",
    "patent_report": "patent_report.json",
}


@dataclass(frozen=True)
class Outputs:
    """A directory of published datasets, each with a fixed name, format and schema."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "Outputs":
        """Create an instance for `output_dir`, defaulting to a new scratch directory."""
        return cls(spark, output_dir or new_scratch_path(spark, "outputs"))

    def publish(self, datasets: Mapping[str, DataFrame]) -> "Outputs":
        """Write the named datasets concurrently, overwriting existing ones."""
        run_concurrently(
            self.spark,
            [partial(self._write, name, df) for name, df in datasets.items()],
        )
        return self

    def blank(self, name: str) -> None:
        """Truncate an existing CSV report to its header so stale data isn't mistaken for current."""
        if folders.exists(self.spark, self.path(name)):
            self._write(name, self.spark.createDataFrame([], CSV_SCHEMAS[name]))

    def path(self, name: str) -> str:
        """Return the file or directory path of an output."""
        return f"{self.folder}/{REPORT_FILES.get(name, name)}"

    def read(self, name: str) -> DataFrame:
        """Read a published dataset with its schema."""
        if name in JSON_SCHEMAS:
            return published.read_json(self.spark, self.path(name), JSON_SCHEMAS[name])
        return published.read_csv(self.spark, self.path(name), CSV_SCHEMAS[name])

    def patent_years(self) -> DataFrame:
        """Read each clean patent's `year` by header name, or null if the column is missing."""
        path = self.path("clean_patents")
        header = published.read_csv_header(self.spark, path) or ["year"]
        columns = [
            "year int" if name == "year" else f"other_{index} string"
            for index, name in enumerate(header)
        ]
        year = F.col("year") if "year" in header else F.lit(None).cast("int")
        return published.read_csv(self.spark, path, ", ".join(columns)).select(
            year.alias("year")
        )

    def _write(self, name: str, df: DataFrame) -> None:
        if name in REPORT_FILES:
            write = (
                published.write_json_file
                if name in JSON_SCHEMAS
                else published.write_csv_file
            )
        else:
            write = (
                published.write_json if name in JSON_SCHEMAS else published.write_csv
            )
        write(df, self.path(name))
