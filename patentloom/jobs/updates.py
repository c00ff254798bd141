"""Update the patents table incrementally from update notices, avoiding a full reload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.dates import is_report_year
from patentloom.jobs.batch import open_model
from patentloom.jobs.yearly_counts import refresh_counts, open_yearly_counts_table
from patentloom.model.base import TABLE_SCHEMAS
from patentloom.model.cleaning import ABSTRACT_PLACEHOLDER, INVALID_DATE_YEAR
from patentloom.model.corpus import Corpus
from patentloom.model.notices import NOTICE_ORDER, is_valid_notice, get_latest_notices
from patentloom.model.stored import StoredModel
from patentloom.sources import folders
from patentloom.sources.scratch import materialize, new_scratch_path
from patentloom.sources.versioned import NO_VERSION, VersionedTable

_REGISTER_SCHEMA = f"{TABLE_SCHEMAS['patents']}, update_id bigint, issued_at timestamp_ntz, withdrawn boolean"


class PatentRegister:
    """A versioned patents table updated from notices, with incrementally maintained yearly counts.

    Each row records the notice that last updated it, and withdrawn patents are soft-deleted. So
    notices can be merged in any number of batches and in any order, and stale ones have no effect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._ignored = f"{folder}/ignored_notices"
        self._patents = VersionedTable(
            spark, f"{folder}/patents", _REGISTER_SCHEMA, ["patent_id"]
        )
        self._counts = open_yearly_counts_table(spark, f"{folder}/yearly_counts")

    def is_seeded(self) -> bool:
        """Return whether the register has an initial version."""
        return self._patents.latest_version() != NO_VERSION

    def seed(self, patents: DataFrame) -> None:
        """Write the clean patents as the initial version, unless the register is already seeded."""
        metadata_cols = {
            "update_id": F.lit(None).cast("bigint"),
            "issued_at": F.lit(None).cast("timestamp_ntz"),
            "withdrawn": F.lit(False),
        }
        if not self.is_seeded():
            self._patents.replace(patents.withColumns(metadata_cols), 0)

    def merge(self, notices: DataFrame) -> None:
        """Upsert notices as one new version that contains only the changed patents.

        Notices missing a patent id or an issue timestamp are quarantined in `ignored_notices`.
        """
        self._set_aside(notices.where(~is_valid_notice()).distinct())
        latest_notices = materialize(get_latest_notices(notices))
        order_key = F.struct(*NOTICE_ORDER)
        existing = self._patents.matching(latest_notices).select(
            "patent_id", order_key.alias("stored")
        )
        year = F.coalesce(
            F.year(F.col("filing_date").cast("date")), F.lit(INVALID_DATE_YEAR)
        )
        changes = (
            latest_notices.join(existing, "patent_id", "left")
            .where(F.isnull("stored") | (order_key > F.col("stored")))
            .withColumns(
                {
                    "abstract": F.lit(ABSTRACT_PLACEHOLDER),
                    "year": F.when(~F.col("withdrawn"), year),
                }
            )
            .drop("stored")
        )
        if not changes.isEmpty():
            self._patents.upsert(changes, self._patents.latest_version() + 1)

    def ignored_notices(self) -> DataFrame:
        """Return the distinct notices quarantined by previous merges."""
        return self._spark.read.parquet(self._ignored)

    def _set_aside(self, notices: DataFrame) -> None:
        if folders.is_committed(self._spark, self._ignored):
            notices = notices.subtract(self.ignored_notices().select(notices.columns))
            if notices.isEmpty():
                return
        notices.write.mode("append").options(**folders.COMMIT_MARKER_OPTIONS).parquet(
            self._ignored
        )

    def patents(self, version: int | None = None) -> DataFrame:
        """Return active patents and their `last_update_id` as of `version` (default: latest)."""
        active_patents = self._patents.read(version).where(~F.col("withdrawn"))
        return active_patents.drop("issued_at", "withdrawn").withColumnRenamed(
            "update_id", "last_update_id"
        )

    def refresh_yearly_counts(self) -> DataFrame:
        """Refresh the stored counts, and return each report year's counts and latest deltas."""
        refresh_counts(self._counts, self._patents)
        return self._counts.read().where(is_report_year())


def apply_notices(
    register: PatentRegister, patents: DataFrame, notices: DataFrame
) -> DataFrame:
    """Seed the register with `patents` if needed, merge notices, and return yearly count deltas."""
    register.seed(patents)
    register.refresh_yearly_counts()
    register.merge(notices)
    return register.refresh_yearly_counts()


def update_model(spark: SparkSession, output_dir: str, notices: DataFrame) -> DataFrame:
    """Run `apply_notices` on the model in `output_dir`. Each full load starts a new register."""
    model = open_model(spark, output_dir)
    return apply_notices(
        _open_model_register(spark, output_dir, model), model.patents, notices
    )


def current_model(spark: SparkSession, output_dir: str) -> StoredModel:
    """Return the model in `output_dir`, including all notices applied by `update_model`."""
    model = open_model(spark, output_dir)
    register = _open_model_register(spark, output_dir, model)
    return model.with_patents(register.patents()) if register.is_seeded() else model


def _open_model_register(
    spark: SparkSession, output_dir: str, model: StoredModel
) -> PatentRegister:
    return PatentRegister(spark, f"{output_dir}/updates/{model.load_id}")


def upsert_patent_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new, corrected and withdrawn patents into the stored table, and return that table.

    The latest notice per patent wins: a withdrawal removes the row, and any other notice overwrites
    it. The first run in `output_dir` seeds the table with the clean patents; later runs only merge.
    """
    corpus = Corpus.open(spark, data_dir)
    register = _open_output_register(spark, output_dir)
    register.seed(corpus.patents)
    register.merge(corpus.raw("patent_updates"))
    return register.patents()


def refresh_yearly_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored yearly counts from the notices, and return the deltas for each year.

    `added` and `removed` count the patents that entered and left a year. The job is idempotent: a
    rerun applies no changes and returns the same rows.
    """
    corpus = Corpus.open(spark, data_dir)
    register = _open_output_register(spark, output_dir)
    return apply_notices(register, corpus.patents, corpus.raw("patent_updates"))


def _open_output_register(
    spark: SparkSession, output_dir: str | None
) -> PatentRegister:
    return PatentRegister(
        spark, f"{output_dir or new_scratch_path(spark, 'updates')}/register"
    )
