"""Update notices that add, correct or withdraw a patent after the bulk files were generated.

Each notice contains the full new record. A patent's notices are applied in issue order rather than
arrival order, so late and duplicate notices need no special handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.dates import strict_date
from patentloom.functions.text import coalesce_unknown
from patentloom.operators.dedup import keep_last_per_key

WITHDRAWAL = "withdraw"
NOTICE_ORDER = ("issued_at", "update_id")


def is_valid_notice() -> Column:
    """Return a predicate for notices with a non-null `patent_id` and `issued_at`."""
    return F.col("patent_id").isNotNull() & F.col("issued_at").isNotNull()


def clean_notices(notices: DataFrame) -> DataFrame:
    """Return (patent_id, update_id, issued_at, withdrawn, title, filing_date) per valid notice."""
    is_withdrawn = F.col("change_type").eqNullSafe(WITHDRAWAL)
    return notices.where(is_valid_notice()).select(
        "patent_id",
        "update_id",
        "issued_at",
        is_withdrawn.alias("withdrawn"),
        F.when(~is_withdrawn, coalesce_unknown("patent_title")).alias("title"),
        F.when(~is_withdrawn, strict_date(F.col("patent_date")).cast("string")).alias(
            "filing_date"
        ),
    )


def get_latest_notices(notices: DataFrame) -> DataFrame:
    """Return the latest cleaned notice for each patent. Supports batch and streaming input."""
    return keep_last_per_key(clean_notices(notices), "patent_id", NOTICE_ORDER)
