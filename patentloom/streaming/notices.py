"""Streaming tables built from update notices, which can be late, duplicated or out of order."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patentloom.functions.dates import week_start
from patentloom.functions.text import coalesce_unknown
from patentloom.model.notices import get_latest_notices
from patentloom.sources.versioned import VersionedTable
from patentloom.streaming.base import LiveTable, store_state

LATE_AFTER_HOURS = 168


class LiveWeeklyNotices(LiveTable):
    """Counts notices by issue week and change type, and those received over a week after issue."""

    @cached_property
    def _weeks(self) -> VersionedTable:
        schema = (
            "week_start date, change_type string, notices bigint, late_notices bigint"
        )
        return self._table("weekly_notices", schema, ["week_start", "change_type"])

    def start(self, notices: DataFrame) -> StreamingQuery:
        """Start the query, deduplicating notices by `update_id` however late duplicates arrive."""
        issued_at = F.col("issued_at")
        late_cutoff = issued_at + F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS))
        facts = notices.where(issued_at.isNotNull()).select(
            "update_id",
            week_start(issued_at).alias("week_start"),
            coalesce_unknown("change_type").alias("change_type"),
            (F.col("received_at") > late_cutoff).alias("late"),
        )
        weekly_counts = (
            facts.dropDuplicates(["update_id"])
            .groupBy("week_start", "change_type")
            .agg(
                F.count("*").alias("notices"), F.count_if("late").alias("late_notices")
            )
        )
        return self._for_each_batch(
            weekly_counts, "update", partial(store_state, self._weeks)
        )

    def read(self) -> DataFrame:
        return self._weeks.read()


class LivePatentState(LiveTable):
    """Maintains the latest notice for each patent.

    A late-arriving older notice neither overwrites a newer one nor restores a withdrawn patent.
    """

    @cached_property
    def _states(self) -> VersionedTable:
        schema = (
            "patent_id string, update_id bigint, issued_at timestamp_ntz, withdrawn boolean, "
            "title string, filing_date string"
        )
        return self._table("patent_states", schema, ["patent_id"])

    def start(self, notices: DataFrame) -> StreamingQuery:
        """Start the query on a stream of notices."""
        process_batch = partial(store_state, self._states)
        return self._for_each_batch(
            get_latest_notices(notices), "update", process_batch
        )

    def read(self) -> DataFrame:
        return self._states.read()
