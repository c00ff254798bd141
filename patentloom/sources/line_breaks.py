"""Detect multiline records in text files by tracking quote state within and across file splits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sentinel for a record that is still open from an earlier split.
_CARRIED_OVER = -1


def find_multiline_fragments(lines: DataFrame, split_id: Column) -> DataFrame:
    """Return (line_no, start) for every line of a record that contains a quoted line break.

    `lines` must have `_file`, a `line_no` that is consecutive within each split, and two flags:
    `opens` (the line opens a quote if it starts a record) and `closes` (it closes a quote if it
    continues a record). Only flagged lines are shuffled, and no task holds more than one split's
    flagged lines. A record with an unterminated quote extends to the end of its file.
    """
    line_no, opens, closes, start = map(F.col, ("line_no", "opens", "closes", "start"))
    carried = F.col("carried")
    # Prepend a synthetic line that sets the initial quote state of each split.
    initial_state = F.struct(
        F.col("first") - 1, carried.isNotNull(), carried.isNull(), carried
    )
    initial_marker = initial_state.cast(
        "struct<line_no: bigint, opens: boolean, closes: boolean, start: bigint>"
    )
    markers = _summarize_splits(lines, split_id).select(
        "first", "last", F.inline(F.array_prepend("marks", initial_marker))
    )

    # A line with exactly one flag sets the quote state; a line with both flags toggles it.
    split_window = Window.partitionBy("first").orderBy(line_no)
    flips = F.col("flips")
    base_state = F.last(F.when(opens != closes, opens.cast("int") - flips), True).over(
        split_window
    )
    starts_record = ~F.lag("inside", default=False).over(split_window)
    range_end = F.coalesce(F.lead(line_no).over(split_window), "last")
    # Unless a flagged line starts a record, the previous marker's range already includes it.
    range_start = line_no + (line_no != start).cast("int")
    return (
        markers.withColumn("flips", F.count_if(opens & closes).over(split_window))
        .withColumn("inside", F.pmod(base_state + flips, 2) == 1)
        .withColumns({"begins": starts_record, "reach": range_end})
        .withColumn(
            "start", F.last(F.when(F.col("begins"), start), True).over(split_window)
        )
        .where(F.col("inside") & (range_start <= F.col("reach")))
        .select(F.explode(F.sequence(range_start, "reach")), start)
        .toDF("line_no", "start")
    )


def _summarize_splits(lines: DataFrame, split_id: Column) -> DataFrame:
    """Return each split's `first` and `last` line numbers, quote markers (`marks`) and `carried`.

    `carried` is the start line of the record still open when the split begins, or null if none is.
    """
    line_no = F.col("line_no")
    marker = F.struct(line_no, "opens", "closes", line_no.alias("start"))
    splits = lines.groupBy("_file", split_id).agg(
        F.min(line_no).alias("first"),
        F.max(line_no).alias("last"),
        F.sort_array(
            F.collect_list(F.when(F.col("opens") | F.col("closes"), marker))
        ).alias("marks"),
    )

    def apply_line(record_start: Column, line: Column) -> Column:
        new_start = F.when(line["opens"], line["line_no"])
        return F.when(record_start.isNull(), new_start).when(
            ~line["closes"], record_start
        )

    def apply_split(record_start: Column, transition: Column) -> Column:
        start_if_open = F.when(
            transition["if_open"] == _CARRIED_OVER, record_start
        ).otherwise(transition["if_open"])
        return F.when(record_start.isNull(), transition["if_closed"]).otherwise(
            start_if_open
        )

    no_open_record = F.lit(None).cast("bigint")
    transition = F.struct(
        F.aggregate("marks", no_open_record, apply_line).alias("if_closed"),
        F.aggregate("marks", F.lit(_CARRIED_OVER).cast("bigint"), apply_line).alias(
            "if_open"
        ),
    )
    file_window = Window.partitionBy("_file").orderBy("first")
    prior_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    carried = F.aggregate(
        F.collect_list("effect").over(prior_splits), no_open_record, apply_split
    )
    transitions = splits.select("_file", "first", transition.alias("effect"))
    return splits.join(transitions.select("first", carried.alias("carried")), "first")
