"""Patent trends over time. Windows run over yearly aggregates, so their partitions stay small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.functions.dates import LAST_REPORT_YEAR, is_report_year, strict_date
from patentloom.functions.ratios import growth_percent, percent
from patentloom.functions.text import coalesce_unknown, title_terms
from patentloom.model.base import count_patents, yearly_counts
from patentloom.model.corpus import Corpus
from patentloom.operators.dedup import keep_first_per_key
from patentloom.operators.joins import skew_join
from patentloom.operators.ranking import COUNT


def with_growth(yearly_df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add the `cumulative` count and the `growth_rate` relative to the previous available year."""
    year_window = Window.partitionBy(*partition_by).orderBy("year")
    return yearly_df.withColumns(
        {
            "cumulative": F.sum(COUNT).over(year_window),
            "growth_rate": growth_percent(F.col(COUNT), F.lag(COUNT).over(year_window)),
        }
    )


def get_latest_growth(yearly_df: DataFrame) -> DataFrame:
    """Return one row of (latest_year, growth_rate).

    The growth rate is 0 if there is only one year. Both values are null if the input is empty.
    """
    return with_growth(yearly_df).agg(
        F.max("year").alias("latest_year"),
        F.max_by(F.coalesce("growth_rate", F.lit(0.0)), "year").alias("growth_rate"),
    )


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents per year for 2001-2025, including those with no inventor or company."""
    patents = Corpus.open(spark, data_dir).patents
    return yearly_counts(patents, through=LAST_REPORT_YEAR).orderBy("year")


def yearly_growth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents per year after 2000, with the running total and year-over-year growth."""
    return with_growth(yearly_counts(Corpus.open(spark, data_dir).patents))


def country_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count linked patents per known inventor country and year, with running total and growth."""
    corpus = Corpus.open(spark, data_dir)
    with_country = skew_join(
        corpus.linked("inventor_id"), corpus.known_countries, "inventor_id"
    )
    with_year = skew_join(
        with_country, corpus.patent_years.where(is_report_year()), "patent_id"
    )
    return with_growth(count_patents(with_year, "country", "year"), ["country"])


def team_size_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly inventor team size statistics and the shares of solo and international teams.

    Includes every patent with an inventor. A team is international if its inventors are from at
    least two known countries.
    """
    corpus = Corpus.open(spark, data_dir)
    teams = (
        skew_join(
            corpus.inventor_links.distinct(),
            corpus.known_countries,
            "inventor_id",
            "left",
        )
        .groupBy("patent_id")
        .agg(
            F.count("*").alias("size"),
            (F.min("country") < F.max("country")).alias("is_mixed"),
        )
    )
    patent_count = F.count("*")
    return (
        teams.join(corpus.patent_years.where(is_report_year()), "patent_id")
        .groupBy("year")
        .agg(
            patent_count.alias(COUNT),
            F.avg("size").alias("mean_team_size"),
            F.max("size").alias("largest_team"),
            percent(F.count_if(F.col("size") == 1), patent_count).alias("solo_percent"),
            percent(F.count_if("is_mixed"), patent_count).alias(
                "international_percent"
            ),
        )
    )


def claim_count_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and maximum claim count per year and patent type.

    A claim count that is not a whole number of up to four digits is reported as `uncounted`. This
    also bounds the number of distinct values that the exact median holds in memory.
    """
    corpus = Corpus.open(spark, data_dir)
    claims = F.when(
        F.col("num_claims").rlike(r"\A\d{1,4}\z"), F.col("num_claims").try_cast("int")
    )
    year = F.year(strict_date(F.col("patent_date"))).alias("year")
    records = corpus.raw("raw_patents").select(
        "line_no", "patent_id", "patent_type", year, claims.alias("claims")
    )
    return (
        keep_first_per_key(records, "patent_id")
        .where(is_report_year())
        .groupBy("year", coalesce_unknown("patent_type").alias("patent_type"))
        .agg(
            F.count("*").alias(COUNT),
            F.count_if(F.isnull("claims")).alias("uncounted"),
            F.avg("claims").alias("mean_claims"),
            F.median("claims").alias("median_claims"),
            F.max("claims").alias("max_claims"),
        )
    )


def cpc_section_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CPC section's share of classified patents per year.

    A patent is counted once in each of its sections.
    """
    corpus = Corpus.open(spark, data_dir)
    patent_years = corpus.patent_years.where(is_report_year())
    counts = (
        skew_join(corpus.cpc_codes("cpc_section"), patent_years, "patent_id")
        .groupingSets([["year", "cpc_section"], ["year"]], "year", "cpc_section")
        .agg(F.count_distinct("patent_id").alias(COUNT))
    )
    # The subtotal row (null section) holds the yearly total, so it always has the maximum count.
    year_total = F.max(COUNT).over(Window.partitionBy("year"))
    shares = counts.withColumn("percentage", percent(F.col(COUNT), year_total))
    return shares.where(F.col("cpc_section").isNotNull())


def rising_title_terms(
    spark: SparkSession,
    data_dir: str,
    earlier: tuple[int, int] = (2016, 2020),
    recent: tuple[int, int] = (2021, 2025),
) -> DataFrame:
    """Compare each title term's frequency in recent patents with its frequency in earlier ones.

    `trend` is the term's share of recent patents divided by its share of earlier patents. Add-one
    smoothing on every count keeps the trend finite for terms missing from one period.
    """
    year = F.col("year")
    in_recent = year.between(*recent)
    in_earlier = year.between(*earlier)
    patents = Corpus.open(spark, data_dir).patent_titles.where(in_recent | in_earlier)
    recent_count = F.count_if(in_recent)
    earlier_count = F.count_if(in_earlier)
    ratio = (recent_count + 1) / (earlier_count + 1)
    term_counts = (
        patents.select("year", F.explode(title_terms("title")).alias("term"))
        .groupBy("term")
        .agg(
            recent_count.alias("recent_count"),
            earlier_count.alias("earlier_count"),
            ratio.alias("trend"),
        )
    )
    return term_counts.withColumn("trend", F.col("trend") / patents.agg(ratio).scalar())


def forecast_field_patents(
    spark: SparkSession,
    data_dir: str,
    last_year: int = LAST_REPORT_YEAR,
    num_years: int = 10,
) -> DataFrame:
    """Forecast next year's patent count per technology field with a least-squares linear fit.

    Years are centered on the midpoint of the period, so a year without patents adds nothing to
    either sum in the closed-form solution. Missing years therefore count as zero without filling.
    """
    corpus = Corpus.open(spark, data_dir)
    patents = corpus.patent_years.where(
        F.col("year").between(last_year - num_years + 1, last_year)
    )
    midpoint = last_year - (num_years - 1) / 2
    sum_squared_offsets = num_years * (num_years**2 - 1) / 12
    slope = F.sum(F.col("year") - midpoint) / sum_squared_offsets
    forecast = F.count("*") / num_years + slope * (last_year + 1 - midpoint)
    return (
        skew_join(corpus.wipo_fields, patents, "patent_id")
        .groupBy("wipo_field_title")
        .agg(
            F.count("*").alias(COUNT),
            F.round(slope, 4).alias("slope"),
            F.round(forecast, 4).alias("forecast"),
        )
    )
