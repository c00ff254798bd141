"""Dashboard metrics and chart data, computed only from published files."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.concurrency import run_concurrently
from patentloom.functions.dates import FIRST_REPORT_YEAR
from patentloom.functions.ratios import percent
from patentloom.jobs.exports import build_clean_exports
from patentloom.jobs.outputs import Outputs
from patentloom.jobs.reports import build_leaderboard_reports
from patentloom.model.base import yearly_counts
from patentloom.model.corpus import Corpus
from patentloom.model.figures import get_top_ten_per_entity
from patentloom.operators.frames import row_count, union_by_name, union_with_label
from patentloom.operators.ranking import COUNT, leaders
from patentloom.plans.distributions import (
    compute_box_stats,
    build_country_hierarchy,
    density,
    compute_histogram,
    sum_top_and_rest,
)
from patentloom.plans.rankings import top_n_with_relative_share
from patentloom.plans.trends import get_latest_growth, with_growth
from patentloom.sources.scratch import materialize, materialize_measured


def key_metrics(outputs: Outputs) -> DataFrame:
    """Return one row of key metrics. `countries` is the row count of the country leaderboard."""
    counts_by_year = (
        outputs.patent_years().groupBy("year").agg(F.count("*").alias(COUNT))
    )
    years, total_patents = materialize_measured(counts_by_year, F.sum(COUNT))
    return get_latest_growth(years.where(F.col("year") >= FIRST_REPORT_YEAR)).select(
        F.lit(total_patents).cast("bigint").alias("total_patents"),
        row_count(outputs.read("clean_inventors")).alias("total_inventors"),
        row_count(outputs.read("clean_companies")).alias("total_companies"),
        row_count(outputs.read("country_trends")).alias("countries"),
        "latest_year",
        "growth_rate",
    )


def chart_panels(outputs: Outputs) -> DataFrame:
    """Return (panel, label, value) for every chart, from the clean patents and the leaderboards."""

    def to_chart_points(df: DataFrame, label_col: str, value: Column) -> DataFrame:
        return df.select(
            F.col(label_col).alias("label"), value.cast("double").alias("value")
        )

    def to_donut_slices(leaderboard: DataFrame) -> DataFrame:
        slices = sum_top_and_rest(leaderboard).where(F.col("top") > 0)
        return to_chart_points(
            slices.unpivot([], None, "slice", COUNT), "slice", F.col(COUNT)
        )

    yearly_trends = with_growth(yearly_counts(outputs.patent_years())).select(
        F.col("year").cast("string").alias("label"),
        F.col(COUNT).alias("trend"),
        "cumulative",
        F.col("growth_rate").alias("growth"),
    )
    inventors = outputs.read("top_inventors")
    companies = outputs.read("top_companies")
    countries = outputs.read("country_trends")
    country_totals = build_country_hierarchy(countries).where(F.col("country").isNull())
    cumulative_share = percent(
        F.sum(COUNT).over(Window.orderBy(COUNT, "name")),
        F.sum(COUNT).over(Window.partitionBy()),
    )
    leaderboard_panels = {
        "inventors": to_chart_points(inventors, "name", F.col(COUNT)),
        "companies": to_chart_points(companies, "name", F.col(COUNT)),
        "countries": to_chart_points(countries, "country", F.col(COUNT)),
        "inventor_donut": to_donut_slices(inventors),
        "company_donut": to_donut_slices(companies),
        "sunburst": to_chart_points(country_totals, "level", F.col(COUNT)),
        "concentration": to_chart_points(inventors, "name", cumulative_share),
    }
    return union_by_name(
        [
            union_with_label("panel", leaderboard_panels),
            yearly_trends.unpivot("label", None, "panel", "value"),
        ]
    )


def build_dashboard_tables(outputs: Outputs) -> dict[str, DataFrame]:
    """Build all dashboard tables, keyed by name. Distributions cover only the top-ten entries."""
    inventors = outputs.read("top_inventors")
    companies = outputs.read("top_companies")
    top_entities = union_with_label(
        "entity", {"inventor": inventors, "company": companies}
    )
    return {
        "key_metrics": key_metrics(outputs),
        "chart_panels": chart_panels(outputs),
        "leader_shares": top_n_with_relative_share(inventors, "name"),
        "leader_histogram": compute_histogram(inventors),
        "leader_boxes": compute_box_stats(top_entities, ["entity"]),
        "leader_density": density(companies),
    }


def dashboard_key_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the clean exports and the country leaderboard, and return the key metrics."""
    corpus = Corpus.open(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    exports = build_clean_exports(corpus)

    def publish_inventors(clean_inventors: DataFrame) -> None:
        inventors = materialize(clean_inventors)
        countries = leaders(corpus.country_counts(inventors), "country")
        outputs.publish({"clean_inventors": inventors, "country_trends": countries})

    inventors_task = partial(publish_inventors, exports.pop("clean_inventors"))
    run_concurrently(spark, [inventors_task, partial(outputs.publish, exports)])
    return key_metrics(outputs)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the clean patents and the leaderboards, and rebuild every chart's data from them."""
    corpus = Corpus.open(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)

    def publish_leaderboards() -> None:
        outputs.publish(
            build_leaderboard_reports(get_top_ten_per_entity(corpus.entity_counts()))
        )

    publish_patents = partial(outputs.publish, {"clean_patents": corpus.patents})
    run_concurrently(spark, [publish_patents, publish_leaderboards])
    return chart_panels(outputs)
