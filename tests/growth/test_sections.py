"""Test that the classifier scores a bounded number of words per task."""

from pyspark.sql import functions as F

from patentloom.learning import sections
from tests.comparison import assert_same_rows
from tests.samples import create_df


def test_prediction_task_memory_is_bounded(spark, monkeypatch, measured):
    examples = [(f"L{i:02}", ["solar", "cell"]) for i in [7, *range(40)]]
    training_df = create_df(spark, examples, "label string, terms array<string>")
    model = sections.TitleClassifier.fit(training_df)
    titles = spark.range(15_000).withColumn("terms", F.lit(["solar", "cell"]))
    monkeypatch.setattr(sections, "WORDS_PER_TASK", 1000, raising=False)
    with measured() as metrics:
        prediction_counts = model.predict(titles, "id").groupBy("prediction").count()
        assert_same_rows(prediction_counts, [("L07", 15_000)])
    assert metrics.task_megabytes < 16
