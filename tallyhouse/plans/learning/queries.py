"""Machine learning jobs that run on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.indicators.calls import get_first_imports, observations
from tallyhouse.plans.learning.fail_risk import predict_failures
from tallyhouse.plans.learning.forecast import forecast_last_year
from tallyhouse.plans.learning.revenue import predict_revenue
from tallyhouse.plans.learning.suggestions import suggest_subjects
from tallyhouse.plans.university.records import open_records
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.scratch import create_scratch_folder


def fail_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of each enrolment from 2012 onwards, using a model trained on earlier years."""
    return predict_failures(
        open_records(spark, data_dir),
        f"{create_scratch_folder(spark, 'models')}/fail_risk",
    )


def revenue_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the revenue of every movie with a budget."""
    return predict_revenue(read_table(spark, data_dir, "movies"))


def indicator_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2017 forecast and actual value for each series."""
    return forecast_last_year(
        observations(get_first_imports(read_table(spark, data_dir, "indicator_calls")))
    )


def subject_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five subjects offered in 2013 S1 to each student enrolled in 2012 S2."""
    return suggest_subjects(
        open_records(spark, data_dir), current=(2012, "S2"), upcoming=(2013, "S1")
    )
