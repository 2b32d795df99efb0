"""Early-warning model that predicts the probability of failure for each enrolment."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookups import join_lookup
from tallyhouse.plans.university.records import PASS_MARK, join_courses
from tallyhouse.sources.catalog import Catalog, create_literal_df
from tallyhouse.sources.scratch import materialize

FEATURES = ("student_edge", "subject_edge")

# Smoothing pseudo-counts: small-sample means shrink towards the average, as if this many average marks were added.
_STUDENT_PRIOR, _SUBJECT_PRIOR = 1, 3


def build_enrolment_features(records: Catalog, cutoff_year: int) -> DataFrame:
    """Return every marked enrolment with its ``failed`` label and features computed from prior years.

    ``subject_edge`` is the smoothed mean difference between the subject's marks and the global mean. ``student_edge``
    compares the student's marks with those of the same subjects and years. Features exclude marks after ``cutoff_year``.
    """
    dated_courses = records.course_terms.dropna(subset=["year"])
    marks = materialize(
        join_courses(
            records.marks.dropna(subset=["mark"]), dated_courses, "subject_id", "year"
        )
    )
    training_mark = F.when(F.col("year") <= cutoff_year, F.col("mark"))
    centred_mark = training_mark - (marks.agg(F.avg(training_mark)).first()[0] or 0.0)
    subject_means = materialize(
        _compute_smoothed_yearly_means(marks, "subject", centred_mark, _SUBJECT_PRIOR)
    )
    with_subject = join_lookup(marks, subject_means, ["subject_id", "year"])
    student_means = _compute_smoothed_yearly_means(
        with_subject, "student", centred_mark - F.col("subject_level"), _STUDENT_PRIOR
    )
    with_features = with_subject.join(
        materialize(student_means.drop("student_level")), ["student_id", "year"]
    )
    return with_features.select(
        "student_id",
        "course_id",
        "year",
        (F.col("mark") < PASS_MARK).alias("failed"),
        *FEATURES,
    )


def train_model(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression and save it to ``model_path``, which must not already exist.

    Examples with the same label and rounded features are aggregated into one weighted row, so the cost of a solver
    iteration is independent of the number of enrolments. One zero-feature example per class keeps the fit defined on
    empty input.
    """
    bin_counts = examples.groupBy(
        "failed", *[F.round(name).alias(name) for name in FEATURES]
    ).count()
    pseudo_examples = create_literal_df(
        bin_counts.sparkSession,
        [(failed, 0, 0, 1) for failed in (False, True)],
        bin_counts.schema,
    )
    label = F.col("failed").cast("double").alias("label")
    weighted = materialize(bin_counts.unionByName(pseudo_examples)).select(
        label, _assemble_feature_vector(), "count"
    )
    LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(weighted).save(
        model_path
    )


def score_enrolments(enrolments: DataFrame, model_path: str) -> DataFrame:
    """Predict each enrolment's ``fail_probability`` from its feature columns using a saved model."""
    scored = LogisticRegressionModel.load(model_path).transform(
        enrolments.select("*", _assemble_feature_vector())
    )
    probability = vector_to_array(F.col("probability"))[1].alias("fail_probability")
    return scored.select("student_id", "course_id", "failed", probability)


def predict_failures(
    records: Catalog, model_path: str, cutoff_year: int = 2011
) -> DataFrame:
    """Train on the years up to and including ``cutoff_year``, save the model, and score all later enrolments."""
    with_features = build_enrolment_features(records, cutoff_year)
    train_model(with_features.where(F.col("year") <= cutoff_year), model_path)
    return score_enrolments(
        with_features.where(F.col("year") > cutoff_year), model_path
    )


def _compute_smoothed_yearly_means(
    marks: DataFrame, entity: str, value: Column, prior_count: int
) -> DataFrame:
    """Compute smoothed means of ``value`` per entity and year, for that year (``*_level``) and prior years (``*_edge``)."""
    key = f"{entity}_id"
    yearly = marks.groupBy(key, "year").agg(
        F.sum(value).alias("sum"), F.count(value).alias("n")
    )
    history_window = (
        Window.partitionBy(key)
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    yearly_mean = F.col("sum") / (F.col("n") + prior_count)
    historical_mean = F.coalesce(
        F.sum("sum").over(history_window)
        / (F.sum("n").over(history_window) + prior_count),
        F.lit(0.0),
    )
    return yearly.select(
        key,
        "year",
        yearly_mean.alias(f"{entity}_level"),
        historical_mean.alias(f"{entity}_edge"),
    )


def _assemble_feature_vector() -> Column:
    return array_to_vector(F.array(*FEATURES)).alias("features")
