"""Binary classifier training and evaluation on held-out data."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.sources.tables import overwrite_table
from edgeframe.support.frames import create_dataframe
from edgeframe.support.scratch import ScratchTable, scratch_scope


@dataclass(frozen=True)
class EvaluationMetrics:
    """Class counts and area under the ROC curve on held-out data. ``auc`` is None unless both classes are present."""

    n_positive: int
    n_negative: int
    auc: float | None


@dataclass(frozen=True)
class ScoringResult:
    """Model scores and their out-of-time evaluation metrics."""

    scores: DataFrame
    quality: EvaluationMetrics

    def save(self, output_dir: str) -> DataFrame:
        """Write the tables ``<output_dir>/quality`` and ``<output_dir>/scores``, and return the saved scores."""
        schema = "n_positive bigint, n_negative bigint, auc double"
        overwrite_table(
            create_dataframe(self.scores.sparkSession, [astuple(self.quality)], schema),
            f"{output_dir}/quality",
        )
        return overwrite_table(self.scores, f"{output_dir}/scores")


def _with_class_counts(labelled_df: DataFrame) -> tuple[DataFrame, int, int]:
    table = ScratchTable(labelled_df.hint("rebalance"), n_positive=F.count_if("label"))
    n_positive = table.metrics["n_positive"]
    return (
        table.rows.withColumn("label", F.col("label").cast("double")),
        n_positive,
        table.count - n_positive,
    )


@scratch_scope()
def fit_logistic_regression(train_df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Fit a logistic regression to the boolean ``label`` and return a probability expression over ``feature_cols``.

    If fewer than two classes are present, no model can be fitted, so return the smoothed positive rate as a constant.
    """
    df, n_positive, n_negative = _with_class_counts(
        train_df.select(*feature_cols, "label")
    )
    if not n_positive or not n_negative:
        return F.lit((n_positive + 1) / (n_positive + n_negative + 2))
    vectors = df.select(
        "label", array_to_vector(F.array(*feature_cols)).alias("features")
    )
    model = LogisticRegression(maxIter=40, regParam=1e-3, tol=1e-5).fit(vectors)
    terms = (
        F.col(name) * float(coef)
        for name, coef in zip(feature_cols, model.coefficients.toArray(), strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


@scratch_scope()
def evaluate_scores(holdout_df: DataFrame) -> EvaluationMetrics:
    """Evaluate ``score`` against the boolean ``label``."""
    df, n_positive, n_negative = _with_class_counts(holdout_df.select("score", "label"))
    if not n_positive or not n_negative:
        return EvaluationMetrics(n_positive, n_negative, None)
    return EvaluationMetrics(
        n_positive,
        n_negative,
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(df),
    )
