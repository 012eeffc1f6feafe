"""Predict which customers will purchase within the forecast horizon."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.functions.customers import segment
from rebuy.functions.metrics import predicts_purchase
from rebuy.learning.folds import PanelSizes
from rebuy.learning.learners import ForestLearner, Learner, Logistic
from rebuy.learning.models import score
from rebuy.operators.thresholds import tune_thresholds
from rebuy.schemas import FORECAST, SCORE_REASONS
from rebuy.sources.tables import create_literal_df


def forecast(
    panel_df: DataFrame, features_df: DataFrame, learner: Learner = ForestLearner()
) -> DataFrame:
    """Fit a model and tune its threshold on the full panel, then score ``features_df``.

    Return an empty DataFrame unless the panel contains both classes.
    """
    training = PanelSizes(panel_df).whole()
    if not training.has_both_classes:
        return create_literal_df(panel_df.sparkSession, [], FORECAST)
    [model] = learner.fit(panel_df, [training])
    scores_df = score(model, panel_df).withColumn("model", F.lit(learner.name))
    return predict_purchases(
        model,
        tune_thresholds(scores_df, ["model"]).first().selected_threshold,
        features_df,
    )


def predict_purchases(
    model: PipelineModel, threshold: float, features_df: DataFrame
) -> DataFrame:
    """Return the segment, purchase probability and prediction for each row of ``features_df``."""
    output_columns = {
        "segment": segment(),
        "selected_threshold": F.lit(threshold),
        "prediction": predicts_purchase(threshold).cast("int"),
    }
    return score(model, features_df).withColumns(output_columns).select(*FORECAST.names)


def explain_scores(panel_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Return each feature's log-odds contribution per customer, using a logistic regression fitted on the full panel.

    ``place`` ranks a customer's features by absolute contribution. The result is empty unless the panel
    contains both classes.
    """
    training = PanelSizes(panel_df).whole()
    if not training.has_both_classes:
        return create_literal_df(panel_df.sparkSession, [], SCORE_REASONS)
    [model] = Logistic().fit(panel_df, [training])
    reasons = [
        F.struct(
            (-F.abs(contribution)).alias("order"),
            F.lit(name).alias("feature"),
            F.col(name).cast("double").alias("feature_value"),
            (contribution + 0.0).alias("contribution"),
        )
        for name, contribution in model.stages[0].contributions().items()
    ]
    ranked_reasons = F.posexplode(F.sort_array(F.array(*reasons))).alias(
        "reason_no", "reason"
    )
    reasons_df = score(model, features_df).select(
        "customer_id", "purchase_probability", ranked_reasons
    )
    return reasons_df.select(
        "*", "reason.*", (F.col("reason_no") + 1).alias("place")
    ).select(*SCORE_REASONS.names)
