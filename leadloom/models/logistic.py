"""Logistic regression on categorical features, shared by the lead and message models."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.reshape import union_by_name
from leadloom.operators.staging import stage

# Prior standard deviation of the category coefficients, in log odds. Shrinks rare categories towards the mean.
PRIOR_STDDEV = 0.5
# Default feature hashing dimension. Callers with higher-cardinality features can pass a larger value.
NUM_HASH_FEATURES = 1 << 13


def fit_logistic(
    examples: DataFrame, categorical_cols: list[str], num_features: int
) -> PipelineModel:
    """Fit a logistic regression of the 0/1 `label` on categorical columns. Null and unseen values have no effect.

    Identical examples are first aggregated into weighted rows, so each iteration scans only distinct combinations.
    """
    weighted_examples = examples.groupBy(*categorical_cols, "label").agg(
        F.count("*").cast("double").alias("weight")
    )
    # A pseudocount of 0.5 per label keeps the log odds finite when the data contains only one class.
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").alias("label"), F.lit(0.5).alias("weight")
    )
    training_df = stage(union_by_name([weighted_examples, prior]))
    reg_param = 1 / (PRIOR_STDDEV**2 * training_df.agg(F.sum("weight")).first()[0])
    stages = [
        FeatureHasher(
            inputCols=categorical_cols,
            categoricalCols=categorical_cols,
            outputCol="features",
            numFeatures=num_features,
        ),
        LogisticRegression(
            weightCol="weight", regParam=reg_param, standardization=False, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(training_df)


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the predicted probability of label 1 as `output_col`."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
