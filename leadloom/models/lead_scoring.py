"""Score new leads by conversion probability so that staff can prioritise their calls."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.analytics.outcomes import lead_outcomes, min_on_first_lead_date
from leadloom.functions.text import normalize
from leadloom.models.logistic import NUM_HASH_FEATURES, fit_logistic, with_probability
from leadloom.operators.staging import stage
from leadloom.plans.cleaning import Dataset
from leadloom.storage.warehouse import Warehouse

MODEL_NAME = "lead_conversion_model"
CONVERSION_DAYS = 30
# Fields from the enquiry form. Statuses, remarks and closing dates are set later and would leak the label.
FORM_FIELDS = ("lead_source", "lead_brand", "city_name", "lead_os_name")


def labelled_leads(leads: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each lead's features as of its first day, with a `label` for conversion within 30 days."""
    outcomes = lead_outcomes(
        leads,
        invoices,
        *(normalize(min_on_first_lead_date(name)).alias(name) for name in FORM_FIELDS)
    )
    label = F.when(F.col("days_to_sale") <= CONVERSION_DAYS, 1).otherwise(0)
    return outcomes.select(
        "lead_number", "lead_date", label.alias("label"), "channel", *FORM_FIELDS
    )


def train_lead_model(
    labelled_df: DataFrame,
    as_of: date,
    warehouse: Warehouse,
    num_features: int = NUM_HASH_FEATURES,
) -> None:
    """Train on leads whose 30-day conversion window closed before `as_of`, and store the model as a new version."""
    training_df = labelled_df.filter(
        F.col("lead_date") < as_of - timedelta(days=CONVERSION_DAYS + 1)
    )
    model = fit_logistic(training_df, ["channel", *FORM_FIELDS], num_features)
    warehouse.store_model(MODEL_NAME, model.save)


def score_leads(leads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add a `score` column using the latest stored model. Requires `channel` and the normalised form fields."""
    return with_probability(
        leads, PipelineModel.load(warehouse.model_path(MODEL_NAME)), "score"
    )


def run_lead_conversion_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Train and store a 30-day lead conversion model, then score the leads from `score_from` onwards."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    labelled_df = stage(labelled_leads(data.leads, data.invoices))
    train_lead_model(labelled_df, score_from, warehouse)
    scored_df = score_leads(
        labelled_df.filter(F.col("lead_date") >= score_from), warehouse
    )
    return scored_df.select("lead_number", "lead_date", "label", "score")
