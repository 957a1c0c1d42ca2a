"""Quality rules with adaptive thresholds, computed from the corpus for each language and source.

A fixed cutoff that suits English prose rejects German for its long words and a code forum for its symbols. Instead,
each signal is sketched per language and source, and a document fails if it lies far outside its own group's quartiles.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.columns import group_key, pack_row_struct
from leadloom.llm.quantiles import merge, estimate_quantiles, build_quantile_sketches
from leadloom.llm.tables import read_corpus_table
from leadloom.llm.text_measures import MEASURES, with_measures
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import stage


@dataclass(frozen=True)
class QualitySignal:
    """A text metric divided by word count. `least_spread` is a floor for its interquartile range, which is often 0."""

    name: str
    measure: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.measure, "n_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings.

    Thresholds lie `reach` interquartile ranges beyond the quartiles. A group needs at least `min_documents` documents
    to get its own thresholds.
    """

    signals: Sequence[QualitySignal] = (
        QualitySignal("word_length", "word_chars", least_spread=0.75, two_sided=True),
        QualitySignal("symbols", "n_symbols", least_spread=0.03),
        QualitySignal("duplicate_lines", "n_dup_lines", least_spread=0.01),
        QualitySignal("repeated_words", "n_repeat_words", least_spread=0.15),
    )
    reach: float = 3.0
    min_documents: int = 100
    min_words: int = 50
    max_repeated_percent: int = 50


def measure_documents(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    """Compute text metrics in a single pass and stage them with `lang`, `source` and `passthrough_col`."""
    projected = documents.select(passthrough_col, "lang", "source", "text")
    return stage(with_measures(projected, F.col("text")).drop("text"))


def signal_sketches(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and `signal`. Union the results to combine multiple corpora."""
    values = (
        F.struct(F.lit(signal.name).alias("signal"), signal.value.alias("value"))
        for signal in rules.signals
    )
    return build_quantile_sketches(
        metrics.select("lang", "source", F.inline(F.array(*values))),
        ["lang", "source", "signal"],
        "value",
    )


def adaptive_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute `limits`, a map from signal to `low` and `high` thresholds, for each language and source `group`.

    A group with too few documents falls back to its language's thresholds, and a rare language to the corpus-wide ones.
    """
    scopes = F.array(group_key(), group_key("lang"), group_key("lang", "source"))
    merged = merge(sketches.withColumn("scope", F.explode(scopes)), ["scope", "signal"])
    quartiles = estimate_quantiles(
        merged, ["scope", "signal"], {"lower": 0.25, "upper": 0.75}
    )
    min_iqr = F.create_map(
        *(
            F.lit(item)
            for signal in rules.signals
            for item in (signal.name, signal.least_spread)
        )
    )
    margin = rules.reach * F.greatest(
        F.col("upper") - F.col("lower"), min_iqr[F.col("signal")]
    )
    bounds = F.struct(
        (F.col("lower") - margin).alias("low"), (F.col("upper") + margin).alias("high")
    )
    scope_thresholds = quartiles.groupBy("scope").agg(
        F.max("count").alias("documents"),
        F.map_from_entries(F.collect_list(F.struct("signal", bounds))).alias("limits"),
    )
    groups = sketches.select("lang", "source").distinct()
    candidates = groups.select(
        group_key("lang", "source").alias("group"),
        F.posexplode(scopes).alias("depth", "scope"),
    )
    candidates = lookup_join(candidates, stage(scope_thresholds), ["scope"])
    eligible = candidates.filter(
        (F.col("documents") >= rules.min_documents) | (F.col("depth") == 0)
    )
    return eligible.groupBy("group").agg(F.max_by("limits", "depth").alias("limits"))


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `base_failed`, `outliers` (out-of-range signals) and `kept`. Groups without thresholds have no outliers."""

    def name_if_outlier(signal: QualitySignal) -> Column:
        bounds = F.col("limits")[signal.name]
        return F.when(
            (signal.value > bounds["high"])
            | (signal.value < bounds["low"]) & signal.two_sided,
            signal.name,
        )

    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    outliers = F.array_compact(F.array(*map(name_if_outlier, rules.signals)))
    joined = lookup_join(
        metrics.withColumn("group", group_key("lang", "source")),
        thresholds,
        ["group"],
        "left",
    )
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.size(outliers) == 0),
        "outliers": outliers,
    }
    return joined.withColumns(result_cols).drop("group", "limits")


def _apply_quality_rules(
    documents: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    metrics = measure_documents(documents, passthrough_col)
    thresholds = adaptive_thresholds(stage(signal_sketches(metrics, rules)), rules)
    return apply_thresholds(metrics, stage(thresholds), rules)


def evaluate_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the text metrics and quality rule results for each (`doc_id`, `text`, `lang`, `source`) row.

    Null and empty texts have no words, so they fail the base rule and are excluded from the sketches. Long texts are
    measured in full. A null language or source forms its own group. A value equal to a threshold passes. Each input row
    is counted and produces one output row, regardless of duplicates or ids, so empty input gives empty output. Other
    columns are ignored.
    """
    return _apply_quality_rules(documents, F.col("doc_id"), rules).select(
        "doc_id", *MEASURES, "base_failed", "kept", "outliers"
    )


def filter_by_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_documents` marks as `kept`, preserving all columns."""
    return (
        _apply_quality_rules(documents, pack_row_struct(), rules)
        .filter("kept")
        .select("row.*")
    )


def run_adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the adaptive thresholds for its language and source."""
    return evaluate_documents(read_corpus_table(spark, data_dir, "documents"))
