"""Corpus pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is the data directory.
Every stage except the last preserves its input columns, regardless of their names. Texts are never truncated, nulls in
other columns are treated as ordinary values, duplicate rows are evaluated independently until deduplication keeps one
of them, and empty input produces empty output.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from leadloom.llm.classifier import filter_by_classifier, train_on_labels
from leadloom.llm.mixing import cyclic_weights, mix_documents
from leadloom.llm.near_duplicates import drop_near_duplicates
from leadloom.llm.packing import pack_documents
from leadloom.llm.quality_rules import filter_by_rules
from leadloom.llm.tables import read_corpus_table
from leadloom.operators.staging import workspace
from leadloom.storage.folders import Folder, scratch_folder

# Metadata file that records which data directory the output was built from.
_SOURCE_FILE = "_source.json"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are short (including null or empty), repetitive, or outliers for their language and source."""
    return filter_by_rules(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a quality score below 0.3. Null text is scored as empty text.

    The classifier is trained on the unfiltered documents, since the rules have removed most negative examples.
    """
    return filter_by_classifier(docs, train_on_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle overlap, keeping the smallest id. Documents with no words are retained."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to source weights that cycle through 5, 2 and 1. Documents with no words are dropped."""
    return mix_documents(docs, cyclic_weights())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack its chunks into sequences. Null text encodes to EOS only."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output to Parquet for the next to read.

    If `output_dir` is set, outputs persist there under `<stage>/<attempt>`, and a rerun after a failure resumes after
    the last stage with a `_SUCCESS` marker. Each attempt writes to a new directory, so nothing is overwritten.
    Use a new `output_dir` if the documents change; reusing one for another data directory raises `FileExistsError`.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_root = (
        Folder(spark, output_dir) if output_dir else scratch_folder(spark, "pipeline")
    )
    _register_source_dir(output_root, str(sf_dir).rstrip("/"))
    for stage_name, stage_fn in STAGES:
        attempt_dir = _find_successful_attempt(output_root / stage_name)
        if attempt_dir is None:
            attempt_dir = output_root / stage_name / uuid4().hex
            with workspace(spark):
                stage_fn(spark, docs, sf_dir).write.parquet(attempt_dir.path)
        docs = spark.read.parquet(attempt_dir.path)
    return docs


def _register_source_dir(output_root: Folder, data_dir: str) -> None:
    if not output_root.holds(_SOURCE_FILE):
        output_root.write_json(_SOURCE_FILE, data_dir)
    elif output_root.read_json(_SOURCE_FILE) != data_dir:
        raise FileExistsError(
            f"{output_root.path} holds the results of another data folder than {data_dir}"
        )


def _find_successful_attempt(stage_dir: Folder) -> Folder | None:
    return next(
        (
            stage_dir / name
            for name in stage_dir.names()
            if (stage_dir / name).holds("_SUCCESS")
        ),
        None,
    )
