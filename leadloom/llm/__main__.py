"""Command-line entry point for the corpus jobs: python -m leadloom.llm --help."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadloom.cli import run_command
from leadloom.llm.bitsliced import run_top_inner_products
from leadloom.llm.classifier import run_quality_scores
from leadloom.llm.conversations import run_packed_conversations
from leadloom.llm.licenses import scan_licenses
from leadloom.llm.mixing import run_source_mix
from leadloom.llm.near_duplicates import run_near_duplicate_groups
from leadloom.llm.packing import run_packed_sequences
from leadloom.llm.quality_rules import run_adaptive_quality_rules
from leadloom.llm.token_streams import run_token_stream_round_trip
from leadloom.llm.warc import run_warc_round_trip
from leadloom.llm.wordpiece import run_word_piece_counts


def run_license_scan(spark: SparkSession, files_table: str) -> DataFrame:
    """Detect the license of each file in a Parquet table with doc_id, path and text columns."""
    return scan_licenses(spark.read.parquet(files_table))


JOBS = (
    run_adaptive_quality_rules,
    run_license_scan,
    run_near_duplicate_groups,
    run_packed_conversations,
    run_packed_sequences,
    run_quality_scores,
    run_source_mix,
    run_token_stream_round_trip,
    run_top_inner_products,
    run_warc_round_trip,
    run_word_piece_counts,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="leadloom.llm", description="Prepare text corpora for training on Spark."
    )
    run_command(parser, {job.__name__.removeprefix("run_"): job for job in JOBS}, argv)


if __name__ == "__main__":
    main()
