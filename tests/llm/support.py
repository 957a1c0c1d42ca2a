"""Helpers for building small test corpora. All text is synthetic."""

import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadloom.llm.tables import SCHEMAS, load_corpus_sql

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS\n",
    "no\u00a0break \u2003 em\u0085next \x1c \0 nul",
    "it's déjà vu, İstanbul ΟΔΟΣ 😀😀 e\u0301 \u0301 中文。 1,200.50",
    "a <|endoftext|>\n <|startoftext|> b.\n\n  c ,d'll  ",
    "x" * 3000,
)


def random_text(seed: int | str, num_words: int, syllables: int = 3) -> str:
    """Generate random words, twelve per line."""
    rng = Random(seed)
    syllable_pool = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"
    ]
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(syllables - 1, syllables)))
        for _ in range(num_words)
    )
    return "".join(
        word + (" " if (i + 1) % 12 else "\n") for i, word in enumerate(words)
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema, filling missing trailing values with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame, where `schema` is a corpus table name or a DDL string."""
    return spark.createDataFrame(arrow_table(SCHEMAS.get(schema, schema), rows))


def write_corpus(directory: Path, **rows_by_table: list[tuple]) -> str:
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows_by_table.get(table_name, [])),
            directory / f"{table_name}.parquet",
        )
    return str(directory)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.select("*", *(F.lit(name).alias(name) for name in column_names.split()))


def stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def query_duckdb(data_dir: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"create view {table_name} as from '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(load_corpus_sql(query_name)).to_arrow_table()
