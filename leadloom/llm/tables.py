"""Load corpus tables from a data directory, and the reference SQL that defines the expected query results."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<table_name>.parquet`. It may have more columns than `SCHEMAS` lists."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_corpus_sql(query_name: str) -> str:
    """Return the DuckDB SQL statement in `sql/<query_name>.sql`."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
