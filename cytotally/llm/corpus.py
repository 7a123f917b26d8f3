"""Corpus table schemas and readers, document keys, and helpers for preserving input columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from cytotally.functions.expressions import alias_exprs

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The non-null key columns that identify and order documents.
DOCUMENT_KEY = ("doc", "version")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/documents.parquet"), DOCUMENTS_SCHEMA
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, which holds annotations for a subset of the documents."""
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/labels.parquet"), LABELS_SCHEMA
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table, preserving its stored precision."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet").selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    )


def conform_to_schema(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Select only the columns in ``schema`` and cast them to its types."""
    return df.select(
        *alias_exprs(
            **{name: f"CAST({name} AS {sql_type})" for name, sql_type in schema.items()}
        )
    )


def nest_row(df: DataFrame, **working_cols: str | Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add working columns alongside it, avoiding name collisions."""
    return df.select(struct("*").alias("row"), *_alias_columns(working_cols))


def unnest_row(df: DataFrame, **result_cols: str | Column) -> DataFrame:
    """Restore the columns nested by ``nest_row`` and add result columns, replacing any with the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        *_alias_columns(result_cols),
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Nest each document in a ``row`` struct and add its key columns.

    The key orders documents by ``doc_id``, nulls last, and distinguishes different texts with the same id.
    Rows with the same id and text count as one document.
    """
    return nest_row(
        docs,
        doc=f"coalesce(bigint(doc_id), {2**63 - 1})",
        version="xxhash64(string(text), doc_id IS NULL)",
    )


def _alias_columns(columns: dict[str, str | Column]) -> list[Column]:
    return [
        (expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]
