"""Pipeline from raw documents to training batches: language identification, deduplication, mixing and packing.

Each stage consumes the previous stage's output, and every stage but the last returns the ``documents`` schema.
Extra columns are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from cytotally.llm.checkpoints import Checkpoint
from cytotally.llm.corpus import DOCUMENTS_SCHEMA, conform_to_schema, read_documents
from cytotally.llm.jobs import BUDGET_SHARE, IS_HOLDOUT, MAX_EPOCHS, SOURCE_WEIGHTS
from cytotally.llm.language import fit_language_model, filter_by_language_score
from cytotally.llm.line_dedup import remove_repeated_runs
from cytotally.llm.mixing import (
    with_size_and_quality,
    apply_mix_plan,
    plan_mix,
    cyclic_weights,
)
from cytotally.llm.packing import plan_batches
from cytotally.llm.simhash import drop_near_duplicates
from cytotally.llm.tokenizing import Vocabulary


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' own labels and drop those it can't classify confidently.

    Texts that are null or contain no letters are always dropped; if there are no labels, nothing else is. A null
    ``lang`` is filled with the prediction. Duplicate rows are treated identically.
    """
    docs = conform_to_schema(docs, DOCUMENTS_SCHEMA)
    filtered_df = filter_by_language_score(
        docs, fit_language_model(docs.filter(f"NOT {IS_HOLDOUT}"))
    )
    return filtered_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENTS_SCHEMA
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that this reduces to whitespace.

    ``n_chars`` is recomputed for modified documents. All others, including null and empty texts, are unchanged.
    """
    deduped_df = remove_repeated_runs(conform_to_schema(docs, DOCUMENTS_SCHEMA)).filter(
        r"removed_lines = 0 OR text RLIKE r'\S'"
    )
    return deduped_df.withColumn(
        "n_chars", expr("if(removed_lines = 0, n_chars, length(text))")
    ).select(*DOCUMENTS_SCHEMA)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, the one with the smallest id. Texts without words form a single cluster."""
    return drop_near_duplicates(conform_to_schema(docs, DOCUMENTS_SCHEMA))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the default source weights. Null counts as its own source."""
    sized_df = with_size_and_quality(conform_to_schema(docs, DOCUMENTS_SCHEMA))
    return apply_mix_plan(
        plan_mix(sized_df, cyclic_weights(SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS)
    ).select(*DOCUMENTS_SCHEMA)


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a batch position to every token of every row, including duplicates. A null text is just the end token."""
    return plan_batches(
        docs.select("doc_id", Vocabulary(spark).token_count("text").alias("n_tokens"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory, checkpointing each result to Parquet."""
    docs = read_documents(spark, sf_dir)
    checkpoint = Checkpoint()
    for _, stage in STAGES:
        docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs
