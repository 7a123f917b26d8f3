"""Jobs that run each corpus operator over the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cytotally.functions.expressions import alias_exprs
from cytotally.llm import fingerprints, line_dedup, packing, quality, simhash
from cytotally.llm.corpus import read_documents, read_embeddings, read_labels
from cytotally.llm.graph_search import nearest_neighbours
from cytotally.llm.language import fit_language_model, with_language
from cytotally.llm.mixing import with_size_and_quality, plan_mix, cyclic_weights
from cytotally.llm.neighbour_graph import build_graph
from cytotally.llm.sharding import with_shards
from cytotally.llm.token_store import write_token_store
from cytotally.llm.tokenizing import Vocabulary

# Default mix: weights are assigned to sources round-robin, and the total budget is 1.5 times the corpus size.
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2.0

# Hold out 20% of the documents from training to measure accuracy.
IS_HOLDOUT = "coalesce(crc32(binary(string(doc_id))) % 5 = 0, true)"


def fingerprint_documents(
    spark: SparkSession, data_dir: str, k: int = fingerprints.SKETCH_SIZE
) -> DataFrame:
    """Compute each document's bottom-k sketch and estimate its number of distinct shingles."""
    sketches = read_documents(spark, data_dir).select(
        "doc_id", fingerprints.compute_sketch("text", k).alias("sketch")
    )
    return sketches.withColumn(
        "distinct_shingles", fingerprints.estimate_distinct_shingles("sketch", k)
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write bit-packed token ids, then read them back to return each document's offset, length and checksum."""
    store = write_token_store(
        read_documents(spark, data_dir), Vocabulary(spark, tokenizer_file), output_dir
    )
    summary_cols = alias_exprs(
        n_tokens="octet_length(ids) div 4", ids_crc32="crc32(ids)"
    )
    return store.documents(as_bytes=True).select("doc_id", "start", *summary_cols)


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    max_length: int = packing.MAX_LENGTH,
    num_buckets: int = packing.NUM_BUCKETS,
    token_budget: int = packing.TOKEN_BUDGET,
) -> DataFrame:
    """Plan training batches for all documents' tokens, using length buckets that minimize padding."""
    n_tokens = Vocabulary(spark, tokenizer_file).token_count("text").alias("n_tokens")
    lengths = read_documents(spark, data_dir).select("doc_id", n_tokens)
    return packing.plan_batches(lengths, max_length, num_buckets, token_budget)


def grade_documents(
    spark: SparkSession,
    data_dir: str,
    max_examples: int = quality.MAX_EXAMPLES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Train a toxic/poor/clean classifier on the labels and predict each document's probability of being clean."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = quality.fit_quality_model(
        docs, quality.ratings_from_labels(read_labels(spark, data_dir)), max_examples
    )
    return quality.with_quality(docs, model, quality.CLEAN, min_probability).drop(
        "text"
    )


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    budget_share: float = BUDGET_SHARE,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Compute how many words each document contributes to the default source mix."""
    docs = with_size_and_quality(read_documents(spark, data_dir)).select(
        "doc_id", "source", "size", "quality"
    )
    plan = plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS), budget_share, max_epochs)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def find_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Index all embeddings and find the nearest neighbours by inner product for ids divisible by ``query_every``."""
    embeddings = read_embeddings(spark, data_dir)
    return nearest_neighbours(
        build_graph(embeddings), embeddings.filter(f"vec_id % {query_every} = 0"), k
    )


def shard_documents(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and a slot, so that shards are nearly equal in byte size.

    ``law`` names the balancing strategy. Byte-balanced shards can't grow in place, so ``grown_shard`` is null.
    """
    checksum = alias_exprs(text_crc32="crc32(binary(coalesce(text, '')))")
    docs = read_documents(spark, data_dir).select("doc_id", "text", *checksum)
    return with_shards(docs, num_shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict every document's language from its text."""
    docs = read_documents(spark, data_dir).selectExpr("*", f"{IS_HOLDOUT} AS held_out")
    model = fit_language_model(docs.filter("NOT held_out"))
    return with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def dedup_lines(
    spark: SparkSession, data_dir: str, min_chars: int = line_dedup.MIN_CHARS
) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, returning each text and its removed line ranges."""
    return line_dedup.remove_repeated_runs(
        read_documents(spark, data_dir).select("doc_id", "text"), min_chars
    )
