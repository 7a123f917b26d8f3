import pytest
from pyspark.sql.functions import array, col, lit

from cytotally.llm.fingerprints import (
    sketch_to_hex,
    estimate_containment,
    estimate_distinct_shingles,
    merge_sketches,
    merge_sketch_pair,
    estimate_jaccard,
    compute_sketch,
)
from cytotally.sources.local import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    split_words,
)


def shingles(text):
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def estimate_similarities(spark, pairs, k):
    texts = create_local_df(spark, pairs, "first string, second string")
    sketches = texts.select(
        compute_sketch("first", k).alias("hash"), compute_sketch("second", k).alias("b")
    )
    estimates = (
        estimate_jaccard("hash", "b", k),
        estimate_containment("hash", "b", k),
        estimate_distinct_shingles("hash", k),
    )
    return [tuple(row) for row in sketches.select(*estimates).collect()]


def brute_force_similarity(first, second):
    a, b = shingles(first), shingles(second)
    return (
        len(a & b) / len(a | b) if a | b else 1.0,
        len(a & b) / len(a) if a else 1.0,
        len(a),
    )


def test_estimates_are_exact_for_texts_that_fit_the_sketch(spark):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        generate_text(1, 60),
        generate_text(1, 40),
        generate_text(1, 40).upper().replace(" ", "\t\n"),
        "a a a a a a a a",
    ]
    pairs = [(first, second) for first in texts for second in texts]
    assert estimate_similarities(spark, pairs, 128) == [
        brute_force_similarity(*pair) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_long_texts(spark):
    long_text = generate_text(1, 200_000)
    pairs = [
        (long_text, long_text),
        (long_text[: len(long_text) // 2], long_text),
        (long_text, long_text[: len(long_text) // 3] + generate_text(2, 50_000)),
    ]
    for actual, pair in zip(estimate_similarities(spark, pairs, 1024), pairs):
        assert actual == pytest.approx(brute_force_similarity(*pair), rel=0.12)


def test_containment_is_null_when_sketches_are_inconclusive(spark):
    [(_, containment, _)] = estimate_similarities(
        spark, [("a few words", generate_text(1, 100_000))], 16
    )
    assert containment is None


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(3, 3000).split()
    chunks = [
        (0, " ".join(words[start : start + 1004])) for start in (0, 1000, 2000, 2000)
    ] + [(0, None), (None, "")]
    chunk_sketches = create_local_df(spark, chunks, "key int, text string").select(
        "key", compute_sketch("text").alias("hash")
    )
    texts = tuple(map(" ".join, (words, words[:1504], words[1500:])))
    halves = create_local_df(spark, [texts], "whole string, a string, b string")
    halves = halves.select(
        *(compute_sketch(name).alias(name) for name in halves.columns)
    )
    full_sketch, merged_sketch = halves.select(
        "whole", merge_sketch_pair("a", "b")
    ).first()
    assert len(full_sketch) == 128 and merged_sketch == full_sketch
    assert dict(merge_sketches(chunk_sketches, ["key"], "hash").collect()) == {
        0: full_sketch,
        None: [],
    }


def test_fingerprints_match_iff_words_match(spark):
    docs = (
        with_clashing_columns(documents(spark, make_edge_case_documents()))
        .repartition(3)
        .withColumn("sketch", compute_sketch("text"))
    )
    rows = collect_dicts(
        docs.select("text", sketch_to_hex("sketch").alias("fingerprint"))
    )
    pairs = {(tuple(split_words(row["text"])), row["fingerprint"]) for row in rows}
    assert len(rows) == len(make_edge_case_documents())
    assert (
        len(pairs)
        == len({words for words, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )


def test_empty_input_and_null_sketches(spark):
    assert documents(spark, []).select(compute_sketch("text")).collect() == []
    nulls = spark.range(1).select(
        lit(None).cast("array<bigint>").alias("a"), array(col("id")).alias("b")
    )
    assert (
        nulls.select(
            estimate_jaccard("a", "b"),
            estimate_containment("b", "a"),
            estimate_distinct_shingles("a"),
        ).first()
        == (None,) * 3
    )
