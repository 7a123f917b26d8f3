"""Near-duplicate document detection with SimHash (Charikar, 2002).

Documents share an edge if their fingerprints are within a small Hamming distance; groups are the connected components.
Fingerprints are deduplicated and indexed into buckets. Each then probes the buckets planned by ``pigeonhole`` and is
verified against the candidates there. No edges are missed, and none are collected to the driver.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from cytotally.functions.expressions import join_exprs, alias_exprs
from cytotally.llm.batches import (
    flatten_lists,
    list_sizes,
    sizes_to_offsets,
    apply_text_kernel,
    concat_ranges,
    slice_by_weight,
)
from cytotally.llm.checkpoints import checkpoint_dataframe
from cytotally.llm.components import connected_components, reduce_to_star_edges
from cytotally.llm.corpus import DOCUMENT_KEY, with_document_key, unnest_row
from cytotally.llm.pigeonhole import BITS, ProbePlan, unpack_bits, plan_probes
from cytotally.operators.keys import join_summary, get_latest_per_key

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Buckets with more codes than this are split into tiles, and each pair of tiles is verified in a separate task.
TILE_CODES = 1024

_HASH_SEED = 42
_SHINGLES_AT_ONCE = 2**15
_CANDIDATES_AT_ONCE = 2**20


def simhash(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the full text's fingerprint as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts. Text
    with fewer than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return apply_text_kernel(compute_fingerprints, text_col, "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Texts without words are matched like any others. Duplicate rows are preserved, and a group whose ids are
    all null has a null ``component_id``. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = checkpoint_dataframe(
        docs.select(
            *alias_exprs(doc_id="bigint(doc_id)"),
            simhash("text", shingle_words).alias("code"),
        )
    )
    groups = join_summary(
        fingerprints,
        _find_group_representatives(fingerprints, "doc_id", max_distance),
        ["code"],
    )
    return groups.selectExpr("doc_id", "code AS fingerprint", "first AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each near-duplicate group, preserving all columns."""
    keyed_df = with_document_key(docs)
    fingerprints = checkpoint_dataframe(
        keyed_df.select(*DOCUMENT_KEY, simhash("row.text", shingle_words).alias("code"))
    )
    representatives = _find_group_representatives(
        fingerprints, f"struct({join_exprs(DOCUMENT_KEY)})", max_distance
    ).filter("own = first")
    deduplicated_df = get_latest_per_key(
        keyed_df, DOCUMENT_KEY, ["xxhash64(to_json(row))"]
    )
    return unnest_row(
        deduplicated_df.join(
            representatives.select("first.*"), list(DOCUMENT_KEY), "left_semi"
        )
    )


def find_hamming_edges(
    codes: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    tile_codes: int = TILE_CODES,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all distinct ``code`` pairs within ``max_distance``."""
    generate_entries = partial(
        _generate_bucket_entries, plan=plan_probes(codes, max_distance, num_partitions)
    )
    bucket_entries = checkpoint_dataframe(
        codes.select("code").mapInArrow(
            generate_entries, "bucket long, probing boolean, code long"
        )
    )
    skewed_buckets = (
        bucket_entries.groupBy("bucket", "probing")
        .agg(*alias_exprs(tiles=f"ceil(count(*) / {tile_codes})"))
        .filter("tiles > 1")
    )
    tiles = (
        bucket_entries.join(
            checkpoint_dataframe(skewed_buckets), ["bucket", "probing"], "left"
        )
        .groupBy(
            "bucket",
            "probing",
            *alias_exprs(tile="pmod(xxhash64(code), coalesce(tiles, 1))"),
        )
        .agg(*alias_exprs(codes="collect_list(code)"))
    )
    probes = tiles.filter("probing").selectExpr(
        "bucket", "tile AS probe_tile", "codes AS probes"
    )
    tile_pairs = probes.join(tiles.filter("NOT probing"), "bucket").filter(
        "array_min(probes) < array_max(codes)"
    )
    repartitioned_df = tile_pairs.repartition("bucket", "probe_tile", "tile").select(
        "probes", "codes"
    )
    return repartitioned_df.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a long, b long"
    )


def _find_group_representatives(
    fingerprints: DataFrame, id_expr: str, max_distance: int
) -> DataFrame:
    """Return each distinct ``code`` with its minimum id (``own``) and the minimum id in its group (``first``)."""
    codes = checkpoint_dataframe(
        fingerprints.groupBy("code").agg(*alias_exprs(own=f"min({id_expr})"))
    )
    labels = connected_components(
        find_hamming_edges(codes, max_distance)
    ).withColumnRenamed("node", "code")
    labelled_codes = checkpoint_dataframe(codes.join(labels, "code"))
    representatives = join_summary(
        labelled_codes,
        labelled_codes.groupBy("label").agg(*alias_exprs(first="min(own)")),
        ["label"],
    )
    all_codes = codes.join(representatives.select("code", "first"), "code", "left")
    return all_codes.selectExpr("code", "own", "coalesce(first, own) AS first")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, shift, None)
                for shift in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_votes = np.zeros(BITS, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), "<u8")):
        bit_votes += 2 * unpack_bits(chunk).sum(axis=0, dtype=np.uint16).astype(
            np.int64
        ) - len(chunk)
    return int.from_bytes(
        np.packbits(bit_votes > 0, bitorder="little"), "little", signed=True
    )


def _generate_bucket_entries(
    batches: Iterator[pa.RecordBatch], plan: ProbePlan
) -> Iterator[pa.RecordBatch]:
    """Emit each code once per bucket it is indexed in and once per bucket it probes."""
    for batch in batches:
        codes = batch["code"].to_numpy()
        bits = unpack_bits(codes)
        for buckets in plan.buckets(bits):
            yield pa.record_batch(
                {
                    "bucket": buckets,
                    "probing": pa.repeat(False, len(codes)),
                    "code": codes,
                }
            )
        for buckets, rows in plan.probes(bits):
            yield pa.record_batch(
                {
                    "bucket": buckets,
                    "probing": pa.repeat(True, len(rows)),
                    "code": codes[rows],
                }
            )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Filter candidate pairs by Hamming distance. Both endpoints find each edge, so only the smaller one emits it."""
    for batch in batches:
        probes = flatten_lists(batch["probes"])
        codes = flatten_lists(batch["codes"])
        num_codes = list_sizes(batch["codes"])
        rows = np.repeat(np.arange(len(batch)), list_sizes(batch["probes"]))
        starts = sizes_to_offsets(num_codes)[rows]
        sizes = num_codes[rows]
        for chunk in slice_by_weight(sizes, _CANDIDATES_AT_ONCE):
            src = np.repeat(probes[chunk], sizes[chunk])
            dst = codes[concat_ranges(starts[chunk], sizes[chunk])]
            is_match = (src < dst) & (
                np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
            )
            yield pa.record_batch(
                list(reduce_to_star_edges(src[is_match], dst[is_match])), ["a", "b"]
            )
