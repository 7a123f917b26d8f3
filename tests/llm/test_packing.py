import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cytotally.llm.packing import fill_batches, find_optimal_bucket_bounds, plan_batches
from cytotally.sources.local import create_local_df
from tests.llm.support import (
    collect_dicts,
    documents,
    make_documents,
    generate_text,
    with_clashing_columns,
)

TOKEN_COUNT_SCHEMA = "doc_id long, n_tokens long"


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_bucket_bounds_minimize_padding(histogram, num_buckets):
    lengths = sorted(histogram)

    def total_padded_length(bounds):
        return sum(
            count * min(bound for bound in bounds if bound >= length)
            for length, count in histogram.items()
        )

    actual = find_optimal_bucket_bounds(
        np.array(lengths),
        np.array([histogram[length] for length in lengths]),
        num_buckets,
    )
    candidates = (
        (*inner_bounds, lengths[-1])
        for size in range(num_buckets)
        for inner_bounds in combinations(lengths[:-1], size)
    )
    assert len(actual) <= num_buckets and total_padded_length(actual) == min(
        map(total_padded_length, candidates)
    )


def test_every_token_is_assigned_exactly_once_within_budget(spark):
    rng = random.Random(1)
    rows = [(doc_id, rng.choice([7, rng.randint(1, 150)])) for doc_id in range(900)]
    rows += [
        (900, 20_000),
        (901, 64),
        (901, 64),
        (901, 5),
        (None, 9),
        (902, 0),
        (903, None),
        (904, -1),
    ]
    docs = with_clashing_columns(create_local_df(spark, rows, TOKEN_COUNT_SCHEMA))
    plan = collect_dicts(
        plan_batches(docs, max_length=64, num_buckets=5, token_budget=256)
    )

    assigned_tokens = Counter(
        (row["doc_id"], row["first_token"] + offset)
        for row in plan
        for offset in range(row["length"])
    )
    assert assigned_tokens == Counter(
        (doc_id, token) for doc_id, n_tokens in rows for token in range(n_tokens or 0)
    )
    bounds = find_optimal_bucket_bounds(
        *np.unique([row["length"] for row in plan], return_counts=True), 5
    )
    batches = defaultdict(list)
    for row in plan:
        assert (
            row["padded_length"]
            == bounds[row["bucket"]]
            == min(b for b in bounds if b >= row["length"])
        )
        batches[row["batch"], row["padded_length"]].append(row["slot"])
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    unused_slots = [
        256 // padded_length - len(slots)
        for (_, padded_length), slots in batches.items()
    ]
    assert min(unused_slots) == 0 and np.count_nonzero(unused_slots) <= 5

    repartitioned_plan = collect_dicts(
        plan_batches(
            docs.repartition(5), max_length=64, num_buckets=5, token_budget=256
        )
    )
    assert sorted(repartitioned_plan, key=repr) == sorted(plan, key=repr)


def test_batches_contain_padded_token_ids(spark, vocabulary):
    docs = documents(
        spark,
        make_documents(
            [None, "", generate_text(1, 3), generate_text(2, 9), generate_text(3, 30)]
        ),
    )
    tokens = docs.withColumns(
        {
            "ids": vocabulary.token_ids("text"),
            "n_tokens": vocabulary.token_count("text"),
        }
    )
    batches = collect_dicts(
        fill_batches(plan_batches(tokens, 16, 2, 32), tokens, pad_id=-1)
    )
    rows = [
        (ids, length)
        for batch in batches
        for ids, length in zip(batch["input_ids"], batch["lengths"])
    ]
    expected_chunks = [
        row["ids"][start : start + 16]
        for row in collect_dicts(tokens)
        for start in range(0, row["n_tokens"], 16)
    ]
    assert sorted(ids[:length] for ids, length in rows) == sorted(expected_chunks)
    assert all(set(ids[length:]) <= {-1} for ids, length in rows)
    assert all(len(set(map(len, batch["input_ids"]))) == 1 for batch in batches)


def test_empty_input_and_insufficient_token_budget(spark):
    assert plan_batches(create_local_df(spark, [], TOKEN_COUNT_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="room"):
        plan_batches(
            create_local_df(spark, [], TOKEN_COUNT_SCHEMA),
            max_length=10,
            token_budget=9,
        )
