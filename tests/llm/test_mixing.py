import random
from collections import defaultdict

import numpy as np
import pytest

from cytotally.llm.jobs import mix_sources
from cytotally.llm.mixing import (
    with_size_and_quality,
    apply_mix_plan,
    plan_mix,
    cyclic_weights,
)
from cytotally.sources.local import create_local_df
from tests.llm.support import (
    collect_dicts,
    documents,
    keeps_clashing_columns,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    split_words,
    write_documents,
)

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, size long, quality double"


def brute_force_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_sources_meet_targets_after_budget_redistribution(spark, tmp_path):
    rng = random.Random(2)
    sources = ["hot"] * 12 + [
        "",
        "B",
        "a",
        "a",
        "a",
        "Ａ",
        "Ａ",
        "\U0001f9ea",
        None,
        None,
    ]
    rows = [
        {
            "doc_id": n,
            "source": rng.choice(sources),
            "text": generate_text(n, rng.randint(0, 60)),
        }
        for n in range(1500)
    ]
    rows.append({"doc_id": -1, "source": "silent", "text": None})
    by_source = defaultdict(list)
    for row in collect_dicts(mix_sources(spark, write_documents(tmp_path, rows))):
        assert row["size"] == len(split_words(rows[row["doc_id"]]["text"]))
        by_source[row["source"]].append(row)

    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    assert sum(map(len, by_source.values())) == len(rows)
    for source, target in brute_force_targets(sizes).items():
        source_rows, epochs = by_source[source], target // max(sizes[source], 1)
        assert all(
            row["target"] == pytest.approx(target)
            and row["source_size"] == sizes[source]
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 30
        assert all(epochs <= row["copies"] <= min(epochs + 1, 2) for row in source_rows)


def test_first_draw_probability_is_proportional_to_quality(spark):
    rows = [
        (3 * n + tier, f"s{n}", 10, quality)
        for n in range(2000)
        for tier, quality in enumerate((1.0, 3.0, 6.0))
    ]
    docs = create_local_df(spark, rows, SIZED_DOCUMENT_SCHEMA)

    def sample_doc_ids(docs):
        plan = plan_mix(docs, cyclic_weights([1]), budget_share=1 / 3)
        return sorted(row["doc_id"] for row in apply_mix_plan(plan).collect())

    ids = sample_doc_ids(docs)
    assert len(ids) == 2000 and ids == sample_doc_ids(docs.repartition(7))
    assert np.bincount(np.array(ids) % 3) / 2000 == pytest.approx(
        [0.1, 0.3, 0.6], abs=0.035
    )


def test_invalid_weights_and_sizes(spark):
    rows = [
        (n, "a", 10, quality)
        for n, quality in enumerate([None, float("nan"), -1.0, 0.0, 0.01, float("inf")])
    ]
    rows += [(6, "unweighted", 20, 1.0), (7, "a", None, 1.0), (8, "a", -4, 1.0)]
    weights = create_local_df(spark, [("a", 1.0)], "source string, weight double")
    plan = plan_mix(
        create_local_df(spark, rows, SIZED_DOCUMENT_SCHEMA),
        lambda sources: weights,
        budget_share=0.25,
    )
    assert sorted(plan.filter("taken != 0").select("doc_id", "taken").collect()) == [
        (4, 10),
        (5, 10),
    ]


def test_edge_case_documents_appear_once_per_epoch(spark):
    docs = with_size_and_quality(
        with_clashing_columns(documents(spark, make_edge_case_documents()))
    )
    rows = collect_dicts(
        apply_mix_plan(plan_mix(docs, cyclic_weights([1]), budget_share=5))
    )
    expected = [
        (row["doc_id"], len(split_words(row["text"])), epoch)
        for row in make_edge_case_documents()
        for epoch in (0, 1)
    ]
    assert sorted(
        ((row["doc_id"], row["size"], row["epoch"]) for row in rows), key=repr
    ) == sorted(expected, key=repr)
    assert keeps_clashing_columns(rows)


def test_empty_input(spark):
    assert (
        plan_mix(
            create_local_df(spark, [], SIZED_DOCUMENT_SCHEMA), cyclic_weights([1])
        ).collect()
        == []
    )
