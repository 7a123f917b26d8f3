import random
from collections import defaultdict
from itertools import takewhile

import pytest

from cytotally.llm.line_dedup import remove_repeated_runs
from cytotally.llm.suffix_array import build_suffix_array
from cytotally.sources.local import create_local_df
from tests.llm.support import (
    collect_dicts,
    documents,
    keeps_clashing_columns,
    make_documents,
    make_edge_case_documents,
    with_clashing_columns,
)


def common_prefix(first, second):
    return sum(
        1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(first, second))
    )


def brute_force_dedup(texts, min_chars):
    """Remove repeated runs of lines by comparing each suffix with every earlier one that has the same first line."""
    seen_suffixes = defaultdict(list)
    for text in texts:
        lines, removed = text.split("\n"), set()
        for start, line in enumerate(lines):
            match_length = max(
                (
                    common_prefix(lines[start:], suffix)
                    for suffix in seen_suffixes[line]
                ),
                default=0,
            )
            if (
                sum(len(line) + 1 for line in lines[start : start + match_length])
                >= min_chars
            ):
                removed.update(range(start, start + match_length))
            seen_suffixes[line].append(lines[start:])
        yield "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), sorted(removed)


def test_suffix_array_is_sorted_with_correct_lcp(spark):
    rng = random.Random(5)
    sequences = [
        [rng.choice([0, 1, 2**40]) for _ in range(rng.randint(1, 12))]
        for _ in range(900)
    ]
    sequences += [[7] * 27, [7] * 20 + [8], [0, 1] * 11, [0, 1] * 11]
    actual = collect_dicts(
        build_suffix_array(
            create_local_df(
                spark, list(enumerate(sequences)), "sequence long, symbols array<long>"
            )
        )
    )
    actual.sort(key=lambda row: row["rank"])
    suffixes = [sequences[row["sequence"]][row["offset"] :] for row in actual]
    assert [row["rank"] for row in actual] == list(range(sum(map(len, sequences))))
    assert suffixes == sorted(
        symbols[start:] for symbols in sequences for start in range(len(symbols))
    )
    assert [row["lcp"] for row in actual] == list(
        map(common_prefix, [[], *suffixes], suffixes)
    )


@pytest.mark.parametrize("min_chars", [1, 17])
def test_deletions_match_brute_force(spark, min_chars):
    rng = random.Random(min_chars)
    line_pool = [
        "",
        "a",
        "b",
        "cc",
        "dd\r",
        "éé ",
        "seven..",
        "a longer line",
        "a line that is long enough alone",
    ]
    texts = [
        "\n".join(
            rng.choice(line_pool) if rng.random() < 0.9 else f"{rng.random()}"
            for _ in range(rng.randint(1, 14))
        )
        for _ in range(150)
    ]
    texts += [texts[3]] * 80 + ["\n".join(["again"] * 14), "\n" * 9]
    rows = sorted(
        collect_dicts(
            remove_repeated_runs(documents(spark, make_documents(texts)), min_chars)
        ),
        key=lambda r: r["doc_id"],
    )
    for row, (text, removed) in zip(
        rows, brute_force_dedup(texts, min_chars), strict=True
    ):
        runs = [(run["first_line"], run["end_line"]) for run in row["removed_runs"]]
        assert (row["text"], row["removed_lines"]) == (text, len(removed))
        assert [line for run in runs for line in range(*run)] == removed
        assert all(end not in removed for _, end in runs)


def test_edge_case_documents(spark):
    long_text = "\n".join(f"line number {i} of very many" for i in range(60_000))
    rows = [*make_edge_case_documents(), {"doc_id": 300, "text": long_text}]
    rows += [{"doc_id": 1, "text": "a row that is in the table twice"}] * 2
    rows.append(
        {"doc_id": None, "text": "mine\nline number 59999 of very many\nmine too"}
    )
    result = remove_repeated_runs(with_clashing_columns(documents(spark, rows)))
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()

    actual = collect_dicts(result)
    expected = [
        (row["doc_id"], "" if row["doc_id"] == 202 else row["text"])
        for row in rows[:-1]
    ]
    expected.append((None, "mine\nmine too"))
    assert sorted(((row["doc_id"], row["text"]) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert keeps_clashing_columns(actual)


def test_empty_input(spark):
    assert remove_repeated_runs(documents(spark, [])).collect() == []
