"""Pure-Python reference implementations that follow the definitions directly and are not optimised."""

import math
import re
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

from cytotally.cohort import STUDY_COHORT
from cytotally.schema import (
    INTEGER_COLUMNS,
    POPULATIONS,
    SUBJECT_ATTRIBUTES,
    TRIAL_COLUMNS,
)
from tests.support.datasets import read_rows


def group_rows(rows, *columns) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def percentage(count, total) -> Fraction | None:
    if count is None or not total:
        return None
    basis_points = Fraction(10000 * count, total)
    return Fraction(
        math.floor(abs(basis_points) + Fraction(1, 2))
        * (1 if basis_points >= 0 else -1),
        100,
    )


def with_percentages(sample_rows: list[dict]) -> list[dict]:
    total = sum(row["count"] or 0 for row in sample_rows)
    return [
        {**row, "total": total, "value": percentage(row["count"], total)}
        for row in sample_rows
    ]


def stored_frequencies(data_dir: str) -> list[dict]:
    subjects = {row["subject"]: row for row in read_rows(data_dir, "subjects")}
    counts_by_sample = group_rows(read_rows(data_dir, "counts"), "sample")
    return [
        {**subjects[sample["subject"]], **sample, **row}
        for sample in read_rows(data_dir, "samples")
        if sample["subject"] in subjects
        for row in with_percentages(counts_by_sample[sample["sample"],])
    ]


def sheet_frequencies(rows) -> list[dict]:
    panels = (
        [{**row, "population": name, "count": row[name]} for name in POPULATIONS]
        for row in rows
    )
    return [row for panel in panels for row in with_percentages(panel)]


def filter_study_cohort(rows) -> list[dict]:
    return [
        row
        for row in rows
        if all(row[name] == value for name, value in STUDY_COHORT.items())
    ]


def filter_arm_observations(rows) -> list[dict]:
    """Return responder and non-responder rows with a non-null percentage."""
    return [
        row
        for row in rows
        if row["value"] is not None and row["response"] in ("yes", "no")
    ]


def cohort_observations(data_dir: str) -> list[dict]:
    return filter_arm_observations(filter_study_cohort(stored_frequencies(data_dir)))


def split_by_arm(rows) -> tuple[list, list]:
    return tuple(
        [row["value"] for row in rows if row["response"] == arm]
        for arm in ("yes", "no")
    )


def groups_with_both_arms(rows, *columns) -> dict[tuple, tuple[list, list]]:
    return {
        key: split_by_arm(group)
        for key, group in group_rows(rows, *columns).items()
        if all(split_by_arm(group))
    }


def has_negative_count(row: dict) -> bool:
    return any((row[name] or 0) < 0 for name in POPULATIONS)


def meets_row_rules(row: dict) -> bool:
    has_required_fields = None not in (
        row["project"],
        row["subject"],
        row["sample"],
        row["sample_type"],
    )
    return (
        has_required_fields
        and not has_negative_count(row)
        and row["response"] in ("yes", "no", None)
    )


def filter_loadable_rows(rows: list[dict]) -> list[dict]:
    rows_per_sample = Counter(row["sample"] for row in rows)
    rows_by_subject = group_rows(
        (
            row
            for row in rows
            if meets_row_rules(row) and rows_per_sample[row["sample"]] == 1
        ),
        "subject",
    )
    return [
        row
        for group in rows_by_subject.values()
        if len(group_rows(group, *SUBJECT_ATTRIBUTES)) == 1
        for row in group
    ]


def latest_rows(rows) -> list[dict]:
    sorted_rows = sorted(rows, key=lambda row: (row["exported_at"], row["row_id"]))
    return list(
        {
            row["sample"]: row for row in sorted_rows if row["sample"] is not None
        }.values()
    )


def mean_ranks(values: list) -> dict:
    ranks, num_smaller = {}, 0
    for value, ties in sorted(Counter(values).items()):
        ranks[value], num_smaller = num_smaller + (ties + 1) / 2, num_smaller + ties
    return ranks


def tie_term(values: list) -> int:
    return sum(ties**3 - ties for ties in Counter(values).values())


def normal_p(z: float) -> float:
    p = math.erfc(abs(z) / math.sqrt(2))
    return p if p >= 1e-100 else 0.0


def chi_square_p(statistic: float, dof: int) -> float:
    half = statistic / 2
    powers = [index + dof % 2 / 2 for index in range(dof // 2)]
    series = (
        sum(
            math.exp(power * math.log(half) - half - math.lgamma(power + 1))
            for power in powers
        )
        if half
        else 1
    )
    return min(1.0, series + dof % 2 * math.erfc(math.sqrt(half)))


def u_statistic(responders: list, non_responders: list) -> float:
    return sum((x > y) + (x == y) / 2 for x in responders for y in non_responders)


def u_variance(responders: list, non_responders: list) -> float:
    n = len(responders) + len(non_responders)
    return (
        len(responders)
        * len(non_responders)
        / 12
        * (n + 1 - tie_term(responders + non_responders) / (n * (n - 1)))
    )


@cache
def _count_orderings(u: int, m: int, n: int) -> int:
    """Count the orderings of two tie-free groups of sizes m and n whose U statistic is at most u."""
    if u < 0:
        return 0
    return (
        1
        if not m or not n
        else _count_orderings(u - n, m - 1, n) + _count_orderings(u, m, n - 1)
    )


def rank_test(responders: list, non_responders: list, exact: bool = True) -> tuple:
    """Return the Mann-Whitney U statistic, its two-sided p-value and the method used."""
    m, n = len(responders), len(non_responders)
    if not m or not n or None in responders + non_responders:
        return None, None, "none"
    u = u_statistic(responders, non_responders)
    variance = u_variance(responders, non_responders)
    if exact and min(m, n) <= 8 and not tie_term(responders + non_responders):
        return (
            u,
            min(
                1.0,
                2
                * _count_orderings(int(min(u, m * n - u)), m, n)
                / math.comb(m + n, m),
            ),
            "exact",
        )
    return (
        u,
        (
            normal_p(max(abs(u - m * n / 2) - 0.5, 0) / math.sqrt(variance))
            if variance
            else 1.0
        ),
        "asymptotic",
    )


def comparison_table(frequencies: list[dict]) -> list[tuple]:
    def median(values: list) -> float | None:
        non_null = [float(value) for value in values if value is not None]
        return round(statistics.median(non_null) * 100) / 100 if non_null else None

    table = []
    for (population,), rows in group_rows(
        filter_study_cohort(frequencies), "population"
    ).items():
        u, p, _ = rank_test(*split_by_arm(rows))
        table.append(
            (
                population,
                u,
                p and round(p, 4),
                *map(median, split_by_arm(rows)),
                p is not None and p < 0.05,
            )
        )
    return table


def parse_csv(text: str | None) -> list[list[str]]:
    """Parse CSV text one character at a time. Return no records if the quoting is malformed."""
    text = (text or "").removeprefix("﻿")
    records = []
    fields = []
    field = ""
    state = "start"
    for index, char in enumerate([*text, None]):
        if state == "quoted":
            if char is None:
                return []
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == "\r" and text[index + 1 : index + 2] == "\n":
            continue
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char in ("\n", None):
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        elif char == '"' and state != "plain":
            field = field + ('"' if state == "closed" else "")
            state = "quoted"
        elif char == '"' or state == "closed":
            return []
        else:
            field, state = field + char, "plain"
    return records


def text_record(header: list[str], fields: list[str]) -> dict:
    raw_values = dict(reversed(list(zip(header, fields + [""] * len(header)))))
    null_markers = ("", "NA", "N/A", "NaN", "NULL", "null", "None")
    return {
        name: None if raw_values.get(name, "") in null_markers else raw_values[name]
        for name in TRIAL_COLUMNS
    }


def typed_record(record: dict) -> tuple[dict, list[tuple[str, str]]]:
    """Cast the integer columns. Return the typed record and the (column, value) pairs that failed to cast."""
    typed, cast_errors = dict(record), []
    for name in INTEGER_COLUMNS:
        if record[name] is not None:
            int_match = re.fullmatch(r"(-?[0-9]+)(\.0+)?", record[name])
            typed[name] = (
                int(int_match[1])
                if int_match and -(2**63) <= int(int_match[1]) < 2**63
                else None
            )
            if typed[name] is None:
                cast_errors.append((name, record[name]))
    return typed, cast_errors
