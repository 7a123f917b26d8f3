import math
import random

import numpy as np
import pytest

from cytotally.functions.arithmetic import basis_points, round_half_even, rounded_mean
from cytotally.sources.local import create_local_df
from tests.support import brute_force
from tests.support.compare import collect_tuples


def test_basis_points_round_half_away_from_zero_at_any_magnitude(spark):
    rng = random.Random(0)
    pairs = [
        (count, total) for count in range(-2000, 2000) for total in (20_000, -20_000)
    ]
    pairs += [
        (rng.randrange(-(2**63), 2**63), rng.randrange(2**40, 2**63))
        for _ in range(500)
    ]
    pairs += [
        (201 * 2**48, 20_000 * 2**48),
        (2**63 - 1, 2**63 - 1),
        (5, 0),
        (0, 0),
        (None, 5),
        (None, None),
    ]
    result_df = create_local_df(spark, pairs, "n long, total long").selectExpr(
        "*", basis_points("n", "total")
    )
    expected = [
        (*pair, (percentage := brute_force.percentage(*pair)) and int(100 * percentage))
        for pair in pairs
    ]
    assert collect_tuples(result_df) == expected


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1] + [0] * 199, 0.01),
        ([-1] + [0] * 199, -0.01),
        ([2, None, 3], 2.5),
        ([None], None),
        ([2**52] * 4096, 2.0**52),
    ],
)
def test_means_round_exactly(spark, values, expected):
    df = create_local_df(spark, [(value,) for value in values], "n long")
    assert df.selectExpr(rounded_mean("n")).first()[0] == expected


def test_round_half_even_matches_numpy(spark):
    midpoints_df = spark.range(5000).selectExpr("(id / 100 + (id + 1) / 100) / 2 AS x")
    values, rounded = zip(
        *collect_tuples(midpoints_df.selectExpr("x", round_half_even("x", 2)))
    )
    assert list(rounded) == np.round(values, 2).tolist()
