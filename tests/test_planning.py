"""Disaster periods of counties, repeated work and yearly cost risk on small made-up tables."""

import numpy as np
import pytest

from reliefcost.plans.planning import cost_risk


def _distribution(counts: list[int], costs: list[int]) -> np.ndarray:
    """Exact chances of every total 0, 1, 2, ...: the mean of the costs' convolution powers."""
    one = np.bincount(costs) / len(costs)
    size = max(counts) * max(costs) + 1
    total = np.zeros(size)
    for n in counts:
        power = np.ones(1)
        for _ in range(n):
            power = np.convolve(power, one)
        total[: len(power)] += power / len(counts)
    return total


@pytest.mark.parametrize("piece_size", [100_000, 7])
def test_simulated_years_follow_the_exact_distribution(spark, piece_size):
    rng = np.random.default_rng(5)
    rows, expected = [], {}
    for state, counts in {"AA": [1, 0, 0, 0, 0, 0], "BB": [3, 0, 9, 1, 4, 2], "CC": [30, 2, 11, 0, 25, 8]}.items():
        costs = [int(c) for c in rng.integers(0, 50, sum(counts)) ** 2 // 10]
        years = np.repeat(np.arange(2001, 2007), counts)
        rows += [(len(rows) + i, state, int(y), float(c)) for i, (y, c) in enumerate(zip(years, costs))]
        expected[state] = (counts, costs)
    got = cost_risk(spark.createDataFrame(rows, "disasterNumber long, state string, year int, cost double"), piece_size=piece_size).collect()
    assert {r["state"] for r in got} == set(expected)
    for r in got:
        counts, costs = expected[r["state"]]
        below = np.cumsum(_distribution(counts, costs))
        assert r["disasters"] == len(costs)
        assert r["mean_total"] == pytest.approx(sum(costs) / 6)
        for name, q, error in (("p50", 0.5, 0.01), ("p90", 0.9, 0.01), ("p99", 0.99, 0.002)):
            at = int(r[name])
            assert at == r[name]
            assert below[at] >= q - error
            assert (below[at - 1] if at else 0) <= q + error


def test_no_disasters_no_states(spark):
    assert cost_risk(spark.createDataFrame([], "disasterNumber long, state string, year int, cost double")).count() == 0
