"""Export analyses against plain Python over the same lines."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import pytest

from tradewind.plans import conformed, export_structure


@pytest.fixture(scope="module")
def typed(spark, sf_mid):
    lines, areas = conformed.read_conformed(spark, sf_mid)
    return lines.checkpoint(), areas


def test_density_equals_plain_sums(spark, typed, tmp_path):
    path = str(tmp_path / "proximity")
    got = {(r.area_id, r.category): r.density for r in export_structure.export_diversification_options(*typed, path).collect()}
    exports = conformed.competitive_exports(*typed).collect()
    held = defaultdict(set)
    for r in exports:
        if r.competitive:
            held[r.category].add(r.area_id)
    areas, categories = {r.area_id for r in exports}, {r.category for r in exports}

    def proximity(c, d):
        return len(held[c] & held[d]) / max(len(held[c]), len(held[d]), 1)

    near = {c: {d: proximity(c, d) for d in categories if d != c} for c in categories}
    assert got.keys() == {(a, c) for a in areas for c in categories if a not in held[c]}
    for (a, c), density in got.items():
        every = sum(near[c].values())
        want = sum(v for d, v in near[c].items() if a in held[d]) / every if every else 0
        assert density == pytest.approx(want) and 0 <= density <= 1 + 1e-9
    written = {(r.category, r.other): r.proximity for r in spark.read.parquet(path).collect()}
    assert written == pytest.approx({(c, d): v for c in near for d, v in near[c].items() if v})


def test_runs_equal_the_best_of_all_divisions():
    draw = random.Random(6)
    series = [[1.0], [2.0, 2.0], [0.1] * 7, [1, 1, 5, 5, 1, 1]]
    series += [[draw.gauss(3 * (i // 4 % 2), 0.5) for i in range(n)] for n in range(2, 11)]
    for values in series:
        n = len(values)
        steps = [(b - a) ** 2 for a, b in itertools.pairwise(values)]
        per_run = math.log(n) * sum(steps) / len(steps) if steps else 0
        options = []
        for cuts in itertools.product([False, True], repeat=n - 1):
            ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [n]
            runs = [values[a:b] for a, b in zip([0, *ends], ends, strict=False)]
            cost = sum(sum((v - sum(r) / len(r)) ** 2 for v in r) + per_run for r in runs)
            options.append((round(cost, 9), len(runs), [-len(r) for r in runs]))
        assert export_structure.cheapest_runs(values) == [-x for x in min(options)[2]]


def test_levels_cover_every_total(typed):
    totals = {(r.area_id, r.year): r.total for r in conformed.yearly_exports(*typed).collect()}
    rows = export_structure.export_level_shifts(*typed).collect()
    for r in rows:
        own = [math.log(v) for (a, y), v in totals.items() if a == r.area_id and r.from_year <= y <= r.to_year]
        assert len(own) == r.years and r.level == pytest.approx(math.exp(sum(own) / len(own)))
    assert sum(r.years for r in rows) == len(totals)
