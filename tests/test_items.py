"""Nearest items, agreement of judgements and pairs of sites, against plain versions of the same."""

from __future__ import annotations

import numpy as np
import pytest

from spark_tabular.operators import neighbors
from spark_tabular.plans import item_jobs, sequence_jobs, sequence_sql
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("blocks", [4096, 7])
def test_nearest_equals_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(neighbors, "BLOCK", blocks)
    monkeypatch.setattr(neighbors, "QUERIES", 50)
    random = np.random.default_rng(4)
    # Made-up points: tight groups, one point many times over, a grid with ties, and a few far away.
    groups = [random.normal(c, .1, (40, 3)) for c in random.normal(0, 5, (12, 3))]
    points = np.vstack([*groups, np.ones((60, 3)), np.stack(np.meshgrid(*[range(4)] * 3), -1).reshape(-1, 3), random.normal(0, 100, (5, 3))])
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<double>")
    gaps = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    for r in neighbors.nearest(table, table, 9).collect():
        order = np.lexsort((np.arange(len(points)), gaps[r.id]))[:9]
        assert [n.id for n in r.near] == order.tolist() and np.allclose([n.distance for n in r.near], gaps[r.id][order])


def test_few_or_no_members(spark):
    table = spark.createDataFrame([(1, [0., 0.]), (2, [3., 4.])], "id long, vector array<double>")
    assert {r.id: [tuple(n) for n in r.near] for r in neighbors.nearest(table, table, 5).collect()} == {1: [(0, 1), (5, 2)], 2: [(0, 2), (5, 1)]}
    assert [r.near for r in neighbors.nearest(table, table.limit(0), 5).collect()] == [[], []]


def test_similar_items_match_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        want = duck(folder).execute(item_jobs.SIMILAR_ITEMS_SQL).fetchall()
        got = item_jobs.run_similar_items(spark, folder)
        assert_same_rows(got, want, ["item_id", "rank", "neighbour_id", "distance"], ["item_id", "rank"], tol=1e-9)


def test_far_points_are_never_compared(spark, monkeypatch):
    seen, search = [], neighbors._search

    def counting(visits, members, k):
        seen.append(visits.join(members, ["cell", "part"]).count())
        return search(visits, members, k)

    monkeypatch.setattr(neighbors, "_search", counting)
    monkeypatch.setattr(neighbors, "CELL", 20)
    random = np.random.default_rng(6)
    points = np.vstack([random.normal(c, .2, (100, 16)) for c in random.normal(0, 5, (20, 16))])
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<double>")
    assert neighbors.nearest(table, table, 9).count() == len(points) and sum(seen) < len(points) ** 2 / 10


def test_large_cells_move_each_query_less_often(spark, monkeypatch):
    moved, search = [], neighbors._search

    def counting(visits, members, k):
        moved.append(visits.count())
        return search(visits, members, k)

    monkeypatch.setattr(neighbors, "_search", counting)
    monkeypatch.setattr(neighbors, "CELL", 20)
    # Made-up points without groups: nearly all cells may hold a neighbour.
    points = np.random.default_rng(7).normal(0, 1, (600, 64))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<double>")
    small = {r.id: r.near for r in neighbors.nearest(table, table, 5).collect()}
    many, moved[:] = sum(moved), []
    assert {r.id: r.near for r in neighbors.nearest(table, table, 5, cell=300).collect()} == small
    assert sum(moved) < many / 2


def test_agreement_and_site_pairs_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(item_jobs.run_item_judgement_agreement(spark, folder), duck(folder).execute(item_jobs.ITEM_JUDGEMENT_AGREEMENT_SQL).fetchall(),
                         ["item_id", "n_judgements", "n_scored", "n_agree", "agree_share"], ["item_id"])
        keys = ["site_1", "letter_1", "site_2", "letter_2"]
        assert_same_rows(sequence_jobs.run_site_pair_activity(spark, folder), duck(folder).execute(sequence_sql.SITE_PAIR_ACTIVITY_SQL).fetchall(),
                         [*keys, "n_lines", "n_active", "active_share", "lift"], keys)
