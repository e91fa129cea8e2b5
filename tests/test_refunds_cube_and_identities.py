import datetime as dt

import numpy as np
import pytest

from shoplens.operators import diagnostics
from shoplens.operators.cube import DASHBOARD_CUBE_SQL
from shoplens.operators.identities import customer_identities
from shoplens.plans import dashboard
from shoplens.plans.metrics import run_customer_identities
from shoplens.sources.ingest import load_table

from .sql_check import assert_matches_sql


def test_cube_matches_sql(spark, odd_dir, tmp_path):
    assert_matches_sql(dashboard.run_dashboard_cube(spark, odd_dir, str(tmp_path)), DASHBOARD_CUBE_SQL, odd_dir)


@pytest.mark.parametrize("flt", [
    {}, {"start": dt.date(2024, 2, 1), "end": dt.date(2024, 8, 31), "channels": ["Email", "Organic"], "segments": ["High Value", "Low Value"]},
    {"return_start": dt.date(2024, 5, 1), "return_end": dt.date(2024, 5, 31), "sales_channels": ["Online"]}, {"channels": []},
])
def test_reports_from_the_cube_equal_those_from_the_fact(spark, small_dir, tmp_path, flt):
    dashboard.run_dashboard_cube(spark, small_dir, str(tmp_path))
    for name, found in dashboard.reports_from_cube(spark, str(tmp_path), **flt).items():
        expected = getattr(dashboard, f"run_{name}")(spark, small_dir, **flt)
        assert found.columns == expected.columns
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect())), name


def plain_identities(rows, max_ids):
    """Union-find over accounts and emails."""
    ids = {i for i, _ in rows if i is not None}
    owners, root = {}, {i: i for i in ids}
    for i, email in rows:
        if i is not None and email is not None:
            owners.setdefault(email.strip().lower(), set()).add(i)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for found in owners.values():
        if len(found) <= max_ids:
            for i in found:
                a, b = sorted((find(i), find(min(found))))
                root[b] = a
    people = {i: find(i) for i in ids}
    sizes = list(people.values())
    return sorted((i, p, sizes.count(p)) for i, p in people.items())


def test_identities_match_union_find(spark, odd_dir):
    customers = load_table(spark, odd_dir, "customers")
    expected = plain_identities([(r.customer_id, r.email) for r in customers.collect()], 20)
    assert sorted(map(tuple, run_customer_identities(spark, odd_dir).collect())) == expected
    # Made up: a long chain in random order, a shared mailbox, case and outer space, an account without an email.
    order = np.random.default_rng(1).permutation(300)
    rows = [(f"c{order[i]:03}", f"mail{j}@x") for i in range(300) for j in (i, i + 1)] + [(f"s{i}", "hub@x") for i in range(5)]
    rows += [("t1", " Ä@x"), ("t2", "ä@X "), ("t2", None), ("u", None), ("t1", " Ä@x")]
    found = customer_identities(spark.createDataFrame(rows, "customer_id string, email string"), max_ids=4)
    assert sorted(map(tuple, found.collect())) == plain_identities(rows, 4)


def test_small_cells_do_not_lead_the_hotspots(spark):
    """Made-up cells around 10%, one truly hot and one with a single returned purchase."""
    rows = [("a", str(i), 1000, 100 + 40 * (i % 3 - 1)) for i in range(12)] + [("b", "hot", 2000, 800), ("c", "one", 1, 1)]
    total = sum(r[3] for r in rows) / sum(r[2] for r in rows)
    frame = spark.createDataFrame([(*r, r[3] / r[2], 0, total) for r in rows], "product_category string, size_tier string, total_transactions long, "
                                  "returned_count long, return_rate double, rank int, overall_return_rate double")
    found = {r.size_tier: r for r in diagnostics.steadied_hotspots(frame).collect()}
    assert found["hot"]["rank"] == 1 and found["one"].steady_rate < 0.3 and 5 < found["one"].prior_purchases < 100
    assert found["hot"].steady_rate == pytest.approx(0.4, abs=0.01)
