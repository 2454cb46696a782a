"""Sales-mart and star-benchmark queries against independent SQL."""

import pytest

from starloom.plans import rental as R
from starloom.plans import ssb as S
from tests.oracle import assert_same

CASES = [
    (R.run_top_movies, R.TOP_MOVIES_SQL),
    (R.run_top_cities, R.TOP_CITIES_SQL),
    (R.run_top_districts, R.TOP_DISTRICTS_SQL),
    (R.run_revenue_by_month, R.REVENUE_BY_MONTH_SQL),
    (R.run_revenue_cube_3nf, R.REVENUE_CUBE_SQL),
    (R.run_revenue_cube_star, R.REVENUE_CUBE_SQL),
    (R.run_big_spenders, R.BIG_SPENDERS_SQL),
    (R.run_rental_dim_customer, R.RENTAL_DIM_CUSTOMER_SQL),
    (R.run_dim_date, R.DIM_DATE_SQL),
    (R.run_lineitem_denormalize, R.LINEITEM_DENORMALIZE_SQL),
    (R.run_rental_star_build, R.RENTAL_FACT_SQL),
    (S.run_ssb_one_dim, S.SSB_ONE_DIM_SQL),
    (S.run_ssb_two_dim, S.SSB_TWO_DIM_SQL),
    (S.run_ssb_drill, S.SSB_DRILL_SQL),
    (S.run_ssb_colocated, S.SSB_COLOCATED_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, run, sql):
    source = request.getfixturevalue(which)
    assert_same(run(spark, source), sql, source, rel=1e-7)


def test_ordered_reports_keep_their_order(spark, sf01):
    assert_same(R.run_revenue_by_month(spark, sf01), R.REVENUE_BY_MONTH_SQL, sf01, rel=1e-7, ordered=True)
    assert_same(S.run_ssb_colocated(spark, sf01), S.SSB_COLOCATED_SQL, sf01, ordered=True)


def test_star_equals_normalized(spark, sf01):
    a = sorted(R.run_revenue_cube_3nf(spark, sf01).collect())
    b = sorted(R.run_revenue_cube_star(spark, sf01).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:3] == y[:3] and abs(x[3] - y[3]) <= 1e-6 * max(1.0, abs(x[3]))
