"""Host, guest and calendar reports against the same reports stated in SQL."""

import pytest

from staylens.plans import people
from tests.conftest import duck_for

CASES = [
    (people.booked_nights, people.BOOKED_NIGHTS_SQL),
    (people.host_income, people.HOST_INCOME_SQL),
    (people.top_hosts_by_income, people.TOP_HOSTS_BY_INCOME_SQL),
    (people.reviews_with_listings, people.REVIEWS_WITH_LISTINGS_SQL),
    (people.top_guests_by_city, people.TOP_GUESTS_BY_CITY_SQL),
    (people.top_spending_guest, people.TOP_SPENDING_GUEST_SQL),
    (people.host_portfolio, people.HOST_PORTFOLIO_SQL),
    (people.guest_activity, people.GUEST_ACTIVITY_SQL),
    (people.listing_review_summary, people.LISTING_REVIEW_SUMMARY_SQL),
    (people.reviewer_name_variants, people.REVIEWER_NAME_VARIANTS_SQL),
    (people.available_on_date, people.AVAILABLE_ON_DATE_SQL),
    (people.available_listings, people.AVAILABLE_LISTINGS_SQL),
    (people.listing_occupancy, people.LISTING_OCCUPANCY_SQL),
    (people.calendar_conflicts, people.CALENDAR_CONFLICTS_SQL),
    (people.daily_availability_by_city, people.DAILY_AVAILABILITY_BY_CITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, check_sql, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    check_sql(job(spark, path), sql, path)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_approx_reviewers_within_tolerance(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {r[0]: r[1] for r in duck_for(path).execute(people.DISTINCT_REVIEWERS_BY_CITY_SQL).fetchall()}
    approx = {r.city: r.reviewer_count
              for r in people.approx_distinct_reviewers_by_city(spark, path).collect()}
    assert set(approx) == set(exact)
    for city, n in exact.items():
        assert approx[city] == n if n < 100 else abs(approx[city] - n) <= 0.05 * n


def test_top_hosts_keep_three_per_city(spark, sf_dir):
    rows = people.top_hosts_by_income(spark, sf_dir).collect()
    per_city = {}
    for r in rows:
        per_city[r.city] = per_city.get(r.city, 0) + 1
    assert max(per_city.values()) <= 3
