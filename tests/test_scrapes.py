"""Scrape and stay reports against SQL; keywords of new listings against the pooled run."""

import pytest
from staylens.plans import scrapes

CASES = [
    (scrapes.host_price_changes, scrapes.HOST_PRICE_CHANGES_SQL),
    (scrapes.city_market_change, scrapes.CITY_MARKET_CHANGE_SQL),
    (scrapes.booked_stays, scrapes.BOOKED_STAYS_SQL),
    (scrapes.duplicate_listings, scrapes.DUPLICATE_LISTINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, check_sql, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    check_sql(job(spark, path), sql, path)
