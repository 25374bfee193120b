"""Each query with a SQL statement of its result must equal it on every table folder."""

from __future__ import annotations

import pytest

from hearthmap.operators import current, layers_ops, rental_clean, sale_clean, stats
from hearthmap.plans import catalog
from hearthmap.sources import layers
from tests.compare import assert_same_rows

CASES = [
    (catalog.sale_flatten, sale_clean.SALE_FLATTEN_SQL),
    (catalog.sale_rejects, sale_clean.SALE_REJECTS_SQL),
    (catalog.sale_daily_snapshots, sale_clean.SALE_DAILY_SNAPSHOTS_SQL),
    (catalog.rental_keep_housing, rental_clean.RENTAL_KEEP_HOUSING_SQL),
    (catalog.rental_rejects, rental_clean.RENTAL_REJECTS_SQL),
    (catalog.rental_daily_snapshots, rental_clean.RENTAL_DAILY_SNAPSHOTS_SQL),
    (catalog.first_seen_history, current.FIRST_SEEN_HISTORY_SQL),
    (catalog.scrape_days, stats.SCRAPE_DAYS_SQL),
    (catalog.sale_duplicate_counts, stats.SALE_DUPLICATE_COUNTS_SQL),
    (catalog.repeated_listing_ids, stats.REPEATED_LISTING_IDS_SQL),
    (catalog.listing_lifetimes, stats.LISTING_LIFETIMES_SQL),
    (catalog.page_price_ceiling, stats.PAGE_PRICE_CEILING_SQL),
    (catalog.late_pages, stats.LATE_PAGES_SQL),
    (catalog.store_grid_tiles, layers_ops.STORE_GRID_TILES_SQL),
    (catalog.saturated_tiles, layers_ops.SATURATED_TILES_SQL),
    (catalog.clip_complete_ways, layers_ops.CLIP_COMPLETE_WAYS_SQL),
    (catalog.places_load, layers.PLACES_LOAD_SQL),
    (catalog.store_points, layers.STORE_POINTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_equals_sql(spark, request, folder, query, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(query(spark, base), base, sql)
