"""DuckDB SQL equivalent of the full refresh output, excluding the model's estimates."""

from flatlens.plans.ingestion_sql import INGEST_LISTING_PAGES
from flatlens.plans.pages_sql import crawled_flats_sql
from flatlens.plans.preparation_sql import IS_CLEAN

REFRESHED_LOCATIONS = f"""
WITH existing AS ({INGEST_LISTING_PAGES}),
fresh AS ({crawled_flats_sql("run_kind = 'topup' AND in_topup")}),
merged AS (
    FROM (FROM existing UNION ALL BY NAME FROM fresh)
    QUALIFY row_number() OVER (
        PARTITION BY url ORDER BY batch_id NULLS FIRST, target_ord, page, item_pos) = 1)
SELECT city, coalesce(nullif(neighborhood, ''), city) AS neighborhood, count(*) AS listings,
    median(price / area_m2) AS median_ppm2
FROM merged WHERE {IS_CLEAN} GROUP BY ALL
"""
