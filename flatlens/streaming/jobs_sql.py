"""DuckDB SQL for the expected output of each streaming job after it has consumed all input."""

from flatlens.plans.offers_sql import ADDITIONS, DELIVERIES
from flatlens.plans.pages_sql import FETCHES, RECORD, crawled_flats_sql
from flatlens.plans.preparation_sql import IS_CLEAN
from flatlens.plans.requests_sql import CHECKED, ESTIMATE_VS_CITY_MEDIAN

STREAM_PAGE_INGEST = f"""
SELECT fetch_id, item_pos, {RECORD} FROM ({crawled_flats_sql("true")})
QUALIFY row_number() OVER (PARTITION BY url ORDER BY batch_id, target_ord, page, item_pos) = 1
"""

STREAM_TOPUP_MERGE = f"SELECT ingest_seq, scraped_at, {RECORD} FROM ({ADDITIONS})"

STREAM_VALUATIONS = f"""
SELECT request_id, status = 'ok' AS is_valid, estimate, estimate_ppm2, delta_pct
FROM ({CHECKED}) LEFT JOIN ({ESTIMATE_VS_CITY_MEDIAN}) USING (request_id)
"""

STREAM_DAILY_CITY_PRICES = f"""
SELECT city, make_timestamp(epoch_us(scraped_at))::DATE AS scrape_day, count(*) AS sightings,
    count(ppm2) AS n_clean, avg(ppm2) AS mean_ppm2, min(ppm2) AS min_ppm2, max(ppm2) AS max_ppm2
FROM (SELECT *, CASE WHEN {IS_CLEAN} THEN price / area_m2 END AS ppm2 FROM ({DELIVERIES}))
GROUP BY ALL
"""

STREAM_CRAWL_HEALTH = f"""
SELECT *, fetches / sum(fetches) OVER (PARTITION BY hour_start) AS share
FROM (SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, status,
          count(*) AS fetches, sum(n_flats)::BIGINT AS flats
      FROM ({FETCHES}) GROUP BY ALL)
"""
