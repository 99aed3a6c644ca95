"""DuckDB reference queries for the ingestion jobs."""

from flatlens.plans.offers_sql import DEDUPED_LISTINGS, TOPUP_MERGE
from flatlens.plans.pages_sql import RECORD, crawled_flats_sql

CSV_ROUND_TRIP_COLUMNS = """city, price,
    CASE WHEN NOT isnan(price_per_m2) THEN price_per_m2 END AS price_per_m2,
    CASE WHEN NOT isnan(area_m2) THEN area_m2 END AS area_m2,
    rooms, floor, nullif(neighborhood, '') AS neighborhood,
    nullif(sub_neighborhood, '') AS sub_neighborhood, is_private_owner, nullif(url, '') AS url"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'

CSV_LINES = rf"""
SELECT *, CASE
    WHEN NOT regexp_full_match(line_text || ',', '(?:{_FIELD_PATTERN}){{10}}') THEN 'field_count'
    WHEN f[1] = '' THEN 'no_city'
    WHEN NOT list_bool_and([regexp_full_match(x, '|[+-]?(\d+\.?\d*|\.\d+)') FOR x IN f[2:6]])
        OR list_bool_or([regexp_matches(x, '\..*[1-9]') FOR x IN [f[2], f[5], f[6]]])
        OR f[2] <> '' AND try_cast(f[2] AS BIGINT) IS NULL
        OR list_bool_or([x <> '' AND try_cast(x AS INT) IS NULL FOR x IN f[5:6]]) THEN 'bad_number'
    WHEN f[9] NOT IN ('', 'True', 'False') THEN 'bad_flag' END AS reason
FROM (
    SELECT *, [CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END
               FOR x IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1)] AS f
    FROM listing_csv_lines
    WHERE line_text <> '' AND ltrim(line_text, chr(65279)) <> 'city,price,price_per_m2,area_m2,'
        || 'rooms,floor,neighborhood,sub_neighborhood,is_private_owner,url')
"""

CSV_LISTINGS = f"""
SELECT line_id, f[1] AS city, try_cast(f[2] AS BIGINT) AS price,
    try_cast(f[3] AS DOUBLE) AS price_per_m2, try_cast(f[4] AS DOUBLE) AS area_m2,
    try_cast(f[5] AS INT) AS rooms, try_cast(f[6] AS INT) AS floor,
    nullif(f[7], '') AS neighborhood, nullif(f[8], '') AS sub_neighborhood,
    nullif(f[9], '') = 'True' AS is_private_owner, nullif(f[10], '') AS url
FROM ({CSV_LINES})
WHERE reason IS NULL
"""

INGEST_LISTING_PAGES = f"""
SELECT {CSV_ROUND_TRIP_COLUMNS} FROM ({crawled_flats_sql("run_kind = 'full'")})
QUALIFY row_number() OVER (PARTITION BY url ORDER BY batch_id, target_ord, page, item_pos) = 1
"""

TOPUP_FROM_PAGES = f"""
WITH existing AS ({CSV_LISTINGS}), fresh AS ({crawled_flats_sql("run_kind = 'topup' AND in_topup")})
SELECT {CSV_ROUND_TRIP_COLUMNS} FROM (FROM existing UNION ALL BY NAME FROM fresh)
WHERE EXISTS (FROM existing) AND EXISTS (FROM fresh)
QUALIFY row_number() OVER (
    PARTITION BY url ORDER BY line_id NULLS LAST, batch_id, target_ord, page, item_pos) = 1
"""

READ_LISTINGS_CSV = f"SELECT {RECORD} FROM ({CSV_LISTINGS})"

CSV_REJECTS = f"""
SELECT line_id, file_name, line_text, reason FROM ({CSV_LINES}) WHERE reason IS NOT NULL
"""

WRITE_LISTINGS_CSV = f"SELECT {CSV_ROUND_TRIP_COLUMNS} FROM listings"

WRITE_LISTINGS_BY_CITY = """
SELECT city, coalesce(file_slug, lower(city)) AS file_slug, count(*) AS n, count(price) AS n_priced,
    count(DISTINCT nullif(url, '')) AS n_urls, max(price) AS max_price
FROM listings LEFT JOIN city_slugs USING (city)
GROUP BY ALL
"""

PUBLISH_CSV_EXPORTS = f"""
WITH releases AS (
    SELECT 1 AS release_no, city, price, url FROM ({DEDUPED_LISTINGS})
    UNION ALL
    SELECT 2, city, price, url FROM ({TOPUP_MERGE})),
exports AS (
    SELECT release_no, unnest(['combined', 'city']) AS scope,
        unnest(['all', coalesce(file_slug, lower(city))]) AS file_slug, price, url
    FROM releases LEFT JOIN city_slugs USING (city))
SELECT release_no, scope, file_slug, count(*) AS n, count(price) AS n_priced,
    count(DISTINCT nullif(url, '')) AS n_urls
FROM exports GROUP BY ALL
"""
