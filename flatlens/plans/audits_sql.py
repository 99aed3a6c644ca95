"""DuckDB reference queries for the listing audits."""

from flatlens.plans.preparation_sql import CLEAN_FOR_SERVING, IS_CLEAN

NAMED_LOCATIONS = f"""
SELECT city, neighborhood, count(*) AS listings
FROM listings WHERE {IS_CLEAN} AND neighborhood <> '' GROUP BY ALL
"""

NEIGHBORHOOD_SPELLING_VARIANTS = f"""
SELECT *, first(neighborhood) OVER alike AS usual_spelling,
    first(listings) OVER alike AS usual_listings
FROM ({NAMED_LOCATIONS})
WINDOW alike AS (PARTITION BY city, lower(nfc_normalize(trim(neighborhood, ' ')))
    ORDER BY listings DESC, neighborhood)
QUALIFY neighborhood <> usual_spelling
"""

STRAY_NEIGHBORHOODS = f"""
SELECT *, first(city) OVER namesakes AS home_city, first(listings) OVER namesakes AS home_listings,
    first(share) OVER namesakes AS home_share
FROM (SELECT *, listings / sum(listings) OVER (PARTITION BY city) AS share FROM ({NAMED_LOCATIONS}))
WINDOW namesakes AS (PARTITION BY neighborhood ORDER BY listings DESC, city)
QUALIFY share < 0.1 * home_share
"""

STALE_UNIT_PRICES = f"""
SELECT city, count(*) AS n, count(*) - count(gap) AS n_missing,
    count(*) FILTER (gap > 0.01) AS n_stale, avg(100 * gap) FILTER (gap > 0.01) AS mean_gap_pct
FROM (SELECT city, abs(nullif(price_per_m2, 'NaN'::DOUBLE) / (price / area_m2) - 1) AS gap
      FROM listings WHERE {IS_CLEAN})
GROUP BY city
"""

RELISTED_FLATS = f"""
SELECT city, neighborhood, area_m2, rooms, floor, price, count(DISTINCT url) AS n_urls,
    min(ingest_seq) AS ingest_seq, arg_min(url, ingest_seq) AS url
FROM ({CLEAN_FOR_SERVING}) WHERE url IS NOT NULL GROUP BY ALL HAVING n_urls > 1
"""
