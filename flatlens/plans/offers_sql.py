"""DuckDB SQL equivalents of the offer jobs and queries."""

from flatlens.plans.pages_sql import RECORD
from flatlens.plans.preparation_sql import IS_CLEAN
from flatlens.schemas import RECORD_COLUMNS

MONTH = "date_trunc('month', make_timestamp(epoch_us(scraped_at)))::DATE"

DEDUPED_LISTINGS = (
    "FROM listings QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY url)"
)

DELIVERIES = "SELECT DISTINCT * FROM topup_listings"

FIRST_SCRAPED = (
    f"FROM ({DELIVERIES}) QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY url)"
)

LATEST_SCRAPED = """
FROM topup_listings
QUALIFY row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, ingest_seq DESC) = 1
"""

ADDITIONS = f"""
FROM ({FIRST_SCRAPED}) s WHERE NOT EXISTS (FROM listings l WHERE l.url IS NOT DISTINCT FROM s.url)
"""

MERGED = f"""
SELECT 'existing' AS origin, ingest_seq, {RECORD} FROM ({DEDUPED_LISTINGS})
UNION ALL
SELECT 'new', ingest_seq, {RECORD} FROM ({ADDITIONS})
"""

DEDUP_BY_URL = f"""
SELECT ingest_seq, batch_id, {RECORD}, count(*) OVER (PARTITION BY url) AS sightings
FROM ({DELIVERIES})
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY url)
"""

TOPUP_MERGE = f"""
SELECT * FROM ({MERGED}) WHERE EXISTS (FROM listings) AND EXISTS (FROM topup_listings)
"""

NORMALIZED_COLUMNS = """* REPLACE (
    CASE WHEN NOT isnan(price_per_m2) THEN price_per_m2 END AS price_per_m2,
    CASE WHEN NOT isnan(area_m2) THEN area_m2 END AS area_m2)
"""

REVISED, FILLED, CLEARED = (
    ", ".join(
        f"CASE WHEN {condition.format(name)} THEN '{name}' END"
        for name in RECORD_COLUMNS
    )
    for condition in (
        "l.{0} <> s.{0}",
        "l.url IS NOT NULL AND l.{0} IS NULL AND s.{0} IS NOT NULL",
        "l.{0} IS NOT NULL AND s.{0} IS NULL",
    )
)

PREVIEW_TOPUP = f"""
WITH compared AS (
    SELECT s.url, s.scraped_at AS last_seen, l.url IS NULL AS is_new,
        concat_ws(',', {REVISED}) AS revised, concat_ws(',', {FILLED}) AS filled,
        concat_ws(',', {CLEARED}) AS cleared
    FROM (SELECT {NORMALIZED_COLUMNS} FROM ({LATEST_SCRAPED}) WHERE url IS NOT NULL) s
    LEFT JOIN (SELECT {NORMALIZED_COLUMNS} FROM ({DEDUPED_LISTINGS})) l ON l.url = s.url)
SELECT url, last_seen,
    CASE WHEN is_new THEN 'new' WHEN revised || filled || cleared = '' THEN 'unchanged'
         ELSE 'changed' END AS status,
    revised, filled, cleared
FROM compared
"""

LOOK_UP_OFFERS = f"""
SELECT lookup_id, origin, ingest_seq, {RECORD}
FROM (SELECT DISTINCT lookup_id, url FROM price_lookups)
LEFT JOIN (SELECT 'existing' AS origin, * FROM ({DEDUPED_LISTINGS})) USING (url)
"""

UPSERT_LATEST_LISTINGS = f"""
SELECT {RECORD}, 'kept' AS outcome, NULL AS last_seen FROM ({DEDUPED_LISTINGS}) l
WHERE NOT EXISTS (FROM topup_listings s WHERE l.url IS NOT DISTINCT FROM s.url)
UNION ALL
SELECT {RECORD},
    CASE WHEN EXISTS (FROM listings l WHERE l.url IS NOT DISTINCT FROM s.url)
         THEN 'updated' ELSE 'inserted' END,
    scraped_at
FROM ({LATEST_SCRAPED}) s
"""

RESUMABLE_MONTHLY_TOPUP = f"""
WITH dated AS (SELECT url, {MONTH} AS month_start FROM ({DELIVERIES})),
offers AS (
    SELECT url, min(month_start) AS month_start FROM dated s
    WHERE NOT EXISTS (FROM listings l WHERE l.url IS NOT DISTINCT FROM s.url) GROUP BY url),
months AS (
    SELECT month_start, count(*) AS rows_in,
        (SELECT count(*) FROM offers WHERE offers.month_start = dated.month_start) AS added
    FROM dated GROUP BY month_start)
SELECT *, rows_in - added AS duplicates,
    ((SELECT count(*) FROM ({DEDUPED_LISTINGS})) + sum(added) OVER (ORDER BY month_start))::BIGINT
        AS total
FROM months
"""

IGNORED_PRICE_CHANGES = f"""
SELECT url, kept.city, kept.price AS stored_price, newest.price AS latest_price,
    scraped_at AS last_seen, 100 * (newest.price - kept.price) / nullif(kept.price, 0) AS change_pct
FROM ({MERGED}) kept JOIN ({LATEST_SCRAPED}) newest USING (url)
WHERE kept.price <> newest.price
"""

CITY_LABEL_CONFLICTS = f"""
WITH per_city AS (
    SELECT url, city, count(*) AS n
    FROM (SELECT url, city FROM listings UNION ALL SELECT url, city FROM ({DELIVERIES}))
    GROUP BY ALL)
SELECT url, count(*)::INT AS n_cities, sum(n)::BIGINT AS sightings, kept.city AS kept_city,
    first(per_city.city ORDER BY n DESC, per_city.city) AS majority_city,
    max(n) AS majority_sightings
FROM per_city JOIN ({MERGED}) kept USING (url)
GROUP BY url, kept.city
HAVING count(*) > 1
"""

ROW_ACCOUNTING = f"""
WITH s1 AS ({DEDUPED_LISTINGS}), s2 AS ({MERGED}),
    s3 AS (FROM s2 WHERE price IS NOT NULL AND NOT isnan(area_m2)),
    s4 AS (FROM s3 WHERE price BETWEEN 50000 AND 5000000),
    s5 AS (FROM s4 WHERE area_m2 BETWEEN 15 AND 250),
    s6 AS (FROM s5 WHERE price / area_m2 <= 40000)
SELECT *, rows_in - rows_out AS removed FROM (VALUES
    (1, 'dedup', (SELECT count(*) FROM listings), (SELECT count(*) FROM s1)),
    (2, 'merge', (SELECT count(*) FROM s1) + (SELECT count(*) FROM topup_listings),
        (SELECT count(*) FROM s2)),
    (3, 'complete', (SELECT count(*) FROM s2), (SELECT count(*) FROM s3)),
    (4, 'price_range', (SELECT count(*) FROM s3), (SELECT count(*) FROM s4)),
    (5, 'area_range', (SELECT count(*) FROM s4), (SELECT count(*) FROM s5)),
    (6, 'unit_price_cap', (SELECT count(*) FROM s5), (SELECT count(*) FROM s6))
) stages(stage_no, stage, rows_in, rows_out)
"""

OFFER_LIFETIMES = """
SELECT url, first(city ORDER BY scraped_at, ingest_seq) AS city, min(scraped_at) AS first_seen,
    max(scraped_at) AS last_seen,
    (epoch_us(last_seen) // 1000000 - epoch_us(first_seen) // 1000000) / 86400 AS days_listed,
    first(price ORDER BY scraped_at, ingest_seq) FILTER (price IS NOT NULL) AS first_price,
    last(price ORDER BY scraped_at, ingest_seq) FILTER (price IS NOT NULL) AS last_price
FROM topup_listings WHERE url IS NOT NULL GROUP BY url
"""

TIME_ON_MARKET = f"""
SELECT city, count(*) AS n_offers, count(*) FILTER (last_seen = first_seen) AS n_seen_once,
    count(*) FILTER (last_price < first_price) AS n_cut,
    count(*) FILTER (last_price > first_price) AS n_raised,
    median(days_listed) FILTER (last_seen > first_seen) AS median_days_seen_again
FROM ({OFFER_LIFETIMES}) GROUP BY city
"""

OFFER_PRICE_HISTORY = """
WITH sightings AS (
    FROM topup_listings WHERE url IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, scraped_at ORDER BY ingest_seq DESC) = 1),
marked AS (
    SELECT *,
        price IS DISTINCT FROM lag(price) OVER (PARTITION BY url ORDER BY scraped_at) AS starts
    FROM sightings),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY url ORDER BY scraped_at))::INT AS period_no
    FROM marked)
SELECT url, period_no, arg_min(city, scraped_at) AS city, price, min(scraped_at) AS valid_from,
    lead(min(scraped_at)) OVER (PARTITION BY url ORDER BY period_no) AS valid_to,
    max(scraped_at) AS last_seen, count(*) AS sightings
FROM numbered GROUP BY url, period_no, price
"""

PRICE_ON_DATE = f"""
WITH history AS MATERIALIZED ({OFFER_PRICE_HISTORY})
SELECT lookup_id, l.url, as_of,
    CASE WHEN l.url IS NULL OR as_of IS NULL THEN 'missing_field'
         WHEN l.url NOT IN (SELECT url FROM history) THEN 'unknown_offer'
         WHEN period_no IS NULL THEN 'not_yet_seen' ELSE 'found' END AS status,
    period_no, price, valid_from, valid_to
FROM (SELECT DISTINCT * FROM price_lookups) l LEFT JOIN history h
    ON h.url = l.url AND valid_from <= as_of AND (valid_to IS NULL OR as_of < valid_to)
"""

REPEAT_OFFER_PRICE_INDEX = f"""
WITH firsts AS (
    SELECT *, {MONTH} AS month_start FROM topup_listings WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month_start, url ORDER BY ingest_seq) = 1),
kept AS (FROM firsts WHERE {IS_CLEAN}),
months AS (
    SELECT k.city, k.month_start, count(*) AS n_offers, count(p.url) AS n_pairs,
        geomean(k.price / p.price) AS ratio_to_previous
    FROM kept k LEFT JOIN kept p
        ON p.url = k.url AND p.city = k.city AND p.month_start + INTERVAL 1 MONTH = k.month_start
    GROUP BY ALL)
SELECT *,
    100 * product(coalesce(ratio_to_previous, 1)) OVER (PARTITION BY city ORDER BY month_start)
    AS price_index
FROM months
"""
