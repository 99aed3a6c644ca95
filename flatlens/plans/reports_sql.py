"""DuckDB SQL equivalents of the market reports."""

from itertools import combinations

from flatlens.plans.ingestion_sql import CSV_LISTINGS
from flatlens.plans.offers_sql import MONTH
from flatlens.plans.preparation_sql import (
    ASSEMBLE_FEATURES,
    CLEAN_FOR_SERVING,
    CLEAN_FOR_TRAINING,
    IS_CLEAN,
    NULL_PROFILE,
    clean_rows_sql,
)


def format_amount_sql(amount: str) -> str:
    """Build SQL that truncates an amount and formats it with thousands separators."""
    return f"replace(format('{{:,}}', trunc({amount})::BIGINT), ',', chr(8239))"


def histograms_sql(series_sql: str) -> str:
    """Build SQL for one histogram per name from a query with ``name``, ``bins`` and ``x``."""
    return f"""
    WITH series AS ({series_sql}),
    axes AS (
        SELECT name, bins, count(*) AS total, (min(x) = max(x))::INT / 2 AS margin,
            min(x) - margin AS origin, (max(x) + margin - origin) / bins AS width
        FROM series GROUP BY name, bins),
    edges AS (
        SELECT *, origin + bin * width AS lo, origin + (bin + 1) * width AS hi
        FROM (SELECT *, unnest(range(bins))::INT AS bin FROM axes))
    SELECT e.name, total, bin, lo, hi, count(x) AS n
    FROM edges e LEFT JOIN series s ON s.name = e.name AND x >= lo AND (x < hi OR bin = e.bins - 1)
    GROUP BY ALL
    """


def _headline_figures_sql(clean: str) -> str:
    return f"""
    SELECT count(*) AS listings, count(DISTINCT city) AS cities,
        count(DISTINCT neighborhood) AS neighborhoods,
        trunc(median(price_per_m2))::BIGINT AS median_ppm2
    FROM ({clean})
    """


MARKET_OVERVIEW = _headline_figures_sql(clean_rows_sql(f"({CSV_LISTINGS})"))

DATASET_SUMMARY = _headline_figures_sql(CLEAN_FOR_SERVING)

LISTING_PREVIEW = "SELECT * FROM listings ORDER BY ingest_seq LIMIT 3"

LISTINGS_PER_CITY = f"""
SELECT city, count(*) AS n_raw, count(*) FILTER ({IS_CLEAN}) AS n_clean,
    (row_number() OVER (ORDER BY n_raw DESC, city))::INT AS rank
FROM listings GROUP BY city
"""

CITY_SUMMARY = f"""
SELECT city, (row_number() OVER (ORDER BY median_ppm2 DESC, city))::INT AS rank, * EXCLUDE (city),
    {format_amount_sql("median_price")} AS price_text, {format_amount_sql("median_ppm2")} AS ppm2_text
FROM (SELECT city, count(*) AS listings, median(price) AS median_price,
          median(price_per_m2) AS median_ppm2, median(area_m2) AS median_area
      FROM ({CLEAN_FOR_SERVING}) GROUP BY city)
"""

CITY_MEDIAN_UNIT_PRICE = (
    f"SELECT city, median_ppm2 AS city_median FROM ({CITY_SUMMARY})"
)

CITY_QUARTILES = f"""
SELECT city, (row_number() OVER (ORDER BY median DESC, city))::INT AS rank, * EXCLUDE (city),
    q75 - q25 AS iqr
FROM (SELECT city, count(*) AS n, quantile_cont(price_per_m2, 0.25) AS q25,
          median(price_per_m2) AS median, quantile_cont(price_per_m2, 0.75) AS q75
      FROM ({CLEAN_FOR_TRAINING}) GROUP BY city)
"""

UNIT_PRICE_BY_ROOMS = f"""
SELECT rooms, count(*) AS n, median(price_per_m2) AS median_ppm2
FROM ({CLEAN_FOR_TRAINING}) WHERE rooms IS NOT NULL GROUP BY rooms
"""

ROOM_DISTRIBUTION = f"SELECT rooms, n FROM ({UNIT_PRICE_BY_ROOMS})"

NEIGHBORHOOD_MEDIANS = f"""
SELECT city, neighborhood, count(*) AS n, median(price_per_m2) AS median_ppm2
FROM ({CLEAN_FOR_TRAINING}) WHERE neighborhood IS NOT NULL GROUP BY ALL HAVING n >= 5
"""

TOP_NEIGHBORHOODS = f"""
SELECT city,
    (row_number() OVER (PARTITION BY city ORDER BY median_ppm2 DESC, neighborhood))::INT AS rank,
    neighborhood, n, median_ppm2
FROM ({NEIGHBORHOOD_MEDIANS}) QUALIFY rank <= 12
"""

NEIGHBORHOOD_PRICE_GAP = f"""
SELECT city, count(*) AS neighborhoods,
    first(neighborhood ORDER BY median_ppm2, neighborhood) AS cheapest,
    min(median_ppm2) AS low_ppm2,
    first(neighborhood ORDER BY median_ppm2 DESC, neighborhood) AS dearest,
    max(median_ppm2) AS high_ppm2, high_ppm2 - low_ppm2 AS gap
FROM ({NEIGHBORHOOD_MEDIANS}) GROUP BY city
"""

PRICE_SKEWNESS = f"""
SELECT count(*) AS n,
    CASE WHEN n >= 3 THEN if(min(price) = max(price), 0, skewness(price)) END AS price_skew,
    CASE WHEN n >= 3 THEN if(min(price) = max(price), 0, skewness(centred)) END AS log_price_skew
FROM (SELECT price, log_price - avg(log_price) OVER () AS centred FROM ({CLEAN_FOR_TRAINING}))
"""

_PRICE_SERIES = f"""
SELECT unnest(['price_k_60', 'ppm2_60', 'ppm2_50']) AS name, unnest([60, 60, 50]) AS bins,
    unnest([price / 1000, price_per_m2, price_per_m2]) AS x
FROM ({CLEAN_FOR_TRAINING})
"""

PRICE_HISTOGRAMS = (
    f"SELECT name AS histogram, bin, lo, hi, n FROM ({histograms_sql(_PRICE_SERIES)})"
)

PRICE_AREA_POINTS = f"""
SELECT ingest_seq, area_m2, price / 1000 AS price_k, price_per_m2 FROM ({CLEAN_FOR_TRAINING})
"""

PRICE_AREA_GRID = f"""
SELECT floor(area_m2)::INT // 5 * 5 AS area_start, price // 100000 * 100000 AS price_start,
    count(*) AS n, avg(price_per_m2) AS mean_ppm2
FROM ({CLEAN_FOR_TRAINING}) GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"""
WITH clean AS (SELECT *, price_per_m2 AS ppm2 FROM ({CLEAN_FOR_TRAINING}))
""" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM clean WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """
    for a, b in combinations(
        ("area_m2", "rooms", "floor", "price", "ppm2", "log_price"), 2
    )
)

FLOOR_AND_SELLER_PREMIUMS = f"""
WITH ratios AS (
    SELECT *, price_per_m2 / median(price_per_m2) OVER (PARTITION BY city, neighborhood) AS ratio,
        CASE is_private_owner WHEN true THEN 'private' WHEN false THEN 'agency' END AS seller
    FROM ({CLEAN_FOR_SERVING}))
SELECT factor, coalesce(level, 'unknown') AS factor_level, count(*) AS n,
    avg(ratio) AS mean_ratio, median(ratio) AS median_ratio
FROM (SELECT 'floor' AS factor, floor::VARCHAR AS level, ratio FROM ratios
      UNION ALL
      SELECT 'seller', seller, ratio FROM ratios)
GROUP BY ALL
"""

MONTHLY_PRICE_DRIFT = f"""
WITH offers AS (
    SELECT *, {MONTH} AS month_start FROM topup_listings
    QUALIFY row_number() OVER (PARTITION BY month_start, url ORDER BY ingest_seq) = 1
), months AS (
    SELECT city, month_start, count(*) AS n, median(price / area_m2) AS median_ppm2
    FROM offers WHERE {IS_CLEAN} GROUP BY ALL)
SELECT m.*, m.median_ppm2 / previous.median_ppm2 AS ratio_to_previous,
    m.median_ppm2 / arg_min(m.median_ppm2, m.month_start) OVER (PARTITION BY m.city)
        AS ratio_to_first
FROM months m LEFT JOIN months previous
    ON previous.city = m.city AND previous.month_start + INTERVAL 1 MONTH = m.month_start
"""

EXPLORATION_REPORT = f"""
SELECT *, (SELECT count(*) FROM listings) AS listings_read,
    (SELECT count(*) FROM listings WHERE {IS_CLEAN}) AS listings_clean,
    (SELECT count(*) FROM listings WHERE ({IS_CLEAN}) IS NOT true) AS listings_dropped
FROM (VALUES
    ('null_profile', (SELECT count(*) FROM ({NULL_PROFILE}))),
    ('price_skewness', (SELECT count(*) FROM ({PRICE_SKEWNESS}))),
    ('price_histograms', (SELECT count(*) FROM ({PRICE_HISTOGRAMS}))),
    ('city_quartiles', (SELECT count(*) FROM ({CITY_QUARTILES}))),
    ('price_area_points', (SELECT count(*) FROM ({PRICE_AREA_POINTS}))),
    ('unit_price_by_rooms', (SELECT count(*) FROM ({UNIT_PRICE_BY_ROOMS}))),
    ('top_neighborhoods', (SELECT count(*) FROM ({TOP_NEIGHBORHOODS})))
) reports(report, n_rows)
"""

_TERMS = {
    "log_area": "ln(area_m2)",
    "rooms": "rooms",
    "ground_floor": "floor = 0",
    "top_floor": "floor >= 10",
    "is_private_owner": "is_private_owner",
}

# Applying the sweep operator to the cross-product matrix leaves each term's coefficient in the
# target column (6) and the negated inverse on the diagonal. A near-zero pivot nulls every entry.
_SWEEPS = ",".join(
    f"""
    swept_{k} AS MATERIALIZED (
        SELECT a.i, a.j, a.original, CASE
            WHEN p.v < 1e-11 * p.original THEN NULL
            WHEN a.i = {k} AND a.j = {k} THEN -1 / p.v
            WHEN {k} IN (a.i, a.j) THEN a.v / p.v
            ELSE a.v - r.v * c.v / p.v END AS v
        FROM swept_{k - 1} a, swept_{k - 1} p, swept_{k - 1} r, swept_{k - 1} c
        WHERE p.i = {k} AND p.j = {k} AND r.i = a.i AND r.j = {k} AND c.i = {k} AND c.j = a.j)"""
    for k in range(1, len(_TERMS) + 1)
)

HEDONIC_PRICE_REGRESSION = f"""
WITH flats AS MATERIALIZED (
    SELECT *, [city_enc, neighborhood_enc] AS place FROM ({ASSEMBLE_FEATURES})
    WHERE rooms IS NOT NULL AND floor IS NOT NULL),
centered AS MATERIALIZED (
    SELECT ingest_seq, i, if(min(x) OVER there < max(x) OVER there, x - avg(x) OVER there, 0) AS x
    FROM (SELECT ingest_seq, place, unnest(range(1, 7)) AS i,
              unnest([{", ".join(f"({x})::DOUBLE" for x in _TERMS.values())}, log_price]) AS x
          FROM flats)
    WINDOW there AS (PARTITION BY place, i)),
swept_0 AS MATERIALIZED (
    SELECT a.i, b.i AS j, sum(a.x * b.x) AS original,
        if(a.i = b.i AND a.i < 6 AND original = 0, 1, original) AS v
    FROM centered a JOIN centered b USING (ingest_seq) GROUP BY a.i, b.i),
{_SWEEPS},
sizes AS (
    SELECT count(*) AS n, count(DISTINCT place) AS n_locations,
        (SELECT count(*) FROM swept_0 WHERE i = j AND i < 6 AND original > 0) AS n_fitted,
        (SELECT if(v < 0, 0, v) FROM swept_5 WHERE i = 6 AND j = 6) AS unexplained
    FROM flats)
SELECT term, slope.v AS coefficient,
    sqrt(-own.v * unexplained / nullif(n - n_locations - n_fitted, 0)) AS std_error, n, n_locations
FROM (SELECT unnest({list(_TERMS)}) AS term, unnest(range(1, 6)) AS k) CROSS JOIN sizes
LEFT JOIN swept_5 own ON own.i = k AND own.j = k AND own.original > 0
LEFT JOIN swept_5 slope ON slope.i = own.i AND slope.j = 6
"""
