"""DuckDB SQL for valuation and budget requests. Listing searches are brute force."""

from flatlens.plans.monitoring_sql import (
    LEAF_BOXES,
    ENCODED_LOCATIONS,
    SCORED_LISTINGS,
    encode_locations_sql,
    predicted,
)
from flatlens.plans.preparation_sql import CLEAN_FOR_SERVING
from flatlens.plans.reports_sql import format_amount_sql, histograms_sql

CHECKED = f"""
SELECT *, 0 AS is_private_owner, CASE
    WHEN city IS NULL OR neighborhood IS NULL OR area_m2 IS NULL OR isnan(area_m2)
        OR rooms IS NULL OR floor IS NULL THEN 'missing_field'
    WHEN area_m2 NOT BETWEEN 15 AND 200 OR rooms NOT BETWEEN 1 AND 5
        OR floor NOT BETWEEN 0 AND 10 THEN 'out_of_range'
    WHEN city_enc IS NULL THEN 'unknown_city'
    WHEN neighborhood_enc IS NULL THEN 'unknown_neighborhood'
    ELSE 'ok' END AS status
FROM ({encode_locations_sql("SELECT DISTINCT * FROM valuation_requests")})
"""

VALID = f"FROM ({CHECKED}) WHERE status = 'ok'"

CITY_MEDIANS = f"""
SELECT city, median(price_per_m2) AS median FROM ({CLEAN_FOR_SERVING}) GROUP BY city
"""

VALIDATE_REQUESTS = f"""
SELECT request_id, status, city_enc, neighborhood_enc,
    coalesce(list_contains(neighborhoods, neighborhood), false) AS in_catalog
FROM ({CHECKED}) LEFT JOIN model_catalog USING (city)
"""

ESTIMATE_VS_CITY_MEDIAN = f"""
SELECT request_id, predicted AS estimate, predicted / area_m2 AS estimate_ppm2,
    coalesce(median, estimate_ppm2) AS city_median,
    100 * (estimate_ppm2 - city_median) / city_median AS delta_pct
FROM ({predicted(VALID)}) LEFT JOIN ({CITY_MEDIANS}) USING (city)
"""

ESTIMATE_PRICE = f"""
SELECT request_id, estimate, estimate_ppm2
FROM ({CHECKED}) LEFT JOIN ({ESTIMATE_VS_CITY_MEDIAN}) USING (request_id)
"""

ESTIMATE_RANGES = f"""
SELECT request_id, predicted AS estimate, predicted * factors[1] AS low,
    predicted * factors[2] AS high
FROM ({predicted(VALID)}) LEFT JOIN (
    SELECT city, quantile_cont(price / predicted, [0.1, 0.9]) AS factors
    FROM ({SCORED_LISTINGS}) GROUP BY city HAVING count(*) >= 10) USING (city)
"""

VALUATION_REPORT = f"""
SELECT *, {format_amount_sql("estimate")} AS estimate_text, {format_amount_sql("estimate_ppm2")} AS ppm2_text,
    {format_amount_sql("city_median")} AS median_text
FROM ({ESTIMATE_VS_CITY_MEDIAN})
"""


def _benchmark_sql(
    compare_col: str, output_cols: str, locations_sql: str, join_condition: str
) -> str:
    candidates_sql = f"""
    SELECT request_id, area_m2, rooms, floor, is_private_owner, p.*,
        p.{compare_col} = r.{compare_col} AS is_requested
    FROM ({VALID}) r JOIN ({locations_sql}) p ON {join_condition}
    """
    return f"""
    SELECT request_id, {output_cols}, predicted AS estimate, predicted / area_m2 AS estimate_ppm2,
        (row_number() OVER (PARTITION BY request_id ORDER BY estimate_ppm2, {compare_col}))::INT AS rank,
        is_requested
    FROM ({predicted(candidates_sql)})
    """


CROSS_CITY_BENCHMARK = _benchmark_sql(
    "city", "city, neighborhood", ENCODED_LOCATIONS, "p.list_pos = 0"
)

_UNLISTED_CITIES = encode_locations_sql("""
SELECT label_text AS city, label_text AS neighborhood, 0 AS list_pos FROM model_labels
WHERE label_kind = 'city' AND label_text NOT IN (SELECT city FROM model_catalog)
""")

NEIGHBORHOOD_BENCHMARK = _benchmark_sql(
    "neighborhood",
    "neighborhood",
    f"{ENCODED_LOCATIONS} UNION ALL {_UNLISTED_CITIES}",
    "p.city = r.city",
)

_SCENARIOS = f"""
SELECT request_id, city_enc, neighborhood_enc, is_private_owner, feature, move,
    area_m2 * if(feature = 'area_m2', [0.8, 1, 1.2][move + 2]::DOUBLE, 1) AS area_m2,
    greatest(1, least(5, rooms + if(feature = 'rooms', move, 0))) AS rooms,
    greatest(0, least(10, floor + if(feature = 'floor', move, 0))) AS floor
FROM ({VALID}), unnest(['area_m2', 'rooms', 'floor']) features(feature), range(-1, 2) moves(move)
"""

PRICE_SENSITIVITY = f"""
SELECT *, (row_number() OVER (PARTITION BY request_id ORDER BY abs(high), feature))::INT AS rank
FROM (
    SELECT request_id, feature,
        (max(predicted) FILTER (move = -1) - max(predicted) FILTER (move = 0)) / 1000 AS low,
        (max(predicted) FILTER (move = 1) - max(predicted) FILTER (move = 0)) / 1000 AS high
    FROM ({predicted(_SCENARIOS)}) GROUP BY ALL)
"""

DISTANCE = """0.5 * abs(l.area_m2 - r.area_m2) / r.area_m2
    + 0.3::DOUBLE * abs(l.rooms - r.rooms) / r.rooms
    + 0.2 * abs(price - predicted) / predicted"""

COMPARABLE_LISTINGS = f"""
WITH clean AS ({CLEAN_FOR_SERVING}), nearest AS (
    SELECT request_id, ingest_seq, {DISTANCE} AS distance,
        row_number() OVER (
            PARTITION BY request_id ORDER BY round(distance, 9) NULLS LAST, ingest_seq) AS place
    FROM ({predicted(VALID)}) r JOIN clean l USING (city)
    QUALIFY place <= 6)
SELECT request_id, place::INT AS rank, ingest_seq, distance, neighborhood, area_m2,
    coalesce(rooms, 0) AS rooms, coalesce(floor, 0) AS floor, price,
    round_even(price_per_m2, 0)::BIGINT AS price_per_m2, url
FROM nearest JOIN clean USING (ingest_seq)
"""

COMPARABLE_BASED_ESTIMATE = f"""
SELECT request_id, coalesce(n, 0)::INT AS n_comparables, median_ppm2,
    median_ppm2 * area_m2 AS comparable_estimate, predicted AS model_estimate,
    100 * (predicted - comparable_estimate) / comparable_estimate AS gap_pct
FROM ({predicted(VALID)}) LEFT JOIN (
    SELECT request_id, count(*) AS n, median(price / area_m2) AS median_ppm2
    FROM ({COMPARABLE_LISTINGS}) GROUP BY request_id) USING (request_id)
"""

_PLACE_SERIES = f"""
SELECT unnest([[city], [city, neighborhood]]) AS name, unnest([35, 20]) AS bins, price_per_m2 AS x
FROM ({CLEAN_FOR_SERVING})
"""

NEIGHBORHOOD_VS_CITY_HISTOGRAM = f"""
WITH asked AS (
    SELECT request_id, median, unnest(['city', 'neighborhood']) AS scope,
        unnest([[city], [city, neighborhood]]) AS name
    FROM ({VALID}) JOIN ({CITY_MEDIANS}) USING (city))
SELECT request_id, scope, bin, lo, hi, n, median AS city_median
FROM asked JOIN ({histograms_sql(_PLACE_SERIES)}) USING (name)
WHERE scope = 'city' OR total >= 10
"""

BUDGETS = """
SELECT DISTINCT request_id, budget, rooms FROM budget_requests
WHERE budget BETWEEN 100000 AND 3000000 AND rooms BETWEEN 1 AND 5
"""

AFFORDABLE_SUPPLY = f"""
WITH pairs AS (
    SELECT request_id, city,
        if(url IS NOT NULL AND price <= budget AND l.rooms >= r.rooms, area_m2, NULL) AS area
    FROM ({BUDGETS}) r, ({CLEAN_FOR_SERVING}) l)
SELECT request_id, city, count(area) AS n_affordable, count(area) / count(*) AS share,
    median(area) AS median_area, max(area) AS max_area
FROM pairs GROUP BY ALL
"""

# For a fixed location and room count, the predicted price is a step function of the area: each
# matching leaf adds its value at the start of its area range and subtracts it at the end.
MAX_AFFORDABLE_AREA = f"""
WITH RECURSIVE asked AS ({BUDGETS}),
flats AS MATERIALIZED (
    SELECT *, row_number() OVER () AS flat FROM ({ENCODED_LOCATIONS}), (SELECT DISTINCT rooms FROM asked)),
jumps AS (
    SELECT flat, unnest([lo[1], hi[1]]) AS edge, unnest([exact_value, -exact_value]) AS jump
    FROM flats JOIN ({LEAF_BOXES}) ON lo[1] < hi[1]
        AND rooms >= lo[2] AND rooms < hi[2] AND 2 >= lo[3] AND 2 < hi[3]
        AND city_enc >= lo[4] AND city_enc < hi[4]
        AND neighborhood_enc >= lo[5] AND neighborhood_enc < hi[5] AND 0 >= lo[6] AND 0 < hi[6]),
steps AS MATERIALIZED (
    SELECT flat, edge, lead(edge) OVER along AS next_edge,
        exp((sum(sum(jump)) OVER along)::DOUBLE) - 1 AS estimate
    FROM jumps GROUP BY flat, edge WINDOW along AS (PARTITION BY flat ORDER BY edge)),
search AS (
    SELECT DISTINCT flat, budget, 0 AS halvings, 15::DOUBLE AS lo, 200::DOUBLE AS hi
    FROM asked JOIN flats USING (rooms)
    UNION ALL
    SELECT flat, budget, halvings + 1,
        if(estimate <= budget, (lo + hi) / 2, lo), if(estimate <= budget, hi, (lo + hi) / 2)
    FROM search JOIN steps USING (flat)
    WHERE halvings < 20 AND (lo + hi) / 2 >= edge AND (lo + hi) / 2 < next_edge),
found AS (
    SELECT flat, budget, round_even(lo * 10, 0) / 10 AS area_m2 FROM search WHERE halvings = 20)
SELECT request_id, city, neighborhood, area_m2, trunc(estimate)::BIGINT AS est_price,
    trunc(estimate / area_m2)::BIGINT AS ppm2, round(100 * estimate / budget, 1) AS budget_used_pct
FROM found JOIN steps USING (flat) JOIN flats USING (flat) JOIN asked USING (budget, rooms)
WHERE area_m2 >= 18 AND area_m2 >= edge AND area_m2 < next_edge
"""

BEST_FIT_PER_CITY = f"""
SELECT request_id, city,
    (row_number() OVER (PARTITION BY request_id ORDER BY area_m2 DESC, city))::INT AS rank,
    * EXCLUDE (request_id, city)
FROM (FROM ({MAX_AFFORDABLE_AREA})
      QUALIFY row_number() OVER (
          PARTITION BY request_id, city ORDER BY area_m2 DESC, neighborhood) = 1)
"""

LINKED_FITS = f"""
WITH best AS MATERIALIZED ({BEST_FIT_PER_CITY}), picks AS (
    SELECT request_id, city, min({{gap: abs(l.area_m2 - best.area_m2), seq: ingest_seq}}).seq AS seq
    FROM best JOIN ({BUDGETS}) r USING (request_id) JOIN ({CLEAN_FOR_SERVING}) l USING (city)
    WHERE url IS NOT NULL AND price <= budget AND l.rooms >= r.rooms
    GROUP BY ALL)
SELECT best.*, ingest_seq, url, listings.area_m2 AS listing_area, rooms, price
FROM best LEFT JOIN picks USING (request_id, city) LEFT JOIN listings ON ingest_seq = seq
"""

CLOSEST_AFFORDABLE_LISTING = f"""
SELECT request_id, city, area_m2 AS fit_area, ingest_seq, url, listing_area AS area_m2, rooms, price
FROM ({LINKED_FITS})
"""

BUDGET_SEARCH = f"""
SELECT request_id, rank, city, neighborhood, area_m2, est_price, ppm2, budget_used_pct, url
FROM ({LINKED_FITS}) WHERE rank <= 8
"""
