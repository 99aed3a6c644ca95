"""DuckDB SQL equivalents of the cleaning and feature queries."""

IS_CLEAN = """price BETWEEN 50000 AND 5000000 AND area_m2 BETWEEN 15 AND 250
    AND price / area_m2 <= 40000"""


def clean_rows_sql(source: str) -> str:
    """Build SQL that selects clean rows, fills null neighborhoods and recomputes the unit price."""
    return f"""
    SELECT * REPLACE (price / area_m2 AS price_per_m2, coalesce(neighborhood, city) AS neighborhood)
    FROM {source} WHERE {IS_CLEAN}
    """


def imputed_rows_sql(source: str) -> str:
    """Build SQL that selects clean rows and imputes rooms, floor and seller flag for the model."""
    return f"""
    SELECT * REPLACE (
        coalesce(rooms, median(rooms) OVER (PARTITION BY city)) AS rooms,
        coalesce(floor, median(floor) OVER (PARTITION BY city)) AS floor,
        coalesce(is_private_owner, true)::INT AS is_private_owner)
    FROM ({clean_rows_sql(source)})
    """


CLEAN_FOR_SERVING = clean_rows_sql("listings")

CLEAN_FOR_TRAINING = f"""
SELECT ingest_seq, city, price, price / area_m2 AS price_per_m2, area_m2, rooms, floor,
    neighborhood, coalesce(is_private_owner, true) AS is_private_owner, ln(1 + price) AS log_price
FROM listings WHERE {IS_CLEAN}
"""

CLEANING_REJECTS = """
SELECT * FROM (
    SELECT ingest_seq, city, price, CASE WHEN NOT isnan(area_m2) THEN area_m2 END AS area_m2, url,
        CASE WHEN price IS NULL OR area_m2 IS NULL OR isnan(area_m2) THEN 'incomplete'
             WHEN price NOT BETWEEN 50000 AND 5000000 THEN 'price_range'
             WHEN area_m2 NOT BETWEEN 15 AND 250 THEN 'area_range'
             WHEN price / area_m2 > 40000 THEN 'unit_price_cap' END AS reason
    FROM listings)
WHERE reason IS NOT NULL
"""

NULL_PROFILE = f"""
WITH raw AS (
    SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (ingest_seq)))
    FROM (SELECT * REPLACE (if(isnan(price_per_m2), NULL, price_per_m2) AS price_per_m2,
                            if(isnan(area_m2), NULL, area_m2) AS area_m2) FROM listings)
), clean AS (
    SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (ingest_seq))) FROM ({CLEAN_FOR_TRAINING}))
SELECT stage, name AS column_name, n_rows, n_rows - value AS n_missing,
    round_even(1000 * n_missing / nullif(n_rows, 0), 0) / 10 AS null_pct
FROM (SELECT 'raw' AS stage, * FROM (UNPIVOT raw ON COLUMNS(* EXCLUDE (n_rows)))
      UNION ALL
      SELECT 'clean', * FROM (UNPIVOT clean ON COLUMNS(* EXCLUDE (n_rows))))
"""

IMPUTE_CITY_MEDIAN = f"""
SELECT ingest_seq, filled.city, filled.rooms, filled.floor,
    listings.rooms IS NULL AND filled.rooms IS NOT NULL AS rooms_imputed,
    listings.floor IS NULL AND filled.floor IS NOT NULL AS floor_imputed
FROM ({imputed_rows_sql("listings")}) filled JOIN listings USING (ingest_seq)
"""

FIT_LABEL_CODES = f"""
SELECT *, (row_number() OVER (PARTITION BY label_kind ORDER BY label_text) - 1)::INT AS code
FROM (SELECT 'city' AS label_kind, city AS label_text FROM ({CLEAN_FOR_SERVING})
      UNION
      SELECT 'neighborhood', neighborhood FROM ({CLEAN_FOR_SERVING}))
"""

ASSEMBLE_FEATURES = f"""
SELECT ingest_seq, area_m2, rooms, floor,
    (dense_rank() OVER (ORDER BY city) - 1)::INT AS city_enc,
    (dense_rank() OVER (ORDER BY neighborhood) - 1)::INT AS neighborhood_enc,
    is_private_owner, ln(1 + price) AS log_price
FROM ({imputed_rows_sql("listings")})
"""

DESCRIBE_FEATURES = f"WITH features AS ({ASSEMBLE_FEATURES})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min_value, quantile_cont(x, 0.25) AS q25, median(x) AS median,
        quantile_cont(x, 0.75) AS q75, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM features)
    """
    for name in (
        "area_m2",
        "rooms",
        "floor",
        "city_enc",
        "neighborhood_enc",
        "is_private_owner",
    )
)

LOCATION_CATALOG = f"""
SELECT *, (row_number() OVER (PARTITION BY city ORDER BY neighborhood) - 1)::INT AS list_pos
FROM (SELECT DISTINCT city, neighborhood FROM ({CLEAN_FOR_SERVING}))
"""

FEATURE_RANGES = f"""
SELECT 'area_m2,rooms,floor,city_enc,neighborhood_enc,is_private_owner' AS features,
    min(rooms) AS rooms_min, max(rooms) AS rooms_max, min(floor) AS floor_min,
    max(floor) AS floor_max, min(area_m2) AS area_min, max(area_m2) AS area_max
FROM ({CLEAN_FOR_TRAINING})
"""
