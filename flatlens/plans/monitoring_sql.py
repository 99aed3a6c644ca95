"""DuckDB SQL equivalents of the stored model's predictions and the monitoring queries."""

from flatlens.plans.offers_sql import DELIVERIES, MONTH
from flatlens.plans.preparation_sql import CLEAN_FOR_SERVING, imputed_rows_sql
from flatlens.schemas import FEATURES

# Leaf values are summed as decimals so that the result does not depend on summation order.
NODES = f"""
SELECT tree_id, pos, node.*, node.leaf_value::DECIMAL(38, 24) AS exact_value,
    list_position({list(FEATURES)}, node.feature) AS f
FROM (SELECT tree_id, unnest(range(len(nodes))) AS pos, unnest(nodes) AS node FROM model_trees)
"""

LEAF_BOXES = f"""
WITH RECURSIVE nodes AS ({NODES}), paths AS (
    SELECT tree_id, pos, repeat(['-inf'::DOUBLE], 6) AS lo, repeat(['inf'::DOUBLE], 6) AS hi,
        repeat([1::DOUBLE], 6) AS share
    FROM nodes WHERE pos = 0
    UNION ALL
    SELECT c.tree_id, c.pos,
        [if(j = n.f AND c.pos = n.right_pos, greatest(lo[j], n.threshold), lo[j])
         FOR j IN range(1, 7)],
        [if(j = n.f AND c.pos = n.left_pos, least(hi[j], n.threshold), hi[j]) FOR j IN range(1, 7)],
        [if(j = n.f, share[j] * c.cover / n.cover, share[j]) FOR j IN range(1, 7)]
    FROM paths JOIN nodes n USING (tree_id, pos)
        JOIN nodes c ON c.tree_id = n.tree_id AND c.pos IN (n.left_pos, n.right_pos))
SELECT paths.*, leaf_value, exact_value FROM paths JOIN nodes USING (tree_id, pos) WHERE f IS NULL
"""


def encode_locations_sql(source_sql: str) -> str:
    """Build SQL that adds the stored city and neighborhood codes, null for unseen labels."""
    return f"""
    SELECT r.*, c.code AS city_enc, n.code AS neighborhood_enc
    FROM ({source_sql}) r
        LEFT JOIN model_labels c ON c.label_kind = 'city' AND c.label_text = r.city
        LEFT JOIN model_labels n ON n.label_kind = 'neighborhood' AND n.label_text = r.neighborhood
    """


def predicted(features_sql: str) -> str:
    """Build SQL that scores feature rows with the tree ensemble, skipping unseen locations."""
    return f"""
    WITH RECURSIVE nodes AS ({NODES}),
    inputs AS MATERIALIZED (
        SELECT *, row_number() OVER () AS flat FROM ({features_sql})
        WHERE city_enc IS NOT NULL AND neighborhood_enc IS NOT NULL),
    walk AS (
        SELECT flat, tree_id, 0 AS pos FROM inputs, model_trees
        UNION ALL
        SELECT flat, tree_id, if([{", ".join(FEATURES)}][f] < threshold, left_pos, right_pos)
        FROM walk JOIN nodes USING (tree_id, pos) JOIN inputs USING (flat) WHERE f IS NOT NULL),
    outputs AS (
        SELECT flat, sum(exact_value)::DOUBLE AS log_prediction
        FROM walk JOIN nodes USING (tree_id, pos) GROUP BY flat)
    SELECT * EXCLUDE (flat), exp(log_prediction) - 1 AS predicted
    FROM inputs JOIN outputs USING (flat)
    """


ENCODED_LOCATIONS = encode_locations_sql("""
SELECT city, unnest(neighborhoods) AS neighborhood,
    unnest(range(len(neighborhoods)))::INT AS list_pos
FROM model_catalog
""")

SCORED_LISTINGS = predicted(encode_locations_sql(imputed_rows_sql("listings")))

ACTUAL_VS_PREDICTED = f"""
SELECT ingest_seq, city, price, predicted, max(greatest(price, predicted)) OVER () AS axis_max
FROM ({SCORED_LISTINGS})
"""

ERROR_BY_TREE_COUNT = f"""
WITH RECURSIVE nodes AS ({NODES}),
inputs AS MATERIALIZED (
    FROM ({encode_locations_sql(imputed_rows_sql("listings"))})
    WHERE city_enc IS NOT NULL AND neighborhood_enc IS NOT NULL),
walk AS (
    SELECT ingest_seq, tree_id, 0 AS pos FROM inputs, model_trees
    UNION ALL
    SELECT ingest_seq, tree_id, if([{", ".join(FEATURES)}][f] < threshold, left_pos, right_pos)
    FROM walk JOIN nodes USING (tree_id, pos) JOIN inputs USING (ingest_seq) WHERE f IS NOT NULL),
outputs AS (
    SELECT tree_id, price, sum(leaf_value) OVER (PARTITION BY ingest_seq ORDER BY tree_id) AS output
    FROM walk JOIN nodes USING (tree_id, pos) JOIN inputs USING (ingest_seq) WHERE f IS NULL)
SELECT tree_id, (row_number() OVER (ORDER BY tree_id))::INT AS n_trees, count(price) AS n,
    sqrt(avg((output - ln(1 + price)) ** 2)) AS rmse_log, avg(abs(exp(output) - 1 - price)) AS mae,
    avg(100 * abs(exp(output) - 1 - price) / price) AS mape_pct
FROM model_trees LEFT JOIN outputs USING (tree_id) GROUP BY tree_id
"""

REGRESSION_METRICS = f"""
SELECT count(*) AS n, avg(abs(predicted - price)) AS mae,
    1 - sum((predicted - price) ** 2) / nullif(sum((price - mean) ** 2), 0) AS r2,
    100 * avg(abs(predicted - price) / price) AS mape_pct
FROM (SELECT *, avg(price) OVER () AS mean FROM ({SCORED_LISTINGS}))
"""

ERROR_BY_CITY = f"""
WITH errors AS (SELECT city, abs(predicted - price) AS miss FROM ({SCORED_LISTINGS}))
SELECT false AS is_total, city, count(*) AS n, trunc(avg(miss))::BIGINT AS mae,
    (row_number() OVER (ORDER BY mae, city))::INT AS rank
FROM errors GROUP BY city HAVING n >= 10
UNION ALL
SELECT true, 'Overall', count(*), trunc(avg(miss))::BIGINT, NULL FROM errors
"""

RESIDUALS_BY_PRICE_BAND = f"""
SELECT price // 500000 * 500000 AS band_start, count(*) AS n, avg(predicted - price) AS mean_error,
    avg(abs(predicted - price)) AS mae, stddev_samp(predicted - price) AS error_std,
    stddev_samp(ln(1 + predicted) - ln(1 + price)) AS log_error_std,
    count(*) FILTER (predicted < price) AS n_under
FROM ({SCORED_LISTINGS}) GROUP BY ALL
"""

UNDERPRICED_LISTINGS = f"""
SELECT city,
    (row_number() OVER (PARTITION BY city ORDER BY price / predicted, ingest_seq))::INT AS rank,
    ingest_seq, url, area_m2, price, predicted, price / predicted AS price_ratio
FROM ({SCORED_LISTINGS}) WHERE url IS NOT NULL AND price_ratio < 1 QUALIFY rank <= 20
"""

MODEL_DRIFT_BY_MONTH = f"""
WITH clean AS (SELECT *, {MONTH} AS month_start FROM ({imputed_rows_sql(f"({DELIVERIES})")})),
    scored AS (SELECT ingest_seq, predicted FROM ({predicted(encode_locations_sql("FROM clean"))}))
SELECT month_start, count(*) AS n_clean, count(predicted) AS n_scored,
    avg(abs(predicted - price)) AS mae, avg(100 * abs(predicted - price) / price) AS mape_pct,
    avg(price / predicted) AS mean_ratio
FROM clean LEFT JOIN scored USING (ingest_seq) GROUP BY month_start
"""

UNSEEN_LOCATIONS = f"""
WITH today AS (SELECT city, neighborhood, count(*) AS n FROM ({CLEAN_FOR_SERVING}) GROUP BY ALL)
SELECT city, neighborhood,
    CASE WHEN city_enc IS NULL THEN 'unknown_city'
         WHEN neighborhood_enc IS NULL THEN 'unknown_neighborhood'
         ELSE 'not_in_catalog' END AS status,
    n AS listings
FROM ({encode_locations_sql("FROM today")}) ANTI JOIN ({ENCODED_LOCATIONS}) USING (city, neighborhood)
UNION ALL
SELECT city, neighborhood, 'no_listings', 0
FROM ({ENCODED_LOCATIONS}) ANTI JOIN today USING (city, neighborhood)
"""

INDISTINCT_NEIGHBORHOODS = f"""
WITH today AS (
    SELECT city, neighborhood, count(*) AS n, sum(price_per_m2) AS total
    FROM ({CLEAN_FOR_SERVING}) GROUP BY ALL),
splits AS (SELECT threshold FROM ({NODES}) WHERE feature = 'neighborhood_enc'),
placed AS (
    SELECT *, (SELECT count(*) FROM splits WHERE threshold <= neighborhood_enc) AS splits_below
    FROM ({encode_locations_sql("FROM today")}) WHERE city_enc IS NOT NULL AND neighborhood_enc IS NOT NULL)
SELECT city, neighborhood, min(neighborhood) OVER alike AS priced_like,
    count(*) OVER alike AS group_size, n AS listings, total / n AS mean_ppm2,
    total / n / (sum(total) OVER alike / sum(n) OVER alike) AS price_ratio
FROM placed WINDOW alike AS (PARTITION BY city, splits_below) QUALIFY group_size > 1
"""


def _format_per_feature(template: str, separator: str = ", ") -> str:
    """Format the template with each feature's ``name``, 1-based index ``j`` and mask ``bit``."""
    return separator.join(
        template.format(name=name, j=j + 1, bit=2**j) for j, name in enumerate(FEATURES)
    )


# A feature coalition reaches a leaf if the row satisfies the path's splits on all of its features.
# Its value there is the leaf value times the path's cover fractions for the remaining features.
_SHAPLEY_TERM = """sum(worth * if(known & {bit} > 0, weights[bit_count(known)],
    -weights[bit_count(known) + 1])) AS part_{j}"""
_IN_BOUNDS_BIT = "if(coalesce({name}, 1e300) >= lo_{j} AND coalesce({name}, 1e300) < hi_{j}, {bit}, 0)"

LISTINGS_WITH_SHAP = f"""
WITH scored AS ({SCORED_LISTINGS}),
leaves AS MATERIALIZED (
    SELECT row_number() OVER () AS leaf, leaf_value, share,
        {_format_per_feature("lo[{j}] AS lo_{j}, hi[{j}] AS hi_{j}")}
    FROM ({LEAF_BOXES})),
coalitions AS (
    SELECT leaf, known, [1 / 6, 1 / 30, 1 / 60, 1 / 60, 1 / 30, 1 / 6] AS weights,
        leaf_value * {_format_per_feature("if(known & {bit} > 0, 1, share[{j}])", " * ")} AS worth
    FROM leaves, range(64) subsets(known)),
parts AS (
    SELECT leaf * 64 + agreeing AS entry, {_format_per_feature(_SHAPLEY_TERM)}
    FROM coalitions JOIN range(64) patterns(agreeing) ON known & agreeing = known GROUP BY ALL),
contributions AS (
    SELECT ingest_seq, {_format_per_feature("sum(part_{j}) AS shap_{name}")}
    FROM (SELECT ingest_seq, leaf * 64 + {_format_per_feature(_IN_BOUNDS_BIT, " + ")} AS entry
          FROM scored, leaves) JOIN parts USING (entry)
    GROUP BY ingest_seq)
SELECT *, (SELECT sum(worth) FROM coalitions WHERE known = 0) AS base_value
FROM scored JOIN contributions USING (ingest_seq)
"""

SHAP_VALUES = f"""
SELECT ingest_seq, log_prediction, base_value, {_format_per_feature("shap_{name}")} FROM ({LISTINGS_WITH_SHAP})
"""

SHAP_POINTS = f"""
SELECT ingest_seq, unnest({list(FEATURES)}) AS feature,
    unnest([{_format_per_feature("{name}")}]) AS feature_value,
    unnest([{_format_per_feature("shap_{name}")}]) AS shap
FROM ({LISTINGS_WITH_SHAP})
"""

SHAP_IMPORTANCE = f"""
SELECT feature, avg(abs(shap)) AS mean_abs_shap, count(*) AS n,
    (row_number() OVER (ORDER BY round(mean_abs_shap, 12) DESC, feature))::INT AS rank
FROM ({SHAP_POINTS}) GROUP BY feature
"""

_DEFAULT_FLATS = f"""
SELECT *, 55 AS area_m2, 2 AS rooms, 2 AS floor, 0 AS is_private_owner FROM ({ENCODED_LOCATIONS})
"""

MODEL_BUNDLE_ROUND_TRIP = f"""
SELECT city, neighborhood, list_pos, city_enc, neighborhood_enc, predicted AS estimate
FROM ({predicted(_DEFAULT_FLATS)})
"""
