"""DuckDB SQL for serving requests from prepared listings, using brute-force search."""

from flatlens.plans.monitoring_sql import predicted
from flatlens.plans.offers_sql import TOPUP_MERGE
from flatlens.plans.preparation_sql import CLEAN_FOR_SERVING, IS_CLEAN
from flatlens.plans.requests_sql import BEST_FIT_PER_CITY, DISTANCE, VALID

PREPARE_LISTINGS = f"""
SELECT city, count(*) AS n, count(url) AS n_linked FROM ({CLEAN_FOR_SERVING}) GROUP BY city
"""

_EXISTING_LISTINGS = "SELECT 'existing' AS origin, * FROM listings"
_QUARTER = "quarter(make_timestamp(epoch_us(requested_at)))::INT"


def _answers_sql(second_half_sql: str) -> str:
    """Build the answers query. Requests from July on search the listings in ``second_half_sql``."""
    return f"""
    WITH offered AS MATERIALIZED (
        FROM (SELECT *, false AS is_late FROM ({_EXISTING_LISTINGS})
              UNION ALL SELECT *, true FROM ({second_half_sql}))
        WHERE {IS_CLEAN})
    SELECT 'valuation' AS request_kind, request_id,
        (row_number() OVER (PARTITION BY request_id
            ORDER BY round({DISTANCE}, 9) NULLS LAST, origin, ingest_seq))::INT AS rank,
        {_QUARTER} AS batch_no, r.city, origin, ingest_seq, url, l.area_m2, price
    FROM ({predicted(VALID)}) r JOIN offered l ON l.city = r.city AND is_late = ({_QUARTER} > 2)
    QUALIFY rank <= 6
    UNION ALL
    SELECT 'budget', request_id, rank, {_QUARTER}, fit.city,
        origin, ingest_seq, url, l.area_m2, price
    FROM (FROM ({BEST_FIT_PER_CITY}) WHERE rank <= 8) fit
    JOIN (SELECT DISTINCT * FROM budget_requests) r USING (request_id)
    LEFT JOIN offered l ON l.city = fit.city AND is_late = ({_QUARTER} > 2)
        AND url IS NOT NULL AND price <= budget AND l.rooms >= r.rooms
    QUALIFY row_number() OVER (
        PARTITION BY request_id, rank ORDER BY abs(l.area_m2 - fit.area_m2), origin, ingest_seq) = 1
    """


ANSWER_REQUEST_BATCH = (
    f"SELECT * EXCLUDE (batch_no) FROM ({_answers_sql(_EXISTING_LISTINGS)})"
)

SERVE_PREPARED_LISTINGS = _answers_sql(
    f"{TOPUP_MERGE} UNION ALL {_EXISTING_LISTINGS} WHERE NOT EXISTS (FROM topup_listings)"
)
