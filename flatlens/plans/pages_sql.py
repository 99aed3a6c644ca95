"""DuckDB SQL equivalents of the page queries."""

FETCHES = r"""
SELECT *, CASE WHEN html IS NULL THEN 'failed'
               WHEN payload = '' THEN 'no_payload'
               WHEN NOT json_valid(payload) THEN 'bad_json'
               WHEN items IS NULL THEN 'no_path'
               WHEN n_flats = 0 THEN 'no_flats'
               ELSE 'ok' END AS status
FROM (
    SELECT *,
        coalesce(len(items), 0)::INT AS n_items,
        coalesce(len([i FOR i IN items IF (i ->> '$.estate') = 'FLAT']), 0)::INT AS n_flats
    FROM (
        SELECT *, CASE WHEN json_type(found) = 'ARRAY' THEN json_extract(found, '$[*]') END AS items
        FROM (
            SELECT *, try_cast(payload AS JSON) -> '$.props.pageProps.data.searchAds.items' AS found
            FROM (
                SELECT DISTINCT *, regexp_extract(
                    regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
                    '(?s)<script[^>]*\sid=["'']?__NEXT_DATA__["'']?(?:\s[^>]*)?>(.*?)</script>',
                    1) AS payload
                FROM listing_pages))))
"""

ITEMS = f"""
SELECT fetch_id, batch_id, slug, page, unnest(items) AS item,
    unnest(range(len(items)))::INT AS item_pos
FROM ({FETCHES})
"""


def _json_string_sql(json_expr: str, path: str) -> str:
    return f"CASE WHEN json_type({json_expr}, '{path}') = 'VARCHAR' THEN {json_expr} ->> '{path}' END"


def _json_decimal_sql(path: str) -> str:
    text = f"replace(replace(item ->> '{path}', ',', '.'), ' ', '')"
    return rf"""CASE WHEN json_type(item, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                       OR regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)')
                THEN try_cast({text} AS DOUBLE) END"""


def _place(level: str) -> str:
    locations = "json_extract(item, '$.location.reverseGeocoding.locations[*]')"
    return _json_string_sql(
        f"[e FOR e IN {locations} IF (e ->> '$.locationLevel') = '{level}'][1]",
        "$.name",
    )


FLATS = rf"""
SELECT *,
    CASE WHEN json_type(item, '$.totalPrice.value') = 'DOUBLE'
         THEN try_cast(trunc((item ->> '$.totalPrice.value')::DOUBLE) AS BIGINT)
         WHEN regexp_full_match(item ->> '$.totalPrice.value', '\s*[+-]?\d+\s*')
         THEN try_cast(item ->> '$.totalPrice.value' AS BIGINT) END AS price,
    {_json_decimal_sql("$.pricePerSquareMeter.value")} AS price_per_m2,
    {_json_decimal_sql("$.areaInSquareMeters")} AS area_m2,
    list_position(['ONE', 'TWO', 'THREE', 'FOUR', 'FIVE', 'SIX_OR_MORE'],
                  item ->> '$.roomsNumber') AS rooms,
    list_position(['GROUND', 'FIRST', 'SECOND', 'THIRD', 'FOURTH', 'FIFTH', 'SIXTH', 'SEVENTH',
                   'EIGHTH', 'NINTH', 'TENTH_OR_ABOVE'], item ->> '$.floorNumber') - 1 AS floor,
    {_place("district")} AS neighborhood,
    {_place("residential")} AS sub_neighborhood,
    CASE WHEN json_type(item, '$.isPrivateOwner') = 'BOOLEAN'
         THEN (item ->> '$.isPrivateOwner') = 'true' END AS is_private_owner,
    'https://listings.example/offer/' || nullif({_json_string_sql("item", "$.slug")}, '') AS url
FROM ({ITEMS})
WHERE (item ->> '$.estate') = 'FLAT'
"""

RECORD = """city, price, price_per_m2, area_m2, rooms, floor, neighborhood, sub_neighborhood,
    is_private_owner, url"""


def accepted_pages_sql(condition: str) -> str:
    """Build SQL that selects accepted pages from the fetches and targets matching ``condition``."""
    return f"""
    WITH standing AS (
        SELECT * FROM ({FETCHES}) JOIN crawl_targets USING (slug)
        WHERE html IS NOT NULL AND {condition}
        QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY batch_id, slug, page))
    SELECT batch_id, slug, page, fetch_id, city, target_ord, n_flats
    FROM standing p
    WHERE page BETWEEN 1 AND 25 AND page = (
        SELECT count(*) FROM standing q
        WHERE q.batch_id = p.batch_id AND q.slug = p.slug
            AND q.page BETWEEN 1 AND p.page AND q.n_flats > 0)
    """


def crawled_flats_sql(condition: str) -> str:
    """Build SQL that selects the flats on the pages returned by ``accepted_pages_sql``."""
    return f"""
    SELECT flats.* EXCLUDE (item), city, target_ord
    FROM ({FLATS}) flats JOIN ({accepted_pages_sql(condition)}) USING (fetch_id)
    """


PAGE_PAYLOAD_STATUS = f"SELECT fetch_id, status, n_items, n_flats FROM ({FETCHES})"

EXPLODE_LISTING_ITEMS = f"""
SELECT fetch_id, item_pos, coalesce(json_type(item) = 'OBJECT', false) AS is_object,
    {_json_string_sql("item", "$.estate")} AS estate,
    {_json_string_sql("item", "$.slug")} AS offer_slug,
    coalesce(estate = 'FLAT', false) AS is_flat
FROM ({ITEMS})
"""

EXTRACT_LISTINGS = f"""
SELECT fetch_id, item_pos, {RECORD} FROM ({FLATS}) JOIN crawl_targets USING (slug)
"""

EXTRACTION_LOSS_AUDIT = f"""
SELECT batch_id, field.name AS field_name,
    count(*) FILTER (field.raw IS NULL) AS n_absent,
    count(*) FILTER (field.raw IS NOT NULL AND field.value IS NULL) AS n_unreadable,
    count(field.value) AS n_read
FROM (
    SELECT batch_id, unnest([
        {{name: 'price', raw: item ->> '$.totalPrice.value', value: price}},
        {{name: 'price_per_m2', raw: item ->> '$.pricePerSquareMeter.value', value: price_per_m2}},
        {{name: 'area_m2', raw: item ->> '$.areaInSquareMeters', value: area_m2}},
        {{name: 'rooms', raw: item ->> '$.roomsNumber', value: rooms}},
        {{name: 'floor', raw: item ->> '$.floorNumber', value: floor}}]) AS field
    FROM ({FLATS}))
GROUP BY ALL
"""

ACCEPTED_PAGES = accepted_pages_sql("true")

CRAWL_STOP_REPORT = f"""
WITH progress AS (
    SELECT batch_id, slug, count(*) AS n, sum(n_flats) AS total FROM ({ACCEPTED_PAGES}) GROUP BY ALL
), fetches AS (
    SELECT *, coalesce(n, 0)::INT AS pages_accepted, coalesce(total, 0)::BIGINT AS flats
    FROM ({FETCHES}) JOIN crawl_targets USING (slug) LEFT JOIN progress USING (batch_id, slug))
SELECT batch_id, slug, city, pages_accepted, flats,
    CASE WHEN pages_accepted = 25 THEN 'page_limit' ELSE coalesce(
        arg_min(status, fetch_id) FILTER (page = pages_accepted + 1 AND html IS NOT NULL),
        any_value(status) FILTER (page = pages_accepted + 1),
        'missing') END AS stop_reason,
    (count(DISTINCT page) FILTER (page > pages_accepted))::INT AS pages_ignored
FROM fetches
GROUP BY batch_id, slug, city, pages_accepted, flats
"""

DISTRICT_CRAWL_GAIN = f"""
SELECT city,
    count(DISTINCT url) FILTER (slug NOT LIKE '%/%') AS citywide_urls,
    count(DISTINCT url) FILTER (slug LIKE '%/%') AS district_urls,
    count(DISTINCT url) AS all_urls,
    all_urls / nullif(citywide_urls, 0) AS gain
FROM ({crawled_flats_sql("true")})
WHERE url IS NOT NULL
GROUP BY city
"""

TARGET_OVERLAP = f"""
WITH offers AS (
    SELECT *, count(*) OVER (PARTITION BY slug) AS urls
    FROM (SELECT DISTINCT slug, target_ord, url FROM ({crawled_flats_sql("true")}))
    WHERE url IS NOT NULL)
SELECT a.slug AS slug_a, b.slug AS slug_b, a.urls AS urls_a, b.urls AS urls_b,
    count(*) AS shared_urls, count(*) / b.urls AS share_of_b
FROM offers a JOIN offers b ON a.url = b.url AND a.target_ord < b.target_ord
GROUP BY a.slug, b.slug, a.urls, b.urls
"""

PLAN_CRAWL_TARGETS = f"""
WITH RECURSIVE shown AS MATERIALIZED (
    SELECT target_ord, fetch_id, url FROM ({crawled_flats_sql("true")})),
sizes AS MATERIALIZED (
    SELECT target_ord, count(DISTINCT fetch_id) AS n_pages, count(DISTINCT url) AS n_offers
    FROM crawl_targets LEFT JOIN shown USING (target_ord) GROUP BY target_ord),
showings AS MATERIALIZED (
    SELECT unnest(shown_by) AS target_ord, shown_by FROM (
        SELECT list(DISTINCT target_ord) AS shown_by
        FROM shown WHERE url IS NOT NULL GROUP BY url)),
picks AS (
    SELECT []::BIGINT[] AS picked, 0::BIGINT AS gain
    UNION ALL
    (SELECT list_append(picked, target_ord), count(*)
     FROM picks, showings JOIN sizes USING (target_ord) WHERE NOT list_has_any(shown_by, picked)
     GROUP BY picked, target_ord, n_pages
     QUALIFY row_number() OVER (ORDER BY count(*) / n_pages DESC, target_ord) = 1))
SELECT target_ord, slug, city, n_pages, n_offers, len(picked)::INT AS pick_no,
    coalesce(gain, 0) AS new_offers,
    if(gain > 0, sum(n_pages) OVER so_far, NULL)::BIGINT AS pages_so_far,
    if(gain > 0, sum(gain) OVER so_far / sum(gain) OVER (), NULL) AS covered_share
FROM crawl_targets JOIN sizes USING (target_ord) LEFT JOIN picks ON picked[-1] = target_ord
WINDOW so_far AS (ORDER BY len(picked) NULLS LAST)
"""
