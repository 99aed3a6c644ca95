"""Tests for parsing page payloads and their items. All malformed pages are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from flatlens.functions.markup import extract_script_text
from flatlens.operators import extraction
from tests import builders as b
from tests.comparing import collect_sorted_tuples

MATCHING_TAGS = [
    '<script id="wanted">',
    "<script type='a>b' id='wanted' defer>",
    "<script id=wanted>",
    "<script\n  type=application/json\n  id=wanted async>",
    '<SCRIPT ID = "wanted" >',
    '<script data-id="other"id="wanted">',
]
NON_MATCHING_TAGS = [
    '<script data-id="wanted">decoy</script>',
    '<script id="WANTED">decoy</script>',
    '<script id="wanted2">decoy</script>',
    "<script id=wanted2>decoy</script>",
    """<script title=' id="wanted" '>decoy</script>""",
    '<!-- <script id="wanted">decoy</script> -->',
    '<script>document.write(\'<script id="wanted">\'); "<!--"</script>',
    '<style>/* <script id="wanted"> */</style>',
    """<a title='<script id="wanted">'>it's</a>""",
    '<div id="wanted">decoy</div>',
    '<scripts id="wanted">decoy</scripts>',
    "<!DOCTYPE html> 1 < 2 <br/> <!-- a - b -- c ---> <!---->",
]


def decoded(spark, *html_pages):
    rows = [b.fetch(n, 1, None, html=html) for n, html in enumerate(html_pages)]
    return extraction.extract_page_payload(b.table(spark, "listing_pages", rows))


def extract_column_values(spark, column, items):
    listings_df = extraction.extract_listings(
        decoded(spark, b.page_around(b.payload(items)))
    )
    return [
        value for _, value in collect_sorted_tuples(listings_df, "item_pos", column)
    ]


def test_extracts_first_script_with_matching_id(spark):
    rng = random.Random(3)
    cases = [
        ("".join(NON_MATCHING_TAGS), ""),
        ('<!-- never closed <script id="wanted">x</script>', ""),
    ]
    for tag in MATCHING_TAGS * 20:
        text = rng.choice(["{}", '{"a": "<b> <!-- </scripts>"}', "\n[1,\n2]"])
        prefix = "".join(rng.sample(NON_MATCHING_TAGS, 4))
        cases.append(
            (f'{prefix}{tag}{text}</script ><script id="wanted">second</script>', text)
        )
    pages_df = spark.createDataFrame(cases, "html string, expected string")
    assert (
        pages_df.filter(
            extract_script_text(col("html"), "wanted") != col("expected")
        ).collect()
        == []
    )


def test_large_page_is_fully_parsed(spark):
    items = [b.flat(f"s{n}", title="<i>" * 50) for n in range(5000)]
    html = "<p class='a'>filler</p><!-- - -->" * 100_000 + b.page_around(
        b.payload(items)
    )
    assert collect_sorted_tuples(decoded(spark, html), "status", "n_flats") == [
        ("ok", 5000)
    ]


def test_page_status(spark):
    valid_payload = b.payload(
        [b.flat("a"), 7, None, b.flat("b", estate="HOUSE"), b.flat("a")]
    )
    cases = {
        None: ("failed", 0, 0),
        "<html>Are you a robot?</html>": ("no_payload", 0, 0),
        b.page_around(""): ("no_payload", 0, 0),
        b.page_around(" "): ("bad_json", 0, 0),
        b.page_around(valid_payload[:-9]): ("bad_json", 0, 0),
        b.page_around(valid_payload + " junk"): ("bad_json", 0, 0),
        b.page_around(valid_payload + ",1"): ("bad_json", 0, 0),
        b.page_around(valid_payload + "]"): ("bad_json", 0, 0),
        b.page_around(valid_payload.replace('"', "'")): ("bad_json", 0, 0),
        b.page_around("null"): ("no_path", 0, 0),
        b.page_around(valid_payload.replace("items", "Items")): ("no_path", 0, 0),
        b.page_around(b.payload({"0": b.flat("a")})): ("no_path", 0, 0),
        b.page_around(b.payload("[]")): ("no_path", 0, 0),
        b.page_around(b.payload([])): ("no_flats", 0, 0),
        b.page_around(b.payload([{"estate": "flat"}, {"Estate": "FLAT"}])): (
            "no_flats",
            2,
            0,
        ),
        b.page_around(b.payload([{"estate": ["FLAT"]}, "FLAT"])): ("no_flats", 2, 0),
        b.page_around(f"\n{valid_payload} "): ("ok", 5, 2),
        b.page_around(valid_payload.replace('"HOUSE"', '"HOUSE", "estate": "FLAT"')): (
            "ok",
            5,
            3,
        ),
    }
    actual = collect_sorted_tuples(
        decoded(spark, *cases), "fetch_id", "status", "n_items", "n_flats"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_items_of_any_json_type_are_listed_in_page_order(spark):
    items = [b.flat("a"), 7, None, {}, {"estate": 1, "slug": ""}, [b.flat("nested")]]
    items_df = extraction.describe_items(
        decoded(spark, b.page_around(b.payload(items)))
    )
    assert collect_sorted_tuples(items_df.drop("fetch_id")) == [
        (0, True, "FLAT", "a", True),
        (1, False, None, None, False),
        (2, False, None, None, False),
        (3, True, None, None, False),
        (4, True, None, "", False),
        (5, False, None, None, False),
    ]


def test_price_parsing_truncates_floats_and_accepts_integer_strings(spark):
    cases = [
        (450000, 450000),
        (12.7, 12),
        (-12.7, -12),
        (2**40, 2**40),
        ("12", 12),
        ("-3", -3),
    ]
    invalid_values = ("12.0", "450 000", "", "1e3", True, None, [1], {}, 2**70, 1e30)
    cases += [(value, None) for value in invalid_values]
    items = [b.flat("a", totalPrice={"value": value}) for value, _ in cases]
    items += [
        b.flat("a", totalPrice=malformed)
        for malformed in (None, "ask", [{"value": 1}], 5)
    ]
    assert (
        extract_column_values(spark, "price", items)
        == [price for _, price in cases] + [None] * 4
    )


def test_area_parsing_accepts_decimal_commas_and_spaces(spark):
    cases = [
        (48.5, 48.5),
        (48, 48.0),
        (1e-7, 1e-7),
        ("48,5", 48.5),
        ("12 345,6", 12345.6),
    ]
    invalid_values = (
        "1,234.5",
        "n/a",
        "48 m²",
        "1\N{NO-BREAK SPACE}000",
        "NaN",
        "1d",
        "",
        True,
        [1],
    )
    cases += [(value, None) for value in invalid_values]
    items = [b.flat("a", areaInSquareMeters=value) for value, _ in cases]
    assert extract_column_values(spark, "area_m2", items) == [area for _, area in cases]


@pytest.mark.parametrize(
    ("field", "column", "values", "expected"),
    [
        (
            "roomsNumber",
            "rooms",
            ["ONE", "SIX_OR_MORE", "SEVEN", "two", 2],
            [1, 6] + [None] * 3,
        ),
        (
            "floorNumber",
            "floor",
            ["GROUND", "TENTH_OR_ABOVE", "CELLAR", None],
            [0, 10, None, None],
        ),
        (
            "isPrivateOwner",
            "is_private_owner",
            [True, False, "true", 1],
            [True, False, None, None],
        ),
        ("slug", "url", ["a-1", "", None, 7], [b.URL + "a-1", None, None, None]),
    ],
)
def test_maps_source_fields_to_column_values(spark, field, column, values, expected):
    assert (
        extract_column_values(
            spark, column, [b.flat("a") | {field: value} for value in values]
        )
        == expected
    )


def test_neighborhood_uses_first_district_even_if_name_is_missing(spark):
    def make_district(name):
        return {"locationLevel": "district", "name": name}

    location_lists = [
        [
            {"locationLevel": "city", "name": "X"},
            make_district("A"),
            make_district("B"),
        ],
        [{"locationLevel": "district"}, make_district("B")],
        [None, 7, make_district(" Żuraw ")],
        [make_district("")],
        [make_district(5)],
        [],
        make_district("not in a list"),
        None,
    ]
    items = [
        b.flat("a", location={"reverseGeocoding": {"locations": locations}})
        for locations in location_lists
    ]
    expected = ["A", None, " Żuraw ", "", None, None, None, None]
    assert extract_column_values(spark, "neighborhood", items) == expected


def test_extraction_outcomes_distinguish_missing_from_unparseable(spark):
    prices = [
        None,
        "ask",
        {},
        {"value": None},
        {"value": "450 000"},
        {"value": []},
        {"value": 1},
    ]
    page = b.page_around(b.payload([b.flat("a", totalPrice=price) for price in prices]))
    outcomes_df = extraction.count_extraction_outcomes(decoded(spark, page)).filter(
        "field_name = 'price'"
    )
    assert collect_sorted_tuples(outcomes_df, "n_absent", "n_unreadable", "n_read") == [
        (4, 2, 1)
    ]
