"""A complete set of synthetic input tables with a high proportion of edge cases."""

import random
from datetime import timedelta

from flatlens.schemas import RECORD_COLUMNS
from tests import builders as b

NAN = float("nan")
CITIES = ["Aster", "Aster", "Aster", "Łąka Dolna", "all", "Overall"]
NEIGHBORHOODS = [
    "Mill",
    "Mill",
    "Mill",
    "mill",
    "Mill ",
    "",
    None,
    "Żuraw",
    "Zoo",
    "🏠",
]
CATALOG = {
    "Aster": ["Aster", "Mill", "Zoo", "Żuraw", "🏠", ""],
    "Łąka Dolna": ["Mill"],
    "Overall": ["Zoo", "Mill"],
    "Vanished": ["Pier"],
}


def build_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def random_record() -> dict:
        city = rng.choice(CITIES)
        prices = [
            None,
            0,
            49_999,
            50_000,
            5_000_000,
            2**40,
            500_000,
            2_000_000,
            2_000_001,
        ]
        areas = [None, NAN, 0.0, 14.9, 15.0, 250.0, 250.1, 50.0, 50.0]
        return {
            "city": city,
            "price": rng.choice(prices + [rng.randint(200, 900) * 1000] * 14),
            "price_per_m2": rng.choice([None, NAN, 1e-5, 12_345.5, 2e7]),
            "area_m2": rng.choice(areas + [rng.randint(200, 1200) / 10] * 14),
            "rooms": None if city == "Overall" else rng.choice([None, 1, 2, 2, 3, 6]),
            "floor": None if city == "Łąka Dolna" else rng.choice([None, 0, 1, 4, 10]),
            "neighborhood": rng.choice(NEIGHBORHOODS),
            "sub_neighborhood": rng.choice([None, "", ' a,"b"\\\r\nc ', "#1"]),
            "is_private_owner": rng.choice([None, True, False]),
            "url": rng.choice(
                [None, "", "hot", "Hot"] + [f"u{rng.randint(1, 250)}"] * 8
            ),
        }

    def random_timestamp():
        return b.at(
            rng.choice([1, 3, 5, 7, 8]), rng.choice([1, 31]), rng.choice([0, 23]), 59
        )

    def random_item():
        invalid_items = [
            None,
            7,
            "ad",
            [b.flat("nested")],
            {},
            b.flat("house", estate="HOUSE"),
        ]
        district = {
            "locationLevel": "district",
            "name": rng.choice([*NEIGHBORHOODS, 7]),
        }
        fields = {
            "totalPrice": rng.choice(
                [None, "ask", {"value": "12.0"}, {"value": 450_000.7}]
            ),
            "pricePerSquareMeter": {
                "value": rng.choice([9000, "9 000,5", "1,234.5", None, ""])
            },
            "areaInSquareMeters": rng.choice([48.5, "48,5", "n/a", True]),
            "roomsNumber": rng.choice(["TWO", "SIX_OR_MORE", "two", 2, None]),
            "floorNumber": rng.choice(["GROUND", "TENTH_OR_ABOVE", "CELLAR"]),
            "isPrivateOwner": rng.choice([True, False, "true", 1]),
            "location": {"reverseGeocoding": {"locations": [None, district]}},
        }
        slug = rng.choice([None, "", 5] + [f"s{rng.randint(1, 80)}"] * 9)
        flat_item = b.flat(slug, **dict(rng.sample(sorted(fields.items()), 4)))
        return rng.choice(invalid_items + [flat_item] * 14)

    def random_fetch(fetch_id: int) -> dict:
        batch_id = rng.randint(1, 4)
        row = b.fetch(
            fetch_id,
            rng.choice([-1, 0, 1, 1, 1, 2, 2, 2, 3, 3, 4, 26]),
            [random_item() for _ in range(rng.randint(0, 8))],
            batch_id=batch_id,
            run_kind="full" if batch_id % 2 else "topup",
            slug=rng.choice(["unknown", *(target["slug"] for target in b.TARGETS)]),
            fetched_at=random_timestamp(),
        )
        malformed_html = [
            None,
            "",
            "robot check",
            *map(b.page_around, ["", '{"props":', "{}", "null"]),
        ]
        return row | {"html": rng.choice(malformed_html + [row["html"]] * 30)}

    def random_csv_line() -> str:
        price = rng.randint(30, 900) * 1000
        offer_id = rng.randint(1, 40)
        valid_line = f"Aster,{price}.0,,50.5,2.0,0,Mill,,True,{b.URL}s{offer_id}"
        header = ",".join(RECORD_COLUMNS)
        edits = [("Aster", ""), ("2.0", "2.5"), ("True", "true")]
        edits += [("Mill", '"a,""b"""'), ("Mill", '"')]
        invalid_lines = ["", header, "\N{BOM}" + header, "a,b", valid_line + ","]
        return rng.choice(
            [valid_line] * 9
            + [valid_line.replace(*edit) for edit in edits]
            + invalid_lines
        )

    def get_request_time(request_id: int):
        return [b.at(1), b.at(6, 30, 23, 59), b.at(7, 1, 0)][request_id % 3]

    def random_valuation_request(request_id: int) -> dict:
        return b.request(
            request_id,
            requested_at=get_request_time(request_id),
            city=rng.choice([*CITIES, "Vanished", None]),
            neighborhood=rng.choice(NEIGHBORHOODS),
            area_m2=rng.choice([None, NAN, 0.0, 200.1] + [15.0, 50.0, 71.3, 200.0] * 3),
            rooms=rng.choice([None, 0, 6] + [1, 2, 5] * 5),
            floor=rng.choice([None, -1, 2**31 - 1] + [0, 3, 10] * 5),
        )

    def random_budget_request(request_id: int) -> dict:
        amount = rng.choice(
            [None, 99_999, 100_000, 400_000, 500_000, 650_001, 3_000_000, 2**40]
        )
        request = b.budget(request_id, amount, rng.choice([None, 0, 1, 2, 2, 5]))
        return request | {"requested_at": get_request_time(request_id)}

    def random_price_lookup(lookup_id: int) -> dict:
        as_of = rng.choice(
            [
                None,
                *(
                    random_timestamp() + timedelta(microseconds=n)
                    for n in (-1, 0, 0, 1)
                ),
            ]
        )
        return {"lookup_id": lookup_id, "url": random_record()["url"], "as_of": as_of}

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 5)
        return rng.sample(rows, len(rows))

    return {
        "listings": [
            b.listing(seq, **random_record())
            for seq in rng.sample(range(-200, 900), 400)
        ],
        "topup_listings": with_duplicates(
            [
                b.scraped(seq, scraped_at=random_timestamp(), **random_record())
                for seq in range(300)
            ]
        ),
        "listing_pages": with_duplicates(
            [random_fetch(fetch_id) for fetch_id in range(200)]
        ),
        "listing_csv_lines": [
            {
                "line_id": n,
                "file_name": f"f{n // 30}.csv",
                "line_text": random_csv_line(),
            }
            for n in range(100)
        ],
        "valuation_requests": with_duplicates(
            [random_valuation_request(n) for n in range(150)]
        ),
        "budget_requests": with_duplicates(
            [random_budget_request(n) for n in range(60)]
        ),
        "crawl_targets": b.TARGETS,
        "city_slugs": [
            {"city": "Aster", "file_slug": "007"},
            {"city": "all", "file_slug": "007"},
        ],
        "price_lookups": with_duplicates([random_price_lookup(n) for n in range(300)]),
        **b.model_tables(b.random_trees(seed), CATALOG),
    }
