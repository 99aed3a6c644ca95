"""Tests for CSV parsing, reading and writing. All malformed input is synthetic."""

import csv
import random
from collections import Counter
from pathlib import Path

import pandas as pd

from flatlens.plans import ingestion
from flatlens.schemas import RECORD_COLUMNS
from flatlens.sources import csv_files, csv_lines
from flatlens.sources.output import Output
from tests import builders as b
from tests.comparing import physical_plan, collect_sorted_tuples

HEADER = ",".join(RECORD_COLUMNS)
TEXT_COLUMNS = ["city", "neighborhood", "sub_neighborhood", "url"]
TEXT_FRAGMENTS = [
    "a",
    "ż",
    "🏠",
    " ",
    "\t",
    ",",
    '"',
    '""',
    "\\",
    "#",
    "'",
    "\0",
    "\N{BOM}",
    "null",
    "NaN",
]


def make_random_text(rng: random.Random, fragments: list[str]) -> str:
    return "".join(rng.choices(fragments, k=rng.randint(1, 5)))


def parse_csv_lines(spark, lines):
    rows = [
        {"line_id": n, "file_name": "f.csv", "line_text": text}
        for n, text in enumerate(lines)
    ]
    return csv_lines.parse_lines(b.table(spark, "listing_csv_lines", rows))


def test_invalid_lines_get_a_reject_reason(spark):
    cases = {
        "A,1,2,3,4,5,n,s,True,u": None,
        'A,"1.0",-2.,.5,+4.00,.0,,"",False,': None,
        'A,9223372036854775807.0,,,2147483647,,5" pipe,,,': None,
        "A,1,2,3": "field_count",
        " ": "field_count",
        "A,1,2,3,4,5,n,s,True,u,": "field_count",
        'A,1,2,3,4,5,n,s,True,"u': "field_count",
        'A,1,2,3,4,5,"n"x,s,True,u': "field_count",
        ",ask,2,3,4,5,n,s,maybe,u": "no_city",
        '"",,,,,,,,,': "no_city",
        "A,ask,2,3,4,5,n,s,maybe,u": "bad_number",
        'A,1,2,"48,5",4,5,n,s,True,u': "bad_number",
        "A,1,1e3,3,4,5,n,s,True,u": "bad_number",
        "A,1,NaN,3,4,5,n,s,True,u": "bad_number",
        "A, 1,2,3,4,5,n,s,True,u": "bad_number",
        "A,1,2,3,2.5,5,n,s,True,u": "bad_number",
        "A,1,2,3,4,.,n,s,True,u": "bad_number",
        "A,9223372036854775808,2,3,4,5,n,s,True,u": "bad_number",
        "A,1,2,3,2147483648,5,n,s,True,u": "bad_number",
        "A,1,2,3,4,5,n,s,true,u": "bad_flag",
    }
    parsed_df = parse_csv_lines(spark, [*cases, "", HEADER, "\N{BOM}" + HEADER])
    assert dict(collect_sorted_tuples(parsed_df, "line_text", "reason")) == cases
    assert collect_sorted_tuples(csv_lines.accepted_lines(parsed_df)) == [
        (0, "A", 1, 2.0, 3.0, 4, 5, "n", "s", True, "u"),
        (1, "A", 1, -2.0, 0.5, 4, 0, None, None, False, None),
        (2, "A", 2**63 - 1, None, None, 2**31 - 1, None, '5" pipe', None, None, None),
    ]
    assert collect_sorted_tuples(csv_lines.lines_per_file(parsed_df)) == [
        ("f.csv", 3, len(cases) - 3)
    ]


def test_line_parsing_preserves_text_fields(spark):
    rng = random.Random(1)

    def to_csv_field(text: str) -> str:
        needs_quotes = "," in text or text.startswith('"') or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    texts = [
        tuple(make_random_text(rng, TEXT_FRAGMENTS) for _ in range(4))
        for _ in range(3000)
    ]
    lines = ["{},1,,,,,{},{},,{}".format(*map(to_csv_field, row)) for row in texts]
    accepted_df = csv_lines.accepted_lines(parse_csv_lines(spark, lines))
    actual = collect_sorted_tuples(accepted_df, "line_id", *TEXT_COLUMNS)
    assert actual == [(n, *row) for n, row in enumerate(texts)]


def test_csv_round_trip_is_lossless(spark, out):
    rng = random.Random(2)
    fragments = [*TEXT_FRAGMENTS, "\n", "\r", "\r\n", "\n\n", HEADER]
    rows = [
        b.listing(
            seq,
            price=rng.choice([None, -(2**63), 2**63 - 1, 0]),
            area_m2=rng.choice([None, 1e-300, 0.1 + 0.2, 1e22, float("inf")]),
            is_private_owner=rng.choice([None, True, False]),
            **{name: make_random_text(rng, fragments) for name in TEXT_COLUMNS},
        )
        for seq in range(3000)
    ]
    rows.append(b.listing(-1, sub_neighborhood="x" * 100_000))
    target = Output(spark, out).export("csv")
    for _ in range(2):
        csv_files.write_combined_csv(b.table(spark, "listings", rows), target)
    expected = Counter(tuple(row.get(name) for name in RECORD_COLUMNS) for row in rows)
    assert (
        Counter(map(tuple, csv_files.read_combined_csv(target).collect())) == expected
    )


def test_writes_standard_csv_with_empty_fields_for_missing_values(spark, out):
    row = b.listing(
        1, area_m2=float("nan"), neighborhood="", sub_neighborhood='a "b", c'
    )
    target = Output(spark, out).export("csv")
    csv_files.write_combined_csv(b.table(spark, "listings", [row]).coalesce(1), target)
    (file,) = Path(target.folder.path).glob("*.csv")
    assert file.read_text() == f'{HEADER}\nAster,500000,,,2,1,,"a ""b"", c",False,u1\n'


def test_files_written_by_pandas_are_read_in_order(spark, tmp_path):
    rows = [
        b.listing(n, rooms=n or None, sub_neighborhood='two\n"lines"') for n in range(6)
    ]
    for name, file_rows in {"a ż.csv": rows[:1], "b.csv": rows[1:]}.items():
        pandas_df = pd.DataFrame(file_rows, columns=RECORD_COLUMNS)
        pandas_df.to_csv(tmp_path / name, index=False, encoding="utf-8-sig")
    (tmp_path / "c.csv").write_text(f"{HEADER}\r\nA,1,2\r\n\r\nA,ask,,,,,,,,\r\n")
    parsed_df = csv_lines.parse_records(
        csv_files.read_csv_records(spark, str(tmp_path))
    )
    actual = [
        record
        for _, *record in collect_sorted_tuples(csv_lines.accepted_lines(parsed_df))
    ]
    assert actual == [[row.get(name) for name in RECORD_COLUMNS] for row in rows]
    rejected = collect_sorted_tuples(
        csv_lines.rejected_lines(parsed_df), "line_text", "reason"
    )
    assert rejected == [("A,1,2", "field_count"), ("A,ask,,,,,,,,", "bad_number")]


def test_file_validation_matches_line_validation_without_reparsing(spark, tmp_path):
    lines = [
        *(
            HEADER,
            "A,3.0,1.5,2,1,0,n,s,True,u",
            f"\N{BOM}{HEADER}",
            HEADER,
            f"{HEADER},more",
        ),
        *(
            ",,,,,,,,,",
            'A,price,,,,,"a,b",,,',
            "A,,,,,,,,yes,",
            "A,,,,,,,,,,",
            "A",
            "A,,,,,,,,,",
        ),
    ]
    (tmp_path / "joined.csv").write_text("\n".join(lines), encoding="utf-8")
    parsed_df = csv_lines.parse_records(
        csv_files.read_csv_records(spark, str(tmp_path))
    )
    for report, columns in [
        (csv_lines.accepted_lines, RECORD_COLUMNS),
        (csv_lines.rejected_lines, ["line_text", "reason"]),
        (csv_lines.lines_per_file, ["accepted", "rejected"]),
    ]:
        assert collect_sorted_tuples(
            report(parsed_df), *columns
        ) == collect_sorted_tuples(report(parse_csv_lines(spark, lines)), *columns)
    assert collect_sorted_tuples(
        csv_lines.lines_per_file(parsed_df), "accepted", "rejected"
    ) == [(2, 6)]
    plan = physical_plan(csv_lines.accepted_lines(parsed_df))
    assert "from_csv" not in plan and "to_csv" not in plan


def test_exported_files_pass_strict_validation(spark, out):
    areas = [5e-324, 1e-5, 0.0, 48.5, 1e7, 12_345_678.9, -1.5e300]
    rows = [
        b.listing(n, area_m2=area, sub_neighborhood="a\rb\n")
        for n, area in enumerate(areas)
    ]
    target = Output(spark, out).export("csv")
    csv_files.write_combined_csv(b.table(spark, "listings", rows), target)
    parsed_df = csv_lines.parse_records(
        csv_files.read_csv_records(spark, target.folder.path)
    )
    actual = collect_sorted_tuples(
        csv_lines.accepted_lines(parsed_df), "area_m2", "sub_neighborhood"
    )
    assert actual == [(area, "a\rb\n") for area in sorted(areas)]


def test_partial_overwrite_preserves_other_city_partitions(spark, out):
    slugs_df = b.table(
        spark, "city_slugs", [{"city": c, "file_slug": "007"} for c in ("A", "B")]
    )
    target = Output(spark, out).export("cities")
    for price, cities in [
        (1, ["A", "B", "Łąka Dolna", "X/Y*[z]"]),
        (2, ["Łąka Dolna"]),
    ]:
        listings_df = b.table(
            spark, "listings", [b.listing(1, city=c, price=price) for c in cities]
        )
        csv_files.write_city_csvs(listings_df, slugs_df, target, keep_others=True)
    assert collect_sorted_tuples(
        csv_files.read_city_csvs(target), "city", "file_slug", "price"
    ) == [
        ("A", "007", 1),
        ("B", "007", 1),
        ("X/Y*[z]", "x/y*[z]", 1),
        ("Łąka Dolna", "łąka dolna", 2),
    ]
    (file,) = Path(target.folder.path).glob("file_slug=łąka dolna/*.csv")
    (record,) = csv.DictReader(file.read_text().splitlines())
    assert (tuple(record), record["city"]) == (RECORD_COLUMNS, "Łąka Dolna")


def read_csv_urls(folder: str) -> list[str]:
    """Return the sorted URLs from all CSV files under a folder, as an external reader sees them."""
    return sorted(
        url for file in Path(folder).rglob("*.csv") for url in pd.read_csv(file).url
    )


def test_smaller_export_leaves_no_stale_rows_and_preserves_unrelated_files(spark, out):
    target = Output(spark, out).export("csv")
    large_df = b.table(spark, "listings", [b.listing(n) for n in range(9)]).repartition(
        4
    )
    csv_files.write_combined_csv(large_df, target)
    notes = Path(target.folder.path) / "_notes.txt"
    notes.write_text("mine")
    single_row_df = large_df.where("ingest_seq = 3").coalesce(1)
    assert csv_files.write_combined_csv(single_row_df, target).count() == 1
    assert read_csv_urls(out) == ["u3"] and notes.read_text() == "mine"


def test_city_overwrite_reports_only_that_city_and_preserves_others(
    spark, tmp_path, out
):
    rows = [
        b.listing(n, city=city) for n, city in enumerate(["Aster", "Aster", "Birch"])
    ]
    ingestion.write_listings_by_city(
        spark, b.write_tables(tmp_path, listings=rows), out
    )
    input_dir = b.write_tables(tmp_path, listings=[b.listing(7, city="Birch")])
    counts_df = ingestion.write_listings_by_city(spark, input_dir, out)
    assert collect_sorted_tuples(counts_df, "city", "n") == [("Birch", 1)]
    assert read_csv_urls(out) == ["u0", "u1", "u7"]
    imported_df = ingestion.read_listings_csv(
        spark, input_dir, out, f"{out}/{csv_files.CITY_CSVS}"
    )
    assert collect_sorted_tuples(imported_df, "url") == [("u0",), ("u1",), ("u7",)]


def test_publish_csv_exports_is_idempotent(spark, tmp_path, out):
    input_dir = b.write_tables(
        tmp_path,
        listings=[b.listing(1), b.listing(2, url="u1"), b.listing(3, price=None)],
        topup_listings=[b.scraped(1), b.scraped(4, city="Birch")],
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            ingestion.publish_csv_exports(spark, input_dir, out)
        ) == [
            (1, "city", "aster", 2, 1, 2),
            (1, "combined", "all", 2, 1, 2),
            (2, "city", "aster", 2, 1, 2),
            (2, "city", "birch", 1, 1, 1),
            (2, "combined", "all", 3, 2, 3),
        ]
    assert read_csv_urls(out) == sorted(["u1", "u3", "u4"] * 2)
