"""Builders for small test rows, pages and models. All names, prices and addresses are synthetic."""

import json
import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from flatlens.operators.scoring import PriceModel
from flatlens.schemas import FEATURES, TABLES, TREE_NODE

URL = "https://listings.example/offer/"


def at(month: int, day: int = 1, hour: int = 12, minute: int = 0) -> datetime:
    return datetime(2025, month, day, hour, minute, tzinfo=UTC)


def listing(seq: int, **fields) -> dict:
    defaults = {
        "ingest_seq": seq,
        "city": "Aster",
        "price": 500_000,
        "area_m2": 50.0,
        "rooms": 2,
        "floor": 1,
        "neighborhood": "Mill",
        "is_private_owner": False,
        "url": f"u{seq}",
    }
    return defaults | fields


def scraped(seq: int, **fields) -> dict:
    return listing(seq, **{"batch_id": 1, "scraped_at": at(1)} | fields)


def request(request_id: int, **fields) -> dict:
    defaults = {
        "city": "Aster",
        "neighborhood": "Mill",
        "area_m2": 50.0,
        "rooms": 2,
        "floor": 1,
    }
    return {"request_id": request_id, "requested_at": at(1)} | defaults | fields


def budget(request_id: int, amount: int | None, rooms: int | None = 2) -> dict:
    return {
        "request_id": request_id,
        "requested_at": at(1),
        "budget": amount,
        "rooms": rooms,
    }


def flat(slug, **fields) -> dict:
    item = {"estate": "FLAT", "slug": slug, "totalPrice": {"value": 500_000}}
    return item | {"areaInSquareMeters": 50} | fields


def payload(items) -> str:
    return json.dumps(
        {"props": {"pageProps": {"data": {"searchAds": {"items": items}}}}}
    )


def page_around(text: str) -> str:
    return f'<html><body><script id="__NEXT_DATA__" type="application/json">{text}</script></html>'


def fetch(fetch_id: int, page: int, items: list | None, **fields) -> dict:
    """Build a page fetch row containing ``items``, or a failed fetch if ``items`` is None."""
    defaults = {
        "fetch_id": fetch_id,
        "batch_id": 1,
        "run_kind": "full",
        "slug": "aster",
        "page": page,
        "fetched_at": at(1),
        "html": None if items is None else page_around(payload(items)),
    }
    return defaults | fields


TARGETS = [
    {"target_ord": 1, "slug": "aster", "city": "Aster", "in_topup": True},
    {"target_ord": 2, "slug": "north/aster/mill", "city": "Aster", "in_topup": True},
    {"target_ord": 3, "slug": "lake", "city": "Łąka Dolna", "in_topup": False},
]


def leaf(value: float, cover: int = 1) -> dict:
    return dict.fromkeys(TREE_NODE.names) | {"leaf_value": value, "cover": cover}


def split(feature: str, threshold: float, left, right) -> list[dict]:
    """Build a tree from two subtrees, each given as a leaf or a node list."""
    left, right = (
        [subtree] if isinstance(subtree, dict) else subtree for subtree in (left, right)
    )

    def shift_child_positions(nodes: list[dict], offset: int) -> list[dict]:
        child_keys = ("left_pos", "right_pos")
        return [
            n | {key: n[key] + offset for key in child_keys if n["feature"]}
            for n in nodes
        ]

    root = leaf(None, left[0]["cover"] + right[0]["cover"])
    root |= {
        "feature": feature,
        "threshold": threshold,
        "left_pos": 1,
        "right_pos": 1 + len(left),
    }
    return [
        root,
        *shift_child_positions(left, 1),
        *shift_child_positions(right, 1 + len(left)),
    ]


def random_trees(seed: int, n_trees: int = 6, features=FEATURES) -> list[list[dict]]:
    """Generate a base-score leaf followed by random unbalanced trees.

    A path may split on the same feature more than once, and some paths are unreachable.
    """
    rng = random.Random(seed)
    max_thresholds = {"area_m2": 200, "rooms": 5, "floor": 10, "is_private_owner": 1}

    def build_subtree(depth: int):
        if depth == 0 or (depth < 5 and rng.random() < 0.25):
            return leaf(rng.uniform(-0.2, 0.2), rng.randint(1, 50))
        feature = rng.choice(features)
        threshold = float(rng.randint(1, max_thresholds.get(feature, 3)))
        return split(
            feature, threshold, build_subtree(depth - 1), build_subtree(depth - 1)
        )

    return [[leaf(math.log1p(500_000))], *(build_subtree(6) for _ in range(n_trees))]


def walk(trees: list[list[dict]], row: dict) -> float:
    """Compute the reference model output by traversing each tree and summing the leaf values."""
    total = 0.0
    for nodes in trees:
        node = nodes[0]
        while node["feature"]:
            value = row[node["feature"]]
            goes_left = value is not None and value < node["threshold"]
            node = nodes[node["left_pos" if goes_left else "right_pos"]]
        total += node["leaf_value"]
    return total


def model_tables(
    trees: list[list[dict]], catalog: dict[str, list[str]]
) -> dict[str, list[dict]]:
    labels = {
        "city": catalog,
        "neighborhood": {name for ns in catalog.values() for name in ns},
    }
    return {
        "model_trees": [
            {"tree_id": i, "nodes": nodes} for i, nodes in enumerate(trees)
        ],
        "model_labels": [
            {"label_kind": kind, "label_text": text, "code": code}
            for kind, texts in labels.items()
            for code, text in enumerate(sorted(texts))
        ],
        "model_catalog": [
            {"city": c, "neighborhoods": sorted(ns)} for c, ns in catalog.items()
        ],
    }


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), TABLES[name])


def price_model(
    spark: SparkSession, trees: list, catalog: dict[str, list[str]]
) -> PriceModel:
    return PriceModel(
        *(table(spark, *entry) for entry in model_tables(trees, catalog).items())
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the given input tables to ``folder``, and create any missing ones as empty tables."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            pq.write_table(arrow_table(name, tables.get(name, [])), path)
    return str(folder)


def write_split_tables(folder: Path, n_files: int, **tables: list[dict]) -> str:
    """Write each table as several files, so that Spark reads it in several tasks."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir()
        for n in range(n_files):
            part = arrow_table(name, rows[n::n_files])
            pq.write_table(part, folder / f"{name}.parquet" / f"{n}.parquet")
    return str(folder)
