"""Prioritize crawl targets with a greedy weighted set cover, ranked by new offers per page.

Offers that appear in the same targets are covered together, so they are pre-aggregated by target
set. Each iteration then scans only the sets, not the individual offers.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, count_distinct, explode, lit

from flatlens.operators.crawl import offers_by_target_set
from flatlens.operators.staging import checkpointed, stage

# Maps the targets selected so far to the uncovered offer count per target, omitting zero counts.
GainFunction = Callable[[list[int]], dict[int, int]]

_PLAN_METRICS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["target_ord", "n_pages", "n_offers"], pa.int64()),
        "pick_no": pa.int32(),
        **dict.fromkeys(["new_offers", "pages_so_far"], pa.int64()),
        "covered_share": pa.float64(),
    }
)


def plan_targets(listings: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each target's page and offer counts in ``listings`` and its plan position, if any.

    Each step selects the target with the most uncovered offers per page, breaking ties by lowest
    ``target_ord``. ``pages_so_far`` is the cumulative page cost of reaching that step's
    ``covered_share`` of all offers.
    """
    flats = checkpointed(listings.select("target_ord", "batch_id", "page", "url"))
    page_counts = dict(
        flats.groupBy("target_ord").agg(count_distinct("batch_id", "page")).collect()
    )
    target_sets = stage(offers_by_target_set(flats), offers=F.sum("count"))
    compute_gains = (
        _local_gains(target_sets.rows)
        if target_sets.is_small
        else _distributed_gains(target_sets.rows)
    )

    selected, gains, total_pages, n_covered = [], compute_gains([]), 0, 0
    plan_metrics = {
        x: {"target_ord": x, "n_pages": page_counts[x], "n_offers": gains.get(x)}
        for x in page_counts
    }
    while gains:
        best = min(
            gains,
            key=lambda target: (-Fraction(gains[target], page_counts[target]), target),
        )
        selected.append(best)
        total_pages = total_pages + page_counts[best]
        n_covered = n_covered + gains[best]
        plan_metrics[best].update(
            pick_no=len(selected),
            new_offers=gains[best],
            pages_so_far=total_pages,
            covered_share=n_covered / target_sets.metrics["offers"],
        )
        gains = compute_gains(selected)
    plan = targets.sparkSession.createDataFrame(
        pa.Table.from_pylist([*plan_metrics.values()], _PLAN_METRICS_SCHEMA)
    )
    targets_with_plan = targets.select("target_ord", "slug", "city").join(
        plan, "target_ord", "left"
    )
    return targets_with_plan.fillna(0, ["n_pages", "n_offers", "new_offers"])


def _distributed_gains(target_sets: DataFrame) -> GainFunction:
    """Build a gain function that scans the sets once per call and collects one count per target."""

    def compute_gains(selected: list[int]) -> dict[int, int]:
        uncovered = target_sets.filter(
            ~arrays_overlap("targets", lit(selected).cast("array<long>"))
        )
        exploded = uncovered.select(explode("targets").alias("target"), "count")
        return dict(exploded.groupBy("target").sum("count").collect())

    return compute_gains


def _local_gains(target_sets: DataFrame) -> GainFunction:
    """Build a driver-side gain function that avoids a Spark job per call.

    The target sets are collected, so they must be small enough to broadcast.
    """
    sets_table = target_sets.toArrow()
    target_ords = pc.list_flatten(sets_table["targets"])
    set_indices = pc.list_parent_indices(sets_table["targets"])
    exploded = pa.table(
        {"target": target_ords, "count": sets_table["count"].take(set_indices)}
    )

    def compute_gains(selected: list[int]) -> dict[int, int]:
        is_covered = np.zeros(len(sets_table), bool)
        is_covered[set_indices.to_numpy()[np.isin(target_ords, selected)]] = True
        uncovered = exploded.filter(~is_covered[set_indices.to_numpy()])
        sums = uncovered.group_by("target").aggregate([("count", "sum")]).to_pydict()
        return dict(zip(sums["target"], sums["count_sum"]))

    return compute_gains
