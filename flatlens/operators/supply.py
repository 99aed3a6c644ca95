"""Count and area statistics of the listings within each budget, computed without a range join.

The median and maximum area are found by radix selection. Each city's distinct areas are ranked,
and the target rank is resolved one digit at a time: a cumulative sum ordered by price gives each
budget its listing count for every possible next digit. The sum covers one row per distinct price,
so its size is bounded by the budget limit regardless of city size.

Only the counts that some budget needs are shuffled. Before the shuffle, tasks merge prices that
are equivalent for all budgets and prune areas whose rank prefix matches no search.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    struct,
    when,
)

from flatlens.operators.budgets import BUDGET_LIMITS, BUDGET_QUERY_KEYS
from flatlens.operators.joins import join_lookup
from flatlens.operators.merging import union_batches
from flatlens.operators.ranking import add_sorted_position
from flatlens.operators.staging import checkpointed, stage

DIGIT_BITS = 4
# Prices are joined to budgets on bands of this width, so the budget limit also bounds the size of
# that lookup table.
PRICE_BAND_WIDTH = 1_000

_RADIX = 2**DIGIT_BITS
_PREFIX_GROUP_KEYS = ["city", "wanted_rooms", "prefix"]


def affordable_supply(queries: DataFrame, listings: DataFrame) -> DataFrame:
    """Summarize, per query and city, the listings within budget that have a URL and enough rooms.

    Returns their count, their ``share`` of the city's listings, and their exact median and maximum
    area. Both areas are null if no listing matches.
    """
    min_rooms, max_rooms = BUDGET_LIMITS["rooms"]
    is_eligible = (
        col("url").isNotNull()
        & (col("rooms") >= min_rooms)
        & (col("price") <= BUDGET_LIMITS["budget"][1])
    )
    rooms = least("rooms", lit(max_rooms)).alias("rooms")
    eligible_area = when(is_eligible, col("area_m2")).alias("area_m2")
    area_counts = checkpointed(listings.groupBy("city", eligible_area).count())
    areas = stage(
        add_sorted_position(
            area_counts.select("city", "area_m2").dropna(), "city", "area_m2", "area_no"
        ),
        last=F.max("area_no"),
    )
    queries = checkpointed(queries)
    eligible = _round_prices_up_to_budgets(listings.filter(is_eligible), queries)
    ranked = join_lookup(eligible, areas, ["city", "area_m2"], "ingest_seq")
    candidates = checkpointed(
        ranked.select("city", rooms, "area_no", "price")
    ).withColumn("wanted_rooms", explode(sequence(lit(min_rooms), "rooms")))

    city_counts = area_counts.groupBy("city").agg(F.sum("count").alias("listings"))
    all_cities = city_counts.agg(collect_list(struct("city", "listings"))).scalar()
    null_long = lit(None).cast("long")
    searches = (
        queries.withColumn("cities", all_cities)
        .select(*BUDGET_QUERY_KEYS, inline("cities"))
        .withColumn("sought", explode(lit(["lower", "upper", "last"])))
        .withColumns(
            {"prefix": lit(0).cast("long"), "n": null_long, "position": null_long}
        )
    )
    for shift in reversed(
        range(0, (areas.metrics["last"] or 1).bit_length(), DIGIT_BITS)
    ):
        searches = _extend_prefix(checkpointed(searches), candidates, shift)

    resolved = searches.withColumn("area_no", when(col("n") > 0, col("prefix")))
    is_last = col("sought") == "last"
    area = col("area_m2")
    return (
        join_lookup(resolved, areas, ["city", "area_no"], "budget", "left")
        .groupBy(*BUDGET_QUERY_KEYS, "city")
        .agg(
            F.max("n").alias("n_affordable"),
            F.max(col("n") / col("listings")).alias("share"),
            avg(when(~is_last, area)).alias("median_area"),
            F.max(area).alias("max_area"),
        )
    )


def _round_prices_up_to_budgets(listings: DataFrame, queries: DataFrame) -> DataFrame:
    """Raise each price to at least the lowest budget in its band or above.

    Listings with no such budget are dropped. Rounding never moves a price past a budget, so every
    budget matches the same listings as before.
    """
    min_budgets = queries.groupBy(_price_band("budget")).agg(
        F.min("budget").alias("next_budget")
    )
    first_band = lag("band", default=-1).over(Window.orderBy("band")) + 1
    ranges = min_budgets.withColumn("first_band", first_band)
    bands = ranges.select(
        explode(sequence("first_band", "band")).alias("band"), "next_budget"
    )
    joined = join_lookup(
        listings.select("*", _price_band("price")), bands, ["band"], "ingest_seq"
    )
    return joined.withColumn("price", greatest("price", "next_budget")).select(
        listings.columns
    )


def _price_band(amount_col: str) -> Column:
    clamped = least(greatest(amount_col, lit(0)), lit(BUDGET_LIMITS["budget"][1]))
    return ceil(clamped / PRICE_BAND_WIDTH).alias("band")


def _extend_prefix(searches: DataFrame, candidates: DataFrame, shift: int) -> DataFrame:
    """Extend each ``prefix`` by one digit and make ``position`` relative to the new prefix."""
    upper_digits = shiftright(col("area_no").cast("long"), shift)
    count_cols = [f"up_to_{digit}" for digit in range(_RADIX)]
    active_prefixes = searches.groupBy(_PREFIX_GROUP_KEYS).agg(
        F.min("budget").alias("lowest_budget"), F.max("budget").alias("highest_budget")
    )
    prefixed = candidates.withColumn("prefix", shiftright(upper_digits, DIGIT_BITS))
    counts_by_price = (
        join_lookup(
            prefixed, active_prefixes, _PREFIX_GROUP_KEYS, monotonically_increasing_id()
        )
        .filter(col("price") <= col("highest_budget"))
        .groupBy(
            *_PREFIX_GROUP_KEYS, greatest("price", "lowest_budget").alias("budget")
        )
        .agg(
            *(
                count_if(upper_digits % _RADIX <= digit).alias(name)
                for digit, name in enumerate(count_cols)
            )
        )
    )
    window = Window.partitionBy(_PREFIX_GROUP_KEYS).orderBy("budget")
    totals = array(*(coalesce(F.sum(name).over(window), lit(0)) for name in count_cols))
    n = col("n")
    target = col("sought")
    skipped = col("passed")
    initial_position = (
        when(target == "lower", floor((n - 1) / 2))
        .when(target == "upper", floor(n / 2))
        .otherwise(n - 1)
    )
    return (
        union_batches(searches, counts_by_price)
        .withColumn("up_to", totals)
        .filter(target.isNotNull())
        .withColumn("n", coalesce(n, element_at("up_to", -1)))
        .withColumn("position", coalesce("position", initial_position))
        .withColumn("passed", F.filter("up_to", lambda total: total <= col("position")))
        .withColumn("prefix", col("prefix") * _RADIX + size(skipped))
        .withColumn("position", col("position") - coalesce(array_max(skipped), lit(0)))
        .select(searches.columns)
    )
