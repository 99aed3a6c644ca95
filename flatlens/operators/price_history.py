"""Track changes in each offer's asking price across scrapes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    lag,
    lit,
    log,
    max_by,
    min_by,
    struct,
    when,
)

from flatlens.functions.utc import utc_hour, utc_month
from flatlens.operators.as_of import as_of_join
from flatlens.operators.cleaning import filter_valid_listings
from flatlens.operators.merging import dedup_by_url
from flatlens.operators.staging import stage

SIGHTING_COLUMNS = ["url", "scraped_at", "ingest_seq", "city", "price"]


def price_sightings(scraped: DataFrame) -> DataFrame:
    """Return the last ingested row with a non-null price for each URL and scrape time.

    Can be applied incrementally: running it on its own output plus new rows gives the same result
    as a full recompute.
    """
    priced = scraped.select(SIGHTING_COLUMNS).dropna(subset=["url", "price"])
    return dedup_by_url(priced, [bitwise_not("ingest_seq")], within=["scraped_at"])


def price_periods(sightings: DataFrame) -> DataFrame:
    """Collapse each offer's consecutive same-price sightings into validity periods (SCD Type 2).

    Periods are numbered chronologically. Runs are numbered within each hour and then offset using
    hourly summaries, so no task has to sort all sightings of a hot key such as a promoted offer.
    """
    hour_keys, price = ["url", "hour"], col("price")
    hour_window = Window.partitionBy(hour_keys).orderBy("scraped_at")
    with_changes = (
        sightings.withColumn("hour", utc_hour("scraped_at"))
        .withColumn("changed", price != lag(price).over(hour_window))
        .withColumn("changes", count_if("changed").over(hour_window))
    )
    runs = with_changes.groupBy(*hour_keys, "changes", "price").agg(
        F.min(struct("scraped_at", "city")).alias("first"),
        F.max("scraped_at").alias("last_seen"),
        count("*").alias("sightings"),
    )
    hourly = runs.groupBy(hour_keys).agg(
        min_by(price, "changes").alias("opening"),
        max_by(price, "changes").alias("closing"),
        F.max("changes").alias("changes"),
    )
    offer_window = Window.partitionBy("url").orderBy("hour")
    is_new_period = ~col("opening").eqNullSafe(lag("closing").over(offer_window))
    offset = F.sum(col("anew") + col("changes")).over(offer_window) - col("changes")
    offsets = hourly.withColumn("anew", is_new_period.cast("int")).select(
        *hour_keys, offset.alias("begun")
    )

    period_no = (col("begun") + col("changes")).cast("int")
    periods = (
        runs.join(offsets, hour_keys)
        .groupBy("url", period_no.alias("period_no"), "price")
        .agg(
            F.min("first").alias("first"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
        )
    )
    # Also emit each period under the previous period number to supply that period's valid_to.
    is_original = col("step") == 0
    period = struct("first", "price", "last_seen", "sightings")
    return (
        periods.withColumn("step", explode(lit([0, 1])))
        .groupBy("url", (col("period_no") - col("step")).alias("period_no"))
        .agg(
            F.max(when(is_original, period)).alias("own"),
            F.max(when(~is_original, col("first.scraped_at"))).alias("valid_to"),
        )
        .filter(col("period_no") > 0)
        .select(
            "url",
            "period_no",
            "own.first.city",
            "own.price",
            col("own.first.scraped_at").alias("valid_from"),
            "valid_to",
            "own.last_seen",
            "own.sightings",
        )
    )


def prices_on_dates(lookups: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each distinct lookup to its offer's price period at ``as_of``, adding a ``status``.

    The status is ``missing_field``, ``unknown_offer``, ``not_yet_seen`` or ``found``. A period
    includes its start time, and the last period is open-ended. If the lookup table is small, the
    history is pre-filtered with a broadcast semi join.
    """
    staged = stage(
        lookups.select("lookup_id", "url", "as_of").dropDuplicates(["lookup_id"])
    )
    if staged.is_small:
        periods = periods.join(staged.for_join, "url", "left_semi")
    # Add a sentinel row with a null timestamp to cover the time before each offer's first period.
    start = col("valid_from")
    times = when(col("period_no") == 1, array(lit(None), start)).otherwise(array(start))
    period = when(
        col("as_of").isNotNull(), struct("period_no", "price", start, "valid_to")
    )
    history = periods.withColumn("as_of", explode(times)).select(
        "url", "as_of", period.alias("period"), lit(True).alias("is_known")
    )
    status = (
        when(col("url").isNull() | col("as_of").isNull(), "missing_field")
        .when(col("is_known").isNull(), "unknown_offer")
        .when(col("period").isNull(), "not_yet_seen")
        .otherwise("found")
    )
    joined = as_of_join(staged.rows, history, "url", "as_of", "lookup_id")
    return joined.select(*staged.rows.columns, status.alias("status"), "period.*")


def compute_repeat_offer_index(scraped: DataFrame) -> DataFrame:
    """Compute a monthly price index per city from offers also listed there the previous month.

    ``ratio_to_previous`` is the geometric mean of their price ratios, and ``price_index`` chains
    those from a base of 100. Offers are deduplicated to one row per month before the comparison.
    """
    month = col("month_start")
    columns = ["url", "ingest_seq", "city", "price", "area_m2"]
    sightings = scraped.filter(col("url").isNotNull()).select(
        utc_month("scraped_at").alias("month_start"), *columns
    )
    offers = filter_valid_listings(dedup_by_url(sightings, within=["month_start"]))
    prev = lag(struct(month, "city", "price")).over(
        Window.partitionBy("url").orderBy(month)
    )
    is_pair = (col("before.month_start") == add_months(month, -1)) & (
        col("before.city") == col("city")
    )
    log_ratio = when(is_pair, log(col("price") / col("before.price")))
    cumulative_log_ratio = F.sum("change").over(
        Window.partitionBy("city").orderBy(month)
    )
    return (
        offers.withColumn("before", prev)
        .groupBy("city", month)
        .agg(
            count("*").alias("n_offers"),
            count(log_ratio).alias("n_pairs"),
            avg(log_ratio).alias("change"),
        )
        .withColumn("ratio_to_previous", exp("change"))
        .withColumn("price_index", 100 * exp(coalesce(cumulative_log_ratio, lit(0))))
        .drop("change")
    )
