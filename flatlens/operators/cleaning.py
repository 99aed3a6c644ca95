"""Data quality rules that filter out rentals, data entry errors and incomplete listings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, lit, log1p, try_divide, when

from flatlens.functions.numbers import nan_to_null


@dataclass(frozen=True)
class CleaningRules:
    """Inclusive bounds for a valid listing."""

    price: tuple[int, int] = (50_000, 5_000_000)
    area_m2: tuple[float, float] = (15.0, 250.0)
    max_unit_price: float = 40_000.0

    def checks(self) -> dict[str, Column]:
        """Return the ordered predicates a clean row must satisfy, keyed by reject reason."""
        price, area = col("price"), col("area_m2")
        return {
            "incomplete": price.isNotNull() & area.isNotNull() & ~isnan(area),
            "price_range": price.between(*self.price),
            "area_range": area.between(*self.area_m2),
            "unit_price_cap": unit_price() <= self.max_unit_price,
        }

    def is_clean(self) -> Column:
        is_complete, price_in_range, area_in_range, within_cap = self.checks().values()
        return is_complete & price_in_range & area_in_range & within_cap

    def reject_reason(self) -> Column:
        """Return the name of the first failed check, or null for a clean row."""
        return coalesce(
            *(when(~check, reason) for reason, check in self.checks().items())
        )


RULES = CleaningRules()


def unit_price() -> Column:
    """Compute the price per square metre. The advertised value is rounded and sometimes stale."""
    return try_divide("price", "area_m2")


def drop_incomplete(listings: DataFrame) -> DataFrame:
    """Drop rows with a missing price or area."""
    return listings.filter(RULES.checks()["incomplete"])


def filter_price_range(listings: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Drop rows with an out-of-range price, such as rentals and placeholder values."""
    return listings.filter(rules.checks()["price_range"])


def filter_area_range(listings: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Drop rows with an out-of-range area."""
    return listings.filter(rules.checks()["area_range"])


def cap_unit_price(listings: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Recompute ``price_per_m2`` and drop the rows above the cap."""
    return listings.filter(rules.checks()["unit_price_cap"]).withColumn(
        "price_per_m2", unit_price()
    )


def fill_neighborhood(listings: DataFrame) -> DataFrame:
    """Fill null neighborhoods with the city name."""
    return listings.withColumn("neighborhood", coalesce("neighborhood", "city"))


def coerce_owner_flag(
    listings: DataFrame, unknown_is_private: bool = True
) -> DataFrame:
    """Fill nulls in ``is_private_owner``, since the model requires a non-null value."""
    flag = coalesce("is_private_owner", lit(unknown_is_private))
    return listings.withColumn("is_private_owner", flag)


def filter_valid_listings(
    listings: DataFrame, rules: CleaningRules = RULES
) -> DataFrame:
    """Return the rows that pass all checks, with ``price_per_m2`` recomputed."""
    return (
        listings.transform(drop_incomplete)
        .transform(filter_price_range, rules)
        .transform(filter_area_range, rules)
        .transform(cap_unit_price, rules)
    )


def clean_for_serving(listings: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Clean listings for valuation and market reports, filling null neighborhoods."""
    return fill_neighborhood(filter_valid_listings(listings, rules))


def clean_for_training(listings: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Clean listings for exploration and training, fill null owner flags and add ``log_price``."""
    return (
        coerce_owner_flag(filter_valid_listings(listings, rules))
        .drop("url", "sub_neighborhood")
        .withColumn("log_price", log1p("price"))
    )


def cleaning_rejects(listings: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Return the rows rejected by the cleaning rules, with a ``reason`` column."""
    return (
        listings.filter(~rules.is_clean())
        .withColumn("reason", rules.reject_reason())
        .withColumn("area_m2", nan_to_null(col("area_m2")))
    )
