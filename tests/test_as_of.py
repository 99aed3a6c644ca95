"""Test point-in-time price lookups: the as-of join, period boundaries and persisted history."""

import random
from datetime import timedelta
from pathlib import Path

from pyspark.sql import functions as F

from flatlens.operators import as_of
from flatlens.plans import offers
from flatlens.sources.output import Output
from tests import builders as b
from tests.comparing import get_file_mtimes, measure_shuffle_rows, collect_sorted_tuples

TICK = timedelta(microseconds=1)


def test_as_of_join_balances_skewed_keys_and_timestamps_and_matches_brute_force(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    keys = ["hot"] * 12 + [None, "", "a", "A", "b", "c"]
    history = {(rng.choice(keys[:-1]), rng.randrange(2000)): n for n in range(600)}
    rows = [(n, rng.choice(keys), rng.choice([None, 900, 900, n])) for n in range(2000)]
    original_checkpointed = as_of.checkpointed
    checkpoints = []

    def capture_checkpoint(events_df):
        checkpoints.append(original_checkpointed(events_df))
        return checkpoints[-1]

    monkeypatch.setattr(as_of, "checkpointed", capture_checkpoint)
    joined_df = as_of.as_of_join(
        spark.createDataFrame(rows, "id long, key string, moment int"),
        spark.createDataFrame(
            [(*x, history[x]) for x in history], "key string, moment int, n int"
        ),
        "key",
        "moment",
        "id",
    )

    def get_value_as_of(key: str | None, timestamp: int | None) -> int | None:
        if None not in (key, timestamp):
            candidates = (x for x in history if x[0] == key and x[1] <= timestamp)
            return history.get(max(candidates, default=None))

    assert collect_sorted_tuples(joined_df) == [
        (*row, get_value_as_of(*row[1:])) for row in rows
    ]
    assert measure_shuffle_rows(joined_df) == [
        len(rows) + sum(key is not None for key, _ in history)
    ]
    assert checkpoints[0].groupBy("range").count().agg(F.max("count")).first()[0] < 520


def test_periods_have_microsecond_boundaries_and_last_is_open_ended(
    spark, tmp_path, out
):
    prices = {1: 100, 3: 100, 5: 90, 6: None, 9: 100}
    scraped = [
        b.scraped(n, url="a", scraped_at=b.at(1, n), price=x) for n, x in prices.items()
    ]
    scraped += [
        b.scraped(20, url="", price=7),
        b.scraped(21, url="unpriced", price=None),
    ]
    cases = [
        ("a", b.at(1, 1) - TICK, "not_yet_seen", None, None),
        ("a", b.at(1, 1), "found", 1, 100),
        ("a", b.at(1, 5) - TICK, "found", 1, 100),
        ("a", b.at(1, 5), "found", 2, 90),
        ("a", b.at(1, 7), "found", 2, 90),
        ("a", b.at(12), "found", 3, 100),
        ("", b.at(2), "found", 1, 7),
        ("A", b.at(2), "unknown_offer", None, None),
        ("unpriced", b.at(2), "unknown_offer", None, None),
        ("a", None, "missing_field", None, None),
        (None, b.at(2), "missing_field", None, None),
    ]
    lookups = [
        {"lookup_id": n, "url": x[0], "as_of": x[1]} for n, x in enumerate(cases)
    ]
    input_dir = b.write_tables(
        tmp_path / "input", topup_listings=scraped, price_lookups=lookups * 2
    )

    def look_up_prices(*dirs: str, **options: str) -> list[tuple]:
        result_df = offers.price_on_date(spark, *dirs, **options)
        return collect_sorted_tuples(
            result_df, "lookup_id", "status", "period_no", "price"
        )

    expected = [(n, *case[2:]) for n, case in enumerate(cases)]
    history_dir = f"{out}/{offers.HISTORY}"
    assert look_up_prices(input_dir, out) == expected
    mtimes = get_file_mtimes(history_dir)
    assert (
        look_up_prices(input_dir, out) == expected
        and get_file_mtimes(history_dir) == mtimes
    )
    lookups_dir = b.write_tables(tmp_path / "lookups", price_lookups=lookups)
    assert look_up_prices(lookups_dir, history_dir=history_dir) == expected

    late_record = b.scraped(30, url="a", scraped_at=b.at(1, 7), price=80)
    b.write_tables(Path(input_dir), topup_listings=[late_record])
    assert look_up_prices(input_dir, out)[4:6] == [
        (4, "found", 3, 80),
        (5, "found", 4, 100),
    ]
    assert len(list(Output(spark, out)[offers.HISTORY].newest_first())) == 2
