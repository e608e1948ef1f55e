import random
from datetime import timedelta

import pytest

from tests.support import rows, parse_utc, values
from voltmart.operators.periods import validity_periods, with_slices
from voltmart.sources.tables import create_literal_table


def brute_force_periods(events):
    periods, open_periods = [], {}
    for key, time, value in sorted(events, key=lambda event: event[:2]):
        if key in open_periods and open_periods[key][2] != value:
            open_periods.pop(key)[4] = time
        if key not in open_periods and value is not None:
            open_periods[key] = [
                key,
                1 + sum(period[0] == key for period in periods),
                value,
                time,
                None,
            ]
            periods.append(open_periods[key])
    return [tuple(period) for period in periods]


@pytest.mark.parametrize("long_history", [0, 50, 10_000])
def test_periods_match_reference_with_and_without_time_slicing(spark, long_history):
    rng = random.Random(0)
    events = [
        (
            key,
            parse_utc("2023-03-01") + timedelta(minutes=minute),
            rng.choices(["a", "b", None], [8, 1, 2])[0],
        )
        for key, num_events in enumerate([1, 3, 40, 400])
        for minute in rng.sample(range(6000), num_events)
    ]
    events_df = create_literal_table(
        spark, events, "key int, time timestamp, value string"
    )
    assert rows(
        validity_periods(events_df, "key", "time", "value", long_history)
    ) == brute_force_periods(events)


def test_event_burst_within_one_hour_is_split_into_bounded_slices(spark):
    events = [
        (0, parse_utc("2023-03-01") + timedelta(microseconds=7 * i), "ab"[i // 40 % 2])
        for i in range(500)
    ]
    events_df = create_literal_table(
        spark, events, "key int, time timestamp, value string"
    )
    assert (
        max(values(with_slices(events_df, 100).groupBy("slice_start").count(), "count"))
        <= 100
    )
    assert rows(
        validity_periods(events_df, "key", "time", "value", 100)
    ) == brute_force_periods(events)
