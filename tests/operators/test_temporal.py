from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tallyhouse.operators.temporal import (
    as_of_join,
    sessionize,
    build_validity_intervals,
)
from tests.support import make_df, collect_sorted


def _day(offset):
    return date(2021, 1, 1) + timedelta(offset)


def test_validity_intervals_merge_consecutive_equal_values_including_nulls():
    versions_df = make_df(
        "key int, day date, value int",
        [(1, _day(n), v) for n, v in enumerate([None, None, 5, 5, 6, 5])],
    )
    assert collect_sorted(
        build_validity_intervals(versions_df, "key", "day", "value"),
        "date_begin",
        "date_end",
        "value",
    ) == [
        (_day(0), _day(1), None),
        (_day(2), _day(3), 5),
        (_day(4), _day(4), 6),
        (_day(5), None, 5),
    ]


def test_as_of_join_matches_effective_version_for_any_history_length():
    versions = [(key, _day(2 * n), n) for key in range(18) for n in range(key)]
    lookups = [(key, _day(n)) for key in range(18) for n in range(-1, 38)]
    joined_df = as_of_join(
        make_df("key int, worked date", [*lookups, (None, _day(3)), (17, None)]),
        "worked",
        make_df("key int, day date, value int", versions),
        "key",
        "day",
        "value",
    )
    expected = [
        (
            key,
            day,
            max((v for k, d, v in versions if k == key and d <= day), default=None),
        )
        for key, day in lookups
    ]
    assert collect_sorted(joined_df) == [
        *expected,
        (17, None, None),
        (None, _day(3), None),
    ]


def test_session_ends_only_when_inactivity_exceeds_gap(settings):
    # The events span this time zone's 02:00 DST transition, which must not affect the sessions.
    settings({"spark.sql.session.timeZone": "Europe/Berlin"})
    start = datetime(2021, 3, 27, 23, 50)
    times = [start + timedelta(minutes=30 * n) for n in (0, 0, *range(1, 9))]
    after_gap = times[-1] + timedelta(minutes=30, microseconds=1)
    events_df = make_df(
        "key int, time timestamp_ntz", [(1, time) for time in [after_gap, *times]]
    )
    sessions_df = sessionize(events_df, "key", "time", 30, n=F.lit(True))
    assert collect_sorted(sessions_df) == [
        (1, start, times[-1], 10),
        (1, after_gap, after_gap, 1),
    ]
