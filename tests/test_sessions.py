"""Where activity sessions begin and end."""

from datetime import datetime, timedelta

from shoplens.operators.sessions import user_activity_sessions

NOON = datetime(2024, 3, 31, 12)


def sessions(spark, rows):
    table = spark.createDataFrame(
        [(user, kind, None if minutes is None else NOON + timedelta(minutes=minutes)) for user, kind, minutes in rows],
        "user_id string, activity_type string, activity_ts timestamp_ntz")
    return sorted(((r.user_id, (r.session_start - NOON).total_seconds() / 60, (r.session_end - NOON).total_seconds() / 60,
                    r.events, r.ends_in_purchase) for r in user_activity_sessions(table).collect()))


def test_only_longer_pauses_split(spark):
    rows = [("a", "browse", 0), ("a", "browse", 30), ("a", "purchase", 60), ("a", None, 90 + 1 / 60)]
    assert sessions(spark, rows) == [("a", 0, 60, 3, True), ("a", 90 + 1 / 60, 90 + 1 / 60, 1, False)]


def test_ties_at_the_end_and_missing_values(spark):
    rows = [("a", "purchase", 5), ("a", "browse", 5), ("a", "browse", 5), (None, "browse", 5), ("a", "browse", None),
            ("", "Purchase", 5)]
    assert sessions(spark, rows) == [("", 5, 5, 1, False), ("a", 5, 5, 3, True)]
    assert sessions(spark, []) == []


def test_an_account_that_is_always_active_has_one_session(spark):
    rows = [("bot", "browse", minute) for minute in range(0, 3000, 2)] * 2
    assert sessions(spark, rows) == [("bot", 0, 2998, 3000, False)]
