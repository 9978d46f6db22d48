"""Boundary tests for reports against hand-computed results. All visitors are synthetic."""

import hashlib
import math
from datetime import datetime

from tests.builders import day, make_event, frame, make_raw_df, make_staged_df
from tests.comparison import assert_same_rows
from webmart.models.events import fct_events
from webmart.models.sessions import fct_sessions
from webmart.reports import attribution, audience, conversion, experiments, products

DAY, TICK = 86_400, 0.000_001
MAIL = ("news", "email", None)
AD = ("finder", "cpc", None)


def test_last_non_direct_lookback_is_exactly_thirty_days(spark):
    events = [make_event(0, user=user, traffic=MAIL) for user in ("in time", "late")]
    events += [
        make_event(30 * DAY, "purchase", "in time", 2, value=5),
        make_event(30 * DAY + TICK, "purchase", "late", 2, value=7),
    ]
    attributed_df = attribution.attribute_last_non_direct(
        fct_sessions(make_staged_df(spark, events))
    )
    assert_same_rows(
        attributed_df.select(
            "user_pseudo_id", "revenue", "credited_session_id", "channel_group"
        ),
        [("in time", 5.0, 1, "email"), ("late", 7.0, 2, "direct")],
    )


def test_multi_touch_models_allocate_conversion_credit(spark):
    events = [
        make_event(-TICK, session=1, traffic=("pals", "social", None)),
        make_event(16 * DAY, session=2, traffic=MAIL),
        make_event(23 * DAY, session=3, traffic=MAIL),
        make_event(30 * DAY, "purchase", session=4, traffic=AD, value=21),
    ]
    # The first touch is outside the lookback window. The rest have decay weights 0.25, 0.5 and 1.
    email_shares = {"first": 1.0, "last": 0.0, "linear": 2 / 3, "time_decay": 3 / 7}
    assert_same_rows(
        attribution.attribute_multi_touch(fct_sessions(make_staged_df(spark, events))),
        [
            (model, channel, credit, 21 * credit)
            for model, share in email_shares.items()
            for channel, credit in (("email", share), ("paid search", 1 - share))
        ],
    )


def test_funnel_counts_tied_steps_but_not_out_of_order_steps(spark):
    times_by_user = {
        "at once": (0, 0, 0, 0),
        "slow": (0, 1e3, 5e3, 4e3),
        "swapped": (TICK, 0, 1, 2),
    }
    events = [
        make_event(seconds, step, user)
        for user, step_times in times_by_user.items()
        for seconds, step in zip(step_times, conversion.FUNNEL_STEPS)
    ]
    funnel_df = conversion.purchase_funnel(
        make_staged_df(spark, [*events, make_event(0, "scroll", "idle")])
    )
    assert_same_rows(
        funnel_df.select("step", "sessions", "step_rate"),
        [(1, 3, 0.75), (2, 2, 2 / 3), (3, 2, 1.0), (4, 1, 0.5)],
    )


def test_cart_abandonment_window_is_exactly_one_day(spark):
    events = [
        make_event(9, "add_to_cart", user, value=4)
        for user in ("in time", "late", "before")
    ]
    events += [
        make_event(9 + DAY, "purchase", "in time", session=2),
        make_event(9 + DAY + TICK, "purchase", "late"),
        make_event(9 - TICK, "purchase", "before"),
        make_event(0, "add_to_cart", "before", value=1),
        make_event(DAY, "add_to_cart", "new"),
    ]
    assert_same_rows(
        conversion.abandoned_carts(make_staged_df(spark, events)).drop(
            "ga_session_id", "last_added_at"
        ),
        [
            ("late", 1, 4.0, "abandoned"),
            ("before", 2, 5.0, "abandoned"),
            ("new", 1, 0.0, "open"),
        ],
    )


def test_time_to_first_purchase_is_grouped_by_acquisition_channel(spark):
    events = [
        make_event(0, "purchase", "at once", traffic=MAIL),
        make_event(0, user="later", traffic=MAIL),
        make_event(36_000, "purchase", "later", 2, AD),
        make_event(DAY, "purchase", "later", 3, AD),
        make_event(0, user="never", traffic=AD),
    ]
    assert_same_rows(
        conversion.time_to_first_purchase(make_staged_df(spark, events)),
        [("email", 2, 2, 5.0, 9.0, 1.5), ("paid search", 1, 0, None, None, None)],
    )


def test_revenue_is_allocated_to_cart_additions_at_or_before_purchase(spark):
    def make_cart_event(seconds, product, value=None):
        return make_event(
            seconds, "add_to_cart", page_location=f"/goods/{product}?x", value=value
        )

    events = [
        make_cart_event(0, "hat", 1),
        make_cart_event(5, "map", 3),
        make_event(5, "purchase", value=8),
    ]
    events += [
        make_cart_event(6, "hat", -2),
        make_cart_event(7, "map"),
        make_event(DAY, "purchase", value=1),
    ]
    events += [
        make_event(DAY + 1, "purchase", value=20),
        make_cart_event(DAY + 2, "hat", 9),
    ]
    assert_same_rows(
        products.product_performance(fct_events(make_staged_df(spark, events))),
        [
            ("/goods/hat", 0, 3, 2, 2.5),
            ("/goods/map", 0, 2, 2, 6.5),
            ("(unassigned)", 0, 0, 0, 20.0),
        ],
    )


def test_cohort_weeks_begin_on_monday_and_have_no_gaps(spark):
    events = [
        make_event(0, "purchase", "monday", value=3),
        make_event(7 * DAY - 1, user="sunday"),
        make_event(14 * DAY, "purchase", "sunday", value=4),
        make_event(7 * DAY, user="next monday"),
    ]
    assert_same_rows(
        audience.weekly_cohort_retention(make_staged_df(spark, events)),
        [
            (day(0), 0, 2, 2, 1.0, 3.0),
            (day(0), 1, 2, 0, 0.0, 3.0),
            (day(0), 2, 2, 1, 0.5, 7.0),
            (day(7), 0, 1, 1, 1.0, 0.0),
            (day(7), 1, 1, 0, 0.0, 0.0),
        ],
    )


def test_burst_requires_twenty_distinct_events_in_under_one_minute(spark):
    last_event_times = {"fast": 60 - TICK, "slow": 60, "resent": 18}
    events = [
        make_event(seconds, user=user)
        for user, end in last_event_times.items()
        for seconds in (*range(19), end)
    ]
    assert_same_rows(
        audience.burst_visitors(make_raw_df(spark, events)),
        [("fast", 20, datetime(2025, 3, 3, 0, 0, 59, 999_999), 20, 20 / 59)],
    )


def test_anomaly_requires_more_than_three_deviations_from_median(spark):
    # The three earlier weeks have a median of 16, so 4 to 28 visitors are normal.
    events = [
        make_event(7 * week * DAY + 3_600 * hour, user=f"visitor {i}")
        for hour, current_count in enumerate((29, 28, 4, 3))
        for week, visitor_count in enumerate((16, 90, 1, current_count))
        for i in range(visitor_count)
    ]
    hourly_df = audience.traffic_anomalies(make_raw_df(spark, events)).filter(
        "baseline > 0"
    )
    assert_same_rows(
        hourly_df.drop("hour_start"),
        [(29, 16, "spike"), (28, 16, "normal"), (4, 16, "normal"), (3, 16, "drop")],
    )


def test_split_test_uses_first_active_arm_as_control(spark):
    arms = [
        dict(arm_id=arm_id, split_name="shade", arm_name=name, weight=min(arm_id, 1))
        for arm_id, name in enumerate(["off", "blue", "green"])
    ]
    users_by_arm = ([], [])
    for user in map(str, range(30)):
        users_by_arm[hashlib.md5(f"shade-{user}".encode()).hexdigest() >= "8"].append(
            user
        )
    events = [
        make_event(0, "purchase" if i < buyer_count else "scroll", user, value=8)
        for users, buyer_count in zip(users_by_arm, (1, 3))
        for i, user in enumerate(users[:4])
    ]
    assert_same_rows(
        experiments.split_test_readout(
            make_staged_df(spark, events), frame(spark, "split_arms", arms)
        ),
        [
            (1, "shade", "blue", 4, 1, 0.25, 2.0, None),
            (2, "shade", "green", 4, 3, 0.75, 6.0, math.sqrt(2)),
        ],
    )
