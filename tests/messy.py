"""Small synthetic input tables that cover the edge cases real data may contain."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from tests.support import action, make_actions, make_message

GUEST, HELP_DESK = 7, 8
USER_IDS = [*range(100, 190), 0, -5, 2**63 - 1, -(2**63)]
EDGE_CASE_OS_VALUES = [None, "", "ios", "iOS ", "星灯OS", "x" * 2000, "a/b=c%20'\""]
EDGE_CASE_ACTIONS = [None, "", "View", "like ", "share"]
AGES = [None, -1, 0, 17, 18, 30, 31, 50, 51, 999]
START_TIME = datetime(2024, 9, 16)
BOUNDARY_TIMESTAMPS = [
    "1969-12-31 23:45:10",
    "2024-09-19 23:59:59",
    "2024-09-20 00:00:00",
    "2024-09-26 23:59:59",
    "2024-09-27 00:00:00",
    "2024-10-03 00:29:59",
    "2024-10-03 00:30:00",
    "2024-10-03 23:59:59",
    "2024-10-04 00:00:00",
    "2024-10-06 02:15:00",
    "2031-01-01 00:00:00",
]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    return {
        "feed_actions": _generate_feed(rng),
        "message_actions": _generate_messages(rng),
        "feed_export": [
            (n, f"dumps/{n % 3}.tsv", line)
            for n, line in enumerate(_generate_dump_lines())
        ],
        "metric_baselines": _generate_baselines(),
        "experiment_plans": _generate_plans(),
        "summary_history": _generate_summary(rng),
    }


def _generate_timestamps(rng: random.Random) -> tuple[datetime | None, datetime]:
    """Return a random event time (occasionally null) and its load time.

    Events are limited to a few hours a day to keep half-hour windows dense. One day has no events.
    """
    day = rng.choice([day for day in range(21) if day != 13])
    event_time = START_TIME + timedelta(days=day, minutes=rng.randrange(7 * 60))
    delay = rng.choice([0, 1, 1, 1, 1, 2, 5, -3, -200, 60, 61, 75, 90, 91, 6000])
    return None if rng.random() < 0.02 else event_time, event_time + timedelta(
        minutes=delay
    )


def _sample_user_id(rng: random.Random, hot_user_id: int) -> int | None:
    return rng.choices([hot_user_id, None, rng.choice(USER_IDS)], [33, 3, 64])[0]


def _sample_os(rng: random.Random) -> str | None:
    return rng.choices(
        ["Android", "iOS", rng.choice(EDGE_CASE_OS_VALUES)], [60, 33, 7]
    )[0]


def _generate_feed(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(12_000):
        user_id, (event_time, loaded_at) = _sample_user_id(
            rng, GUEST
        ), _generate_timestamps(rng)
        action_type = rng.choices(
            ["view", "like", rng.choice(EDGE_CASE_ACTIONS)], [80, 16, 4]
        )[0]
        profile_seed = (user_id or 0) if rng.random() < 0.97 else rng.randrange(100)
        exp_group = [0, 1, 2, 3, 0, 1, 2, 3, None, -4][profile_seed % 10]
        gender = [0, 1, 0, 2, None][profile_seed % 7 % 5]
        age = AGES[profile_seed // 3 % len(AGES)]
        rows.append(
            (
                user_id,
                event_time,
                action_type,
                exp_group,
                gender,
                age,
                _sample_os(rng),
                loaded_at,
            )
        )
    rows += rng.sample(rows, 200)
    rows += [
        action(100 + n, event_time, group=n % 4)
        for n, event_time in enumerate(BOUNDARY_TIMESTAMPS)
    ]
    rows += make_actions(300, "2024-09-28 20:00:00", likes=3, views=0, group=1)
    rows += make_actions(301, "2024-09-22 20:00:00", likes=5, views=2, group=1)
    rows += make_actions(302, "2024-10-02 20:00:00", likes=2, views=0, group=9)
    rows += [action(303, "2024-10-02 21:00:00", "share", group=2)]
    return rows


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(3000):
        event_time, loaded_at = _generate_timestamps(rng)
        sender_id = _sample_user_id(rng, GUEST)
        receiver_id = _sample_user_id(rng, HELP_DESK)
        rows.append((sender_id, receiver_id, event_time, _sample_os(rng), loaded_at))
    rows += rng.sample(rows, 100)
    rows += [
        make_message(100 + n, 100 + n, event_time)
        for n, event_time in enumerate(BOUNDARY_TIMESTAMPS)
    ]
    rows += [
        make_message(400, 100, "2024-09-29 12:00:00"),
        make_message(None, None, "2024-10-09 12:00:00"),
    ]
    return rows


def _generate_dump_lines() -> list[str]:
    valid_fields = ["1", "2024-09-16 10:00:00", "view", "2", "0", "33", "iOS"]
    edge_cases_by_position = {
        0: ["\\N", "-0", "007", str(2**63 - 1), str(2**63), "+1", " 1", "١", "1\n"],
        1: [
            *[
                "\\N",
                "0001-01-01 00:00:00",
                "0000-01-01 00:00:00",
                "9999-12-31 23:59:59",
            ],
            *[
                "2024-02-29 00:00:00",
                "2023-02-29 00:00:00",
                "2024-09-16 24:00:00",
                "2024-09-16",
            ],
            *["2024-09-16 10:00:60", "2024-09-16T10:00:00", "2024-9-16 10:00:00"],
            *["1582-10-10 12:00:00", "2024-10-06 02:15:00", "2024-13-01 00:00:00"],
        ],
        2: ["", "\\N", '"view', " like ", "\\\\N"],
        3: ["2147483648", "-2147483648", "", "-"],
        5: ["27.0", "1e3", "twenty"],
        6: ["", "\\N", "iOS\r", "iOS\textra"],
    }
    lines = [
        "user_id\ttime\taction\texp_group\tgender\tage\tos",
        "",
        "\t" * 6,
        "noise " * 400,
    ]
    lines += ["\t".join(valid_fields)] * 2 + [
        "\t".join(valid_fields[:6]),
        "user_id\ttime\taction",
    ]
    for position, values in edge_cases_by_position.items():
        lines += [
            "\t".join([*valid_fields[:position], value, *valid_fields[position + 1 :]])
            for value in values
        ]
    return lines


def _generate_baselines() -> list[tuple]:
    checks = [
        ("Android", "active_users", 25.0, 3.0, None),
        ("Android", "views", 20.0, 2.0, "feed"),
        ("Android", "views", 20.0, 0.0, ""),
        ("Android", "messages", 5.0, 1.0, "дежурные"),
        ("iOS", "likes", 1.0, 1.0, None),
        ("iOS", "ctr", 0.2, 0.05, None),
        ("iOS", "ctr", 0.2, math.inf, None),
        ("iOS", "views", math.nan, 1.0, None),
        ("iOS", "views", 10.0, -1.0, None),
        ("", "likes", -9.0, 1.0, None),
        ("iOS", "shares", 1.0, 1.0, None),
        ("Never Shipped", "views", 4.0, 1.0, None),
    ]
    return [(check_id, *check) for check_id, check in enumerate(checks)]


def _generate_plans() -> list[tuple]:
    week = (date(2024, 9, 27), date(2024, 10, 3))
    plans = [
        (*week, 1, 2, 0),
        (*week, 1, 2, 0),
        (*week, 2, 1, 1),
        (*week, 3, 3, 3),
        (*week, 1, 77, 77),
        (*week, -4, 9, 9),
        (date(2024, 9, 28), date(2024, 9, 28), 0, 3, 1),
        (date(1, 1, 1), date(9999, 12, 31), 0, 1, 0),
        (date(2024, 10, 3), date(2024, 9, 27), 0, 1, 0),
        (date(2025, 1, 1), date(2025, 1, 7), 0, 1, 0),
    ]
    return [(2**40 + index, *plan) for index, plan in enumerate(plans)]


def _generate_summary(rng: random.Random) -> list[tuple]:
    days = [date(2024, 1, 5), date(2024, 9, 29), date(2024, 10, 2), date(2024, 10, 3)]
    segments = [
        ("gender", "female"),
        ("age", "до 18"),
        ("os", "iOS"),
        ("os", ""),
        ("os", "Old"),
    ]
    return [
        (rng.choice(days), *rng.choice(segments), *rng.choices([0, 1], [4, 1], k=6))
        for _ in range(60)
    ]
