"""Suspect logins on attempts made up for the test, around the edges of the ten minutes."""

import datetime as dt

from emporia.plans.logins import account_takeover_suspects

START = 1_700_000_000_000  # 2023-11-14 22:13:20
MINUTE = 60_000


def at(millis):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=millis)


def test_logins_after_failures(spark):
    failures = [(k, 7, False, START + k * MINUTE) for k in range(6)]
    rows = failures + [failures[0], (50, 8, False, START), (51, None, False, START), (52, 7, None, START + MINUTE)]
    rows += [
        (100, 7, True, START + 5 * MINUTE),  # The failure of the same moment is not before it.
        (101, 7, True, START + 10 * MINUTE),  # The first failure is exactly ten minutes old.
        (102, 7, True, START + 11 * MINUTE),
        (103, 7, True, START + 11 * MINUTE + 1),  # Four failures are left.
        (104, 8, True, START + MINUTE),
    ]
    attempts = spark.createDataFrame(rows, "id long, customer_id long, login_successful boolean, attempted_at long")
    day = 24 * 60 * MINUTE
    orders = spark.createDataFrame(
        [(1, 7, at(START + 10 * MINUTE)), (2, 7, at(START + 10 * MINUTE + day)), (2, 7, None), (3, 8, at(START + 20 * MINUTE))],
        "id long, customer_id long, created_at timestamp_ntz",
    )
    found = account_takeover_suspects(attempts, orders).collect()
    assert {r.login_id: (r.customer_id, r.login_at, r.failures, r.orders_within_day) for r in found} == {
        100: (7, at(START + 5 * MINUTE), 5, 1),
        101: (7, at(START + 10 * MINUTE), 6, 2),
        102: (7, at(START + 11 * MINUTE), 5, 1),
    }
    assert len(found) == 3
