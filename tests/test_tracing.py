"""Exposure chains against a plain simulation, on invented people and stays."""

import datetime
import random

from exposcore.operators.exposures import exposures

START = datetime.datetime(2024, 3, 1)
DELAY = datetime.timedelta(hours=48)
SCHEMA = "user_id long, neighbourhood_id long, start_ts timestamp_ntz, end_ts timestamp_ntz"


def simulated(stays, cases):
    """Repeat over all pairs until no exposure is added or becomes earlier."""
    since = {c: datetime.datetime.min for c in cases}
    found, changed = {}, True
    while changed:
        changed = False
        for user, area, start, end in stays:
            if user in cases:
                continue
            for other, place, begin, until in stays:
                if place != area or other == user or other not in since:
                    continue
                at = max(start, begin, since[other])
                if at <= min(end, until) and (user not in found or (at, area) < found[user]):
                    found[user], since[user], changed = (at, area), at + DELAY, True
    return {
        (user, at, area, min(o for o, p, b, u in stays if p == area and o != user and b <= at <= u and since.get(o, datetime.datetime.max) <= at))
        for user, (at, area) in found.items()
    }


def compare(spark, stays, cases):
    got = exposures(spark.createDataFrame(stays, SCHEMA), spark.createDataFrame([(c,) for c in cases], "user_id long"))
    assert {tuple(r) for r in got.collect()} == (want := simulated(stays, cases))
    return want


def test_chains_equal_a_simulation(spark):
    rng = random.Random(5)
    stays = []
    for user in range(60):
        at = START + datetime.timedelta(microseconds=rng.randrange(10**11))
        for _ in range(8):
            # Whole hours make many people come and go at the same moment.
            at += datetime.timedelta(hours=rng.randrange(30)) if user % 2 else datetime.timedelta(microseconds=rng.randrange(10**11))
            end = at + datetime.timedelta(minutes=60 * rng.randrange(1, 60))
            stays.append((user, rng.randrange(12), at, end))
            at = end
    assert len(compare(spark, stays, {0, 7})) > 20


def test_busy_places_are_split(spark):
    spark.conf.set("exposcore.sequence.rowsPerBlock", "20")
    try:
        rng = random.Random(6)
        hours = lambda: datetime.timedelta(minutes=rng.randrange(6000))
        stays = [(u, 1 if u % 5 else 2, (at := START + hours()), at + datetime.timedelta(minutes=rng.randrange(200))) for u in range(150)]
        assert len(compare(spark, stays, {3, 4})) > 5
    finally:
        spark.conf.unset("exposcore.sequence.rowsPerBlock")


def test_infectious_from_exactly_the_delay_on(spark):
    t = lambda h, us=0: START + datetime.timedelta(hours=h, microseconds=us)
    stays = [(1, 5, t(0), t(1)), (2, 5, t(1), t(2)), (2, 6, t(40), t(49)), (3, 6, t(48), t(49)), (4, 6, t(40), t(49, -1)), (2, 7, t(60), t(61)), (4, 7, t(61), t(62))]
    assert compare(spark, stays, {1}) == {(2, t(1), 5, 1), (3, t(49), 6, 2), (4, t(61), 7, 2)}
    assert exposures(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1,), (None,)], "user_id long")).count() == 0
    odd = [(None, 5, t(0), t(1)), (2, None, t(0), t(1)), (3, 5, None, None)]
    assert exposures(spark.createDataFrame(odd, SCHEMA), spark.createDataFrame([(1,)], "user_id long")).count() == 0
