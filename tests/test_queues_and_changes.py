"""Waiting taxis, connections and change points against plain versions on made-up trips."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict, deque

import numpy as np

from tests.conftest import data_dir
from tollgate.operators.effect import change_points, cheapest_runs, toll_effect
from tollgate.operators.meters import vendor_bias
from tollgate.operators.occupancy import peak_taxis
from tollgate.operators.transfers import fastest_connections
from tollgate.operators.waiting import idle_times
from tollgate.plans import jobs
from tollgate.session import SMALL_TASKS
from tollgate.sources.zones import ZoneSet

START = dt.datetime(2024, 12, 30)
MINUTE = dt.timedelta(minutes=1)


def trips_of(rnd, n, days, zones):
    """Trips that often meet the same instants, some of them long."""
    rows = []
    for _ in range(n):
        begin = START + dt.timedelta(minutes=rnd.randrange(days * 1440))
        ride = rnd.choice([7, 13, 30, 60, 61, 2000])
        rows.append((rnd.choice(["yellow", "green"]), begin, begin + ride * MINUTE, rnd.choice(zones), rnd.choice(zones)))
    return rows


TRIP = "taxi_type string, pickup_time timestamp_ntz, dropoff_time timestamp_ntz, pickup_loc long, dropoff_loc long"


def queued(rows):
    """The queues played out event by event."""
    events = []
    for fleet, begin, end, a, b in rows:
        if b is not None:
            events.append((end, 0, fleet, b))
        if a is not None:
            events.append((begin, 1, fleet, a))
    queues, found = defaultdict(deque), defaultdict(lambda: [0, 0, 0.0])
    for at, pickup, fleet, zone in sorted(events, key=lambda e: e[:2]):
        queue = queues[fleet, zone]
        while queue and at - queue[0] > 60 * MINUTE:
            queue.popleft()
        if not pickup:
            queue.append(at)
            found[fleet, zone, at.year][0] += 1
        elif queue:
            since = queue.popleft()
            figures = found[fleet, zone, since.year]
            figures[1] += 1
            figures[2] += (at - since) / MINUTE
    return {key: (n, hired, round(total / hired, 6) if hired else None) for key, (n, hired, total) in found.items()}


def test_idle_times_equal_simulated_queues(spark):
    for seed, zones in ((1, [1]), (2, [1, 2, None]), (3, list(range(12)))):
        rows = trips_of(random.Random(seed), 900, 5, zones)
        got = idle_times(spark.createDataFrame(rows, TRIP)).collect()
        assert {(r.taxi_type, r.location_id, r.year): (r.dropoffs, r.hired, r.mean_idle_minutes and round(r.mean_idle_minutes, 6)) for r in got} == queued(rows)


def test_waits_of_a_short_queue(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2025-03-01 {text}")
    rows = [("yellow", at("09:00"), at("10:00"), 9, 1), ("yellow", at("09:00"), at("10:10"), 9, 1)]
    rows += [("yellow", at(t), at("23:00"), 1, 8) for t in ("10:05", "10:10", "10:20")]
    got = {r.location_id: r for r in idle_times(spark.createDataFrame(rows, TRIP)).collect()}
    assert (got[1].dropoffs, got[1].hired, got[1].mean_idle_minutes) == (2, 2, 2.5)
    assert (got[8].dropoffs, got[8].hired, got[8].mean_idle_minutes) == (3, 0, None)


def test_peaks_equal_a_plain_sweep(spark):
    rows = trips_of(random.Random(4), 400, 4, [1])
    got = {r.date: r for r in peak_taxis(spark.createDataFrame(rows, TRIP)).collect()}
    days = {(begin + k * MINUTE).date() for _, begin, end, _, _ in rows for k in range(int((end - begin) / MINUTE))}
    assert set(got) == days
    for day in days:
        midnight = dt.datetime.combine(day, dt.time())
        loads = [(sum(begin <= at < end for _, begin, end, _, _ in rows), at) for at in (midnight + k * MINUTE for k in range(1440))]
        most = max(n for n, _ in loads)
        assert (got[day].peak_taxis, got[day].peak_time) == (most, min(at for n, at in loads if n == most))
    assert math.isclose(sum(r.taxi_hours for r in got.values()), sum((end - begin) / MINUTE for _, begin, end, _, _ in rows) / 60)


def test_connections_equal_floyd_warshall(spark):
    rnd = random.Random(5)
    links = [(year, a, b, rnd.randrange(1, 30)) for year in (2024, 2025) for a in range(14) for b in range(14) if a != b and rnd.random() < .13]
    links += [(2026, a, a + 1, 10) for a in range(20)]  # a chain of twenty
    got = fastest_connections(spark.createDataFrame(links, "source_year int, from_loc long, to_loc long, seconds long")).collect()
    want = {}
    for year in (2024, 2025, 2026):
        best = {(a, b): (s, 1) for y, a, b, s in links if y == year}
        places = range(21)
        for k, a, b in itertools.product(places, places, places):
            if a != b and (a, k) in best and (k, b) in best:
                chain = tuple(map(sum, zip(best[a, k], best[k, b])))
                best[a, b] = min(best.get((a, b), chain), chain)
        direct = {(a, b): s for y, a, b, s in links if y == year}
        want |= {(year, a, b): (*best[a, b], direct.get((a, b))) for a, b in best}
    assert {(r.source_year, r.from_loc, r.to_loc): (r.seconds, r.links, r.direct_seconds) for r in got} == want


def test_cheapest_runs_equal_all_splits():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(5, 15)) + np.where(np.arange(15) < 6, 0, 3) * np.arange(5)[:, None]

    def cost(row, starts):
        return sum(((part := row[a:b]) - part.mean()) @ (part - part.mean()) + 2.0 for a, b in zip(starts, [*starts[1:], len(row)]))

    splits = [[0, *cuts] for k in range(4) for cuts in itertools.combinations(range(15), k) if all(b - a >= 4 for a, b in zip([0, *cuts], [*cuts, 15]))]
    for row, found in zip(x, cheapest_runs(x, 4, np.full(5, 2.0))):
        assert found in splits and math.isclose(cost(row, found), min(cost(row, s) for s in splits))


def test_planted_shift_is_found(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=k) for k in range(100)]
    rnd = random.Random(7)
    rows = [(zone, day) for k, day in enumerate(days) for zone, n in ((1, 20 if k < 60 else 5), (2, 40), (3, 40)) for _ in range(n + rnd.randrange(4))]
    rows += [(None, days[0]), (4, dt.date(2026, 1, 1))]
    got = change_points(spark.createDataFrame(rows, "location_id long, date date"), "2025-01-01", "2025-04-10").orderBy("location_id", "first_date").collect()
    assert {r.location_id for r in got} == {1, 2, 3}
    one = [r for r in got if r.location_id == 1]
    assert [(r.first_date, r.last_date) for r in one] == [(days[0], days[59]), (days[60], days[99])]
    assert one[0].previous_share is None and one[1].previous_share == one[0].share > 2 * one[1].share
    assert sum(r.dropoffs for r in got) == len(rows) - 2


def test_like_meters_have_ratio_one(spark):
    rows = [("yellow", v, a, 9, 2.5 * a, 10.0 * a) for v in (1, 2, 6) for a in (1, 2, 3) for _ in range(v * a)] + [("yellow", 7, 8, 9, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "taxi_type string, vendor_id long, pickup_loc long, dropoff_loc long, trip_distance double, fare double")
    got = vendor_bias(df).collect()
    assert {r.vendor_id for r in got} == {1, 2, 6}
    assert all(math.isclose(r.miles_ratio, 1) and math.isclose(r.fare_ratio, 1) for r in got)


def test_effect_by_hand(spark):
    """40 to 30 trips into the zone and 100 to 150 elsewhere: half of what the trend leads to expect."""
    day = {2024: dt.datetime(2024, 3, 1, 8), 2025: dt.datetime(2025, 3, 1, 8)}
    rows = [("yellow", day[y], day[y] + 30 * MINUTE, 2, zone, miles) for y, zone, n, miles in
            ((2024, 1, 40, 5.0), (2025, 1, 30, 6.0), (2024, 2, 100, 10.0), (2025, 2, 150, 10.0)) for _ in range(n)]
    rows += [("yellow", dt.datetime(2025, 1, 4), dt.datetime(2025, 1, 4, 1), 2, 1, 5.0), ("green", day[2025], day[2025], 2, 1, 5.0)]
    trips = spark.createDataFrame(rows, TRIP + ", trip_distance double")
    zone = ZoneSet.from_lookup(spark.createDataFrame([(1, True), (2, False)], "LocationID int, in_toll_zone boolean"))
    got = {(r.taxi_type, r.month): r for r in toll_effect(trips, zone).collect()}
    assert set(got) == {("yellow", 3), ("yellow", 0), ("green", 3)}
    s = math.sqrt(1 / 40 + 1 / 30 + 1 / 100 + 1 / 150)
    for month in (0, 3):
        r = got["yellow", month]
        assert (r.zone_2024, r.zone_2025, r.outside_2024, r.outside_2025) == (40, 30, 100, 150)
        assert math.isclose(r.volume_ratio, 0.5) and math.isclose(r.ci_low, 0.5 * math.exp(-1.96 * s)) and math.isclose(r.ci_high, 0.5 * math.exp(1.96 * s))
        assert math.isclose(r.speed_ratio, 1.2)
    assert got["green", 3].volume_ratio is None and got["green", 3].speed_ratio is None


def test_waits_are_worked_out_in_small_tasks(spark, monkeypatch):
    seen, earlier = [], {key: spark.conf.get(key) for key in SMALL_TASKS}
    monkeypatch.setattr(jobs.waiting, "idle_times", lambda trips: seen.append({key: spark.conf.get(key) for key in SMALL_TASKS}) or trips.limit(1))
    jobs.idle_time_by_zone(spark, data_dir("sf0.001"))
    assert seen == [SMALL_TASKS] and {key: spark.conf.get(key) for key in SMALL_TASKS} == earlier
