"""Reports on small random rows with ties, NULLs and copies, against plain versions.  All rows are made up for the tests."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tierflow.plans import prices, traffic, weather

START = dt.datetime(2025, 1, 6, 20, 0)


def plain_episodes(rows, lowest, pause):
    found = {}
    for feed in {r[0] for r in rows}:
        run, before = None, None
        for _, at, index, length in sorted((r for r in rows if r[0] == feed), key=lambda r: r[1]):
            if index is None or index < lowest:
                run = None
            elif run and at - before <= dt.timedelta(minutes=pause):
                run.append((at, index, length))
            else:
                run = found[feed, at] = [(at, index, length)]
            before = at
    return {key: (run[-1][0], len(run), max(i for _, i, _ in run), max((x for _, _, x in run if x is not None), default=None))
            for key, run in found.items()}


@pytest.mark.parametrize("pause", [15, 3000])
def test_jam_episodes_match_plain_runs(spark, pause):
    rng = random.Random(pause)
    rows = []
    for feed, n in (("hot", 1500), ("small", 60), ("calm", 5)):
        at = START
        for _ in range(n):
            at += dt.timedelta(minutes=rng.choice([5] * 12 + [15, 16, 700, 2500]))
            rows.append((feed, at, rng.choice([None, 49] + [50, 70, 90] * 8), rng.choice([None, 1.5, 2.5])))
    frame = spark.createDataFrame(rows, "feed_code string, UpdateTime timestamp, TrafficIndexLive long, JamsLength double")
    found = traffic.jam_episodes(frame.withColumn("date", F.to_date("UpdateTime")), 50, pause).collect()
    expected = plain_episodes(rows, 50, pause)
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)
    assert any(start.date() < end.date() for (_, start), (end, *_) in expected.items())


def test_current_board_takes_one_latest_row_and_its_own_day(spark):
    rng = random.Random(2)
    columns = ["location", "region", "country", "localtime", "is_day_or_night", "condition", "temperature_c", "humidity_pct", "wind_speed_kph"]
    rows = []
    for place, days_ago, n in ((("Ä", "r", "c"), 0, 80), (("a", "r", "c"), 9, 30), (("a", "r", "d"), 3, 1)):
        for _ in range(n):
            at = START - dt.timedelta(days=days_ago, minutes=30 * rng.randrange(80))
            rows.append((*place, at, rng.choice(["Day", "Night"]), rng.choice("xy"), float(rng.randrange(-5, 30)), rng.randrange(9), 1.0))
    rows += rows[:10] + [("a", "r", "c", None, "Day", "x", 99.0, 1, 1.0)]
    schema = "location string, region string, country string, localtime timestamp_ntz, is_day_or_night string, condition string, " \
             "temperature_c double, humidity_pct long, wind_speed_kph double"
    path = tempfile.mkdtemp(prefix="board-") + "/dashboard"
    for _ in range(2):
        found = weather.current_board(spark, spark.createDataFrame(rows, schema), path).collect()
    expected = set()
    for place in {r[:3] for r in rows}:
        timed = [r for r in rows if r[:3] == place and r[3]]
        latest = max(timed, key=lambda r: r[3:])
        recent = [r[6] for r in timed if r[3] > latest[3] - dt.timedelta(hours=24)]
        expected.add((*latest, min(recent), max(recent)))
    assert {tuple(r) for r in found} == expected and len(found) == 3 and found[0].asDict().keys() >= set(columns)


def test_premise_index_is_free_of_scale(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["2025-01", "2025-02"]), rng.randrange(6), rng.choice([1] * 5 + [2, 3]), rng.choice([None, 0.5, 1.0, 4.0])) for _ in range(300)]
    rows += rows[:20] + [("2025-01", 7, 9, 0.0), ("2025-01", 8, 1, None)]

    def index(factor):
        frame = spark.createDataFrame([(m, p, i, x and x * (factor if i == 1 else 1)) for m, p, i, x in rows],
                                      "extract_month string, premise_code long, item_code long, price double")
        return {r[0]: tuple(r)[1:] for r in prices.premise_index(frame).collect()}

    prices_of = {}
    for m, _, i, x in rows:
        if x is not None:
            prices_of.setdefault((m, i), []).append(x)
    for factor in (1, 8):
        found = index(factor)
        for premise in {r[1] for r in rows}:
            ratios = [x / (sum(prices_of[m, i]) / len(prices_of[m, i])) for m, p, i, x in rows if p == premise and x is not None and any(prices_of[m, i])]
            assert found[premise] == (len(ratios), pytest.approx(sum(ratios) / len(ratios)) if ratios else None)
    assert found[7] == found[8] == (0, None)
