"""Cancellation risk: level and order of the probabilities, and what must not play a part."""

from __future__ import annotations

import math
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tunestar.operators.cancellation import CANCELLED_PAGE, DAY_MS, cancellation_risk

COLUMNS = "user_id bigint, ts bigint, page string, user_level string"
CUTOFF = 100 * DAY_MS


def invented_users(spark, n=4000, days=114):
    """Users made up for the test; those who visit the page Downgrade are far more likely to cancel afterwards."""
    rng, rows = random.Random(7), []
    for user in range(n):
        unhappy = rng.random() < 0.3
        for day in range(0, days, 3):
            rows.append((user, day * DAY_MS + user, "Downgrade" if unhappy and rng.random() < 0.5 else "NextSong", "free"))
            if rng.random() < (0.02 if unhappy else 0.001):
                rows.append((user, day * DAY_MS + user + 1, CANCELLED_PAGE, "free"))
                break
    return spark.createDataFrame(rows, COLUMNS)


def test_risk_is_calibrated_and_blind_to_the_future(spark):
    events = invented_users(spark)
    risks = {r[0]: r[1] for r in cancellation_risk(events, CUTOFF, 14).collect()}
    rows = events.collect()
    cancelled = {r["user_id"]: r["ts"] for r in rows if r["page"] == CANCELLED_PAGE}
    known = {r["user_id"] for r in rows if r["ts"] < CUTOFF} - {u for u, ts in cancelled.items() if ts < CUTOFF}
    assert risks.keys() == known and all(0 < p < 1 for p in risks.values())
    happened = {u for u in known if CUTOFF <= cancelled.get(u, 0) < CUTOFF + 14 * DAY_MS}
    share = len(happened) / len(known)
    loss = -sum(math.log(p if u in happened else 1 - p) for u, p in risks.items()) / len(risks)
    assert len(happened) >= 50 and loss < -(share * math.log(share) + (1 - share) * math.log(1 - share))
    past = events.where(f"ts < {CUTOFF}")
    assert_same_rows(cancellation_risk(past.unionByName(past.limit(500)), CUTOFF, 14).collect(), risks.items(), digits=6)


def test_risk_in_a_session_that_observed_something(spark):
    spark.range(3).observe(Observation(), F.count("*").alias("n")).collect()
    risks = cancellation_risk(invented_users(spark, n=200), CUTOFF, 14).collect()
    assert risks and all(0 < r["cancel_risk"] < 1 for r in risks)


def test_tasks_receive_no_model(spark):
    plan = cancellation_risk(invented_users(spark, n=200), CUTOFF, 14)._jdf.queryExecution().optimizedPlan().toString()
    assert "UDF" not in plan


def test_without_anything_to_learn_from(spark):
    events = spark.createDataFrame([(1, CUTOFF - 5, "Home", None), (None, CUTOFF - 5, "Home", None), (2, CUTOFF, "Home", None),
                                    (3, CUTOFF - 9, CANCELLED_PAGE, "free")], COLUMNS)
    (user, risk), = cancellation_risk(events, CUTOFF, 14).collect()
    assert user == 1 and 0 < risk < 1
    assert cancellation_risk(events.limit(0), CUTOFF, 14).count() == 0
