"""Bursts of reviews and reviewers per period, against plain Python."""

import datetime
import random
from collections import defaultdict

import pytest

from reviewlens.plans import activity

DAY = 86_400
SCHEMA = "asin string, reviewerID string, unixReviewTime long, overall int"


def test_bursts(spark):
    """Gaps of exactly the limit, just above it, equal times, and times before 1970."""
    rng = random.Random(1)
    gaps = [0, 1, DAY, 2 * DAY - 1, 2 * DAY, 2 * DAY + 1, 3 * DAY]
    rows, want = [], []
    for product in range(30):
        time, run = -40 * DAY + rng.randrange(DAY), []
        for _ in range(rng.randrange(1, 60)):
            gap = rng.choice(gaps)
            time += gap
            if gap > 2 * DAY and run:
                want.append((product, run))
                run = []
            run.append((time, rng.choice([None, 1, 3, 5])))
            rows.append((f"p{product}", "r", *run[-1]))
        want.append((product, run))
    rng.shuffle(rows)
    odd = [(None, "r", 0, 5), ("p1", "r", None, 5)]
    got = {(r.asin, r.first_time): r for r in activity.bursts(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    assert len(got) == len(want)
    for product, run in want:
        found, stars = got[f"p{product}", run[0][0]], [s for _, s in run if s is not None]
        assert (found.last_time, found.reviews) == (run[-1][0], len(run))
        assert found.avg_rating == (pytest.approx(sum(stars) / len(stars)) if stars else None)


@pytest.mark.parametrize("people", [3, 40_000])
def test_reviewers_by_period(spark, people):
    """People come back on several days; each counts once in a period."""
    rng = random.Random(people)
    rows = [("p", f"r{rng.randrange(people)}" if i else "", rng.randrange(700) * DAY, 5) for i in range(3 * people)]
    days = activity.daily_reviewers(spark.createDataFrame(rows + [("p", None, 0, 5), ("p", "r", None, 5)], SCHEMA))
    who, count = defaultdict(set), defaultdict(int)
    for _, reviewer, time, _ in rows:
        day = datetime.date(1970, 1, 1) + datetime.timedelta(seconds=time)
        starts = {"month": day.replace(day=1), "quarter": day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1), "year": day.replace(month=1, day=1)}
        for key in starts.items():
            who[key].add(reviewer)
            count[key] += 1
    got = activity.by_period(days).collect()
    assert {(r.period, r.start): r.reviews for r in got} == count
    for r in got:
        exact = len(who[r.period, r.start])
        assert abs(r.reviewers - exact) <= max(1, 0.03 * exact)
