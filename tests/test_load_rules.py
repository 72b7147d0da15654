"""The load's result rules on a hand-computed case.

The events below are made up for the test.  The mark is 2024-03-01 09:00:00;
job 1 belongs to company '50' (its group and campaign '999' disagree with
the events), job 2 has no company, job 3 is unknown.
"""

from __future__ import annotations

import datetime as dt

import pytest

from adfunnel.operators.dimensions import job_dimension
from adfunnel.plans.loading import open_job_dimension
from adfunnel.session import run_dir
from tests.helpers import job_table, topic

MARK = dt.datetime(2024, 3, 1, 9, 0, 0)
EVENTS = [
    ("2024-03-01 09:05:00", 1, "click", 2, 10, 100, 7),        # e01
    ("2024-03-01 09:10:00.250", 1, "click", 1, 10, 100, 7),    # e02 millisecond pattern
    ("2024-03-01 09:59:59", 1, "click", None, 10, 100, 7),     # e03 null bid counts as 0
    ("2024-03-01 09:30:00", 1, "conversion", 5, 10, 100, 7),   # e04 bid of a non-click ignored
    ("2024-03-01 10:00:00", 1, "qualified", 0, 10, 100, 7),    # e05 hour edge
    ("2024-03-01 10:15:00", 2, "unqualified", 1, None, None, None),  # e06 null ids are 0
    ("2024-03-01 10:20:00", 2, "click", 4, 0, 0, 0),           # e07 joins e06's key
    ("2024-03-01 10:25:00", 3, "click", 1, 11, 101, 8),        # e08 unknown job
    ("2024-03-01 10:25:00", 3, "click", 1, 11, 101, 8),        # e09 same payload, counts again
    ("2024-03-01 12:30:00", None, "click", 9, 10, 100, 7),     # e10 no job
    ("2024-03-01T10:35:00", 1, "click", 9, 10, 100, 7),        # e11 time rejected
    ("2024-03-01 09:00:00", 1, "click", 9, 10, 100, 7),        # e12 equal to the mark
    ("2024-03-01 10:40:00", 1, "Click", 9, 10, 100, 7),        # e13 wrong case
    ("2024-03-01 11:45:00", 1, "view", 9, 10, 100, 7),         # e14 uncounted, sets the batch time
]
EXPECTED = {
    # (job, hour, publisher, campaign, group): (company, clicks, bid_set, spend, conversion, qualified, disqualified)
    (1, 9, 7, 10, 100): (50, 3, 1.0, 3.0, 1, 0, 0),
    (1, 10, 7, 10, 100): (50, 0, 0.0, 0.0, 0, 1, 0),
    (2, 10, 0, 0, 0): (0, 1, 4.0, 4.0, 0, 0, 1),
    (3, 10, 8, 11, 101): (0, 2, 1.0, 2.0, 0, 0, 0),
}


@pytest.fixture()
def dimension(spark):
    return job_dimension(job_table(spark, [(1, "50", "999", "999"), (2, None, "999", "999")]))


def _by_key(rows):
    return {(r.job_id, r.hours, r.publisher_id, r.campaign_id, r.group_id):
            (r.company_id, r.clicks, r.bid_set, r.spend_hour, r.conversion, r.qualified_application,
             r.disqualified_application) for r in rows}


def test_unreadable_dimension_raises_unless_fallback(spark):
    missing = run_dir(spark, "missing")
    with pytest.raises(Exception):
        open_job_dimension(spark, lambda: spark.read.parquet(missing))
    fallback = open_job_dimension(spark, lambda: spark.read.parquet(missing), fallback=True)
    assert fallback.count() == 0 and fallback.columns == ["job_id", "company_id", "group_id", "campaign_id"]
