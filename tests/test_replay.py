"""The hour-by-hour loader replay against a brute-force run of every hour on made-up messages."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from adfunnel.operators.dimensions import job_dimension
from adfunnel.plans.maintenance import replay_loads
from tests.helpers import job_table, topic

T0 = dt.datetime(2024, 3, 1)
MARK = T0 + dt.timedelta(hours=9)
COUNTED = {"click", "conversion", "qualified", "unqualified"}


def at(h, m=0):
    return T0 + dt.timedelta(hours=h, minutes=m)


# (arrival, ts, job, type, bid, campaign, group, publisher), made up for the test.
MESSAGES = [
    (at(10, 5), "2024-03-01 09:50:00", 1, "click", 2, 1, 1, 1),
    (at(10, 30), "2024-03-01 08:00:00", 1, "click", 5, 1, 1, 1),     # before the initial mark: dropped
    (at(11, 10), "2024-03-01 11:30:00", 1, "view", 0, 1, 1, 1),      # uncounted: moves nothing yet
    (at(12, 0), "2024-03-01 10:00:00", 2, "click", 3, 1, 1, 2),      # counted, stamped 11:30
    (at(12, 40), "2024-03-01 10:05:00", 2, "conversion", 0, 1, 1, 2),
    (at(13, 0), "2024-03-01 10:30:00", 1, "click", 4, 1, 1, 1),      # not after the mark 11:30: dropped
    (at(13, 5), "2024-03-01 13:00:00", None, "click", 4, 1, 1, 1),   # no job
    (at(13, 6), "2024-03-01T13:00:00", 1, "click", 4, 1, 1, 1),      # unreadable time
    (at(15, 20), "2024-03-01 15:10:00.5", 1, "qualified", None, None, 1, 1),
    (at(15, 21), "2024-03-01 15:10:00", 1, "click", None, None, 1, 1),
]


def brute_force(messages, mark):
    hours = sorted({a.replace(minute=0, second=0, microsecond=0) for a, *_ in messages})
    out = []
    h = hours[0]
    while h <= hours[-1]:
        end = h + dt.timedelta(hours=1)
        batch = []
        for a, ts, job, kind, bid, camp, grp, pub in messages:
            try:
                t = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S.%f" if "." in ts else "%Y-%m-%d %H:%M:%S")
            except ValueError:
                continue
            if a < end and job is not None and t > mark:
                batch.append((t, job, kind, bid, camp, grp, pub))
        if any(k in COUNTED for _, _, k, *_ in batch):
            stamp = max(t for t, *_ in batch)
            rows = defaultdict(lambda: [0, 0.0, 0, 0, 0])
            for t, job, kind, bid, camp, grp, pub in batch:
                if kind not in COUNTED:
                    continue
                r = rows[(job, t.strftime("%Y-%m-%d"), t.hour, pub or 0, camp or 0, grp or 0, stamp)]
                if kind == "click":
                    r[0] += 1
                    r[1] += float(bid or 0)
                r[{"click": 0, "conversion": 2, "qualified": 3, "unqualified": 4}[kind]] += 0 if kind == "click" else 1
            out += [(k, tuple(v)) for k, v in rows.items()]
            mark = stamp
        h = end
    return sorted(out)


def test_replay_matches_brute_force(spark):
    rows = [m[1:] for m in MESSAGES]
    arrivals = [m[0] for m in MESSAGES]
    dim = job_dimension(job_table(spark, [(1, "10", "1", "1"), (2, "20", "1", "1")]))
    got = replay_loads(spark, topic(spark, rows, arrivals), dim, MARK).collect()
    got = sorted(((r.job_id, r.dates, r.hours, r.publisher_id, r.campaign_id, r.group_id, r.updated_at),
                  (r.clicks, r.spend_hour, r.conversion, r.qualified_application, r.disqualified_application))
                 for r in got)
    assert got == brute_force(MESSAGES, MARK)
    assert len(got) == 3
