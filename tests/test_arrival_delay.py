"""The arrival-delay profile against exact quantiles computed in Python."""

import json

import numpy as np

from frames import data_dir
from tidelog import jobs
from tidelog.sources import tables


def test_delay_quantiles_close_to_exact(spark):
    folder = data_dir("sf0.01")
    got = {(r.log_source, r.date): r for r in jobs.feed_arrival_delay(spark, folder).collect()}
    typed = jobs.typed_payload(spark, folder).select("message_id", "timestamp")
    msgs = tables.feed_messages(spark, folder).select("message_id", "log_source", "received_at")
    rows = typed.join(msgs, "message_id").where("timestamp is not null").collect()
    delays = {}
    for r in rows:
        day = np.datetime64(r.timestamp // 86400, "D").astype(object)
        delays.setdefault((r.log_source, day), []).append(r.received_at.timestamp() - r.timestamp)
    assert set(got) == set(delays)
    for key, values in delays.items():
        v = np.sort(np.array(values))
        r = got[key]
        assert r.events == len(v)
        assert r.min_delay_seconds == v[0] and r.max_delay_seconds == v[-1]
        assert r.over_one_hour == int((v > 3600).sum())
        for q, est in ((0.5, r.p50_delay_seconds), (0.9, r.p90_delay_seconds), (0.99, r.p99_delay_seconds)):
            # Ties are common (repeated deliveries), so compare both rank bounds.
            below = np.searchsorted(v, est, side="left") / len(v)
            at_or_below = np.searchsorted(v, est, side="right") / len(v)
            tol = 0.01 + 1.0 / len(v)
            assert below - tol <= q <= at_or_below + tol, (key, q, est)
