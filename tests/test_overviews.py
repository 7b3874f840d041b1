"""Overviews against plain-Python statements over the records they build on,
on the regular tables and on the small copy with nulls and repeated rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from feedlake.operators.influence import follow_influence
from feedlake.plans import captured, streams
from feedlake.session import scratch_path
from feedlake.sources.tables import Tables
from feedlake.streaming import captures as capture_streams


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def table(spark, folder, name, *columns):
    found = getattr(Tables(spark, folder), name)
    return found.select(*columns).collect() if columns else found.collect()


def count_of(text):
    m = re.search(r"([0-9]+(?:\.[0-9]+)?)(万|亿)?", text or "")
    return m and int(Decimal(m[1]) * {None: 1, "万": 10**4, "亿": 10**8}[m[2]])


def plain_new_words(texts, known):
    runs = [x for t in {t for t in texts if t is not None} for x in re.findall(r"[々〇㐀-鿿\U00020000-\U0003ffff]+", t)]
    uses, before, after = Counter(), defaultdict(Counter), defaultdict(Counter)
    for run in runs:
        for i in range(len(run)):
            for j in range(i + 1, min(i + 4, len(run)) + 1):
                uses[run[i:j]] += 1
                before[run[i:j]][run[i - 1:i] if i else ""] += 1
                after[run[i:j]][run[j:j + 1]] += 1
    entropy = lambda c: -sum(n / c.total() * math.log(n / c.total()) for n in c.values())
    return {w: (n, min(n * sum(map(len, runs)) / (uses[w[:k]] * uses[w[k:]]) for k in range(1, len(w))), min(entropy(before[w]), entropy(after[w])))
            for w, n in uses.items() if len(w) > 1 and n > 1 and w not in known}


def test_influence_matches_the_exact_solution(spark):
    edges = [("a", "b"), ("b", "a"), ("c", "a"), ("d", "a"), ("d", "c"), ("e", "hub"), ("f", "hub"), ("f", "hub"), ("g", "hub"), ("hub", "a"),
             ("x", "x"), (None, "a"), ("", "b"), ("h", "i")]
    got = {r.user_id: r for r in follow_influence(spark.createDataFrame(edges, "fan_id string, up_id string")).collect()}
    real = {(a, b) for a, b in edges if a and b and a != b}
    users = sorted({u for e in real for u in e})
    step = np.zeros((len(users), len(users)))
    for i, u in enumerate(users):
        to = [users.index(b) for a, b in real if a == u]
        step[to or slice(None), i] = 1 / (len(to) or len(users))
    exact = np.linalg.solve(np.eye(len(users)) - 0.85 * step, np.full(len(users), 0.15 / len(users)))
    assert sorted(got) == users
    assert np.allclose([got[u].influence for u in users], exact, rtol=0.01) and abs(sum(r.influence for r in got.values()) - 1) < 1e-9
    assert {u: r.followers for u, r in got.items()} == {u: sum(b == u for _, b in real) for u in users}
    assert follow_influence(spark.createDataFrame([("x", "x")], "fan_id string, up_id string")).count() == 0


def test_crawl_health(spark, folder):
    ok = {r.capture_id: r.ok for r in captured.unwrap_responses(spark, folder).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for r in set(table(spark, folder, "captures", "capture_id", "run_id", "platform", "captured_at", "status")):
        counts = want[r.run_id, r.platform, r.captured_at and r.captured_at.replace(minute=0, second=0, microsecond=0)]
        for i, n in enumerate((1, not ok[r.capture_id], r.status in (461, 471))):
            counts[i] += n
    assert {tuple(r) for r in streams.stream_crawl_health(spark, folder).collect()} == {(*k, *n) for k, n in want.items()}


def test_crawl_health_over_batches_and_restarts(spark):
    at = dt.datetime(2024, 3, 5, 8, 30)
    rows = [(i, 1, "dy", 461 if i % 5 == 0 else 200, at + dt.timedelta(hours=-i % 3), "{}") for i in range(30)]
    out = scratch_path(spark, "health-batches").removeprefix("file:")
    frame = lambda r: spark.createDataFrame(r, "capture_id long, run_id long, platform string, status int, captured_at timestamp, body string")
    run = lambda: {tuple(r) for r in capture_streams.stream_crawl_health(spark, f"{out}/captures", f"{out}/rows", f"{out}/progress", max_files=1).collect()}
    frame(rows[:20]).repartition(4).write.parquet(f"{out}/captures")
    run()
    frame(rows[10:]).write.mode("append").parquet(f"{out}/captures")  # half of them again
    got = run()
    assert sum(r[3] for r in got) == 30 and sum(r[4] for r in got) == sum(r[5] for r in got) == 6 and len(got) == 3
