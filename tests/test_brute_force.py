"""Core operators against plain-Python versions on random rows with nulls, NaN and repeats."""

import math
import random

from pyspark.sql import functions as F

from compare import normalized
from pricewise.operators.evaluate import grade_runs, truth_prices
from pricewise.operators import versions
from pricewise.operators.versions import latest_rows


def _random_case(seed):
    rng = random.Random(seed)
    outcomes = []
    for i in range(1, 40):
        for _ in range(rng.randint(0, 3)):
            day = rng.randint(1, 5)
            outcomes.append((i, rng.choice([None, 100 * rng.randint(1, 9)]), day))
    # Rows tying on (key, time) are copies of one delivery.
    latest_copy = {}
    fixed = []
    for k, p, d in outcomes:
        p = latest_copy.setdefault((k, d), p)
        fixed.append((k, p, d))
    subs = []
    for run in ("r1", "r2", "r3"):
        for _ in range(rng.randint(0, 60)):
            key = rng.choice([None] + list(range(1, 50)))
            price = rng.choice([None, float("nan"), float(rng.randint(50, 1000))])
            subs.append((run, key, price))
    return fixed, subs


def _python_grades(outcomes, subs):
    latest = {}
    for k, p, d in outcomes:
        if k not in latest or d > latest[k][0]:
            latest[k] = (d, p)
    truth = {k: p for k, (d, p) in latest.items() if p is not None}
    out = []
    for run in sorted({r for r, _, _ in subs}):
        rows = [(k, p) for r, k, p in subs if r == run]
        ok = [(k, p) for k, p in rows if k is not None and p is not None and not math.isnan(p)]
        keys = {k for k, _ in rows if k is not None}
        counts = {}
        for k, _ in rows:
            if k is not None:
                counts[k] = counts.get(k, 0) + 1
        matched = len({k for k, _ in ok if k in truth})
        scored = [(p - truth[k]) ** 2 for k, p in ok if k in truth]
        out.append((run, matched, len(truth) - matched, len({k for k in keys if k not in truth}),
                    sum(1 for c in counts.values() if c > 1),
                    sum(1 for k, p in rows if k is not None and (p is None or math.isnan(p))),
                    sum(1 for k, _ in rows if k is None),
                    math.sqrt(sum(scored) / len(scored)) if scored else None))
    return out


def test_grading_matches_python(spark):
    for seed in range(6):
        outcomes, subs = _random_case(seed)
        odf = spark.createDataFrame(outcomes, "Id bigint, SalePrice int, d int").select(
            "Id", "SalePrice", F.timestamp_seconds(F.col("d") * 86400).alias("recorded_at"))
        sdf = spark.createDataFrame(subs, "run_id string, Id bigint, SalePrice double")
        got = [tuple(r) for r in grade_runs(sdf, truth_prices(odf)).collect()]
        assert normalized(got) == normalized(_python_grades(outcomes, subs)), seed


def test_latest_rows_matches_python(spark):
    rng = random.Random(3)
    rows, seen = [], {}
    for _ in range(400):
        k, t = rng.randint(1, 30), rng.randint(1, 8)
        # Copies: the same (key, time) always carries the same values.
        v = seen.setdefault((k, t), (rng.choice([None, rng.randint(0, 9)]), rng.choice([None, "a", "b", " B"])))
        rows.append((k, t, *v))
    df = spark.createDataFrame(rows, "k int, t int, v int, s string")
    got = {r.k: (r.v, r.s) for r in latest_rows(df, "k", "t", ["v", "s"]).collect()}
    want = {}
    for k, t, v, s in rows:
        if k not in want or t > want[k][0]:
            want[k] = (t, (v, s))
    assert got == {k: vs for k, (_, vs) in want.items()}


def test_latest_rows_of_a_wide_table_are_found_by_small_tasks(spark, monkeypatch, capsys):
    """Made-up rows in one partition; key 0 has half of them, and every version comes twice."""
    monkeypatch.setattr(versions, "TASK_ROWS", 100)
    half = spark.range(0, 500, 1, 1).selectExpr("IF(id % 2 = 0, 0, id) AS k", "id AS t", "IF(id % 3 = 0, NULL, id * 10) AS v")
    rows = half.union(half).coalesce(1)
    found = latest_rows(rows, "k", "t", ["v"], wide=True)
    expected = {0: None, **{i: i * 10 if i % 3 else None for i in range(1, 500, 2)}}
    assert {r.k: r.v for r in found.collect()} == expected and found.count() == len(expected)
    found.explain()
    assert "hashpartitioning(k" in (plan := capsys.readouterr().out) and ", 10), REPARTITION_BY_NUM" in plan
