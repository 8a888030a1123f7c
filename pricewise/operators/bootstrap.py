"""Whether one prediction run is truly more accurate than another: bootstrap of the difference of their errors."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Keys are dealt into so many groups, and groups are drawn; for large inputs their sums vary as single keys would.
GROUPS = 4096
DRAWS = 6000


def difference_quantiles(sums: np.ndarray, tails: tuple[float, float], seed: int, draws: int = DRAWS) -> tuple[float, float]:
    """Quantiles of the difference of root mean squared errors over repeated draws of groups with replacement.

    ``sums`` has a row for each group: keys, and the squared errors of either run.
    """
    random, differences = np.random.default_rng(seed), []
    for done in range(0, draws, 500):
        times = random.multinomial(len(sums), np.full(len(sums), 1 / len(sums)), min(500, draws - done))
        n, now, before = (times @ sums).T
        differences.append(np.sqrt(now / n) - np.sqrt(before / n))
    return tuple(np.quantile(np.concatenate(differences), tails).tolist())


def compare_runs(pairs: DataFrame, key: str, tails: tuple[float, float] = (0.025, 0.975)) -> DataFrame:
    """(run_id, n, rmse_difference, low, high) from (run_id, key, now, before): squared errors of a run and the one before it.

    One aggregation sums the errors of every group of keys; resampling then works on a few thousand sums for each
    run, however many keys there are.  The draws are seeded by the run and do not depend on partitioning.
    """
    grouped = pairs.groupBy("run_id", F.pmod(F.xxhash64(key), F.lit(GROUPS)).alias("group")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("now").alias("now"), F.sum("before").alias("before"))

    def resample(run: pd.DataFrame) -> pd.DataFrame:
        sums = run.sort_values("group")[["n", "now", "before"]].to_numpy(float)
        n, now, before = sums.sum(axis=0)
        name = run["run_id"].iloc[0]
        low, high = difference_quantiles(sums, tails, crc32(name.encode()))
        return pd.DataFrame([(name, int(n), np.sqrt(now / n) - np.sqrt(before / n), low, high)], columns=["run_id", "n", "rmse_difference", "low", "high"])

    return grouped.groupBy("run_id").applyInPandas(resample, "run_id string, n bigint, rmse_difference double, low double, high double")
