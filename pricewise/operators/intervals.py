"""Ranges around predictions, learned from errors on rows that the erring model had not seen (conformal prediction)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

#: Predictions are cut into so many bands of equal size at most, each with so many errors at least.
BANDS = 10
LEAST_ERRORS = 300


@dataclass(frozen=True)
class ErrorBands:
    """For predictions up to each limit: the errors (truth minus prediction) that bound the wanted share of truths."""

    limits: tuple[float, ...]
    errors: tuple[tuple[float, float], ...]

    def range(self, prediction: Column) -> tuple[Column, Column]:
        """(low, high) around a prediction; never below 0 and never without the prediction itself."""
        def error(side: int) -> Column:
            out = F.lit(self.errors[-1][side])
            for limit, errors in reversed(list(zip(self.limits, self.errors))):
                out = F.when(prediction <= limit, errors[side]).otherwise(out)
            return out
        return F.greatest(F.lit(0.0), F.least(prediction, prediction + error(0))), F.greatest(prediction, prediction + error(1))


def learn_bands(scored: DataFrame, prediction: str, truth: str, share: float = 0.9) -> ErrorBands:
    """Bands from rows whose prediction was made without them.

    Errors grow with the price, so each band of predictions has its own limits.  Only the limits of bands and their error
    quantiles, a few numbers, reach the driver.
    """
    n = scored.count()
    if not n:
        raise ValueError("cannot learn price ranges: no row has a known price")
    bands = max(1, min(BANDS, n // LEAST_ERRORS))
    limits = ()
    if bands > 1:
        cuts = scored.agg(F.percentile_approx(prediction, [i / bands for i in range(1, bands)], 10_000)).first()[0]
        limits = tuple(sorted(set(cuts)))
    band = sum((F.when(F.col(prediction) > limit, 1).otherwise(0) for limit in limits), F.lit(0))
    error = F.col(truth).cast("double") - F.col(prediction)
    tails = [(1 - share) / 2, (1 + share) / 2]
    found = {r.band: tuple(r.errors) for r in scored.groupBy(band.alias("band")).agg(
        F.percentile_approx(error, tails, 10_000).alias("errors")).collect()}
    used = sorted(found)  # the last band is empty where the greatest predictions are all equal
    return ErrorBands(tuple(limits[b] for b in used[:-1]), tuple(found[b] for b in used))
