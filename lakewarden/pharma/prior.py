"""Maximum likelihood estimation of the gamma prior for a contingency table.

Each cell's count n is modelled as negative binomial with mean e (its expected count) and variance
e + e^2/k. Up to a constant, the log-likelihood of the prior strength k is::

    sum over nonzero cells of  lgamma(n + k) - lgamma(k) - n log(k + e)
    - sum over all cells of    k log(1 + e/k)

The second sum includes zero cells without materializing them: e depends only on a cell's row and
column totals, and N reports allow at most sqrt(2N) distinct totals along either dimension.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from numpy.polynomial import Chebyshev, chebyshev
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEAKEST, STRONGEST = 0.01, 1000.0

# The likelihood is smooth enough in log k that interpolating at these Chebyshev nodes is accurate
# to machine precision, so a single pass over the data replaces an iterative search.
LOG_RANGE = np.log([WEAKEST, STRONGEST])
CANDIDATE_STRENGTHS = np.exp(np.interp(chebyshev.chebpts2(64), [-1, 1], LOG_RANGE))
TERMS_SCHEMA = "trial int, term double"


def fit_prior_strength(cells: DataFrame, rows: str, columns: str) -> float:
    """Return the maximum likelihood strength, given nonzero `cells` with `reports` and `expected`."""
    column_totals = np.array(
        _count_marginal_totals(cells, columns).collect(), dtype=float
    )
    if not len(column_totals):
        return STRONGEST
    nonzero_terms = (
        cells.groupBy("reports", "expected")
        .count()
        .mapInPandas(_nonzero_cell_terms, TERMS_SCHEMA)
    )
    all_cell_terms = _count_marginal_totals(cells, rows).mapInPandas(
        partial(_all_cell_terms, column_totals=column_totals), TERMS_SCHEMA
    )
    log_likelihoods = sorted(
        nonzero_terms.union(all_cell_terms).groupBy("trial").sum("term").collect()
    )

    interpolant = Chebyshev.fit(
        np.log(CANDIDATE_STRENGTHS),
        [value for _, value in log_likelihoods],
        len(CANDIDATE_STRENGTHS) - 1,
        LOG_RANGE,
    )
    critical_points = np.exp(np.clip(interpolant.deriv().roots().real, *LOG_RANGE))
    candidates = np.clip([WEAKEST, STRONGEST, *critical_points], WEAKEST, STRONGEST)
    return float(candidates[np.argmax(interpolant(np.log(candidates)))])


def _count_marginal_totals(cells: DataFrame, dimension: str) -> DataFrame:
    """Return the frequency of each distinct marginal total along `dimension`."""
    return (
        cells.groupBy(dimension)
        .agg(F.sum("reports").alias("total"))
        .groupBy("total")
        .count()
    )


def _nonzero_cell_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for cells in batches:
        n, e, frequencies = (
            cells[name].to_numpy(float) for name in ("reports", "expected", "count")
        )
        frequency_by_count = cells.groupby("reports")["count"].sum()
        terms = [
            math.fsum(
                frequency * (math.lgamma(count + k) - math.lgamma(k))
                for count, frequency in frequency_by_count.items()
            )
            - np.sum(frequencies * n * np.log(k + e))
            for k in CANDIDATE_STRENGTHS
        ]
        yield pd.DataFrame({"trial": range(len(CANDIDATE_STRENGTHS)), "term": terms})


def _all_cell_terms(
    batches: Iterator[pd.DataFrame], column_totals: np.ndarray
) -> Iterator[pd.DataFrame]:
    totals, column_frequencies = column_totals.T
    share_over_k = np.outer(
        1 / CANDIDATE_STRENGTHS, totals / (totals @ column_frequencies)
    )
    for row_totals in batches:
        terms = np.zeros(len(CANDIDATE_STRENGTHS))
        for row_total, row_frequency in row_totals.itertuples(index=False):
            terms -= (
                row_frequency
                * CANDIDATE_STRENGTHS
                * (np.log1p(row_total * share_over_k) @ column_frequencies)
            )
        yield pd.DataFrame({"trial": range(len(CANDIDATE_STRENGTHS)), "term": terms})
