"""Years in which a series moved to a new level, by penalised segmentation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlake.functions.text import named
from docketlake.operators.reports import valid_years
from docketlake.schema import UNIFIED_COLUMNS

LAST_YEAR = 9999
RESULT = "jurisdiction string, court string, from_year int, to_year int, cases bigint, mean_cases double"


def segments(values: np.ndarray, weight: float = 3.0) -> list[tuple[int, int]]:
    """The runs, as (start, end), that cut the series at least cost.

    The cost is the values' squared deviations from their run's mean, and for
    each cut ``weight`` times the whole series' variance times the logarithm of
    its length.  Ties go to fewer cuts, then to earlier ones.  The best cuts of
    every rest of the series are found from its end backwards.
    """
    n = len(values)
    centred = values - values.mean()
    spread = float(centred @ centred)
    penalty, close = weight * spread / n * np.log(n), 1e-9 * spread
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    cost, cuts, ends = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):
        j = np.arange(i + 1, n + 1)
        goes_on = j < n
        total = squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i) + penalty * goes_on + cost[j]
        count = cuts[j] + goes_on
        tied = total <= total.min() + close
        best = int(np.flatnonzero(tied & (count == count[tied].min()))[0])
        cost[i], cuts[i], ends[i] = total[best], count[best], j[best]
    found, at = [], 0
    while at < n:
        found.append((at, int(ends[at])))
        at = int(ends[at])
    return found


def _levels(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
    first = int(series["year"].min())
    values = np.zeros(int(series["year"].max()) - first + 1, np.int64)
    values[series["year"].to_numpy() - first] = series["cases"]
    rows = [(*key, first + a, first + b - 1, int(values[a:b].sum()), float(values[a:b].mean())) for a, b in segments(values.astype(float))]
    return pd.DataFrame(rows, columns=["jurisdiction", "court", "from_year", "to_year", "cases", "mean_cases"])


def volume_breaks(rows: DataFrame) -> DataFrame:
    """Per named court, runs of years with one level of yearly cases; years without cases count as 0.

    Rows repeated by reruns count once.  A court's series has at most one value
    a year, so it fits a task whatever the number of its cases.
    """
    dated = valid_years(rows.select(*UNIFIED_COLUMNS)).where((F.col("year") <= LAST_YEAR) & named(F.col("court")))
    yearly = dated.distinct().groupBy("jurisdiction", "court", "year").agg(F.count(F.lit(1)).alias("cases"))
    return yearly.groupBy("jurisdiction", "court").applyInPandas(_levels, RESULT)
