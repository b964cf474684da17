"""Per-group numeric kernels run inside Spark tasks through ``applyInPandas``.

The module is registered with cloudpickle to travel by value, so executors run
these functions without the package being installed on them. Each kernel sees
one group of bounded size, never a whole column of a large table.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sign_sum_frame(pdf):
    """Σ_{i<j} w_i w_j sgn(u_i - u_j) sgn(v_i - v_j) over one group's weighted
    points (each (u, v) once), in O(n log^2 n) with vectorised merges."""
    import numpy as np
    import pandas as pd

    order = np.lexsort((pdf["v"].to_numpy(), pdf["u"].to_numpy()))
    u = pdf["u"].to_numpy()[order]
    v = pdf["v"].to_numpy()[order]
    w = pdf["w"].to_numpy().astype(np.float64)[order]
    n = len(w)
    total_w = w.sum()
    # Pairs with distinct v (in any order).
    _, v_rank = np.unique(v, return_inverse=True)
    v_sums = np.bincount(v_rank, weights=w)
    distinct_v = (total_w * total_w - np.dot(v_sums, v_sums)) / 2.0
    # Pairs sharing u with distinct v: within a u group sorted by v they all
    # count as concordant in the sequence term and must be taken out.
    _, u_rank = np.unique(u, return_inverse=True)
    u_sums = np.bincount(u_rank, weights=w)
    same_u = (np.dot(u_sums, u_sums) - np.dot(w, w)) / 2.0
    inversions = weighted_inversions(v_rank.astype(np.int64), w) if n > 1 else 0.0
    s = distinct_v - 2.0 * inversions - same_u
    return pd.DataFrame({"pid": [int(pdf["pid"].iloc[0])], "s": [float(s)]})


def weighted_inversions(vals, wts):
    """Σ w_i w_j over i < j with vals[i] > vals[j] (bottom-up merge counting)."""
    import numpy as np

    n = len(vals)
    k = int(vals.max()) + 2
    pos = np.arange(n)
    total = 0.0
    width = 1
    while width < n:
        block = pos // width
        pair = block // 2
        left = (block % 2) == 0
        lkeys = pair[left] * k + vals[left]
        lcum = np.concatenate(([0.0], np.cumsum(wts[left])))
        rpair = pair[~left]
        end = np.searchsorted(lkeys, (rpair + 1) * k, side="left")
        first_greater = np.searchsorted(lkeys, rpair * k + vals[~left], side="right")
        total += float(np.dot(wts[~left], lcum[end] - lcum[first_greater]))
        order = np.lexsort((vals, pair))
        vals = vals[order]
        wts = wts[order]
        width *= 2
    return total


def index_levels_frame(pdf):
    """Least-squares level of each period from sums of log growth between pairs of periods.

    Rows are (period, previous, pairs, growth), ``previous`` being missing where a period only
    has first observations. The earliest period has level 0; periods that no chain of
    pairs links to it get none. Returns (period, pairs, level), one row per period.
    """
    import numpy as np
    import pandas as pd

    periods = sorted(pdf["period"].unique())
    place = {period: i for i, period in enumerate(periods)}
    weights = np.zeros((len(periods), len(periods)))
    growth = np.zeros(len(periods))
    linked = pdf[pdf["previous"].notna()]
    for row in linked.itertuples():
        i, j = place[row.period], place[row.previous]
        if i != j:
            weights[i, j] += row.pairs
            weights[j, i] += row.pairs
            growth[i] += row.growth
            growth[j] -= row.growth
    reached = np.zeros(len(periods), dtype=bool)
    reached[0] = True
    for _ in periods:
        reached |= (weights[reached] > 0).any(axis=0)
    levels = np.where(reached, 0.0, np.nan)
    solved = np.flatnonzero(reached)[1:]
    if len(solved):
        equations = np.diag(weights.sum(axis=1)) - weights
        levels[solved] = np.linalg.solve(equations[np.ix_(solved, solved)], growth[solved])
    pairs = linked.groupby("period")["pairs"].sum().reindex(periods, fill_value=0)
    return pd.DataFrame({"period": periods, "pairs": pairs.to_numpy().astype("int64"), "level": levels})
