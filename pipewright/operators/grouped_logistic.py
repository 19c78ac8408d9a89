"""One L2-regularised logistic model per group, all groups fitted together.

Fitting a separate estimator per group costs one chain of Spark jobs per group, and
grouping rows per group in one task (``applyInPandas``) breaks on a group that holds a third
of all rows. Here every Newton step is a single aggregation grouped by the key: each task
adds up gradients and Hessians of its rows for the groups it sees (partial aggregation
before the shuffle), so a large group is summed in parallel like any other.

The model state is a table with one row per group (size, feature spreads, coefficients).
The per-group systems are tiny (features + 1 unknowns); ``mapInPandas`` solves them batch by
batch in the tasks, and the new state is checkpointed to the shared checkpoint folder, so
neither the per-group sums nor the coefficients pass through the driver, and the lineage
stays one step long. The state goes back to the rows through a join that is broadcast
only while the number of groups is below a fixed bound.

The objective is the one ``LogisticRegression`` minimises with ``standardization=True`` and
``elasticNetParam=0``: mean log-loss + regParam/2 * sum_j (beta_j * sd_j)^2, where sd_j is the
sample standard deviation of feature j within the group; the intercept is not penalised.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewright.session import cut_lineage

# Per-group tables up to this many rows are broadcast; above, a shuffle join.
BROADCAST_GROUPS = 200_000


def _pairs(k: int) -> list[tuple[int, int]]:
    return [(a, b) for a in range(k) for b in range(a, k)]


def join_group_table(rows: DataFrame, table: DataFrame, key: str, n_groups: int, how: str = "inner") -> DataFrame:
    """Join a table of one row per group to the rows; broadcast only below ``BROADCAST_GROUPS``."""
    return rows.join(F.broadcast(table) if n_groups <= BROADCAST_GROUPS else table, key, how)


def _newton_step(key: str, k: int, reg_param: float):
    """mapInPandas function: one Newton step per state row joined to its gradient and Hessian sums."""
    s_cols = [f"_s{j}" for j in range(1, k)]
    t_cols = [f"_t{j}" for j in range(k)]
    g_cols = [f"_g{j}" for j in range(k)]
    pairs = _pairs(k)
    penal = np.full(k, reg_param)
    penal[0] = 0.0
    diag = np.arange(k)

    def step(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            m = pdf["_n"].to_numpy(dtype=float)[:, None]
            theta = pdf[t_cols].to_numpy(dtype=float)
            grad = pdf[g_cols].to_numpy(dtype=float) / m + penal * theta
            hess = np.zeros((len(pdf), k, k))
            for a, b in pairs:
                hess[:, a, b] = hess[:, b, a] = pdf[f"_h{a}_{b}"].to_numpy(dtype=float) / m[:, 0]
            hess[:, diag, diag] += penal
            # Constant features carry no information: their coefficient stays 0, so their rows and
            # columns are replaced by the identity and their gradient by 0.
            active = np.column_stack([np.ones(len(pdf), dtype=bool), pdf[s_cols].to_numpy(dtype=float) > 0])
            hess = np.where(active[:, :, None] & active[:, None, :], hess, 0.0)
            hess[:, diag, diag] = np.where(active, hess[:, diag, diag], 1.0)
            grad = np.where(active, grad, 0.0)
            delta = np.einsum("nij,nj->ni", np.linalg.pinv(hess), grad)
            out = pdf[[key, "_n", *s_cols]].copy()
            out[t_cols] = theta - delta
            out["_delta"] = np.abs(delta).max(axis=1)
            yield out

    return step


def fit_grouped_logistic(
    data: DataFrame,
    key: str,
    features: list[str],
    label: str = "label",
    reg_param: float = 0.0,
    max_iter: int = 30,
    tol: float = 1e-10,
) -> DataFrame:
    """(key, intercept, coef_<feature>...) per group, in the original feature scale.

    ``data`` holds one row per observation; groups should contain both labels.
    """
    k = len(features) + 1
    s_cols = [f"_s{j}" for j in range(1, k)]
    t_cols = [f"_t{j}" for j in range(k)]
    rows = data.select(
        F.col(key).cast("string").alias(key),
        F.col(label).cast("double").alias("_y"),
        *[F.col(f).cast("double").alias(f) for f in features],
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = rows.groupBy(key).agg(
            F.count(F.lit(1)).cast("double").alias("_n"),
            *[F.coalesce(F.stddev_samp(f), F.lit(0.0)).alias(s) for f, s in zip(features, s_cols)],
        )
        # State: size, spreads, then intercept and coefficients on the scaled features.
        state = cut_lineage(stats.select(key, "_n", *s_cols, *[F.lit(0.0).alias(t) for t in t_cols]), eager=False)
        n_groups = state.count()
        scaled = join_group_table(rows, state.select(key, *s_cols), key, n_groups)
        z = [F.lit(1.0)] + [F.when(F.col(s) > 0, F.col(f) / F.col(s)).otherwise(F.lit(0.0)) for f, s in zip(features, s_cols)]
        prepared = scaled.select(key, "_y", *[zj.alias(f"_z{j}") for j, zj in enumerate(z)]).persist(StorageLevel.MEMORY_AND_DISK)
        state_schema = state.schema.add("_delta", "double")
        try:
            for _ in range(max_iter):
                joined = join_group_table(prepared, state.select(key, *t_cols), key, n_groups)
                margin = sum((F.col(f"_z{j}") * F.col(t) for j, t in enumerate(t_cols)), F.lit(0.0))
                p = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
                step = joined.select(key, "_y", *[F.col(f"_z{j}") for j in range(k)], p.alias("_p"))
                r = F.col("_p") - F.col("_y")
                w = F.col("_p") * (F.lit(1.0) - F.col("_p"))
                aggs = [F.sum(r * F.col(f"_z{j}")).alias(f"_g{j}") for j in range(k)]
                aggs += [F.sum(w * F.col(f"_z{a}") * F.col(f"_z{b}")).alias(f"_h{a}_{b}") for a, b in _pairs(k)]
                sums = step.groupBy(key).agg(*aggs)
                stepped = cut_lineage(state.join(sums, key).mapInPandas(_newton_step(key, k, reg_param), state_schema))
                largest = stepped.agg(F.max("_delta")).first()[0]
                state = stepped.drop("_delta")
                if largest is None or largest < tol:
                    break
        finally:
            prepared.unpersist()
    finally:
        rows.unpersist()
    coefs = [
        F.when(F.col(s) > 0, F.col(t) / F.col(s)).otherwise(F.lit(0.0)).alias(f"coef_{f}")
        for f, s, t in zip(features, s_cols, t_cols[1:])
    ]
    return state.select(key, F.col("_t0").alias("intercept"), *coefs)


def margin_of(coef_cols: list[str], features: list[str]) -> Column:
    """intercept + sum coef_f * f, for rows joined to their group's coefficients."""
    return F.col("intercept") + sum((F.col(c) * F.col(f) for c, f in zip(coef_cols, features)), F.lit(0.0))
