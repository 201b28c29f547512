"""Bootstrap confidence intervals for the weighted F1 score."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from sigwatch.functions.expressions import derive, to_aliased_columns
from sigwatch.functions.scores import OUTCOMES, weighted_f1

NUM_RESAMPLES = 2000


def bootstrap_f1_intervals(
    metrics_df: DataFrame,
    keys: Sequence[str],
    confidence_level: float = 0.95,
    n_resamples: int = NUM_RESAMPLES,
) -> DataFrame:
    """Return a percentile interval (``f1_low``, ``f1_high``) for each row of confusion counts and ``weighted_f1``.

    Sampling rows with replacement affects F1 only through the four confusion counts, which are multinomial. Sampling
    the counts directly makes the cost independent of the number of scored rows. The seed is a hash of the keys.
    """
    count_columns = list(OUTCOMES)

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for idx, (seed, counts) in enumerate(
                zip(batch["seed"], batch[count_columns].to_numpy())
            ):
                samples = np.random.default_rng(seed).multinomial(
                    counts.sum(), counts / counts.sum(), n_resamples
                )
                yield batch.iloc[[idx] * n_resamples].assign(
                    **dict(zip(count_columns, samples.T))
                )

    seeded_df = derive(
        metrics_df,
        n_rows=" + ".join(count_columns),
        seed=f"shiftrightunsigned(xxhash64({', '.join(keys)}), 1)",
    )
    tail_prob = (1 - confidence_level) / 2
    return (
        seeded_df.mapInPandas(resample, seeded_df.schema)
        .groupBy(*keys, "n_rows", "weighted_f1")
        .agg(
            *to_aliased_columns(
                bounds=f"percentile({weighted_f1()}, array({tail_prob}d, {1 - tail_prob}d))"
            )
        )
        .selectExpr(
            *keys,
            "n_rows",
            "weighted_f1",
            "bounds[0] AS f1_low",
            "bounds[1] AS f1_high",
        )
    )
