"""Out-of-fold predictions using cross-fitting."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.lineage import checkpoint, run_concurrently

# Takes labelled training rows and the rows to score; returns the latter with predictions.
Learner = Callable[[DataFrame, DataFrame], DataFrame]


def cross_fit(
    df: DataFrame, group_col: str, label_col: str, learner: Learner, n_folds: int = 3
) -> DataFrame:
    """Score each row with a model trained on the labelled rows of the other folds.

    Folds are assigned by a hash of ``group_col``, so rows duplicated across feeds cannot leak labels between folds.
    """
    df = checkpoint(df)
    fold = F.pmod(F.xxhash64(group_col), F.lit(n_folds))
    labelled = df.filter(F.col(label_col).isNotNull())
    fold_jobs = (
        partial(learner, labelled.filter(fold != held_out), df.filter(fold == held_out))
        for held_out in range(n_folds)
    )
    return reduce(DataFrame.unionByName, run_concurrently(df.sparkSession, *fold_jobs))
