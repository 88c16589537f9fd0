"""Ranges around the estimates of a duration model, calibrated on other trips."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import LABEL
from .forest import PREDICTION, score

#: Classes of estimates, each with a range of its own, and the rows that each needs.
CLASSES, CLASS_ROWS = 10, 100


def with_ranges(model: PipelineModel, held_back: DataFrame, *, share: float = 0.9) -> PipelineModel:
    """``model`` with a last stage that adds ``low`` and ``high`` to its estimates, so
    that the true duration lies between them for about ``share`` of new trips.

    ``held_back`` are trips that the model has not learned from. Their estimates
    are divided into classes of equal size. The range of a class holds ``share`` of
    its ratios of duration to estimate, with as many above it as below. It is
    widened a little because the next trip is not one of these.
    """
    scored = score(model, held_back).select(PREDICTION, (F.col(LABEL) / F.col(PREDICTION)).alias("ratio"))
    n = scored.count()
    if not n:
        raise ValueError("ranges need trips that the model has not learned from")
    classes = max(1, min(CLASSES, n // CLASS_ROWS))
    inner = [k / classes for k in range(1, classes)]
    edges = sorted(set(scored.agg(F.percentile_approx(PREDICTION, inner)).first()[0])) if inner else []
    upper = min(1.0, (1 + share) / 2 * (1 + classes / n))
    number = sum((F.when(F.col(PREDICTION) > e, 1).otherwise(0) for e in edges), F.lit(0))
    ratios = dict(scored.groupBy(number).agg(F.percentile_approx("ratio", [1 - upper, upper])).collect())
    last = ratios[max(ratios)]

    def bound(side: int) -> str:
        cases = "".join(f" WHEN {PREDICTION} <= {e!r}D THEN {ratios[k][side]!r}D" for k, e in enumerate(edges))
        return f"{PREDICTION} * CASE{cases} ELSE {last[side]!r}D END" if cases else f"{PREDICTION} * {last[side]!r}D"

    stage = SQLTransformer(statement=f"SELECT *, {bound(0)} AS low, {bound(1)} AS high FROM __THIS__")
    return PipelineModel([*model.stages, stage])
