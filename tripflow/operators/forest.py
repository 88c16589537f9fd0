"""Random-forest duration models: pipelines, metrics, importances, persistence.

A model is always a :class:`~pyspark.ml.PipelineModel` holding its feature
preparation (SQL feature expressions and the vector assembler), the forest
and a stage that stamps each estimate with the model version.  Saving and
loading the pipeline as one unit means scoring can only use the exact feature
preparation the forest was trained with.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import LABEL

PREDICTION = "estimated_duration"
VERSION_COLUMN = "model_version"

# Forest settings: 10 trees of depth at most 6, variance impurity, 32 bins,
# bootstrap samples and a third of the features tried at each split.
FOREST_PARAMS = {
    "numTrees": 10,
    "maxDepth": 6,
    "impurity": "variance",
    "maxBins": 32,
    "bootstrap": True,
    "featureSubsetStrategy": "onethird",
}

# Rows that one task holds in memory while the forest grows: about 200 bytes each.
PART_ROWS = 1_000_000

# With fewer rows for each core, moving them costs more than it saves.
LEAST_PART_ROWS = 50_000

_VERSION_RE = re.compile(r"'([^']*)' AS " + VERSION_COLUMN)


def version_stage(model_version: str) -> SQLTransformer:
    """A stage that adds the constant ``model_version`` column to every row."""
    if "'" in model_version:
        raise ValueError("model version must not contain quotes")
    return SQLTransformer(statement=f"SELECT *, '{model_version}' AS {VERSION_COLUMN} FROM __THIS__")


def duration_forest(
    features: list[str],
    label: str = LABEL,
    *,
    seed: int = 42,
    prep_statement: str | None = None,
    model_version: str | None = None,
    settings: dict | None = None,
) -> Pipeline:
    """Unfitted pipeline: optional SQL feature stage, assembler, forest, version.

    ``settings`` replace some of :data:`FOREST_PARAMS`.

    Refuses a feature list that contains the label: a model that reads its own
    answer scores well in evaluation and is useless for estimation.
    """
    if label in features:
        raise ValueError(f"the label {label!r} must not be among the features")
    if len(set(features)) != len(features):
        raise ValueError("features must be distinct")
    stages = []
    if prep_statement:
        stages.append(SQLTransformer(statement=prep_statement))
    stages.append(VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error"))
    stages.append(
        RandomForestRegressor(
            featuresCol="features",
            labelCol=label,
            predictionCol=PREDICTION,
            seed=seed,
            **(FOREST_PARAMS | (settings or {})),
        )
    )
    if model_version:
        stages.append(version_stage(model_version))
    return Pipeline(stages=stages)


def in_even_parts(rows: DataFrame) -> DataFrame:
    """``rows`` divided at random into equal parts of at most about :data:`PART_ROWS`.

    Training keeps every part unpacked in memory and reads it once for each level of
    the trees. A Parquet file packs far more rows into a task, and those of one
    month or side may all be in a few files. A small table stays as it is. With more
    parts than cores, every core gets equally many, so none waits for the last ones.
    """
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    parts = max(-(-n // PART_ROWS), min(cores, n // LEAST_PART_ROWS))
    if parts > cores:
        parts = -(-parts // cores) * cores
    return rows.repartition(parts, F.rand(42)) if parts > 1 else rows


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fits an unfitted :func:`duration_forest` on the rows of ``train``.

    Training reads its rows three times before it keeps them, so their features are
    prepared once, before the rows are divided among the tasks.
    """
    stages = pipeline.getStages()
    at = next(k for k, stage in enumerate(stages) if isinstance(stage, RandomForestRegressor))
    regressor, before = stages[at], stages[:at]
    prepared = PipelineModel(before).transform(train)
    model = regressor.fit(in_even_parts(prepared.select(regressor.getFeaturesCol(), regressor.getLabelCol())))
    return PipelineModel([*before, model, *stages[at + 1 :]])


def forest_of(model: PipelineModel) -> RandomForestRegressionModel:
    return next(s for s in model.stages if isinstance(s, RandomForestRegressionModel))


def assembler_of(model: PipelineModel) -> VectorAssembler:
    return next(s for s in model.stages if isinstance(s, VectorAssembler))


def feature_names(model: PipelineModel) -> list[str]:
    return list(assembler_of(model).getInputCols())


def model_version(model: PipelineModel) -> str | None:
    """The version text stamped by the model's version stage, if it has one."""
    for stage in model.stages:
        if isinstance(stage, SQLTransformer):
            m = _VERSION_RE.search(stage.getStatement())
            if m:
                return m.group(1)
    return None


def check_feature_set(model: PipelineModel, df: DataFrame) -> None:
    """Refuses to score with a feature set other than the one trained on.

    The assembler's width must equal the forest's and every input column must
    exist; Spark itself would silently score a wider vector.
    """
    names = feature_names(model)
    forest = forest_of(model)
    if forest.numFeatures != len(names):
        raise ValueError(
            f"feature preparation yields {len(names)} features, forest expects {forest.numFeatures}"
        )
    prep_outputs = set()
    for stage in model.stages:
        if isinstance(stage, SQLTransformer):
            prep_outputs.update(re.findall(r"\bAS\s+(\w+)", stage.getStatement()))
    missing = [c for c in names if c not in df.columns and c not in prep_outputs]
    if missing:
        raise ValueError(f"input lacks feature columns {missing}")


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``estimated_duration`` (mean of the trees) and drops the vector.

    A NaN feature, which training refuses, counts as larger than every split
    value, so that one odd request does not stop the others.
    """
    check_feature_set(model, df)
    assembler_of(model).setHandleInvalid("keep")
    return model.transform(df).drop("features")


def saved_nodes(model: PipelineModel, path: str) -> DataFrame:
    """The tree nodes of ``model`` as saved at ``path``, with the ``treeID`` of each."""
    spark = SparkSession.getActiveSession()
    return spark.read.parquet(f"{path}/stages/*_{forest_of(model).uid}/data").select("treeID", "nodeData.*")


def score_sizes(model: PipelineModel, path: str, df: DataFrame, sizes: list[tuple[int, int]]) -> DataFrame:
    """Adds ``estimates``, one for each ``(trees, depth)`` of ``sizes``: that of the first
    trees of ``model``, which is saved at ``path``, cut at that depth.

    Trees grow downwards, level by level, and apart from each other. So these are
    the estimates of forests that were trained with fewer or shallower trees.
    """
    trees: dict[int, dict] = {}
    for node in saved_nodes(model, path).select("treeID", "id", "prediction", "leftChild", "rightChild").collect():
        trees.setdefault(node.treeID, {})[node.id] = node
    depths = sorted({depth for _, depth in sizes})
    leaves: list[list] = []
    for tree in range(len(trees)):
        found, open_nodes = [], [(0, ())]
        while open_nodes:  # from left to right, as the forest numbers its leaves
            at, above = open_nodes.pop()
            node = trees[tree][at]
            passed = (*above, node.prediction)
            if node.leftChild < 0:
                found.append([passed[min(depth, len(above))] for depth in depths])
            else:
                open_nodes += [(node.rightChild, passed), (node.leftChild, passed)]
        leaves.append(found)
    tables = [np.array(found) for found in leaves]

    @F.arrow_udf("array<double>")
    def estimates(reached: pa.Array) -> pa.Array:
        leaf = reached.flatten().to_numpy(zero_copy_only=False).astype(int).reshape(-1, len(tables))
        each = np.stack([table[leaf[:, k]] for k, table in enumerate(tables)])
        means = np.stack([each[:n, :, depths.index(depth)].mean(axis=0) for n, depth in sizes], axis=1)
        return pa.ListArray.from_arrays(np.arange(len(leaf) + 1, dtype=np.int32) * len(sizes), means.ravel())

    check_feature_set(model, df)
    only_leaves = forest_of(model).copy().setPredictionCol("").setLeafCol("leaves")
    reached = PipelineModel([only_leaves if s is forest_of(model) else s for s in model.stages]).transform(df)
    return reached.withColumn("estimates", estimates(vector_to_array("leaves"))).drop("features", "leaves")


def feature_importances(model: PipelineModel, path: str) -> DataFrame:
    """``(feature, importance)``: each feature's share of the forest's total
    impurity reduction, from the tree nodes of ``model`` as saved at ``path``.

    A split reduces impurity by its gain times the weight of its rows. Trees that
    reduce more count for more. A forest without splits gives zeros.
    """
    spark = SparkSession.getActiveSession()
    nodes = saved_nodes(model, path).where("leftChild >= 0")
    reduction = F.sum(F.col("gain") * F.col("impurityStats")[0])
    found = dict(nodes.groupBy("split.featureIndex").agg(reduction).collect())
    total = sum(found.values()) or 1.0
    return spark.createDataFrame(
        [(name, found.get(k, 0.0) / total) for k, name in enumerate(feature_names(model))], "feature string, importance double"
    )


def save(model: PipelineModel, path: str) -> str:
    """Stores the whole pipeline over any previous copy."""
    model.write().overwrite().save(path)
    return path


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def regression_metrics(df: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """One row ``(n_rows, rmse, r2)`` from a single aggregate.

    ``r2 = 1 − SSE/SST`` is written as ``1 − mean(err²)/var_pop(label)``; it is
    NULL when the labels are constant or there are no rows.
    """
    err = F.col(label) - F.col(prediction)
    return df.agg(
        F.count("*").alias("n_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.avg(err * err), F.var_pop(label))).alias("r2"),
    )
