"""Scoring rows with many saved models in one pass.

A saved churn model holds its trees as a table of nodes. The nodes of all models
that serve are read in one job and sent to the executors, where every row is
scored by the model named in its own column. However many models there are, the
rows are read once and each is scored once.

The models in use are as many as model groups that serve; each takes at most
``trees * 2^(depth + 1)`` nodes. They are sent together up to ``BANK_BYTES``;
beyond that, rows are scored in as many passes as that makes.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from churnlake.operators.model import MISSING_HIGH, MISSING_LOW
from churnlake.session import join_path

#: Bytes of models that are sent to the executors at once.
BANK_BYTES = 256 << 20
#: Rows times trees that are followed at once.
_STEPS = 1 << 18

_NODES = (
    "treeID int, nodeData struct<id: int, prediction: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


@dataclass(frozen=True)
class TreeTable:
    """One model's trees. A row moves from a node to ``children[node, 0]`` when
    its value in column ``feature[node]`` is at most ``threshold[node]``, else to
    ``children[node, 1]``; a leaf leads to itself. ``inputs`` names the feature of
    each column and ``missing`` the value that a missing cell has there."""

    inputs: tuple[str, ...]
    missing: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    weights: np.ndarray

    @property
    def nbytes(self) -> int:
        return sum(a.nbytes for a in (self.feature, self.threshold, self.children, self.value))

    def probability(self, cells: np.ndarray, names: Sequence[str]) -> np.ndarray:
        """P(label = 1) of rows whose columns are ``names``."""
        x = cells[:, [list(names).index(n) for n in self.inputs]]
        with np.errstate(over="ignore"):
            x = x.astype(np.float32).astype(np.float64)
        x = np.where(np.isfinite(x), x, self.missing)
        rows = max(_STEPS // len(self.roots), 1)
        margin = np.concatenate([self._margin(x[i : i + rows]) for i in range(0, len(x), rows)]) if len(x) else np.zeros(0)
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-2 * margin))

    def _margin(self, x: np.ndarray) -> np.ndarray:
        at = np.tile(self.roots, (len(x), 1))
        first = np.arange(len(x))[:, None] * x.shape[1]
        while True:
            right = x.ravel()[first + self.feature[at]] > self.threshold[at]
            after = self.children[at, right.astype(np.int8)]
            if (after == at).all():
                return self.value[at] @ self.weights
            at = after


def read_trees(spark: SparkSession, folders: Sequence[str]) -> list[TreeTable]:
    """The saved models in ``folders``, in that order; one job reads the nodes
    of all. A folder without a saved churn model raises."""

    def each(part: str, read) -> DataFrame:
        frames = [read(join_path(f, "stages", part)).withColumn("model", F.lit(i)) for i, f in enumerate(folders)]
        return reduce(DataFrame.unionByName, frames)

    settings = {r["model"]: json.loads(r["value"]) for r in each("0_*/metadata", spark.read.text).collect()}
    weights = each("1_*/treesMetadata", spark.read.schema("_1 int, _3 double").parquet).toPandas()
    nodes = each("1_*/data", spark.read.schema(_NODES).parquet).select(
        "model", F.col("treeID").alias("tree"), "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
        F.col("nodeData.split.featureIndex").alias("feature"), F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
    ).toPandas()
    found = []
    for i, folder in enumerate(folders):
        own = nodes[nodes["model"] == i].sort_values(["tree", "id"], ignore_index=True)
        if i not in settings or own.empty:
            raise ValueError(f"no saved churn model in {folder}")
        found.append(_tree_table(settings[i], own, weights[weights["model"] == i].sort_values("_1")["_3"].to_numpy()))
    return found


def _tree_table(settings: dict, nodes, weights: np.ndarray) -> TreeTable:
    params = settings["defaultParamMap"] | settings["paramMap"]
    inputs, missing = [], []
    for name in params["inputCols"]:
        for value in (MISSING_LOW, MISSING_HIGH)[: 2 if name in params["missingCols"] else 1]:
            inputs.append(name)
            missing.append(value)
    roots = np.flatnonzero(nodes["id"] == 0)  # nodes are numbered from 0 in each tree, without gaps
    first = roots[nodes["tree"].to_numpy()]
    leaf = nodes["leftChild"].to_numpy() < 0
    here = np.arange(len(nodes))
    children = np.stack([np.where(leaf, here, first + nodes[side].to_numpy()) for side in ("leftChild", "rightChild")], axis=1)
    return TreeTable(
        tuple(inputs), np.array(missing), np.where(leaf, 0, nodes["feature"]), np.where(leaf, np.inf, nodes["threshold"]).astype(np.float64),
        children, nodes["prediction"].to_numpy(), roots, weights,
    )


def score_by_model(rows: DataFrame, folder: str, out: str = "probability") -> DataFrame:
    """``rows`` with ``out`` = P(label = 1) by the model saved in the folder that
    each row names in the column ``folder``; null where it names none. The
    models' features must be columns of ``rows``."""
    spark = rows.sparkSession
    folders = [r[0] for r in rows.select(folder).where(F.col(folder).isNotNull()).distinct().collect()]
    return score_with(rows, folder, dict(zip(folders, read_trees(spark, folders))) if folders else {}, out)


def score_with(rows: DataFrame, folder: str, models: dict[str, TreeTable], out: str = "probability") -> DataFrame:
    """As :func:`score_by_model`, with models that were read before."""
    banks: list[dict[str, TreeTable]] = [{}]
    for name, table in models.items():
        if banks[-1] and sum(t.nbytes for t in banks[-1].values()) + table.nbytes > BANK_BYTES:
            banks.append({})
        banks[-1][name] = table
    columns = [F.col(f"`{c}`") for c in rows.columns if c != out]
    if len(banks) == 1:
        return rows.select(*columns, _probability(rows.sparkSession, banks[0], folder).alias(out))
    parts = [rows.where(F.col(folder).isin(*bank)).select(*columns, _probability(rows.sparkSession, bank, folder).alias(out)) for bank in banks]
    rest = rows.where(F.col(folder).isNull() | ~F.col(folder).isin(*models)).select(*columns, F.lit(None).cast("double").alias(out))
    return reduce(DataFrame.unionByName, parts, rest)


def _probability(spark: SparkSession, bank: dict[str, TreeTable], folder: str):
    if not bank:
        return F.lit(None).cast("double")
    names = sorted({n for t in bank.values() for n in t.inputs})
    shared = spark.sparkContext.broadcast(bank)

    def run(which: pa.Array, cells: pa.Array) -> pa.Array:
        coded = which.dictionary_encode()
        code = coded.indices.fill_null(-1).to_numpy(zero_copy_only=False)
        x = cells.flatten().to_numpy(zero_copy_only=False).reshape(len(which), len(names)).astype(np.float64)
        p, known = np.zeros(len(which)), np.zeros(len(which), dtype=bool)
        for i, name in enumerate(coded.dictionary.to_pylist()):
            if name in shared.value:
                mine = code == i
                p[mine], known[mine] = shared.value[name].probability(x[mine], names), True
        return pa.array(p, mask=~known)

    return F.arrow_udf(run, DoubleType())(F.col(folder), F.array(*[F.col(n).cast("double") for n in names]))
