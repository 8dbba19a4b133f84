"""Trained trees, grouped into subforests that are saved, loaded and broadcast as a unit."""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.functions.draws import bootstrap_count_numpy
from nightrate.ml.binning import to_feature_matrix
from nightrate.ml.trees import LEAF, Tree
from nightrate.shipping import ship_package
from nightrate.storage.files import Folder

_TREES_SCHEMA = (
    "tree long, seed long, slots array<int>, values array<double>, gains array<double>"
)


@dataclass(frozen=True, eq=False)
class Subforest:
    """A subset of a forest's trees. `gains` holds squared error reduction per tree and feature."""

    seed: int
    trees: Sequence[Tree]
    gains: np.ndarray

    @property
    def getNumTrees(self) -> int:
        """The number of trees. Named to match the Spark ML forest API."""
        return len(self.trees)

    def getSeed(self) -> int:
        """Return the subforest's configured seed. Named to match the Spark ML forest API."""
        return self.seed

    @cached_property
    def broadcast(self) -> Broadcast:
        """The trees as a broadcast variable, cached so they are only sent to executors once."""
        return SparkSession.active().sparkContext.broadcast(self.trees)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a Parquet table with one row per tree, directly from the driver.

        A Spark job would copy every node into the query plan and then again into a task.
        """
        rows = map(_tree_to_row, range(len(self.trees)), self.trees, self.gains)
        pq.write_table(pa.concat_tables(rows), buffer := io.BytesIO())
        Folder(spark, f"{path}/trees").create_file(
            "part-00000.parquet", buffer.getvalue()
        )
        Folder(spark, path).create_json("grove.json", {"seed": self.seed})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Subforest:
        """Load a subforest written by `save`, or a saved Spark ML `RandomForestRegressionModel`."""
        folder = Folder(spark, path)
        if "treesMetadata" in folder.names():
            metadata_df = spark.read.json(f"{path}/metadata").select(
                "paramMap.seed", "numFeatures"
            )
            seed, n_features = metadata_df.first()
            trees_df = _from_spark_ml(
                spark.read.parquet(f"{path}/data"), seed, n_features
            )
        else:
            seed = folder.read_json("grove.json")["seed"]
            trees_df = spark.read.schema(_TREES_SCHEMA).parquet(f"{path}/trees")
        _, seeds, slots, values, gains = trees_df.toArrow().sort_by("tree").columns
        trees = map(
            Tree, seeds.to_pylist(), _to_numpy_arrays(slots), _to_numpy_arrays(values)
        )
        return cls(seed, list(trees), np.array(_to_numpy_arrays(gains)))


def aggregate_tree_predictions(
    subforests: Sequence[Subforest],
    features: Column,
    bootstrap_key: Column | None = None,
) -> Column:
    """Return a struct of each row's tree count (`n_trees`) and average prediction (`mean`).

    If the row's `bootstrap_key` from training is given, only its out-of-bag trees are used.
    `mean` is null when no tree contributes.
    """
    ship_package(SparkSession.active())
    broadcasts = [subforest.broadcast for subforest in subforests]
    n_features = subforests[0].gains.shape[1]

    def predict_batch(*columns: pa.Array) -> pa.Array:
        matrix = to_feature_matrix(columns[0], n_features)
        key_columns = columns[1:]
        total = np.zeros(len(matrix))
        n_trees = np.zeros(len(matrix), np.int32)
        for tree in (
            tree
            for broadcast in broadcasts
            for tree in broadcast.value
            if len(tree.slots)
        ):
            rows = slice(None)
            if key_columns:
                rows = np.flatnonzero(
                    bootstrap_count_numpy(tree.seed, key_columns[0].to_numpy()) == 0
                )
            total[rows] += tree.values[tree.descend(matrix[rows])]
            n_trees[rows] += 1
        mean = pa.array(total / np.maximum(n_trees, 1), mask=n_trees == 0)
        return pa.StructArray.from_arrays(
            [pa.array(n_trees), mean], ["n_trees", "mean"]
        )

    input_cols = [
        vector_to_array(features),
        *([] if bootstrap_key is None else [bootstrap_key]),
    ]
    return F.arrow_udf(predict_batch, "n_trees int, mean double")(*input_cols)


def _tree_to_row(number: int, tree: Tree, gains: np.ndarray) -> pa.Table:
    arrays = {"slots": tree.slots, "values": tree.values, "gains": gains}
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(a)], a) for name, a in arrays.items()
    }
    return pa.table({"tree": [number], "seed": [tree.seed], **list_columns})


def _to_numpy_arrays(list_column: pa.ChunkedArray) -> list[np.ndarray]:
    return [cell.values.to_numpy() for cell in list_column]


def _from_spark_ml(model_df: DataFrame, seed: int, n_features: int) -> DataFrame:
    """Convert Spark ML model data from one row per node to one row per tree."""

    def flatten_tree(nodes: pa.Table) -> pa.Table:
        tree_ids, _, left, right, slots, values, node_gains = map(
            np.asarray, nodes.sort_by("id").columns
        )
        is_split, levels = slots != LEAF, [np.array([0])]
        while len(parents := levels[-1][is_split[levels[-1]]]):
            levels.append(np.column_stack([left[parents], right[parents]]).ravel())
        order = np.concatenate(levels)
        feature_gains = np.bincount(
            slots[is_split], node_gains[is_split], n_features
        ).astype(float)
        return _tree_to_row(
            int(tree_ids[0]), Tree(seed, slots[order], values[order]), feature_gains
        )

    ship_package(model_df.sparkSession)
    nodes_df = model_df.select("treeID", "nodeData.*").select(
        "treeID",
        "id",
        "leftChild",
        "rightChild",
        "split.featureIndex",
        F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), "prediction").alias(
            "value"
        ),
        (F.col("gain") * F.get("impurityStats", 0)).alias("gain"),
    )
    return nodes_df.groupBy("treeID").applyInArrow(flatten_tree, _TREES_SCHEMA)
