"""Training data and inspection helpers for the random forest tests."""

import uuid
from contextlib import contextmanager

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F


def make_noisy_df(spark, n_rows):
    """Generate three low-cardinality features and a noisy price that depends on the first two."""
    features = [
        F.pmod(F.xxhash64("id", F.lit(n)), n).cast("double") for n in (3, 11, 29)
    ]
    price = 50 * features[0] + 7 * features[1] + F.pmod(F.xxhash64("id"), 1009) / 37
    return spark.range(n_rows).withColumns(
        {"price": price, "features": array_to_vector(F.array(*features))}
    )


def get_trees(model):
    return [tree for subforest in model.groves for tree in subforest.trees]


def get_nodes(model):
    return [(tree.slots.tolist(), tree.values.tolist()) for tree in get_trees(model)]


@contextmanager
def counting_jobs(spark, counts):
    """Append the number of Spark jobs run inside the block to `counts`."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
