"""Clustering of vertices into structural roles, such as hubs, lurkers and members of dense communities."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.operators.edges import pair_directions
from edgeframe.operators.profile import link_counts
from edgeframe.operators.undirected import UndirectedGraph
from edgeframe.support.scratch import ScratchTable, cleanup_scratch_tables, materialize

COUNTS = ("n_in", "n_out", "n_friends", "n_triangles")

_SEEDING_SPLITS = 10_000


@cleanup_scratch_tables
def vertex_roles(edges: DataFrame, n_roles: int = 8, restarts: int = 4) -> DataFrame:
    """Return each vertex's ``link_counts`` and a ``role`` assigned by k-means on the standardized log counts.

    Vertices with identical counts are clustered as one weighted point, which keeps the training set small even for
    very large graphs. The ``restarts`` run in parallel, and the model with the lowest training cost is used.
    """
    means = {f"mean_{name}": F.avg(F.log1p(name)) for name in COUNTS}
    stddevs = {f"spread_{name}": F.stddev_pop(F.log1p(name)) for name in COUNTS}
    counts = ScratchTable(
        link_counts(UndirectedGraph(pair_directions(edges))), **means, **stddevs
    )
    stats = counts.metrics
    if not any(stats[name] for name in stddevs):
        return counts.rows.withColumn("role", F.lit(0).cast("long"))

    standardized = (
        (F.log1p(name) - stats[f"mean_{name}"]) / (stats[f"spread_{name}"] or 1.0)
        for name in COUNTS
    )
    feature_vector = array_to_vector(F.array(*standardized)).alias("features")
    train_df = _weighted_counts(counts).select(feature_vector, "weight")

    @inheritable_thread_target(edges.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_roles,
            weightCol="weight",
            initSteps=4,
            maxIter=100,
            tol=0.003,
            seed=seed,
        ).fit(train_df)

    with ThreadPoolExecutor(restarts) as pool:
        best_model = min(
            pool.map(fit, range(restarts)), key=lambda model: model.summary.trainingCost
        )
    predictions = best_model.transform(counts.rows.select("*", feature_vector))
    return predictions.select(
        "id", *COUNTS, F.col("prediction").cast("long").alias("role")
    )


def _weighted_counts(counts: ScratchTable) -> DataFrame:
    """Return the distinct count combinations with their frequency as ``weight``.

    Frequent combinations are split across several rows because k-means initialization ignores weights.
    """
    n_splits = F.ceil(
        F.col("count") / counts.count * min(counts.count, _SEEDING_SPLITS)
    ).cast("int")
    weights = F.explode(F.array_repeat(F.col("count") / n_splits, n_splits))
    return materialize(
        counts.rows.groupBy(*COUNTS)
        .count()
        .orderBy(*COUNTS)
        .select(*COUNTS, weights.alias("weight"))
    )
