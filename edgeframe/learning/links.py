"""Link prediction for friend candidates."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.pairs import ordered_pair
from edgeframe.learning.scoring import (
    ScoringResult,
    evaluate_scores,
    fit_logistic_regression,
)
from edgeframe.operators.changes import adds
from edgeframe.operators.edges import BIDIRECTIONAL, pair_directions
from edgeframe.operators.friends import enumerate_mutual_friends
from edgeframe.operators.undirected import UndirectedGraph
from edgeframe.support.scratch import materialize
from edgeframe.support.skew import join_vertex_attributes

log = logging.getLogger(__name__)

_CANDIDATE_COLUMNS = ["a", "b", "n_mutual"]


def candidate_features(edges: DataFrame) -> DataFrame:
    """Compute ``n_mutual`` and the model features for each pair ``a < b`` of non-friends with a mutual friend."""
    linked_pairs = materialize(pair_directions(edges))
    graph = UndirectedGraph(
        linked_pairs.filter(F.col("ways") == BIDIRECTIONAL).drop("ways")
    )
    mutual_stats = (
        enumerate_mutual_friends(graph, about_friend=graph.degrees)
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("n_mutual"),
            F.sum(1 / F.col("degree")).alias("attention"),
        )
    )
    candidates = mutual_stats.join(linked_pairs, ["a", "b"], "left").filter(
        ~F.col("ways").eqNullSafe(BIDIRECTIONAL)
    )
    return join_vertex_attributes(
        candidates, graph.degrees, ["a", "b"], graph.hot
    ).select(
        *_CANDIDATE_COLUMNS,
        F.ln("n_mutual").alias("log_mutual"),
        F.ln("attention").alias("log_resource_allocation"),
        F.ln(F.least("degree_a", "degree_b")).alias("log_fewer_friends"),
        F.ln(F.greatest("degree_a", "degree_b")).alias("log_more_friends"),
        F.expr("n_mutual / (degree_a + degree_b - n_mutual)").alias("jaccard"),
        F.col("ways").isNotNull().cast("double").alias("linked_one_way"),
    )


def predict_links(
    edges: DataFrame, changes: DataFrame, cutoff: datetime
) -> ScoringResult:
    """Predict, for each candidate pair, the probability that either vertex will follow the other.

    The scores have columns ``a``, ``b``, ``n_mutual`` and ``score``. The model is trained on edges added before
    ``cutoff``. Later additions are used only for evaluation, on the pairs that had not linked by then.
    """
    features_df = candidate_features(edges)
    feature_cols = [
        name for name in features_df.columns if name not in _CANDIDATE_COLUMNS
    ]
    first_adds = (
        adds(changes)
        .groupBy(*ordered_pair("src", "dst"))
        .agg(F.min("changed_at").alias("linked_at"))
    )
    candidates = materialize(features_df.join(first_adds, ["a", "b"], "left"))

    ever_linked = F.col("linked_at").isNotNull()
    linked_before_cutoff = ever_linked & (F.col("linked_at") < cutoff)
    scored_df = candidates.withColumn(
        "score",
        fit_logistic_regression(
            candidates.withColumn("label", linked_before_cutoff), feature_cols
        ),
    )
    metrics = evaluate_scores(
        scored_df.filter(~linked_before_cutoff).withColumn("label", ever_linked)
    )
    log.info("Link scores on adds from %s on: %s", cutoff, metrics)
    return ScoringResult(scored_df.select(*_CANDIDATE_COLUMNS, "score"), metrics)
