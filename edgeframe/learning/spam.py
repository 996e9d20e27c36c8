"""Spam account detection from graph features."""

import logging
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.pairs import pair_count
from edgeframe.learning.scoring import (
    ScoringResult,
    evaluate_scores,
    fit_logistic_regression,
)
from edgeframe.operators.edges import pair_directions, vertices
from edgeframe.operators.profile import link_counts
from edgeframe.operators.undirected import UndirectedGraph
from edgeframe.support.blocks import Columns
from edgeframe.support.parts import VertexPartitioner
from edgeframe.support.scratch import materialize
from edgeframe.support.skew import all_keys_hot, salted_join

log = logging.getLogger(__name__)

_NEIGHBOR_FEATURES = ("log_unreturned", "returned_share", "clustering")


def account_features(edges: DataFrame) -> DataFrame:
    """Compute features per ``id``: link counts, reciprocity, clustering coefficient and neighbor averages."""
    graph = UndirectedGraph(pair_directions(edges))
    n_neighbors = F.col("n_in") + F.col("n_out") - F.col("n_friends")
    vertex_features = link_counts(graph).select(
        "id",
        *(
            F.log1p(f"n_{metric}").alias(f"log_{metric}")
            for metric in ("in", "out", "friends", "triangles")
        ),
        F.log1p(F.col("n_out") - F.col("n_friends")).alias("log_unreturned"),
        F.try_divide("n_friends", "n_out").alias("returned_share"),
        F.try_divide("n_friends", "n_in").alias("returning_share"),
        F.try_divide("n_triangles", pair_count(n_neighbors)).alias("clustering"),
    )
    vertex_features = materialize(vertex_features.fillna(0.0))
    neighbor_features = _neighbor_means(
        graph, vertex_features.select("id", *_NEIGHBOR_FEATURES)
    )
    return (
        vertices(edges)
        .join(vertex_features, "id", "left")
        .join(neighbor_features, "id", "left")
        .fillna(0.0)
    )


def _neighbor_means(graph: UndirectedGraph, features_df: DataFrame) -> DataFrame:
    """Average each feature over the neighbors of each ``id``. Sums for hub vertices are split across partitions."""
    feature_cols = features_df.drop("id").columns

    def sum_features(shown: Columns) -> Columns:
        ids, inverse, counts = np.unique(
            shown["neighbor"], return_inverse=True, return_counts=True
        )
        return {
            "id": ids,
            "count": counts,
            **{name: np.bincount(inverse, shown[name]) for name in feature_cols},
        }

    partitioner = VertexPartitioner(
        features_df.sparkSession, 2 * graph.n_pairs, graph.hot
    )
    hub_salt = F.when(all_keys_hot(["neighbor"], graph.hot), F.col("id")).otherwise(0)
    messages = salted_join(graph.arcs, features_df, ["id"], graph.hot).withColumn(
        "id", hub_salt
    )
    messages = partitioner.scatter(messages, "neighbor", "id")
    partial_sums = partitioner.apply(
        sum_features,
        "id bigint, count bigint"
        + "".join(f", {name} double" for name in feature_cols),
        shown=messages,
    )
    return partial_sums.groupBy("id").agg(
        *(
            (F.sum(name) / F.sum("count")).alias(f"neighbors_{name}")
            for name in feature_cols
        )
    )


def spam_scores(
    edges: DataFrame, reviews: DataFrame, cutoff: datetime
) -> ScoringResult:
    """Predict the spam probability of every vertex, as columns ``id`` and ``score``.

    The model is trained on reviews before ``cutoff``, labelling an account as spam if any of them flags it. It is
    evaluated on the accounts first reviewed at or after ``cutoff``.
    """
    accounts = materialize(account_features(edges))
    labels = (
        reviews.dropna(subset=["is_spam"])
        .groupBy(F.col("vertex_id").alias("id"))
        .agg(
            F.bool_or(F.when(F.col("reviewed_at") < cutoff, F.col("is_spam"))).alias(
                "early"
            ),
            F.bool_or("is_spam").alias("ever"),
        )
    )
    labelled_df = materialize(accounts.join(labels, "id"))
    train_df = labelled_df.dropna(subset=["early"]).withColumnRenamed("early", "label")
    score = fit_logistic_regression(train_df, accounts.drop("id").columns).alias(
        "score"
    )
    metrics = evaluate_scores(
        labelled_df.filter(F.col("early").isNull()).select(
            score, F.col("ever").alias("label")
        )
    )
    log.info("Spam scores on reviews from %s on: %s", cutoff, metrics)
    return ScoringResult(accounts.select("id", score), metrics)
