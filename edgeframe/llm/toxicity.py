"""A toxicity classifier trained with weak supervision (Ratner et al., "Data Programming", 2016).

1. Lexicon and regex voters (labelling functions) are applied to every document. Optional labels are used to learn
   additional lexicons, which extends the voters to other languages.
2. A generative label model learns the voters' accuracies and correlations from the votes on the whole corpus.
3. Its posteriors serve as soft labels for a logistic regression on vote and term features, which produces the scores.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.llm import batches
from edgeframe.llm.calibration import sigmoid
from edgeframe.llm.joins import lookup_join
from edgeframe.llm.label_model import LabelModel, fit_label_model
from edgeframe.llm.voters import (
    Voter,
    apply_voters,
    find_terms,
    normalize_texts,
    standard_voters,
    build_vocabulary,
)
from edgeframe.support.scratch import ScratchTable, materialize, scratch_scope

# Limits the number of distinct vote combinations, whose counts are collected to the driver.
MAX_VOTERS = 20

# A predictive term needs at least this many occurrences in toxic texts, and at least this odds ratio.
_MIN_TOXIC_USES = 4
_MIN_ODDS_RATIO = 12
_TERM_PENALTY = 1.0
_RIDGE = 0.05
_MAX_ITERATIONS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier with its voters and label model. ``weights`` lists voter weights, then term weights."""

    voters: Sequence[Voter]
    label_model: LabelModel
    terms: Sequence[str]
    weights: np.ndarray
    intercept: float

    def chance(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Texts are not truncated, and nulls are treated as empty."""

        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _extract_features(self.voters, self.terms, texts) @ self.weights
                    + self.intercept
                ).round(9)
            )

        return batches.batched_text_udf(predict, "double", 4 * batches.MEGABYTE)(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score`` (the probability that ``text`` is toxic) and ``predicted`` (1 if >= 0.5, else 0).

        Every row is scored using only its text. Other columns are preserved.
        """
        scored = docs.withColumn("score", self.chance("text"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that ``score`` predicts to be toxic, preserving all columns."""
        return docs.filter(self.chance("text") < 0.5)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    extra_voters: Sequence[Voter] = (),
    sample_rows: int = 20_000,
    max_terms: int = 1_000,
) -> ToxicityModel:
    """Fit a model on the texts in ``docs`` and optional ``labels`` (``doc_id`` and ``label``, where 1 is toxic).

    The label model uses vote counts from all documents. The lexicons and classifier are fitted on at most
    ``sample_rows`` documents, prioritising labelled ones, and on at most ``max_terms`` terms.

    Labels other than 0 and 1 are ignored, and an id with both is treated as toxic. Duplicate rows all contribute
    votes, but each id is sampled at most once; rows with a null id only contribute votes. Null texts are treated as
    empty, and other columns are ignored. Empty input yields a model that relies on the voters' expected polarities.
    """
    with scratch_scope():
        sample = _sample_documents(docs, labels, sample_rows)
        labelled = sample.dropna(subset="label")
        voters = [*standard_voters(_learn_lexicon(labelled, max_terms)), *extra_voters]
        if len(voters) > MAX_VOTERS:
            raise ValueError(
                f"{len(voters)} voters are more than {MAX_VOTERS}; merge some lexicons"
            )
        label_model = _fit_label_model_on_texts(voters, docs.select("text"), labelled)

        def predict_posterior(texts: pa.Array) -> pa.Array:
            return pa.array(label_model.posterior(_extract_features(voters, (), texts)))

        weakly_labelled = materialize(
            sample.select(
                "text",
                batches.batched_text_udf(predict_posterior, "double")("text").alias(
                    "label"
                ),
            )
        )
        return _fit_classifier(
            weakly_labelled,
            voters,
            label_model,
            _select_predictive_terms(weakly_labelled, max_terms),
        )


def _sample_documents(
    docs: DataFrame, labels: DataFrame | None, n_rows: int
) -> DataFrame:
    """Sample up to ``n_rows`` ids by hash, labelled first, and return ``text`` and ``label`` (null if unlabelled)."""
    ids = docs.select(
        "doc_id",
        F.lit(None).cast("double").alias("label"),
        F.lit(True).alias("present"),
    )
    if labels is not None:
        ids = ids.union(
            labels.filter(F.col("label").isin(0, 1)).select(
                "doc_id", "label", F.lit(False)
            )
        )
    labels_by_id = ids.groupBy("doc_id").agg(
        F.max("label").alias("label"), F.bool_or("present").alias("present")
    )
    sampled_ids = (
        labels_by_id.filter("present")
        .orderBy(F.col("label").isNull(), F.xxhash64("doc_id"))
        .limit(n_rows)
    )
    texts = lookup_join(
        docs.select("doc_id", "text"), ScratchTable(sampled_ids), "doc_id"
    )
    return materialize(
        texts.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
    )


def _extract_features(
    voters: Sequence[Voter], terms: Sequence[str], texts: pa.Array
) -> np.ndarray:
    """Build a boolean feature matrix with one row per text: voter columns, then term presence columns."""
    normalized_texts = normalize_texts(texts)
    return np.hstack(
        [
            apply_voters(voters, texts, normalized_texts),
            find_terms(terms, normalized_texts),
        ]
    )


def _feature_bits(voters: Sequence[Voter], terms: Sequence[str]) -> Column:
    """Bit-pack the ``_extract_features`` output for ``text`` so that Spark can count identical feature vectors."""

    def pack_features(texts: pa.Array) -> pa.Array:
        return batches.matrix_to_binary_array(
            np.packbits(_extract_features(voters, terms, texts), axis=1)
        )

    return batches.batched_text_udf(pack_features, "binary", 4 * batches.MEGABYTE)(
        "text"
    ).alias("bits")


def _unpack_features(bits: Sequence[bytes], n_features: int) -> np.ndarray:
    packed_rows = np.frombuffer(b"".join(bits), np.uint8).reshape(
        len(bits), (n_features + 7) // 8
    )
    return np.unpackbits(packed_rows, axis=1, count=n_features).view(bool)


def _count_terms(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of total and toxic occurrences per term. Each distinct word in a text counts once."""
    for batch in partition:
        for row_slice in batches.slice_texts(batch["text"], 8 * batches.MEGABYTE):
            vocabulary = build_vocabulary(normalize_texts(batch["text"][row_slice]))
            count_words = partial(
                np.bincount, vocabulary.words, minlength=len(vocabulary.forms[0])
            )
            counts = {
                "uses": count_words(),
                "toxic": count_words(
                    weights=batch["label"][row_slice].to_numpy()[vocabulary.rows]
                ),
            }
            terms = pa.concat_tables(
                pa.table({"term": form, **counts}) for form in vocabulary.forms
            ).drop_null()
            term_counts = terms.group_by("term", use_threads=False).aggregate(
                [(name, "sum") for name in counts]
            )
            yield from term_counts.rename_columns(terms.column_names).to_batches()


def _select_predictive_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Select the terms most predictive of ``label`` 1 by a likelihood-ratio test, preferring longer terms on ties."""
    base_rate = sample.agg(F.avg("label")).first()[0]
    if base_rate is None or not 0 < base_rate < 1:
        return []
    partial_counts = sample.mapInArrow(
        _count_terms, "term string, uses bigint, toxic double"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("uses").alias("uses"), F.round(F.sum("toxic"), 3).alias("toxic")
    )
    n_toxic = F.col("toxic")
    n_clean = F.col("uses") - F.col("toxic")

    def log_likelihood_ratio(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / F.col("uses") / expected_rate)
        ).otherwise(0)

    candidates = counts.filter(
        (n_toxic >= _MIN_TOXIC_USES)
        & (n_toxic * (1 - base_rate) >= _MIN_ODDS_RATIO * base_rate * n_clean)
    )
    sort_keys = [
        F.round(
            log_likelihood_ratio(n_toxic, base_rate)
            + log_likelihood_ratio(n_clean, 1 - base_rate),
            6,
        ),
        F.length("term"),
        F.col("term"),
    ]
    return [
        row.term
        for row in candidates.orderBy(*(key.desc() for key in sort_keys))
        .limit(max_terms)
        .collect()
    ]


def _learn_lexicon(labelled: DataFrame, max_terms: int) -> list[str]:
    """Build a lexicon from the most predictive term of each toxic text, which excludes terms that merely co-occur."""
    terms = _select_predictive_terms(labelled, max_terms)
    if not terms:
        return []
    rows = (
        labelled.filter(F.col("label") == 1).select(_feature_bits((), terms)).collect()
    )
    has_term = _unpack_features([row.bits for row in rows], len(terms))
    return [
        terms[index]
        for index in np.unique(has_term.argmax(axis=1)[has_term.any(axis=1)])
    ]


def _fit_label_model_on_texts(
    voters: Sequence[Voter], texts: DataFrame, labelled: DataFrame
) -> LabelModel:
    packed_votes = (
        texts.withColumn("label", F.lit(np.nan))
        .union(labelled)
        .select(_feature_bits(voters, ()), "label")
    )
    counts = (
        packed_votes.groupBy("bits", "label")
        .count()
        .toArrow()
        .sort_by([("bits", "ascending"), ("label", "ascending")])
    )
    votes = _unpack_features(counts["bits"].to_pylist(), len(voters))
    polarities = np.array([voter.toxic for voter in voters])
    return fit_label_model(
        votes, counts["count"].to_numpy(), counts["label"].to_numpy(), polarities
    )


def _fit_classifier(
    weakly_labelled: DataFrame,
    voters: Sequence[Voter],
    label_model: LabelModel,
    terms: Sequence[str],
) -> ToxicityModel:
    """Fit a logistic regression to the posteriors by coordinate descent over the sample's distinct feature vectors.

    An L1 penalty removes uninformative terms. A voter too rare to fire in the sample keeps its prior: the weight
    that the label model assigns when only that voter fires.
    """
    grouped = weakly_labelled.select(_feature_bits(voters, terms), "label").groupBy(
        "bits"
    )
    counts = (
        grouped.agg(F.count("*").alias("n"), F.round(F.sum("label"), 6).alias("toxic"))
        .toArrow()
        .sort_by("bits")
    )
    features = _unpack_features(counts["bits"].to_pylist(), len(voters) + len(terms))
    n_rows = counts["n"].to_numpy()
    n_toxic = counts["toxic"].to_numpy()

    *single_vote_logits, no_vote_logit = label_model.log_odds(
        np.eye(len(voters) + 1, len(voters), dtype=bool)
    )
    polarities = np.where([voter.toxic for voter in voters], 1, -1)
    priors = np.concatenate(
        [
            polarities
            * np.maximum(polarities * (single_vote_logits - no_vote_logit), 0),
            np.zeros(len(terms)),
            [no_vote_logit],
        ]
    )
    penalties = np.concatenate(
        [np.zeros(len(voters)), np.full(len(terms), _TERM_PENALTY), [0]]
    )
    rows_by_feature = [*map(np.flatnonzero, features.T), np.arange(len(features))]
    weights = priors.copy()
    logits = features[:, : len(voters)] @ weights[: len(voters)] + no_vote_logit
    for _ in range(_MAX_ITERATIONS):
        for column, rows in enumerate(rows_by_feature):
            probabilities = sigmoid(logits[rows])
            weight = weights[column]
            gradient = (
                n_rows[rows] @ probabilities
                - n_toxic[rows].sum()
                + _RIDGE * (weight - priors[column])
            )
            hessian = n_rows[rows] @ (probabilities * (1 - probabilities)) + _RIDGE
            newton_weight = weight - gradient / hessian
            step = min(
                max(
                    np.sign(newton_weight)
                    * max(abs(newton_weight) - penalties[column] / hessian, 0)
                    - weight,
                    -1,
                ),
                1,
            )
            weights[column] += step
            logits[rows] += step

    selected_mask = (weights != 0) | (penalties == 0)
    selected_terms = [
        term
        for term, is_selected in zip(terms, selected_mask[len(voters) :])
        if is_selected
    ]
    return ToxicityModel(
        voters, label_model, selected_terms, weights[selected_mask][:-1], weights[-1]
    )
