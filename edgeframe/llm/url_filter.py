"""A URL filter that applies allow and block rules, and classifies unmatched URLs with models trained on the matches.

One character-level Markov model is trained on the URLs that rules allow and another on those they block. Each
interpolates all context lengths up to the model order using Witten-Bell smoothing. A URL's log ratio is its
per-character log-likelihood under the block model minus that under the allow model. The ratio is calibrated on a
holdout set of rule-matched URLs.

The models are tables of all observed n-grams, built and applied with aggregations and joins, so they scale with the
crawl.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeframe.llm.calibration import binned_labels, fit_sigmoid
from edgeframe.llm.joins import lookup_join
from edgeframe.support.scratch import ScratchTable, cleanup_scratch_tables, materialize

RULE_SCHEMA = "host string, path string, verdict string"

_VERDICTS = ("allow", "block")
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5


@cleanup_scratch_tables
def classify_urls(
    pages: DataFrame, rules: DataFrame, order: int = 5, block_threshold: float = 0.5
) -> DataFrame:
    """Classify the URL in each row of ``pages`` as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_chance``.

    A rule (``RULE_SCHEMA``) matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    matching rule determines the verdict and is reported in ``rule`` as host plus path; ``block`` wins ties. An
    unmatched URL is blocked if its calibrated probability exceeds ``block_threshold``. If no URL matches any rule,
    that probability is 0.5.

    A null ``url`` is treated as empty, and a URL without ``://`` has an empty host and path. URLs are never truncated.
    Duplicate URLs count once in training and get the same verdict. Rules containing a null or an unknown verdict are
    ignored, as are other columns. Empty input yields an empty result.
    """
    url = F.coalesce("url", F.lit(""))
    keyed_pages = pages.select(
        "page_id", url.alias("url"), F.unhex(F.md5(url)).alias("key")
    )
    urls = materialize(_match_rules(keyed_pages.select("key", "url"), rules))
    is_holdout = F.pmod(F.xxhash64("key"), F.lit(_CALIBRATION_FOLDS)) == 0

    padded_url = F.concat(F.lit(_START * (order - 1)), F.lower("url"), F.lit(_END))
    ngram_col = F.explode(
        F.regexp_extract_all(padded_url, F.lit(f"(?s)(?=(.{{{order}}}))."))
    )
    ngrams = urls.select("key", "rule", "ruled", ngram_col.alias("gram"))
    log_ratios = ScratchTable(
        _log_ratios(
            ngrams.withColumn("ruled", F.when(~is_holdout, F.col("ruled"))), order
        )
    )
    by_url = lookup_join(ngrams, log_ratios, "gram", skewed=True).groupBy(
        "key", "rule", "ruled"
    )
    url_scores = ScratchTable(
        by_url.agg(F.round(F.avg("log_ratio"), 9).alias("log_ratio"))
    )

    calibration_set = url_scores.rows.filter(is_holdout & F.col("ruled").isNotNull())
    is_blocked = (F.col("ruled") == "block").cast("int")
    slope, intercept = fit_sigmoid(
        *binned_labels(calibration_set, F.col("log_ratio"), is_blocked)
    )
    block_probability = 1 / (1 + F.exp(-slope * F.col("log_ratio") - intercept))
    return lookup_join(keyed_pages, url_scores, "key", skewed=True).select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce(
            "ruled",
            F.when(block_probability > block_threshold, "block").otherwise("allow"),
        ).alias("verdict"),
        "log_ratio",
        block_probability.alias("block_chance"),
    )


def url_host(url: Column) -> Column:
    """Extract the host, between the first ``://`` and the next ``/``, ``?`` or ``#``, and lowercase ASCII letters."""
    return F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct URL with its best matching ``rule`` and verdict (``ruled``), or nulls if unmatched."""
    valid_rules = (
        rules.select("host", "path", "verdict")
        .dropna()
        .filter(F.col("verdict").isin(*_VERDICTS))
        .distinct()
    )
    rule_table = ScratchTable(
        valid_rules.toDF("domain", "prefix", "ruled"),
        depth=F.max(F.size(F.split("domain", r"\."))),
    )
    parsed_urls = urls.select(
        "*", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    domains = [
        F.substring_index("host", ".", -n_labels)
        for n_labels in range(1, (rule_table.metrics["depth"] or 1) + 1)
    ]
    url_domains = parsed_urls.withColumn(
        "domain", F.explode(F.array_distinct(F.array(*domains)))
    )

    rule_name = F.concat("domain", "prefix")
    rule_match = F.when(
        F.col("path").startswith(F.col("prefix")),
        F.struct(F.length(rule_name), "ruled", rule_name.alias("rule")),
    )
    candidates = lookup_join(url_domains, rule_table, "domain", "left", skewed=True)
    best_matches = candidates.groupBy("key", "url").agg(F.max(rule_match).alias("best"))
    return best_matches.select("key", "url", "best.rule", "best.ruled")


def _log_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """For each distinct ``gram``, compute the block-to-allow ``log_ratio`` of its last character given its context."""
    count_exprs = [
        F.count_if(F.col("ruled") == verdict).alias(verdict) for verdict in _VERDICTS
    ]
    counts = materialize(ngrams.groupBy("gram").agg(*count_exprs))
    suffix_col = F.explode(
        F.array(*(F.right("gram", F.lit(length)) for length in range(1, order + 1)))
    )
    suffixes = counts.withColumn("tail", suffix_col)

    # Window partitions stay small: each context has at most one row per character.
    context_window = Window.partitionBy(F.left("tail", F.length("tail") - 1))

    def build_context_stats(verdict: str) -> Column:
        total = F.sum(verdict).over(context_window)
        n_distinct = F.count_if(F.col(verdict) > 0).over(context_window)
        return F.struct(
            F.length("tail"),
            F.col(verdict).alias("n"),
            total.alias("total"),
            n_distinct.alias("variety"),
        )

    def interpolate(lower_order_prob: Column, stats: Column) -> Column:
        return F.coalesce(
            F.try_divide(
                stats.n + stats.variety * lower_order_prob, stats.total + stats.variety
            ),
            lower_order_prob,
        )

    def log_probability(verdict: str) -> Column:
        return F.log(
            F.aggregate(
                F.sort_array(F.collect_list(verdict)),
                F.lit(_UNSEEN_CHAR_PROBABILITY),
                interpolate,
            )
        )

    suffix_counts = suffixes.groupBy("tail").agg(
        *(F.sum(verdict).alias(verdict) for verdict in _VERDICTS)
    )
    model = ScratchTable(
        suffix_counts.select(
            "tail",
            *(build_context_stats(verdict).alias(verdict) for verdict in _VERDICTS),
        )
    )
    suffix_stats = lookup_join(
        suffixes.select("gram", "tail"), model, "tail", skewed=True
    )
    return suffix_stats.groupBy("gram").agg(
        (log_probability("block") - log_probability("allow")).alias("log_ratio")
    )
