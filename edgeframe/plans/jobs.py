"""Graph analysis jobs that read edge-list files and write text output."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from edgeframe.operators.adjacency import Direction, adjacency_lists, validate_direction
from edgeframe.operators.friends import FriendRule, validate_rule
from edgeframe.operators.ranking import (
    rank_sort_order,
    validate_digits,
    pagerank,
    pagerank_steps,
)
from edgeframe.operators.recommendations import recommendation_lists
from edgeframe.operators.triangles import multigraph_triangle_weights
from edgeframe.sources.edge_list import EdgeListError, read_edge_list
from edgeframe.sources.results import format_adjacency, format_records, write_result
from edgeframe.support.filesystem import is_subpath
from edgeframe.support.frames import create_dataframe
from edgeframe.support.scratch import scratch_scope

log = logging.getLogger(__name__)

MAX_RECOMMENDATIONS = 50


class Job(ABC):
    """Base class for an analysis job. Arguments are validated on construction."""

    name: ClassVar[str]
    """The name used in reports and for the job's output directory."""

    @abstractmethod
    def compute(self, edges: DataFrame) -> DataFrame:
        """Compute the result, with one row per output record."""

    def lines(self, result: DataFrame) -> DataFrame:
        """Format the result as text lines."""
        return format_records(result)

    def entries(self) -> Column:
        """Return an expression for the number of list entries in a record, or 1 if it has no list."""
        return F.lit(1)


@dataclass(frozen=True)
class AdjacencyJob(Job):
    """Build each vertex's adjacency lists from its incoming edges, outgoing edges or both."""

    name = "adjacency"
    direction: Direction = "both"

    def __post_init__(self) -> None:
        validate_direction(self.direction)

    def compute(self, edges: DataFrame) -> DataFrame:
        return adjacency_lists(edges, self.direction)

    def lines(self, result: DataFrame) -> DataFrame:
        return format_adjacency(result)

    def entries(self) -> Column:
        if self.direction == "both":
            return F.size("in_neighbors") + F.size("out_neighbors")
        return F.size(f"{self.direction}_neighbors")


@dataclass(frozen=True)
class PageRankJob(Job):
    """Run PageRank until it converges to ``digits`` decimal places, and sort by rank descending."""

    name = "pagerank"
    digits: int = 8

    def __post_init__(self) -> None:
        validate_digits(self.digits)

    def compute(self, edges: DataFrame) -> DataFrame:
        return pagerank(edges, self.digits).orderBy(*rank_sort_order())


@dataclass(frozen=True)
class OnePassPageRankJob(Job):
    """Estimate influence with a single PageRank iteration, and sort by rank descending."""

    name = "pagerank_one_pass"

    def compute(self, edges: DataFrame) -> DataFrame:
        return pagerank_steps(edges, 1).orderBy(*rank_sort_order())


@dataclass(frozen=True)
class RecommendationsJob(Job):
    """Recommend the top ``limit`` friend candidates per user (0 for all), with their mutual friends."""

    name = "recommendations"
    limit: int = 0
    rule: FriendRule = "count2"

    def __post_init__(self) -> None:
        validate_rule(self.rule)
        if not 0 <= self.limit <= MAX_RECOMMENDATIONS:
            raise ValueError(
                f"limit must lie between 0 and {MAX_RECOMMENDATIONS}, not {self.limit}"
            )

    def compute(self, edges: DataFrame) -> DataFrame:
        return recommendation_lists(edges, self.limit, self.rule)

    def entries(self) -> Column:
        return F.size("recommendations")


@dataclass(frozen=True)
class TrianglesJob(Job):
    """Find triangles, weighting each vertex set by its number of directed three-edge closures."""

    name = "triangles"

    def compute(self, edges: DataFrame) -> DataFrame:
        return multigraph_triangle_weights(edges)


DEFAULT_JOBS: tuple[Job, ...] = (
    AdjacencyJob(),
    PageRankJob(),
    RecommendationsJob(),
    TrianglesJob(),
)


@dataclass(frozen=True)
class JobReport:
    """Metrics and output location of a job run. ``folder`` is None if no output was written."""

    job: str
    n_rows: int
    n_entries: int
    seconds: float
    folder: str | None


def _chosen(jobs: Sequence[Job]) -> Sequence[Job]:
    invalid_jobs = [job for job in jobs if not isinstance(job, Job)]
    if invalid_jobs:
        raise ValueError(f"Unknown jobs: {invalid_jobs}")
    if len({job.name for job in jobs}) < len(jobs):
        raise ValueError(
            "Each kind of job can be named only once, since it has one result folder"
        )
    return jobs or DEFAULT_JOBS


@scratch_scope()
def _run_job(job: Job, edges: DataFrame, output_base: str | None) -> JobReport:
    start_time = time.monotonic()
    result = job.compute(edges)
    metric_exprs = F.count("*").alias("n_rows"), F.zeroifnull(
        F.sum(job.entries())
    ).alias("n_entries")
    if output_base is None:
        output_dir = None
        metrics = result.agg(*metric_exprs).first().asDict()
    else:
        observation = Observation()
        output_dir = write_result(
            job.lines(result.observe(observation, *metric_exprs)), job.name, output_base
        )
        metrics = observation.get
    report = JobReport(
        job.name,
        metrics["n_rows"],
        metrics["n_entries"],
        time.monotonic() - start_time,
        output_dir,
    )
    log.info("%s: %d records in %.1f s", report.job, report.n_rows, report.seconds)
    return report


def analyze_graph(
    edges: DataFrame, jobs: Sequence[Job] = (), output_base: str | None = None
) -> list[JobReport]:
    """Run ``jobs``, or the four default jobs, on a materialized or cached edge table.

    If ``output_base`` is set, each result is written as text, overwriting ``<output_base>/<job name>``. Otherwise
    only metrics are reported.
    """
    return [_run_job(job, edges, output_base) for job in _chosen(jobs)]


def run_jobs(
    spark: SparkSession,
    input_path: str,
    jobs: Sequence[Job] = (),
    *,
    output_base: str | None = None,
    partitions: int = 0,
    strict: bool = False,
) -> list[JobReport]:
    """Run ``analyze_graph`` on edge-list files, reading them once for all jobs.

    Malformed lines are skipped and their count is logged. ``strict`` mode raises an error for malformed lines and
    for input not named 'soc...'; see ``read_edge_list``.
    """
    jobs = _chosen(jobs)
    if output_base and any(
        is_subpath(spark, input_path, f"{output_base}/{job.name}") for job in jobs
    ):
        raise EdgeListError(
            f"The input {input_path} lies in a result folder that this run would replace"
        )
    with scratch_scope():
        return analyze_graph(
            read_edge_list(spark, input_path, partitions, strict).edges,
            jobs,
            output_base,
        )


def build_report_table(spark: SparkSession, reports: Sequence[JobReport]) -> DataFrame:
    """Build a DataFrame with the ``job``, ``n_rows`` and ``n_entries`` of each report."""
    rows = [(report.job, report.n_rows, report.n_entries) for report in reports]
    return create_dataframe(spark, rows, "job string, n_rows bigint, n_entries bigint")
