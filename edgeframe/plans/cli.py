"""Command-line interface: ``python -m edgeframe --input PATH [jobs] [options]``."""

import argparse
import logging
import os
import sys
from collections.abc import Sequence

from edgeframe.operators.adjacency import DIRECTIONS
from edgeframe.plans.jobs import (
    AdjacencyJob,
    Job,
    OnePassPageRankJob,
    PageRankJob,
    RecommendationsJob,
    TrianglesJob,
    run_jobs,
)
from edgeframe.session import build_session
from edgeframe.sources.edge_list import EdgeListError
from edgeframe.sources.results import DEFAULT_OUTPUT_DIR


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="edgeframe",
        description="Analyse a directed graph held in edge-list files.",
        allow_abbrev=False,
    )
    parser.add_argument(
        "--input", required=True, metavar="PATH", help="edge-list file, folder or glob"
    )
    parser.add_argument(
        "--outputs",
        nargs="?",
        const=DEFAULT_OUTPUT_DIR,
        metavar="BASE",
        help="save each result under BASE (%(const)s)",
    )
    parser.add_argument(
        "--partitions",
        type=int,
        default=0,
        metavar="N",
        help="partitions of the edges (0: by input)",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse malformed lines and files not named soc*",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with that many cores",
    )
    parser.add_argument(
        "--debug", action="store_true", help="log the progress of each job"
    )

    job_group = parser.add_argument_group(
        "jobs",
        "with none named: --adjacency both --pagerank 8 --recommendations 0 --triangles",
    )
    job_group.add_argument(
        "--adjacency", choices=DIRECTIONS, help="list the links of each vertex"
    )
    job_group.add_argument(
        "--pagerank",
        type=int,
        metavar="DIGITS",
        help="PageRank converged to 1 to 20 decimals",
    )
    job_group.add_argument(
        "--pagerank-one-pass", action="store_true", help="PageRank after a single pass"
    )
    job_group.add_argument(
        "--recommendations",
        type=int,
        metavar="N",
        help="up to 50 friend suggestions each (0: all)",
    )
    job_group.add_argument(
        "--triangles",
        action="store_true",
        help="triangles weighted by their directed closures",
    )
    return parser


def _build_jobs(options: argparse.Namespace) -> list[Job]:
    jobs: list[Job] = []
    if options.adjacency is not None:
        jobs.append(AdjacencyJob(options.adjacency))
    if options.pagerank is not None:
        jobs.append(PageRankJob(options.pagerank))
    if options.pagerank_one_pass:
        jobs.append(OnePassPageRankJob())
    if options.recommendations is not None:
        jobs.append(RecommendationsJob(options.recommendations))
    if options.triangles:
        jobs.append(TrianglesJob())
    return jobs


def parse_arguments(
    argv: Sequence[str] | None = None,
) -> tuple[argparse.Namespace, list[Job]]:
    """Parse ``argv`` into options and jobs. Invalid arguments exit with a usage message before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.partitions < 0:
        parser.error("--partitions must be 0 or more")
    n_cores = os.cpu_count() or 1
    if options.local is not None and not 1 <= options.local <= n_cores:
        parser.error(f"--local must lie between 1 and {n_cores}")
    try:
        return options, _build_jobs(options)
    except ValueError as error:
        parser.error(str(error))


def main(argv: Sequence[str] | None = None) -> int:
    """Run the jobs, print one line per job and return the exit status."""
    options, jobs = parse_arguments(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("edgeframe").setLevel(
        logging.DEBUG if options.debug else logging.WARNING
    )
    spark = build_session(local_cores=options.local)
    try:
        reports = run_jobs(
            spark,
            options.input,
            jobs,
            output_base=options.outputs,
            partitions=options.partitions,
            strict=options.strict,
        )
    except (FileNotFoundError, EdgeListError) as error:
        print(f"edgeframe: error: {error}", file=sys.stderr)
        return 1
    for report in reports:
        output_suffix = f", saved in {report.folder}" if report.folder else ""
        print(
            f"{report.job}: {report.n_rows} records in {report.seconds:.1f} s{output_suffix}"
        )
    return 0
