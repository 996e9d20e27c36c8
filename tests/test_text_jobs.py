"""Check jobs that read edge-list files and write text output, through both the Python API and the CLI."""

import gzip
from pathlib import Path

import pytest

from edgeframe.plans import cli
from edgeframe.plans.jobs import (
    AdjacencyJob,
    OnePassPageRankJob,
    PageRankJob,
    RecommendationsJob,
    TrianglesJob,
    analyze_graph,
    run_jobs,
)
from edgeframe.sources.edge_list import (
    EdgeListError,
    consolidate_edge_files,
    load_edge_list,
    read_edge_list,
    write_line_files,
    write_edge_list,
)
from edgeframe.support.settings import override_spark_conf
from tests.comparing import assert_rows
from tests.made_up import MALFORMED_LINES, MIXED_EDGES, to_bidirectional_edges, table


def write_edge_file(directory, edges, extra_lines=(), name="soc-test.txt"):
    lines = ["# from\tto", *(f"{src}\t{dst}" for src, dst in edges), *extra_lines]
    (directory / name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(directory / name)


def read_output_lines(output_dir):
    return [
        line
        for part in sorted(Path(output_dir).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def test_classifies_lines_as_edge_comment_or_malformed(spark, tmp_path):
    valid_lines = ["2\t3\tx", "-4\t+5\r", "3000000000\t0001", "#6\t7"]
    parsed = read_edge_list(
        spark,
        write_edge_file(tmp_path, [(1, 1), (1, 1)], valid_lines + MALFORMED_LINES),
    )
    assert_rows(parsed.edges, [(1, 1), (1, 1), (2, 3), (-4, 5), (3000000000, 1)])
    assert_rows(parsed.malformed, [("soc-test.txt", line) for line in MALFORMED_LINES])
    assert (parsed.n_edges, parsed.n_comments, parsed.n_malformed) == (
        5,
        2,
        len(MALFORMED_LINES),
    )


def test_reads_directories_globs_and_compressed_files(spark, tmp_path):
    write_edge_file(tmp_path, [(1, 2)])
    (tmp_path / "more").mkdir()
    (tmp_path / "more" / "soc-packed.txt.gz").write_bytes(gzip.compress(b"3\t4\n"))
    assert_rows(
        read_edge_list(spark, str(tmp_path), strict=True).edges, [(1, 2), (3, 4)]
    )
    assert_rows(read_edge_list(spark, f"{tmp_path}/*.txt").edges, [(1, 2)])


def test_partition_count(spark, tmp_path):
    path = write_edge_file(tmp_path, MIXED_EDGES)
    edges = read_edge_list(spark, path, partitions=3).edges
    assert edges.rdd.getNumPartitions() == 3
    assert_rows(edges, MIXED_EDGES)
    with pytest.raises(ValueError, match="partitions"):
        read_edge_list(spark, path, partitions=-1)


def test_strict_mode_rejects_malformed_lines_and_invalid_file_names(spark, tmp_path):
    with pytest.raises(EdgeListError, match="'8 9' in soc-test.txt"):
        read_edge_list(
            spark, write_edge_file(tmp_path, MIXED_EDGES, ["8 9"]), strict=True
        )
    with pytest.raises(EdgeListError, match="SOC-test.txt"):
        read_edge_list(
            spark,
            write_edge_file(tmp_path, MIXED_EDGES, name="SOC-test.txt"),
            strict=True,
        )


def test_reload_overwrites_edges_and_quarantine(spark, tmp_path):
    output_dir = str(tmp_path / "loaded")
    load_edge_list(spark, write_edge_file(tmp_path, MIXED_EDGES, ["first"]), output_dir)
    assert_rows(
        load_edge_list(
            spark, write_edge_file(tmp_path, [(8, 9)], ["second"]), output_dir
        ),
        [(8, 9)],
    )
    assert_rows(
        spark.read.parquet(f"{output_dir}/quarantine"), [("soc-test.txt", "second")]
    )


def test_export_overwrites_only_target_dir_and_round_trips(spark, graph, tmp_path):
    other_dir = write_edge_list(graph([(7, 8)]), "other", str(tmp_path))
    write_edge_list(graph([(8, 9)]), "soc-export", str(tmp_path))
    export_dir = write_edge_list(
        graph([*MIXED_EDGES, (None, 1)]), "soc-export", str(tmp_path)
    )
    assert_rows(read_edge_list(spark, export_dir).edges, MIXED_EDGES)
    assert read_output_lines(other_dir) == ["7\t8"]


@pytest.mark.parametrize("name", ["", ".", "..", "a/b"])
def test_rejects_path_traversal_in_output_name(graph, tmp_path, name):
    with pytest.raises(ValueError, match="folder name"):
        write_edge_list(graph(MIXED_EDGES), name, str(tmp_path))


def test_default_jobs_overwrite_stale_and_partial_output(spark, tmp_path):
    output_base = tmp_path / "outputs"
    (output_base / "triangles" / "_temporary").mkdir(parents=True)
    (output_base / "triangles" / "part-stale.txt").write_text("stale\n")
    path = write_edge_file(
        tmp_path,
        [
            *to_bidirectional_edges([(2, 4), (3, 4), (4, 5)]),
            (2, 3),
            (4, 6),
            (4, 6),
            (4, 6),
        ],
    )

    reports = run_jobs(spark, path, output_base=str(output_base))

    expected_counts = {
        "adjacency": 4,
        "pagerank": 5,
        "recommendations": 3,
        "triangles": 1,
    }
    assert {report.job: report.n_rows for report in reports} == expected_counts
    assert {
        job_dir.name: len(read_output_lines(job_dir))
        for job_dir in output_base.iterdir()
    } == expected_counts
    assert "(2,3,5) -> 4 -> (2,3,5,6,6,6)" in read_output_lines(
        output_base / "adjacency"
    )
    assert read_output_lines(output_base / "pagerank")[0].startswith("(4,0.")
    assert "(5,[(2,1,[4]),(3,1,[4])])" in read_output_lines(
        output_base / "recommendations"
    )
    assert read_output_lines(output_base / "triangles") == ["([2,3,4],4.0)"]


def test_run_jobs_does_not_overwrite_input(spark, tmp_path):
    (tmp_path / "triangles").mkdir()
    path = write_edge_file(tmp_path / "triangles", MIXED_EDGES)
    with pytest.raises(EdgeListError, match="result folder"):
        run_jobs(spark, path, output_base=str(tmp_path))
    assert Path(path).exists()


def test_ranks_are_sorted_descending_across_part_files(spark, graph, tmp_path):
    edges = graph([(src, dst) for src in range(60) for dst in range(src)])
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        (report,) = analyze_graph(edges, [OnePassPageRankJob()], str(tmp_path))
    assert len(list(Path(report.folder).glob("part-*"))) > 1
    assert [line.split(",")[0] for line in read_output_lines(report.folder)] == [
        f"({vertex}" for vertex in range(59)
    ]


@pytest.mark.parametrize(
    "jobs",
    [["triangles"], [AdjacencyJob("in"), AdjacencyJob("out")]],
    ids=["unknown", "twice"],
)
def test_rejects_invalid_job_lists_before_execution(jobs):
    with pytest.raises(ValueError):
        run_jobs(None, "soc-unread.txt", jobs)


@pytest.mark.parametrize(
    "arguments",
    [
        "--triangles",
        "--input soc --shortest-paths",
        "--input soc --adjacency 0",
        "--input soc --pagerank 0",
        "--input soc --pagerank 21",
        "--input soc --recommendations -1",
        "--input soc --recommendations 51",
        "--input soc --partitions -1",
        "--input soc --local 0",
    ],
)
def test_cli_rejects_invalid_arguments(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(arguments.split())
    assert "usage:" in capsys.readouterr().err


def test_cli_ignores_job_flag_order():
    _, jobs = cli.parse_arguments(
        "--triangles --recommendations 0 --pagerank 4 --input soc".split()
    )
    assert jobs == [PageRankJob(4), RecommendationsJob(0), TrianglesJob()]


def test_cli_writes_files_only_with_outputs_flag(spark, tmp_path, capsys):
    arguments = [
        "--input",
        write_edge_file(tmp_path, MIXED_EDGES),
        "--adjacency",
        "out",
    ]
    assert cli.main(arguments) == 0
    stdout = capsys.readouterr().out
    assert stdout.startswith("adjacency: 4 records") and "saved" not in stdout

    assert cli.main([*arguments, "--outputs", str(tmp_path / "outputs")]) == 0
    assert [job_dir.name for job_dir in (tmp_path / "outputs").iterdir()] == [
        "adjacency"
    ]
    assert "1 -> (2,2,3)" in read_output_lines(tmp_path / "outputs" / "adjacency")


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    assert cli.main(["--input", str(tmp_path / "soc-absent.txt")]) == 1
    assert "No edge list" in capsys.readouterr().err


def test_strict_mode_validates_export_by_directory_name(spark, graph, tmp_path):
    valid_dir, invalid_dir = (
        write_edge_list(graph(MIXED_EDGES), name, str(tmp_path))
        for name in ("soc-export", "export")
    )
    assert_rows(read_edge_list(spark, valid_dir, strict=True).edges, MIXED_EDGES)
    with pytest.raises(EdgeListError, match="does not start with"):
        read_edge_list(spark, invalid_dir, strict=True)


def test_consolidation_tracks_lineage_and_can_rerun_on_its_output(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_base = str(tmp_path / "merged")
    source_lines = [
        ("é b%.txt", 70, "3\t4"),
        ("é b%.txt", 80, "5"),
        ("é b%.txt", 90, "1\t2"),
    ]
    write_line_files(
        table(spark, "edge_lines", source_lines), str(input_dir), with_origins=True
    )
    write_edge_file(input_dir, [(7, 7), (1, 2), (1, 2)], ["oops"])

    lineage_df = consolidate_edge_files(
        spark, str(input_dir), output_base, partitions=3
    )
    assert_rows(lineage_df, [(1, 2, 2, "soc-test.txt", 3), (3, 4, 1, "é b%.txt", 70)])
    assert_rows(
        spark.read.parquet(f"{output_base}/quarantine"),
        [("soc-test.txt", 5, "oops"), ("é b%.txt", 80, "5")],
    )
    assert_rows(
        consolidate_edge_files(spark, f"{output_base}/soc-merged", output_base).select(
            "src", "dst"
        ),
        [(1, 2), (3, 4)],
    )
    assert spark.read.parquet(f"{output_base}/quarantine").isEmpty()
