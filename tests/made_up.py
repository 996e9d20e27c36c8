"""Synthetic graphs and tables for tests."""

import random
from datetime import UTC, datetime, timedelta
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from edgeframe.sources.tables import SCHEMAS
from edgeframe.support.frames import create_dataframe
from edgeframe.support.settings import HOT_KEY_PAIRS, HOT_KEY_ROWS

# Skew thresholds low enough that the hubs in these small tables are treated as hot keys.
LOW_SKEW_LIMITS = {HOT_KEY_ROWS: 25, HOT_KEY_PAIRS: 150}

LOWEST, HIGHEST = -(2**63), 2**63 - 1
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)

# Includes a duplicate edge, a self-loop, a source vertex (4) and a sink vertex (5).
MIXED_EDGES = [(1, 2), (1, 2), (1, 3), (2, 3), (2, 5), (3, 1), (3, 3), (4, 1)]

# Synthetic edge list lines that are deliberately malformed.
MALFORMED_LINES = [
    "\ufeff1\t2",
    "",
    "7",
    "7\t",
    "8 9",
    "8,9",
    " 1\t2",
    "1\t2 ",
    "1\t2\u2028",
    "1\t\t2",
    "a\tb",
    "1.5\t2",
    "1e3\t2",
    "+-1\t2",
    "\u0661\t\u0662",
    f"{HIGHEST + 1}\t2",
    f"1\t{LOWEST - 1}",
    " # indented",
    "\ufeff# marked",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_bidirectional_edges(pairs):
    return [edge for a, b in pairs for edge in ((a, b), (b, a))]


def table(spark, table_name, rows):
    return create_dataframe(spark, rows, SCHEMAS[table_name])


def write_rows(path, table_name, rows):
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns)
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(output_dir, tables):
    for table_name, rows in tables.items():
        write_rows(Path(output_dir, f"{table_name}.parquet"), table_name, rows)
    return str(output_dir)


def read_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
    ]


def make_edge_case_tables():
    rng = random.Random(7)
    vertices = [LOWEST, HIGHEST, 0, -1, 2**32, *range(1, 66)]
    rng.shuffle(vertices)
    edges = _make_edge_case_edges(rng, vertices)
    probe_vertices = [*vertices, None, 777]
    probes = [
        (rng.choice(probe_vertices), rng.choice(probe_vertices)) for _ in range(80)
    ]
    probes += [
        (vertices[0], vertices[1]),
        (vertices[1], vertices[0]),
        (None, None),
    ] * 30 + [(0, 0), (777, 777)]
    reviews = [
        (
            rng.choice([*vertices, 777]),
            rng.choice([True, False, False, None]),
            START_TIME + timedelta(days=rng.randrange(28)),
        )
        for _ in range(60)
    ]
    roots = [("tea", 1), ("tea", 1), ("tea", LOWEST), ("tea", 777), ("tea", None)]
    roots += [("Tea", 1), ("thé", 100), ("lost", 777)]
    return {
        "follow_edges": edges,
        "edge_lines": _make_edge_case_lines(rng, edges),
        "edge_changes": _make_edge_case_changes(rng, vertices, edges),
        "probe_pairs": [(probe_id, *probe) for probe_id, probe in enumerate(probes)],
        "spam_reviews": reviews + reviews[:5],
        "topic_roots": roots,
    }


def _make_edge_case_edges(rng, vertices):
    """Generate four overlapping hubs, a clique, two vertices with identical neighbours, random edges and a hot edge in a third of the rows."""
    hubs, clique = vertices[:4], vertices[10:16]
    pairs = [
        (hub, neighbour)
        for hub, degree in zip(hubs, (50, 40, 28, 16))
        for neighbour in rng.sample(vertices, degree)
    ]
    pairs += combinations(clique, 2)
    pairs += [
        (vertex, neighbour) for vertex in (201, 202) for neighbour in vertices[20:24]
    ]
    pairs += [rng.sample(vertices, 2) for _ in range(25)]
    edges = to_bidirectional_edges(pairs) + [
        tuple(rng.sample(vertices, 2)) for _ in range(120)
    ]
    edges += [(vertex, vertex) for vertex in [*vertices[:6], vertices[0], 300]]
    edges += pairwise([400, vertices[30], 401, 402, 403])
    edges += rng.sample(edges, 30)
    # Two sinks absorb much of the rank mass, so PageRank converges in few iterations.
    edges += [(src, rng.choice([100, 101])) for src, _ in edges]
    edges += [(vertices[0], 100)] * (len(edges) // 2)
    edges += [(None, 1), (1, None), (None, None), (999, None)]
    rng.shuffle(edges)
    return edges


def _make_edge_case_lines(rng, edges):
    templates = ["{}\t{}"] * 6 + [
        "{:+d}\t{:+d}",
        "{:030d}\t{:03d}",
        "{}\t{}\tnaïve\t",
        "#{}\t{}",
    ]
    texts = [
        rng.choice(templates).format(*edge) for edge in edges if None not in edge
    ] + ["500\t501", "#" * 9000]
    clean_files = ["soc-a.txt", "SOC-b.txt", "soc-\uff5e.txt", "soc-\U0001f600.txt"]
    lines = [
        ("soc-bad.txt", 10 * i - 30, text)
        for i, text in enumerate(MALFORMED_LINES + texts[:20])
    ]
    lines += [
        (rng.choice(clean_files), 1000 * i, text) for i, text in enumerate(texts[20:])
    ]
    return [*lines, ("Notes.txt", 1, "# only a comment")]


def _make_edge_case_changes(rng, vertices, edges):
    def random_timestamp():
        return START_TIME + timedelta(
            hours=rng.randrange(24 * 3), minutes=rng.choice([0, 30])
        )

    endpoints = [*vertices[:30], 600, 601, None]
    ops = ["add"] * 8 + ["remove"] * 3 + [None, "", "ADD", "remove "]
    events = [
        (
            rng.choice(endpoints),
            rng.choice(endpoints),
            rng.choice(ops),
            random_timestamp(),
        )
        for _ in range(300)
    ]
    events += [
        (*edge, "remove", random_timestamp())
        for edge in [*rng.sample(edges, 250), (402, 403)]
    ]
    events += [(vertex, vertices[0], "add", START_TIME) for vertex in vertices]
    events += [(600, 601, op, START_TIME) for op in ("add", "remove") * 3]
    events += [(610, 611, "add", START_TIME), (611, 610, "add", START_TIME)]
    events += [
        (611, 610, "add", START_TIME + timedelta(hours=168) + offset)
        for offset in (0 * ONE_MICROSECOND, ONE_MICROSECOND)
    ]
    events += [
        (620, 630 + i % 7, "add", START_TIME + i * timedelta(minutes=10))
        for i in range(45)
    ]
    events += [
        (621, 630, "add", START_TIME + i * (timedelta(minutes=10) + ONE_MICROSECOND))
        for i in range(21)
    ]
    events += [
        (622, 622 + i, "add", START_TIME + timedelta(hours=i // 20)) for i in range(59)
    ]
    delays = [timedelta(seconds=1)] * 5 + [
        timedelta(hours=24),
        timedelta(hours=24) + ONE_MICROSECOND,
        timedelta(hours=-2),
    ]
    change_ids = rng.sample(range(10 * len(events)), len(events))
    changes = [
        (change_id, *event, event[-1] + rng.choice(delays))
        for change_id, event in zip(change_ids, events)
    ]
    changes += rng.sample(changes, 60) + [changes[-1]] * 100
    rng.shuffle(changes)
    return changes
