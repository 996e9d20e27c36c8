"""Shuffle cost tests for triangle operators and the jobs that depend on them."""

from edgeframe.learning import spam
from edgeframe.operators import history, triangles
from edgeframe.queries import streams
from tests import made_up
from tests.costs import make_community_edges, measure_shuffle_bytes

ROWS = make_community_edges(100, 30, 10)
PAIRS = sorted({(min(row), max(row)) for row in ROWS})


def build_adjacency(pairs):
    adjacency = {}
    for a, b in pairs:
        adjacency.setdefault(a, set()).add(b)
        adjacency.setdefault(b, set()).add(a)
    return adjacency


def test_triangles_on_edges_intersects_adjacency_lists(spark, graph):
    adjacency = build_adjacency(PAIRS)
    changed_df = graph(PAIRS[::5]).toDF("a", "b")
    edges_df = graph(ROWS).toDF("a", "b")
    result, n_bytes = measure_shuffle_bytes(
        spark, lambda: triangles.triangles_on_edges(changed_df, edges_df).collect()
    )
    assert sorted(result) == sorted(
        tuple(sorted((a, b, c)))
        for a, b in PAIRS[::5]
        for c in adjacency[a] & adjacency[b]
    )
    assert n_bytes / len(ROWS) < 60


def test_micro_batch_reads_neighbourhoods_once(spark, tmp_path):
    _, _, _, _, *timestamps = next(
        row
        for row in made_up.make_edge_case_tables()["edge_changes"]
        if None not in row
    )
    additions = [
        (change_id, a, b, "add", *timestamps)
        for change_id, (a, b) in enumerate(PAIRS[::5])
    ]
    tables = {
        "follow_edges": sorted(set(PAIRS) - set(PAIRS[::5])),
        "edge_changes": additions,
    }
    data_dir = made_up.write_tables(tmp_path, tables)
    adjacency = build_adjacency(PAIRS)
    result, n_bytes = measure_shuffle_bytes(
        spark, lambda: streams.stream_new_triangles(spark, data_dir).collect()
    )
    assert sum(row.n_new_sides for row in result) == sum(
        len(adjacency[a] & adjacency[b]) for a, b in PAIRS[::5]
    )
    assert n_bytes / len(PAIRS) < 300


def test_daily_growth_skips_history_for_unchanged_pairs(spark, graph):
    _, _, _, _, *timestamps = next(
        row
        for row in made_up.make_edge_case_tables()["edge_changes"]
        if None not in row
    )
    changes_df = made_up.table(spark, "edge_changes", [(1, -1, -2, "add", *timestamps)])
    adjacency = build_adjacency(PAIRS)
    [day], n_bytes = measure_shuffle_bytes(
        spark, lambda: history.daily_growth(graph(ROWS), changes_df).collect()
    )
    assert (day.n_vertices, day.n_links, day.n_friendships) == (
        3_002,
        len(ROWS) + 1,
        len(ROWS) - len(PAIRS),
    )
    assert 3 * day.n_triangles == sum(
        len(adjacency[a] & adjacency[b]) for a, b in PAIRS
    )
    assert n_bytes / len(ROWS) < 100


def test_directed_triangles_match_for_long_and_short_adjacency_lists(
    graph, monkeypatch
):
    edges_df = graph(make_community_edges(1, 100, 40))
    expected = triangles.directed_triangles(edges_df).collect()
    monkeypatch.setattr(triangles, "_MAX_SEARCHED_LIST", 1)
    assert expected and sorted(
        triangles.directed_triangles(edges_df).collect()
    ) == sorted(expected)


def test_neighbour_features_are_shuffled_as_columns(spark, graph):
    rows = make_community_edges(1, 5_000, 6)
    result, n_bytes = measure_shuffle_bytes(
        spark, lambda: spam.account_features(graph(rows)).collect()
    )
    feature_by_id = {row.id: row.log_unreturned for row in result}
    adjacency = build_adjacency(rows)
    for row in result:
        assert (
            abs(
                row.neighbors_log_unreturned
                - sum(map(feature_by_id.get, adjacency[row.id]))
                / len(adjacency[row.id])
            )
            < 1e-12
        )
    assert n_bytes / len(rows) < 106
