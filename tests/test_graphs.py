"""Tests for multi-hop graph traversal between hosts."""

import random

from decoylens.operators import graphs
from decoylens.operators.techniques import Rule
from tests.support import assert_rows, command, make_events_df, make_login

RULES = [Rule("T1059", "payload", "nohup")]


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    node_ids = random.Random(7).sample(range(10_000), 700)
    path = node_ids[:400]
    star = node_ids[400:650]
    cycle = node_ids[650:]
    edges = [*zip(path, path[1:]), *((max(star), node) for node in star)]
    edges += zip(cycle, cycle[1:] + cycle[:1])
    components = graphs.connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    assert_rows(
        components,
        [(node, min(nodes)) for nodes in (path, star, cycle) for node in nodes],
    )


def test_pivots_follow_credentials_shared_by_at_most_ten_hosts(spark):
    # The passwords are synthetic.
    ips_by_password = {
        "ten": ["d2", *(f"near{n}" for n in range(9))],
        "eleven": ["d1", *(f"crowd{n}" for n in range(10))],
        "both": ["d1", "near0"],
        "onward": ["near0", "near1", "far"],
    }
    rows = [
        make_login(password=password, src_ip=ip)
        for password, ips in ips_by_password.items()
        for ip in ips
    ]
    rows += [command("nohup x", src_ip=ip) for ip in ("d1", "d2", "silent")]
    expected = [(ip, 0, ip) for ip in ("d1", "d2", "silent")]
    expected += [("near0", 1, "d1"), ("far", 2, "d1")]
    expected += [(f"near{n}", 1, "d2") for n in range(1, 9)]
    assert_rows(
        graphs.compute_dropper_pivot_hops(make_events_df(spark, rows * 2), RULES),
        expected,
    )


def test_suspicion_scores_are_zero_without_dropper_login_attempts(spark):
    rows = [make_login(src_ip="guesser"), command("nohup x", src_ip="dropper")]
    assert_rows(
        graphs.compute_suspicion_scores(make_events_df(spark, rows), RULES),
        [("guesser", 0.0)],
    )
