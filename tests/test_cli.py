"""CLI tests that reuse the shared test SparkSession."""

import pyarrow.parquet as pq
import pytest

from decoylens.cli import main
from tests.support import assert_rows, command, make_login, write_log

pytestmark = pytest.mark.usefixtures("spark")


def run(capsys, *args):
    assert main([str(arg) for arg in args]) == 0
    return capsys.readouterr().out


def test_log_file_to_dashboard_end_to_end(capsys, small_data, tmp_path):
    log = write_log(
        tmp_path / "live.json", [make_login(password=""), command("uname -a")]
    )
    archive_dir = tmp_path / "archive"
    gold_dir = tmp_path / "gold"
    assert "decoy-1" in run(capsys, "ship-file", log, "decoy-1", archive_dir)
    assert "attacks_per_day" in run(
        capsys, "analyze", archive_dir, tmp_path / "reports"
    )
    assert "credentials" in run(capsys, "build-gold", archive_dir, gold_dir)
    assert "192.0.2.1" in (gold_dir / "gold_stats.json").read_text()
    ranges_path = f"{small_data}/geo_ranges.parquet"
    assert "unresolved" in run(capsys, "enrich", gold_dir, ranges_path, "--ranges")
    output = run(capsys, "dashboard", gold_dir)
    assert "Total attacks" in output and "(empty)" in output


def test_archived_log_to_kill_chain_query_end_to_end(capsys, tmp_path):
    log = write_log(
        tmp_path / "live.json", [command("uname; echo SHELL_TEST; nohup x")] * 2
    )
    archive_dir = tmp_path / "archive"
    data_dir = tmp_path / "data"
    run(capsys, "ship-file", log, "decoy-1", archive_dir)
    run(
        capsys,
        "merge-archive",
        archive_dir,
        data_dir / "ssh_events.parquet",
        "--since=2025-01-01",
    )
    assert main(["query", "kill_chain_sessions", str(data_dir)]) == 1
    assert "technique_rules" in capsys.readouterr().err
    run(capsys, "default-rules", data_dir)
    assert "s1" in run(capsys, "query", "kill_chain_sessions", data_dir)


def test_purge_removes_findings_and_preserves_extra_columns(
    capsys, small_data, tmp_path
):
    events_dir = tmp_path / "events"
    gold_dir = tmp_path / "gold"
    run(capsys, "compact", f"{small_data}/ssh_events.parquet", events_dir)
    assert "spike" in run(capsys, "findings", small_data, gold_dir)
    assert "by_session" in run(
        capsys, "purge", events_dir, gold_dir, "--networks=0.0.0.0/1,128.0.0.0/2"
    )
    assert (gold_dir / "gold_findings.csv").read_text().count("\n") == 1
    assert all(
        "copies" in pq.read_schema(part).names for part in events_dir.rglob("part-*")
    )


def test_landed_file_is_streamed_into_event_table(spark, capsys, tmp_path):
    log = write_log(tmp_path / "live.json", [make_login(), "junk"])
    run(capsys, "land", log, "decoy-1", tmp_path / "landing")
    run(capsys, "stream-logs", tmp_path / "landing", tmp_path / "feed")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/feed/table").select("sensor"), [("decoy-1",)]
    )


def test_trained_model_scores_new_events(capsys, small_data, medium_data, tmp_path):
    run(capsys, "train", "clusters", small_data, tmp_path)
    new_events_path = f"{medium_data}/ssh_events.parquet"
    assert "cluster" in run(
        capsys, "score", "clusters", tmp_path, new_events_path, tmp_path / "scored"
    )


@pytest.mark.parametrize(
    "line",
    [
        "ship-logs {lines} {out}",
        "load {lines} {out}",
        "merge-events {lines} {out}",
        "compact {events} {out}",
        "update-totals {events} {lines} {out}",
        "update-locations {data}/geo_lookups.parquet {data}/geo_batches.parquet {out}",
        "refresh {lines} {data}/geo_batches.parquet {out}/archive {out}/gold",
        "publish-hourly {events} {out}",
        "backfill-hourly {events} {out} --since=2025-03-10",
        "export blocklist {events} {out}",
        "train forecast {data} {out}",
        "stream hourly {data} {out}",
        "stream-chains {data} {out}",
    ],
    ids=lambda line: line.split()[0],
)
def test_job_writes_to_given_output_path(capsys, small_data, tmp_path, line):
    lines_path, events_path = (
        f"{small_data}/{name}.parquet" for name in ("log_lines", "ssh_events")
    )
    paths = {
        "data": small_data,
        "lines": lines_path,
        "events": events_path,
        "out": tmp_path / "out",
    }
    run(capsys, *(arg.format(**paths) for arg in line.split()))
    assert list(paths["out"].rglob("part-*"))


def test_sql_schema_inference_exposes_undeclared_fields(capsys, tmp_path):
    log = write_log(
        tmp_path / "live.json", [make_login(duration=1.5), make_login(duration=2.75)]
    )
    statement = "SELECT sum(duration) FROM t"
    assert "4.25" in run(capsys, "sql", log, statement, "--view=t", "--infer-schema")


def test_control_characters_are_sanitized_in_terminal_output(capsys, tmp_path):
    # Synthetic command with an ANSI escape sequence that would clear the screen.
    log = write_log(tmp_path / "live.json", [command("\x1b[2Jgotcha")])
    output = run(capsys, "sql", log, "SELECT input, array(input) FROM events")
    assert "gotcha" in output and "\x1b" not in output


def test_saved_query_result_ignores_display_row_limit(
    spark, capsys, small_data, tmp_path
):
    run(capsys, "--rows=1", "query", "daily_rhythm", small_data, "--output", tmp_path)
    assert spark.read.parquet(f"{tmp_path}/daily_rhythm").count() == 24


def test_failure_prints_error_and_returns_nonzero_exit_code(capsys, tmp_path):
    assert main(["build-gold", f"{tmp_path}/absent.json", f"{tmp_path}/gold"]) == 1
    assert capsys.readouterr().err.startswith("decoylens: Raw log not found")


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "kill_chain_sessions" in capsys.readouterr().out
