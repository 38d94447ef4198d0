"""Tests for building, validating, enriching, serving and refreshing the gold layer."""

import json
import shutil

import pytest

from decoylens.errors import ConfigurationError, MissingInputError, TableContractError
from decoylens.operators.techniques import Rule
from decoylens.plans import enrichment, gold, refresh, validation
from decoylens.plans.dashboard import Dashboard
from decoylens.sources import filesystem, raw_logs
from decoylens.sources.published import (
    GOLD_COMMANDS,
    GOLD_IPS,
    GOLD_IPS_GEO,
    GOLD_STATS,
    JsonRecord,
)
from tests.awkward_capture import RULES
from tests.support import (
    assert_rows,
    at,
    command,
    make_event,
    make_events_df,
    make_input_df,
    make_login,
    read_published_text,
    make_shipment,
    log_timestamp,
    write_data_folder,
    write_log,
)

# Synthetic credentials and geolocation responses.
EVENTS = [
    make_login(
        "root",
        "",
        src_ip="192.0.2.2",
        timestamp=log_timestamp(hours=2, microseconds=120),
    ),
    make_login("root", "", src_ip="192.0.2.2", success=True),
    make_login("admin", "007", src_ip="192.0.2.2"),
    command('echo "a,b"\nid'),
    make_event(src_ip=None, timestamp="clock not set", session=None),
]
GEO_RESULTS = [
    {"query": "192.0.2.1", "status": "success", "country": "Old", "lat": 1, "lon": 1},
    {
        "query": "192.0.2.2",
        "status": "success",
        "country": "Aland",
        "lat": 0,
        "lon": 0,
        "isp": "",
    },
    {"query": "192.0.2.1", "status": "fail"},
]
GEO_RESPONSES = [
    {"request_id": 1, "fetched_at": at(), "body": json.dumps(GEO_RESULTS)},
    {"request_id": 2, "fetched_at": at(), "body": '[{"query": "192.0'},
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("built")
    gold.build_gold(
        spark,
        write_log(folder / "old.json", [make_event(src_ip="gone")]),
        f"{folder}/gold",
    )
    gold.build_gold(
        spark, write_log(folder / "log.json", [*EVENTS, "", "junk"]), f"{folder}/gold"
    )
    return folder / "gold"


def copy_gold_folder(gold_dir, tmp_path, **overrides):
    """Copy a gold folder, replacing each overridden table with a single file of the given text."""
    file_contents = {f"{name}.csv": text for name, text in overrides.items()}
    ignore_files_and_checksums = shutil.ignore_patterns(
        *(f"*{name}*" for name in file_contents)
    )
    folder = shutil.copytree(
        gold_dir, tmp_path / "gold", ignore=ignore_files_and_checksums
    )
    for name, text in file_contents.items():
        (folder / name).write_text(text)
    return str(folder)


def test_gold_files_are_sorted_have_headers_and_overwrite_previous_output(built):
    assert (
        read_published_text(built / "gold_ips.csv")
        == "ip,count\n192.0.2.2,3\n192.0.2.1,1\n"
    )
    assert read_published_text(built / "gold_credentials.csv") == (
        'username,password,tries\nroot,"",2\nadmin,007,1\n'
    )
    assert (
        read_published_text(built / "gold_commands.csv")
        == 'input,n\n"echo ""a,b""\nid",1\n'
    )
    assert read_published_text(built / "gold_hourly.csv") == (
        "hour,count\n2025-03-03 00:00:00+00:00,3\n2025-03-03 02:00:00+00:00,1\n"
    )
    assert json.loads(read_published_text(built / "gold_stats.json")) == {
        "total_events": 5,
        "unique_ips": 2,
        "login_attempts": 3,
        "commands_run": 1,
        "sessions": 1,
        "first_seen": "2025-03-03T00:00:00.000000+00:00",
        "last_seen": "2025-03-03T02:00:00.000120+00:00",
        "top_ip": "192.0.2.2",
        "top_ip_count": 3,
    }


def test_bounded_outputs_are_single_files(built):
    files = {path.name for path in built.glob("gold_*") if path.is_file()}
    tables = {"gold_credentials.csv", "gold_commands.csv", "gold_hourly.csv"}
    assert files == {*tables, "gold_stats.json"}


def test_interrupted_release_is_atomic_for_readers(spark, built, tmp_path, monkeypatch):
    folder = copy_gold_folder(built, tmp_path)
    events = make_events_df(spark, [command("new", src_ip="new")])
    put_in_place = filesystem.put_in_place

    def interrupt(*_):
        raise InterruptedError

    def interrupt_before_last_file(session, source, target):
        (interrupt if target == GOLD_STATS.path(folder) else put_in_place)(
            session, source, target
        )

    def read_is_new_flags():
        table_columns = [
            (GOLD_IPS, "ip"),
            (GOLD_COMMANDS, "input"),
            (GOLD_STATS, "top_ip"),
        ]
        return {
            table.read(spark, folder).first()[name] == "new"
            for table, name in table_columns
        }

    for fault, expected in [
        ((JsonRecord, "write", interrupt), False),
        ((filesystem, "put_in_place", interrupt_before_last_file), True),
    ]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(*fault)
            gold.release_gold(events, folder)
        assert read_is_new_flags() == {expected}
    expected_counts = [(name, 1, 1) for name in ("ips", "commands", "hourly", "stats")]
    assert_rows(
        gold.release_gold(events, folder), [*expected_counts, ("credentials", 0, 0)]
    )
    assert (
        read_published_text(tmp_path / "gold" / "gold_ips.csv") == "ip,count\nnew,1\n"
    )


def test_dashboard_reads_published_findings(spark, tmp_path):
    dropper = 'ls; nohup "a,b"\r\n\\ 🐟 '
    rows = [
        command(text, session=s) for s in "12" for text in ("uname; PROBE_OK", dropper)
    ]
    rows += [command("nohup alone", session=s, src_ip="192.0.2.2") for s in "345"]
    rows += [
        make_event(src_ip=None, timestamp=log_timestamp(hours=hour))
        for hour in (0, 5, 6)
    ]
    geo_fields = {
        "fetched_at": at(),
        "status": "success",
        "lat": 0.0,
        "lon": 0.0,
        "asn": "AS1",
    }
    lookups = [
        {"lookup_id": n, "ip": f"192.0.2.{n}", "country": "?BA"[n], **geo_fields}
        for n in (1, 2)
    ]
    inputs = make_events_df(spark, rows), make_input_df(spark, "geo_lookups", lookups)
    gold.publish_findings(*inputs, [Rule(*rule) for rule in RULES], str(tmp_path))
    dashboard = Dashboard(spark, str(tmp_path))
    assert_rows(
        dashboard.findings(),
        [
            ("dropper", dropper, 2, None, ["T1059", "T1497"], None, None),
            ("spike", "192.0.2.1", 4, 0.5, None, at(), at(hours=1)),
            ("network", "AS1", 7, None, ["A", "B"], None, None),
        ],
    )
    assert_rows(
        dashboard.attackers().select("position", "country"), [(1, "B"), (2, "A")]
    )


def test_unknown_stats_are_written_as_nulls(spark, tmp_path):
    events = make_events_df(
        spark, [make_event(src_ip=None, session=None, timestamp=None)]
    )
    gold.publish_gold(events, str(tmp_path), [GOLD_STATS])
    record = json.loads(read_published_text(tmp_path / "gold_stats.json"))
    assert list(record.values()) == [1, 0, 0, 0, None, None, None, None, None]


def test_missing_input_fails_before_anything_is_written(spark, tmp_path):
    with pytest.raises(MissingInputError, match="Raw log not found"):
        gold.build_gold(spark, f"{tmp_path}/*.json", f"{tmp_path}/gold")
    assert not (tmp_path / "gold").exists()


@pytest.mark.parametrize(
    ("table", "text", "complaint"),
    [
        (
            "gold_ips",
            "src_ip,count\n192.0.2.2,3\n192.0.2.1,1\n",
            "must have the columns",
        ),
        ("gold_ips", "ip,count\n192.0.2.2,many\n192.0.2.1,1\n", "has a row that is no"),
        (
            "gold_ips",
            "ip,count\n192.0.2.2,3\n192.0.2.2,1\n",
            "has repeated or missing keys",
        ),
        ("gold_hourly", "hour,count\n2025-03-03 00:00:00+00:00,3\n", "doesn't balance"),
        ("gold_credentials", 'username,password,tries\nroot,"",2\n', "doesn't balance"),
    ],
)
def test_validation_error_names_invalid_table(
    spark, built, tmp_path, table, text, complaint
):
    folder = copy_gold_folder(built, tmp_path, **{table: text})
    with pytest.raises(TableContractError, match=f"{table} {complaint}"):
        validation.validate_gold(make_events_df(spark, EVENTS), folder)


def test_enrichment_reports_unusable_responses_and_populates_dashboard(
    spark, built, tmp_path
):
    folder = copy_gold_folder(built, tmp_path)
    data_dir = write_data_folder(tmp_path, geo_batches=GEO_RESPONSES)
    reports = enrichment.enrich_gold(spark, folder, f"{data_dir}/geo_batches.parquet")
    assert_rows(reports["placement"], [(1, 1)])
    assert_rows(reports["top_countries"], [("Aland", 3)])
    assert_rows(reports["unreadable_responses"].select("request_id"), [(2,)])

    views = Dashboard(spark, folder).views()
    assert_rows(views["map"], [("192.0.2.2", 0.0, 0.0, 3, "Aland", "")])
    assert_rows(views["timeline"], [(at(), 3), (at(hours=2), 1)])
    assert_rows(
        views["tiles"].filter("tile = 'Countries'"),
        [("Countries", 1, "1", "2025-03-03")],
    )
    assert_rows(
        views["panels"],
        [
            ("countries", 1, "Aland", None, 3),
            ("networks", 1, "", None, 3),
            ("credentials", 1, "root", "(empty)", 2),
            ("credentials", 2, "admin", "007", 1),
            ("commands", 1, 'echo "a,b" id', None, 1),
        ],
    )


def test_offline_enrichment_uses_ip_ranges(spark, built, tmp_path):
    ip_range = {
        "range_id": 1,
        "ip_start": 0xC0000200,
        "ip_end": 0xC0000201,
        "lat": 1.0,
        "lon": 2.0,
    }
    folder = copy_gold_folder(built, tmp_path)
    data_dir = write_data_folder(tmp_path, geo_ranges=[ip_range])
    enrichment.enrich_gold_offline(spark, folder, f"{data_dir}/geo_ranges.parquet")
    assert_rows(
        GOLD_IPS_GEO.read(spark, folder).select("ip", "lat"), [("192.0.2.1", 1.0)]
    )


def test_enrichment_rejects_ip_table_with_source_column_names(spark, built, tmp_path):
    folder = copy_gold_folder(built, tmp_path, gold_ips="src_ip,count\n192.0.2.2,3\n")
    with pytest.raises(
        TableContractError, match=r"gold_ips must have the columns \['ip'"
    ):
        enrichment.enrich_gold(
            spark, folder, f"{write_data_folder(tmp_path)}/geo_batches.parquet"
        )


def test_enrichment_rejects_geo_table_with_wrong_schema(spark, built, tmp_path):
    folder = copy_gold_folder(built, tmp_path)
    data_dir = write_data_folder(tmp_path)
    with pytest.raises(
        ConfigurationError, match="is no geo_batches table: it lacks request_id"
    ):
        enrichment.enrich_gold(spark, folder, f"{data_dir}/geo_ranges.parquet")


def test_incremental_refresh_matches_full_rebuild(spark, built, tmp_path):
    archive = f"{tmp_path}/archive"
    first_batch = make_shipment(EVENTS[:1]) + make_shipment(
        [command("superseded")], shipped_at=at(days=1)
    )
    # The second date ends up with no events, and the third shares keys with the first.
    second_batch = make_shipment(["junk"], shipped_at=at(days=1)) + make_shipment(
        EVENTS[1:], shipped_at=at(days=2)
    )
    for lines in (first_batch, second_batch):
        raw_logs.write_archive(make_input_df(spark, "log_lines", lines), archive)
        gold.refresh_gold(spark, archive, f"{tmp_path}/gold")
    for table in gold.EVENT_TABLES:
        assert read_published_text(
            table.path(f"{tmp_path}/gold")
        ) == read_published_text(table.path(built))
    assert raw_logs.read_lines(spark, archive).count() == len(EVENTS) + 1


class RefreshRunner:
    """Runs the daily job in a folder, recording completed stages and optionally failing one."""

    STAGES = ["archive_logs", "refresh_gold", "check_schemas", "enrich_gold"]

    def __init__(self, spark, folder, monkeypatch):
        self.spark = spark
        self.folder = folder
        self.finished = []
        self.failing = None
        for name in self.STAGES:
            monkeypatch.setattr(
                refresh, name, self._watched(name, getattr(refresh, name))
            )

    def run(self, data_dir, failing=None):
        self.finished, self.failing = [], failing
        sources = (
            f"{data_dir}/{name}.parquet" for name in ("log_lines", "geo_batches")
        )
        outputs = (f"{self.folder}/{name}" for name in ("archive", "gold"))
        return refresh.daily_refresh(self.spark, *sources, *outputs)

    def _watched(self, name, stage):
        def wrapper(*args):
            if name == self.failing:
                raise InterruptedError(name)
            stage(*args)
            self.finished.append(name)

        return wrapper


def test_refresh_resumes_from_failed_stage_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    data_dir = write_data_folder(
        tmp_path / "in", log_lines=make_shipment(EVENTS), geo_batches=GEO_RESPONSES
    )
    job = RefreshRunner(spark, tmp_path, monkeypatch)
    for completed, failing in zip(job.STAGES, job.STAGES[1:]):
        with pytest.raises(InterruptedError):
            job.run(data_dir, failing)
        assert job.finished == [completed]

    for expected_stages in (job.STAGES[-1:], job.STAGES):
        assert_rows(job.run(data_dir), [("Aland", 1, 3), (None, 1, 2)])
        assert job.finished == expected_stages


def test_interrupted_refresh_restarts_when_input_changes(spark, tmp_path, monkeypatch):
    data_dir = write_data_folder(tmp_path / "in", log_lines=make_shipment(EVENTS))
    job = RefreshRunner(spark, tmp_path, monkeypatch)
    with pytest.raises(InterruptedError):
        job.run(data_dir, failing="refresh_gold")
    write_data_folder(
        data_dir, log_lines=make_shipment([make_event()], shipped_at=at(days=1))
    )
    assert_rows(job.run(data_dir), [(None, 2, 6)])
