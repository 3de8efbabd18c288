"""Test that streaming results do not depend on arrival order, batch boundaries or crashes."""

import random
import threading
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from depotlens.operators.tables import LAYOUTS
from depotlens.sinks.incremental import AppendTable, KeyedTable, SectionedTable
from depotlens.sinks.versions import Draft
from depotlens.streaming import metadata, tickets, uploads
from depotlens.streaming.feeds import StreamingJob, read_feed
from tests.support import (
    assert_matches_sql_definition,
    assert_rows_equal,
    get_reference_rows,
    rows_of,
    write_archive,
    write_source,
)

# Three sessions for one author. The late-arriving rows extend them backwards and then merge them.
ON_TIME_UPLOADS = [
    (-1, "a", 10_000),
    (-2, "b", 10_100),
    (-3, "c", 17_000),
    (-4, "a", 24_199),
]
LATE = [(-5, "d", 6_401), (-6, "a", 13_600), (-7, "e", 20_599)]


def make_upload_rows(rows):
    return [
        (seq, "Late", "1", "LATE", filename, released)
        for seq, filename, released in rows
    ]


@pytest.fixture(scope="module")
def outcomes(spark, background, awkward, awkward_sources, tmp_path_factory):
    """Crash each job once, after the sink commits its second batch but before Spark checkpoints it."""
    all_uploads = awkward_sources["src_uploads"] + make_upload_rows(
        ON_TIME_UPLOADS + LATE
    )
    full_archive_dir = write_archive(
        tmp_path_factory.mktemp("whole"),
        **awkward_sources | {"src_uploads": all_uploads},
    )
    original_commit = Draft.commit
    outputs_to_fail = set()

    def commit_and_crash(draft):
        original_commit(draft)
        output_dir, second_batch_marker, _ = draft.target.path.partition(
            "/table/v00000002"
        )
        if second_batch_marker and output_dir in outputs_to_fail:
            outputs_to_fail.remove(output_dir)
            raise OSError("power cut")

    def run_with_crash(source, job_factory, sql_name, output_dir):
        outputs_to_fail.add(str(output_dir))
        shuffled_rows = random.Random(5).sample(
            awkward_sources[source], len(awkward_sources[source])
        )
        first_batch = shuffled_rows[::2]
        second_batch = shuffled_rows[1::2]
        if source == "src_uploads":
            first_batch = first_batch + make_upload_rows(ON_TIME_UPLOADS)
            second_batch = second_batch + make_upload_rows(LATE)

        def create_job():
            return job_factory(
                read_feed(spark, source, str(output_dir / "feed")),
                output=str(output_dir),
            )

        write_source(output_dir / "feed/first.parquet", source, first_batch)
        create_job().catch_up()
        write_source(output_dir / "feed/second.parquet", source, second_batch)
        with pytest.raises(StreamingQueryException, match="power cut"):
            create_job().catch_up()
        streaming_job = create_job()
        streaming_job.catch_up()
        assert_matches_sql_definition(
            streaming_job.result(), full_archive_dir, sql_name
        )

    jobs = {
        "upload_bursts": ("src_uploads", uploads.track_upload_bursts),
        "daily_uploads": ("src_uploads", uploads.track_daily_uploads),
        "latest_release": ("src_uploads", uploads.track_latest_release),
        "ticket_counts": (
            "src_tickets",
            partial(tickets.track_open_tickets, indexed=awkward.vertices),
        ),
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Draft, "commit", commit_and_crash)
        yield {
            name: background(run_with_crash, *job, name, tmp_path_factory.mktemp(name))
            for name, job in jobs.items()
        }


@pytest.mark.parametrize(
    "name", ["upload_bursts", "daily_uploads", "latest_release", "ticket_counts"]
)
def test_out_of_order_stream_matches_batch_result_after_crash(outcomes, name):
    outcomes[name].result()


BACKFILLS = {
    uploads.stream_latest_release: "latest_release",
    uploads.stream_daily_uploads: "daily_uploads",
    uploads.stream_upload_bursts: "upload_bursts",
    tickets.stream_open_tickets: "ticket_counts",
    metadata.stream_apply_meta: "applied_meta",
    metadata.stream_unscanned_uploads: "unscanned_uploads",
    metadata.stream_check_documents: None,
}
FEEDS = ["src_uploads", "src_tickets", "src_meta_distribution", "meta_documents"]


@pytest.fixture(scope="module")
def resumed(spark, background, awkward, awkward_sources, tmp_path_factory):
    """Interrupt each backfill after one batch on half the rows, then resume it on the full input."""
    partial_sources = {name: awkward_sources[name][::2] for name in FEEDS}
    partial_archive_dir = write_archive(
        tmp_path_factory.mktemp("early"), **awkward_sources | partial_sources
    )
    original_catch_up = StreamingJob.catch_up
    should_interrupt = threading.local()

    def catch_up_and_interrupt(streaming_job):
        original_catch_up(streaming_job)
        if vars(should_interrupt).pop("now", False):
            raise InterruptedError

    def interrupt_and_resume(job, output_dir):
        should_interrupt.now = True
        with pytest.raises(InterruptedError):
            job(spark, partial_archive_dir, output_dir)
        return job(spark, awkward, output_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamingJob, "catch_up", catch_up_and_interrupt)
        yield {
            job: background(
                interrupt_and_resume, job, str(tmp_path_factory.mktemp("out"))
            )
            for job in BACKFILLS
        }


@pytest.mark.parametrize("job", BACKFILLS)
def test_interrupted_backfill_resumes_after_source_grows(
    spark, resumed, awkward, awkward_folder, job
):
    sql_name = BACKFILLS[job]
    expected = (
        get_reference_rows(awkward_folder, sql_name)
        if sql_name
        else rows_of(job(spark, awkward))
    )
    assert_rows_equal(resumed[job].result(), expected)


def test_rows_are_counted_exactly_once_as_source_files_are_added(spark, tmp_path):
    for file_count, seqs in enumerate([range(9), range(9, 15), [-1], [20]], start=1):
        rows = make_upload_rows((seq, f"file{seq}", 0) for seq in seqs)
        write_source(
            tmp_path / f"src_uploads.parquet/{file_count}.parquet", "src_uploads", rows
        )
        (daily_row,) = uploads.stream_daily_uploads(
            spark, tmp_path, str(tmp_path / "out")
        ).collect()
        assert daily_row.row_count == [9, 15, 16, 17][file_count - 1]
        assert len(list(tmp_path.glob("out/table/v*"))) == [3, 6, 7, 8][file_count - 1]
    assert "RocksDB" in (tmp_path / "out/checkpoint/offsets/0").read_text()


def test_late_row_reads_only_its_upload_log_partition(spark, tmp_path, monkeypatch):
    seconds_per_year = 365 * 86400
    history = make_upload_rows(
        (seq, f"file{seq}", seq * seconds_per_year) for seq in range(10)
    )
    write_source(tmp_path / "feed/history.parquet", "src_uploads", history)
    stream = read_feed(spark, "src_uploads", str(tmp_path / "feed"))
    streaming_job = uploads.track_upload_bursts(stream, str(tmp_path))
    streaming_job.catch_up()

    original_read, read_dfs = SectionedTable.read, []
    monkeypatch.setattr(
        SectionedTable,
        "read",
        lambda *args: read_dfs.append(original_read(*args)) or read_dfs[-1],
    )
    write_source(
        tmp_path / "feed/late.parquet",
        "src_uploads",
        make_upload_rows([(10, "late", 5)]),
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            KeyedTable, "read", lambda table: pytest.fail("all sessions were read")
        )
        streaming_job.catch_up()
    assert [df.count() for df in read_dfs] == [1, 2]
    assert_rows_equal(streaming_job.result(), [("LATE", 0, 5, 2)])


def test_backfill_is_idempotent_and_writes_each_ticket_once(
    spark, awkward, awkward_folder, tmp_path
):
    for _ in range(2):
        counts_df = tickets.stream_open_tickets(spark, awkward, str(tmp_path))
    assert_matches_sql_definition(counts_df, awkward_folder, "ticket_counts")

    cleaned_tickets = get_reference_rows(awkward_folder, "cleaned_tickets")
    invalid_ids = {
        row[0] for row in cleaned_tickets if None in (row[2], row[5], row[6])
    }
    expected_loaded = [
        row
        for row in get_reference_rows(awkward_folder, "build_ticket")
        if row[0] not in invalid_ids
    ]
    expected_quarantined = [
        row[:7]
        for row in get_reference_rows(awkward_folder, "timed_tickets")
        if row[0] in invalid_ids
    ]
    assert_rows_equal(
        AppendTable(spark, tmp_path / "ticket", LAYOUTS["ticket"].schema).read(),
        expected_loaded,
    )
    quarantine = AppendTable(
        spark, tmp_path / "quarantine", awkward["src_tickets"].schema
    )
    assert_rows_equal(quarantine.read(), expected_quarantined)
