from datetime import date

from rackledger.plans.backup import loads, success
from rackledger.plans.quarantine import get_rejected_pages_table
from tests.builders import at, make_api_page
from tests.support import rows


def backup_job(job_id, updated_at=None, **attributes):
    return {
        "id": job_id,
        "attributes": {
            "lastUpdateTime": updated_at and updated_at.isoformat(),
            **attributes,
        },
    }


def test_job_lookback_is_exclusive_and_ignored_on_full_load(spark, land):
    jobs = [
        backup_job("edge", at(-30)),
        backup_job("inside", at(-30, microseconds=1)),
        backup_job("undated"),
    ]
    landing_dir = land(api_pages=[make_api_page("netbackup/jobs", jobs)])
    recent_df = loads.backup_job_load(spark, landing_dir)
    ((job_id, base_time, collected_at),) = rows(
        recent_df, "object_id", "base_time", "collection_timestamp"
    )
    assert (job_id, base_time, collected_at.replace(microsecond=0)) == (
        "inside",
        at(-30),
        at(-30),
    )
    assert loads.backup_job_load(spark, landing_dir, full=True).count() == 3


def test_job_attributes_are_stored_as_typed_columns(spark, land, warehouse):
    job = backup_job(
        "j",
        at(0),
        jobType="BACKUP",
        numberOfFiles="12",
        dedupRatio=0.5,
        frozenImage=1,
        **{"try": 2}
    )
    loads.backup_job_load(
        spark, land(api_pages=[make_api_page("netbackup/jobs", [job])]), warehouse.root
    )
    columns = [
        "job_type",
        "number_of_files",
        "dedup_ratio",
        "try",
        "frozen_image",
        "resumable",
        "end_time",
    ]
    assert rows(loads.BACKUP_JOBS.read(warehouse), *columns) == [
        ("BACKUP", 12, 0.5, 2, True, False, None)
    ]


def test_sessions_are_flattened_and_failed_pages_are_quarantined(
    spark, land, warehouse
):
    session = {
        "id": "s",
        "creationTime": "2025-06-24T03:00:00.0019+03:00",
        "result": {"isCanceled": "False"},
    }
    stale_session = {"id": "old", "creationTime": "2025-06-24T00:00:00.001899Z"}
    pages = [
        make_api_page(
            "veeam/sessions", [session, stale_session], fetched_at=at(microseconds=1900)
        ),
        make_api_page("veeam/proxies", [], source_host="down", http_status=503),
    ]
    result = loads.backup_session_load(spark, land(api_pages=pages), warehouse.root)
    assert rows(result, "creation_time", "result_is_canceled") == [
        (at(days=-7, milliseconds=1), False)
    ]
    rejected_df = get_rejected_pages_table("backup_sessions").read(warehouse)
    assert rows(rejected_df, "source_host", "fetched_at", "problem") == [
        ("down", at(0), "failed")
    ]


def test_daily_success_counts_only_latest_record_per_backup(spark, land):
    def make_finished_job(job_id, status):
        return backup_job(
            job_id, state="DONE", status=status, startTime="2025-07-01T01:00:00+03:00"
        )

    pages = [
        make_api_page(
            "netbackup/jobs",
            [make_finished_job("a", 9), make_finished_job("restarted", 0)],
            0,
        ),
        make_api_page(
            "netbackup/jobs",
            [
                make_finished_job("a", 0),
                make_finished_job("b", 1),
                make_finished_job("c", None),
                backup_job("restarted"),
            ],
            30,
        ),
    ]
    result = success.backup_success_daily(spark, land(api_pages=pages))
    assert rows(result) == [
        ("netbackup", "source", "", date(2025, 6, 30), 3, 1, 1, 1, 100 / 3)
    ]
