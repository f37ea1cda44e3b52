"""Test that incremental job output is independent of arrival order, batch size, restarts and replays."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_table, run_sql
from tests.deliveries import arrow_table, make_transaction
from walletlens.operators import joins
from walletlens.queries import live_sql, quality_sql
from walletlens.queries.context import load_study
from walletlens.sources.files import write_table
from walletlens.sources.releases import Release
from walletlens.streaming.deliveries import TransactionStore
from walletlens.streaming.jobs import (
    STATE_CONFIG,
    read_transaction_stream,
    create_stream_job,
)
from walletlens.streaming.live_tables import LIVE_TABLES


@pytest.fixture(scope="module")
def study(spark, awkward_dir):
    return load_study(spark, awkward_dir)


def expected_table(table_name: str, data_dir: str):
    return run_sql(getattr(live_sql, f"STREAM_{table_name.upper()}"), data_dir)


def stop_after_writing(patch: pytest.MonkeyPatch, table_name: str) -> None:
    original_write = Release.write

    def write_then_fail(release, name, *args, **kwargs):
        result = original_write(release, name, *args, **kwargs)
        if name == table_name:
            raise RuntimeError("stopped")
        return result

    patch.setattr(Release, "write", write_then_fail)


@pytest.mark.parametrize("table", LIVE_TABLES)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, study, awkward_dir, tmp_path, table
):
    def run_job():
        job = create_stream_job(
            table,
            read_transaction_stream(spark, str(input_dir), files_per_batch=1),
            study,
            str(tmp_path / "job"),
        )
        job.catch_up()
        return job

    rows = pq.read_table(f"{awkward_dir}/card_transactions.parquet")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(rows[1200:], input_dir / "first.parquet")
    pq.write_table(rows[500:1200], input_dir / "second.parquet")
    run_job()
    # Simulate a crash after the second batch is written but before it is committed to the checkpoint.
    for commit_file in (tmp_path / "job/checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    pq.write_table(rows[:500], input_dir / "third.parquet")

    assert_same_table(run_job().current(), expected_table(table, awkward_dir))
    assert any((tmp_path / "job/checkpoint/state").rglob("*.changelog")) == (
        table != "delivery_quality"
    )
    assert not set(STATE_CONFIG) & set(spark.conf.getAll)


def test_failed_batch_write_is_not_visible_and_is_retried(
    spark, study, awkward_dir, tmp_path
):
    job = create_stream_job(
        "wallet_state",
        read_transaction_stream(spark, f"{awkward_dir}/card_transactions.parquet"),
        study,
        str(tmp_path),
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        stop_after_writing(patch, "rows")
        job.catch_up()
    assert job.current().isEmpty()
    job.catch_up()
    assert_same_table(job.current(), expected_table("wallet_state", awkward_dir))


def test_csv_stream_with_reordered_columns_is_cleaned_and_quarantined(
    spark, study, awkward_dir, tmp_path
):
    input_df = study.inputs.transactions.filter(
        "NOT (transaction_date <=> '' OR transaction_type <=> '')"
    )
    write_table(
        input_df.select(input_df.columns[::-1]).repartition(3),
        f"{tmp_path}/inbox",
        "csv",
    )
    job = create_stream_job(
        "clean_transactions",
        read_transaction_stream(spark, f"{tmp_path}/inbox", "csv"),
        study,
        f"{tmp_path}/job",
    )
    job.catch_up()

    rejected_sql = f"""
        WITH card_transactions AS (FROM feed)
        SELECT * EXCLUDE (copies) REPLACE (replace(reasons, 'duplicate_id,', '') AS reasons)
        FROM ({quality_sql.QUARANTINE_TRANSACTIONS}) WHERE reasons != 'duplicate_id'
    """
    quarantined_df = job.table.quarantined(job.stored()).drop("unfit_cells")
    assert_same_table(
        quarantined_df, run_sql(rejected_sql, awkward_dir, feed=input_df.toArrow())
    )
    assert (
        job.current().count() + quarantined_df.count()
        == input_df.drop("delivery_date").distinct().count()
    )


def test_invalid_value_is_quarantined_without_failing_stream(spark, study, tmp_path):
    # The amount in the second row deliberately has sub-cent precision.
    header = ",".join(study.inputs.transactions.columns)
    (tmp_path / "feed.csv").write_text(
        f"{header}\n1,1,1-3-2025,Sale,5,3.0,1,1,\n2,1,1-3-2025,Sale,5.001,1,1,1,\n"
    )
    job = create_stream_job(
        "clean_transactions",
        read_transaction_stream(spark, f"{tmp_path}/feed.csv", "csv"),
        study,
        f"{tmp_path}/job",
    )
    job.catch_up()
    assert job.current().select(
        "transaction_id", "number_of_transactions"
    ).collect() == [(1, 3)]
    assert [
        row.unfit_cells for row in job.table.quarantined(job.stored()).collect()
    ] == ["transaction_amount=5.001"]


def test_spend_stream_keeps_only_eligible_rows_in_state_and_avoids_python_udfs(
    spark, study, awkward_dir, tmp_path, capsys
):
    stream_df = read_transaction_stream(
        spark, f"{awkward_dir}/card_transactions.parquet"
    )
    job = create_stream_job("wallet_state", stream_df, study, str(tmp_path))
    query = job.start()
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "partial_min" in plan and not re.search("Python|Arrow", plan)
    eligible_rows = run_sql(f"WITH {live_sql.COUNTED_STEPS} FROM counted", awkward_dir)
    assert query.lastProgress.stateOperators[0].numRowsUpdated == len(eligible_rows)


def test_hot_keys_are_detected_per_micro_batch(
    spark, as_if_large, study, tmp_path, monkeypatch
):
    detected_keys = []
    original_hot_keys = joins.hot_keys

    def spy_hot_keys(df, key):
        detected_keys.append(original_hot_keys(df, key))
        return detected_keys[-1]

    monkeypatch.setattr(joins, "hot_keys", spy_hot_keys)
    (tmp_path / "inbox").mkdir()
    for batch_id, customer_ids in enumerate([range(300), [1] * 300]):
        rows = [
            make_transaction(300 * batch_id + n, customer_id)
            for n, customer_id in enumerate(customer_ids)
        ]
        pq.write_table(
            arrow_table("card_transactions", rows),
            path := tmp_path / f"inbox/{batch_id}.parquet",
        )
        os.utime(path, (1e9 + batch_id, 1e9 + batch_id))
    stream_df = read_transaction_stream(spark, f"{tmp_path}/inbox", files_per_batch=1)
    create_stream_job("wallet_state", stream_df, study, f"{tmp_path}/job").catch_up()
    assert detected_keys == [[], [1]]


def test_merge_handles_out_of_order_loads_replays_and_failures(
    spark, study, awkward_dir, tmp_path
):
    def open_store() -> TransactionStore:
        return TransactionStore(spark, str(tmp_path), study.lookups)

    loads = [
        study.inputs.transactions.filter(f"pmod(hash(*), 3) = {part}")
        for part in range(3)
    ]
    open_store().merge(loads[2])
    snapshot = open_store().clean().toArrow()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        stop_after_writing(patch, "ids")
        open_store().merge(loads[0])
    assert_same_table(open_store().clean(), snapshot)

    changes = [
        {row.change for row in open_store().merge(loads[part]).collect()}
        for part in (0, 1, 2)
    ]
    assert changes == [{"insert", "update", "withdraw"}] * 2 + [{"update", "withdraw"}]
    assert_same_table(
        open_store().clean(), run_sql(live_sql.MERGE_DELIVERIES, awkward_dir)
    )
    rejected = run_sql(quality_sql.QUARANTINE_TRANSACTIONS, awkward_dir).drop_columns(
        "copies"
    )
    assert_same_table(open_store().quarantined(), rejected)
