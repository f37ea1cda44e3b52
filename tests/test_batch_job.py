"""End-to-end tests that run the batch job through the CLI on CSV input."""

from __future__ import annotations

import json
from pathlib import Path

import pandas as pd
import pytest

from tests.comparing import run_sql
from tests.deliveries import make_edge_case_tables, write_tables
from walletlens.cli import main
from walletlens.functions.text import slug
from walletlens.queries import quality_sql, shares_sql
from walletlens.queries.context import load_playbook
from walletlens.queries.features_sql import FEATURE_CTES
from walletlens.sources.files import write_table
from walletlens.sources.inputs import InputPaths, open_inputs, write_inputs
from walletlens.sources.releases import current_release
from walletlens.sources.schemas import TRANSACTIONS_SCHEMA

EXPECTED_AUDIT_SQL = f"""
WITH {FEATURE_CTES}, grains AS ({shares_sql.SHARE_TABLES_SUMMARY_SQL})
SELECT (SELECT last_day::VARCHAR FROM study) AS study_end_date,
    (SELECT count(*) FROM screened_customers) - count(*) AS customers_dropped,
    (SELECT count(*) FROM ({quality_sql.QUARANTINE_TRANSACTIONS})) AS transactions_rejected,
    (SELECT count(*) FROM clean ANTI JOIN cardholders USING (customer_id)) AS transactions_dropped,
    (SELECT count(*) FROM prepared) AS joined_rows,
    (SELECT count(*) FROM eligible) AS eligible_rows,
    (SELECT count(*) FROM eligible WHERE is_abc_bank_credit_card) AS focal_rows,
    (SELECT count(*) FROM lifetime) AS lifetime_rows,
    (SELECT count(*) FROM month_sums) AS month_rows,
    (SELECT count(*) FROM quarter_sums) AS quarter_rows,
    count(*) AS feature_rows,
    count(*) FILTER (use_for_bounded_features) AS bounded_customers,
    count(*) FILTER (is_abc_return_dominated) AS return_dominated_customers,
    count(*) FILTER (is_cross_channel_return_skewed) AS skewed_customers,
    count(*) FILTER (is_dormant_cardholder) AS dormant_customers,
    count(*) FILTER (has_measurable_sow) AS measurable_customers,
    count(*) FILTER (use_half_window_delta_for_bounded_features) AS trend_usable_customers,
    count(*) FILTER (trend_status != 'Undetermined') AS scored_customers,
    (SELECT out_of_bounds_share FROM grains WHERE grain = 'lifetime') AS lifetime_out_of_bounds_share,
    (SELECT out_of_bounds_share FROM grains WHERE grain = 'quarter') AS quarterly_out_of_bounds_share
FROM features
"""


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory) -> str:
    """Write the same input tables as Parquet and CSV, and return their directory.

    Rows with empty strings are excluded because CSV cannot distinguish empty strings from nulls.
    """
    tables = make_edge_case_tables(seed=4)
    for name in ("card_transactions", "card_customers"):
        tables[name] = [row for row in tables[name] if "" not in row.values()]
    input_dir = write_tables(tmp_path_factory.mktemp("delivery"), **tables)
    paths = InputPaths.in_folder(input_dir, "csv")
    write_inputs(open_inputs(spark, input_dir), paths)
    # Add one deliberately malformed row with a non-numeric count.
    header = ",".join(TRANSACTIONS_SCHEMA.names)
    Path(paths.transactions, "mistyped.csv").write_text(
        f"{header}\n5000,1,1-3-2024,Sale,5,two,1,1,2024-03-02\n"
    )
    write_table(load_playbook(spark, input_dir), paths.playbook, "csv")
    return input_dir


@pytest.fixture(scope="module")
def release(spark, delivery) -> Path:
    input_args = [
        "--input",
        delivery,
        "--input-format",
        "csv",
        "--playbook",
        f"{delivery}/segment_playbook.csv",
    ]
    assert main(["analyze", *input_args, "--output", f"{delivery}/out"]) == 0
    return Path(current_release(spark, f"{delivery}/out"))


def read_csv(table_dir: Path) -> pd.DataFrame:
    return pd.concat(
        part for part in map(pd.read_csv, sorted(table_dir.glob("*.csv"))) if len(part)
    )


def test_audit_matches_inputs(release, delivery):
    [expected] = run_sql(EXPECTED_AUDIT_SQL, delivery).to_pylist()
    assert read_csv(release / "run_audit")[list(expected)].to_dict("records") == [
        pytest.approx(expected)
    ]


def test_audit_matches_output_tables(release):
    audit = read_csv(release / "run_audit").iloc[0]
    [metrics] = [
        json.loads(path.read_text())
        for path in (release / "decline_model_metrics").glob("*.json")
    ]
    expected_row_counts = {
        "cleaned_transactions": audit.joined_rows,
        "eligible_transactions": audit.eligible_rows,
        "quarantined_transactions": audit.transactions_rejected,
        "quarantined_customers": audit.customers_dropped,
        "lifetime_sow": audit.lifetime_rows,
        "half_window_sow": audit.lifetime_rows,
        "monthly_sow": audit.month_rows,
        "quarterly_sow": audit.quarter_rows,
        "customer_features": audit.feature_rows,
        "segment_and_risk": audit.feature_rows,
        "segment_profiles": audit.segment_count,
        "segment_strategy": audit.selected_k + 2,
        "k_selection": 3,
        "unfit_transactions": 1,
    }
    assert {
        name: len(read_csv(release / name)) for name in expected_row_counts
    } == expected_row_counts
    assert metrics["gbt_auc_roc"] == pytest.approx(audit.gbt_auc_roc)
    assert (
        metrics["test_rows"] == read_csv(release / "calibration_table").customers.sum()
    )
    assert "sow_lifetime" in set(
        read_csv(release / "logistic_coefficients").feature_name
    )
    assert set(read_csv(release / "segment_strategy").strategy_objective) == {
        "Activation",
        "Review",
    }


def test_summary_tables_are_written_as_single_sorted_files(release):
    for name in (
        "k_selection",
        "logistic_coefficients",
        "calibration_table",
        "segment_strategy",
    ):
        assert len(list((release / name).glob("*.csv"))) == 1
    assert read_csv(release / "calibration_table").score_bin.is_monotonic_increasing
    assert read_csv(release / "segment_strategy").customer_count.is_monotonic_decreasing


def test_reloaded_models_reproduce_the_run_without_fitting(
    spark, release, delivery, tmp_path, monkeypatch
):
    for module, function_name in [
        ("segmentation", "fit_kmeans"),
        ("decline", "fit_boosted_trees"),
        ("decline", "fit_encoding"),
    ]:
        monkeypatch.delattr(f"walletlens.plans.{module}.{function_name}")
    assert (
        main(
            [
                "score",
                "--models",
                str(release.parent),
                "--input",
                delivery,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    scored = read_csv(
        Path(current_release(spark, str(tmp_path)), "scored_customers")
    ).set_index("customer_id")
    original = (
        read_csv(release / "segment_and_risk")
        .set_index("customer_id")
        .loc[scored.index]
    )
    pd.testing.assert_frame_equal(scored[original.columns], original)
    assert not scored.is_new.any() and scored.previous_score.equals(
        scored.decline_risk_score
    )


@pytest.mark.parametrize(
    "damage",
    [lambda text: text[:-9], lambda text: text.replace('"threshold"', '"other"'), None],
)
def test_scoring_fails_on_missing_or_incomplete_models(
    spark, release, delivery, tmp_path, capsys, damage
):
    (tmp_path / "release-1").mkdir()
    (tmp_path / "CURRENT").write_text("release-1")
    if damage:
        (tmp_path / "release-1/models.json").write_text(
            damage((release / "models.json").read_text())
        )
    assert (
        main(
            [
                "score",
                "--models",
                str(tmp_path),
                "--input",
                delivery,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 1
    )
    assert "missing or incomplete" in capsys.readouterr().err


def test_strict_mode_fails_before_writing_output(spark, delivery, tmp_path, capsys):
    assert (
        main(["analyze", "--strict", "--input", delivery, "--output", str(tmp_path)])
        == 1
    )
    assert "Check customer_key failed" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("validate --input {input}", "bad_closed_date"),
        (
            "query quality.check_orphan_codes --input {input} --output {output}",
            "orphan_code",
        ),
        (
            "ingest transactions --input {input}/card_transactions.csv --output {output}",
            "quarantined",
        ),
        ("merge --input {input} --output {output}", "withdraw"),
        ("stream delivery_quality --input {input} --output {output}", "count"),
        (
            "report --base {input}/affiliate_base.parquet --risk {input}/affiliate_scores.parquet --output {output}",
            "lift_gains",
        ),
    ],
)
def test_other_subcommands_succeed(spark, delivery, tmp_path, capsys, command, shown):
    assert (
        main([arg.format(input=delivery, output=tmp_path) for arg in command.split()])
        == 0
    )
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize("name", ["shares", "shares.nothing", "nothing.lifetime_sow"])
def test_rejects_unknown_query(spark, tmp_path, capsys, name):
    assert main(["query", name, "--output", str(tmp_path)]) == 1
    assert f"There is no query {name}." in capsys.readouterr().err
