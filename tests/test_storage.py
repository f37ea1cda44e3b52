"""Tests for file I/O, releases and keyed tables. The adversarial strings are synthetic test data."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from tests.comparing import assert_same_table
from tests.deliveries import make_edge_case_tables, make_transaction, write_tables
from walletlens.errors import InputError
from walletlens.plans.ingest import ingest_csv
from walletlens.sources import schemas
from walletlens.sources.files import (
    load_source_table,
    read_source_table_strict,
    read_table,
)
from walletlens.sources.folders import Folder
from walletlens.sources.inputs import InputPaths, open_inputs, read_inputs, write_inputs
from walletlens.sources.keyed_tables import KeyedStore, KeyedTable
from walletlens.sources.releases import current_release, publish_release
from walletlens.sources.scratch import get_shared_folder, stage_as_parquet


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(0)
    tokens = ['""', '\\"', "\r\n", "null", *'",\\\n\r \té😀a#\0\u00a0\ufeff']
    texts = [
        *tokens,
        "x" * 100_000,
        *("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(2000)),
    ]
    tables = make_edge_case_tables(seed=3)
    tables["card_transactions"] += [
        make_transaction(1, transaction_date=text, transaction_type=text)
        for text in texts
    ]
    tables["card_transactions"] += [
        make_transaction(2**63 - 1, transaction_amount=Decimal("9999999999999999.99"))
    ]
    tables["card_customers"] += [{}]
    original = open_inputs(
        spark, write_tables(tmp_path, **tables, category_codes=list(enumerate(texts)))
    )

    paths = InputPaths.in_folder(str(tmp_path), "csv")
    write_inputs(original, paths)
    for name, df in vars(read_inputs(spark, paths)).items():
        assert_same_table(df, getattr(original, name).replace("", None))


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "Payment methods.csv"
    path.write_bytes(
        '\ufeffNote,Payment_Method,Payment_Code\r\nx,"Cash, coins",4\r\n,,5\r\n'.encode()
    )
    assert read_source_table_strict(
        spark, str(path), "csv", schemas.PAYMENTS_SCHEMA
    ).collect() == [(4, "Cash, coins"), (5, None)]


def test_csv_without_multiline_values_is_splittable(spark, tmp_path, session_config):
    rows = [(code, f"Method, no. {code}") for code in range(500)]
    (tmp_path / "codes.csv").write_text(
        "payment_code,payment_method\n" + "".join(f'{c},"{m}"\n' for c, m in rows)
    )
    session_config({"spark.sql.files.maxPartitionBytes": "2000"})
    df = read_source_table_strict(
        spark, str(tmp_path), "csv", schemas.PAYMENTS_SCHEMA, line_breaks=False
    )
    assert df.rdd.getNumPartitions() > 1 and sorted(df.collect()) == rows


def test_read_raises_on_missing_file_or_column(spark, tmp_path, awkward_dir):
    with pytest.raises(InputError, match="No csv table"):
        read_inputs(spark, InputPaths.in_folder(str(tmp_path), "csv"))
    with pytest.raises(
        InputError, match="lacks the required columns: payment_code, payment_method"
    ):
        read_source_table_strict(
            spark,
            f"{awkward_dir}/category_codes.parquet",
            "parquet",
            schemas.PAYMENTS_SCHEMA,
        )
    (tmp_path / "codes.csv").write_text("payment_code\n1\n")
    with pytest.raises(InputError, match="lacks the required columns: payment_method"):
        read_source_table_strict(spark, str(tmp_path), "csv", schemas.PAYMENTS_SCHEMA)
    assert read_source_table_strict(
        spark, str(tmp_path), "csv", schemas.PAYMENTS_SCHEMA, ["payment_method"]
    ).collect() == [(1, None)]


def test_strict_read_raises_on_type_mismatch(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("payment_code,payment_method\nfour,Cash\n")
    with pytest.raises(InputError, match="payment_code=four"):
        read_source_table_strict(spark, str(tmp_path), "csv", schemas.PAYMENTS_SCHEMA)


@pytest.mark.parametrize(
    ("kind", "fitting", "unfit"),
    [
        (
            "bigint",
            {
                "3.0": 3,
                "-4.": -4,
                "1.5e3": 1500,
                "300e-2": 3,
                " +7 ": 7,
                "0e-9": 0,
                f"{2**63 - 1}.0": 2**63 - 1,
            },
            [
                "2.5",
                f"{2**63}",
                "3." + "0" * 40 + "1",
                "1e-1",
                "1e400",
                ".",
                "NaN",
                "3 4",
            ],
        ),
        (
            "decimal(18,2)",
            {
                "10.5": Decimal("10.50"),
                "10.0100": Decimal("10.01"),
                ".5": Decimal("0.5"),
                "1E-2": Decimal("0.01"),
            },
            ["10.005", "0.004", "1" + "0" * 16, "1e-3"],
        ),
        ("double", {"0.1": 0.1, "-Infinity": float("-inf")}, ["many"]),
        (
            "date",
            {"2025-3-7": date(2025, 3, 7)},
            ["2025", "2025-02-30", "2025-03-07 12:00"],
        ),
    ],
)
def test_value_is_valid_only_if_cast_is_lossless(spark, tmp_path, kind, fitting, unfit):
    (tmp_path / "cells.csv").write_text(
        "value,text\n" + "".join(f"{text},{text}\n" for text in [*fitting, *unfit, ""])
    )
    rows = load_source_table(
        spark, str(tmp_path), "csv", StructType.fromDDL(f"text string, value {kind}")
    ).collect()
    expected = [(*cell, None) for cell in fitting.items()] + [
        (text, None, f"value={text}") for text in unfit
    ]
    assert rows == [*expected, (None, None, None)]


def test_ingest_quarantines_invalid_rows_unless_strict(spark, tmp_path):
    (tmp_path / "codes.csv").write_text(
        "payment_method,payment_code\nCash,4.0\nCard,four\n"
    )
    args = (spark, f"{tmp_path}/codes.csv", f"{tmp_path}/out", schemas.PAYMENTS_SCHEMA)
    with pytest.raises(InputError, match="payment_code=four"):
        ingest_csv(*args, strict=True)
    assert not (tmp_path / "out").exists()
    assert ingest_csv(*args).collect() == [
        (4, "Cash", None),
        (None, "Card", "payment_code=four"),
    ]
    assert read_table(spark, f"{current_release(spark, args[2])}/loaded").collect() == [
        (4, "Cash")
    ]


def test_readers_see_latest_successful_release(spark, tmp_path):
    def publish(num_rows: int, fail: bool = False) -> None:
        with publish_release(spark, str(tmp_path)) as release:
            release.write("numbers", spark.range(num_rows))
            if fail:
                raise RuntimeError("a later stage failed")

    def count_published_rows() -> int:
        return read_table(
            spark, f"{current_release(spark, str(tmp_path))}/numbers"
        ).count()

    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(InputError, match="Nothing has been published"):
        count_published_rows()
    publish(1)
    with pytest.raises(RuntimeError):
        publish(2, fail=True)
    assert len(list(tmp_path.glob("release-*"))) == 1

    spark.range(3).write.parquet(f"{tmp_path}/release-000000002-stopped/numbers")
    assert count_published_rows() == 1
    publish(4)
    assert count_published_rows() == 4
    assert tmp_path / (tmp_path / "CURRENT").read_text().strip() == Path(
        current_release(spark, str(tmp_path))
    )
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_keyed_table_returns_latest_row_per_key(spark, tmp_path):
    schema = spark.sql("SELECT 1L AS key, '' AS value").schema.toNullable()
    table = KeyedTable("rows", schema, ["key"])
    store = KeyedStore(spark, str(tmp_path), table, max_layers=3)
    expected = {}
    for upserts in [
        {1: "a", None: "b"},
        {1: None},
        {},
        {2: "c", None: "d"},
        {1: "e"},
        {3: "f"},
        {2: None},
    ]:
        with store.updating() as update:
            update.write(table, spark.createDataFrame(list(upserts.items()), schema))
            assert dict(store.read(table).collect()) == expected
        expected |= upserts
    assert_same_table(
        store.read(table), spark.createDataFrame(list(expected.items()), schema)
    )
    assert dict(
        store.read(table, spark.sql("VALUES (3L), (NULL), (9L) AS t (key)")).collect()
    ) == {3: "f", None: "d"}
    layers = {Path(path).parent for path in store.read(table).inputFiles()}
    assert max(Counter(layer.name for layer in layers).values()) <= 3


def test_upsert_cost_is_independent_of_release_count_and_other_buckets_are_unchanged(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        "rows",
        StructType.fromDDL("key long, value long"),
        ["key"],
        keys_per_range=1_000,
    )
    store = KeyedStore(spark, str(tmp_path), table, max_layers=2)
    init_calls = []
    original_init = Folder.__init__
    monkeypatch.setattr(
        Folder, "__init__", lambda *args: init_calls.append(original_init(*args))
    )

    def upsert_and_count_folder_opens(keys: range, value: int) -> int:
        init_calls.clear()
        with store.updating() as update:
            update.write(
                table,
                spark.range(keys.start, keys.stop).selectExpr(
                    "id AS key", f"{value}L AS value"
                ),
            )
        return len(init_calls)

    def get_data_files() -> set[str]:
        return set(store.read(table).inputFiles())

    upsert_and_count_folder_opens(range(2_000), 0)
    baseline_opens = upsert_and_count_folder_opens(range(2_000, 3_000), 0)
    original_files = get_data_files()
    for release_number in range(2, 3_000):
        (tmp_path / f"release-{release_number:09d}-old").mkdir()
    assert upsert_and_count_folder_opens(range(5, 10), 1) == baseline_opens
    for value in range(2, 5):
        upsert_and_count_folder_opens(range(5, 10), value)
    # The small layers were compacted without rewriting the large layer or any other bucket.
    assert original_files < get_data_files()
    assert [path.split("/")[-3:-1] for path in get_data_files() - original_files] == [
        ["rows-merged", "bucket=0"]
    ]
    assert store.read(table).selectExpr("count(*)", "sum(value)").first() == (3_000, 20)
    assert len(store.read(table, spark.sql("SELECT 2500L AS key")).inputFiles()) == 1


def test_intermediate_tables_are_staged_in_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stage_as_parquet(spark.range(5)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    mock_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    mock_spark = SimpleNamespace(conf={}, sparkContext=mock_context)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
