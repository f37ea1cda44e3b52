"""Shared helpers for loading query inputs and creating output locations."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from walletlens.plans.report import Report
from walletlens.plans.study import WalletStudy
from walletlens.sources.inputs import InputPaths, open_inputs, read_playbook
from walletlens.sources.releases import Release, publish_release
from walletlens.sources.report_files import ReportPaths
from walletlens.sources.scratch import create_shared_folder


def load_study(spark: SparkSession, data_dir: str) -> WalletStudy:
    return WalletStudy(open_inputs(spark, data_dir))


def load_report(spark: SparkSession, data_dir: str) -> Report:
    return Report.read(spark, ReportPaths.in_folder(data_dir))


def load_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_playbook(spark, InputPaths.in_folder(data_dir))


def create_output_dir(spark: SparkSession) -> str:
    return create_shared_folder(spark, "output").path


def create_release(
    spark: SparkSession, file_format: str = "parquet", gzip: bool = False
) -> AbstractContextManager[Release]:
    return publish_release(spark, create_output_dir(spark), file_format, gzip)
