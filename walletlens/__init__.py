"""Share-of-wallet customer analytics on Apache Spark."""

import sys

from pyspark import cloudpickle
from walletlens.plans.decline import HoldoutExperiment, RiskModel
from walletlens.plans.ingest import ingest_csv
from walletlens.plans.report import Report, run_report
from walletlens.plans.segmentation import Segmentation
from walletlens.plans.study import WalletStudy
from walletlens.settings import Settings
from walletlens.sources.inputs import InputPaths, read_inputs
from walletlens.sources.releases import current_release
from walletlens.sources.report_files import ReportPaths

__all__ = [
    "HoldoutExperiment",
    "InputPaths",
    "Report",
    "ReportPaths",
    "RiskModel",
    "Segmentation",
    "Settings",
    "WalletStudy",
    "current_release",
    "ingest_csv",
    "read_inputs",
    "run_report",
]

# Pickle the functions that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
