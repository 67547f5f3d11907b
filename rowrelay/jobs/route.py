"""End-to-end ride replication: from monthly files through the source table and its CDC topic into a replica."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from rowrelay.jobs.edits import verify
from rowrelay.jobs.landing import LandingFolder
from rowrelay.jobs.loading import load_files
from rowrelay.jobs.publishing import publish_new_rows
from rowrelay.jobs.replica import Replica
from rowrelay.sources.messages import FolderSource
from rowrelay.storage.keyed import KeyedTable
from rowrelay.streaming.runner import run_available_now
from rowrelay.taxi import TRIPS


def run_replication_pipeline(
    files: DataFrame, root: str, loaded_at: datetime
) -> Replica:
    """Land, load, publish, replicate and verify the data under ``root``.

    Every step tracks its progress, so rerunning after an interruption or with new files creates no duplicates.
    """
    spark = files.sparkSession
    landing = LandingFolder(spark, f"{root}/landing")
    source = KeyedTable(spark, f"{root}/source", TRIPS)
    messages = FolderSource(f"{root}/messages")
    target = Replica(spark, f"{root}/target", TRIPS)

    landing.land_all(files)
    load_files(source, landing.read(), landing.file_names(), loaded_at)
    publish_new_rows(source, messages, loaded_at)
    run_available_now(spark, messages, target, f"{root}/checkpoint")
    verify(target, source.read())
    return target
