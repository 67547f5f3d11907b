from pathlib import Path

import pytest
from pyspark.sql import functions as F
from rowrelay.storage.upkeep import find_expired_files
from rowrelay.support.scratch import allocate_scratch_path, stage
from tests.making import frame


def count_segment_folders(tmp_path: Path) -> int:
    return len(list(tmp_path.glob("*/*/segment-*")))


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    staged = stage(spark.range(5), "numbers", greatest=F.max("id"))
    assert allocate_scratch_path(spark, "any").startswith(checkpoint_dir)
    assert (staged.rows, staged.measures["greatest"], staged.frame.count()) == (5, 4, 5)
