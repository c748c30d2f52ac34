"""The registered model jobs, run as a user would run them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatelens.plans import publish_jobs, segment_jobs


def test_reloaded_results_are_the_published_ones(spark, small_dir):
    again = publish_jobs.reload_published_results(spark, small_dir)
    assert again.count() == segment_jobs.assign_saved_segments(spark, small_dir).count()
    assert again.where(F.col("segment_name").isNull()).count() == 0
