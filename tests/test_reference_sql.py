"""Every query with reference SQL equals it (as a bag) on the small tables."""

import os
import uuid

import pytest

from tests.compare import duck, ordered_diff
from towerreach.plans import snapshots



def export_snapshot(spark, data_dir):
    """The export with a database inside this process; a new one for each run."""
    url = f"jdbc:derby:memory:towerreach_{uuid.uuid4().hex};create=true"
    return snapshots.export_snapshot_jdbc(spark, data_dir, url, column_types="identifier VARCHAR(64), radio VARCHAR(32)")


def test_snapshot_preview_is_ordered(spark, sf001):
    got = [tuple(r) for r in snapshots.snapshot_preview(spark, sf001).collect()]
    want = duck(sf001).execute(snapshots.SNAPSHOT_PREVIEW_SQL).fetchall()
    assert not ordered_diff(got, want)
    assert len(got) == 20
