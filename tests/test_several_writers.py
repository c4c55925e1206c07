"""Loads that overlap, and appends that are sent again."""

import threading

import pytest
from sessionlake.runtime import new_work_dir
from sessionlake.schemas import DOCUMENT_SCHEMA
from sessionlake.sources import documents
from sessionlake.sources.documents import append_once, scan_appended


def _docs(spark, *rows):
    return spark.createDataFrame([(i, s, 1, f"2025-0{m}-02 10:00:00", None, None, None, None, None) for i, s, m in rows],
                                 DOCUMENT_SCHEMA)


def test_a_batch_sent_again_adds_nothing(spark, monkeypatch):
    path = new_work_dir(spark, "appends")
    first, second = _docs(spark, ("01", "a", 1), ("01", "a", 1)), _docs(spark, ("01", "a", 1), ("02", "b", 2))
    assert scan_appended(spark, path).count() == 0
    publish = documents.publish

    def stopped(*args, **options):
        raise KeyboardInterrupt

    monkeypatch.setattr(documents, "publish", stopped)
    with pytest.raises(KeyboardInterrupt):
        append_once(first, path, "day/1")
    assert scan_appended(spark, path).count() == 0
    monkeypatch.setattr(documents, "publish", publish)
    assert [append_once(first, path, "day/1"), append_once(first, path, "day/1"), append_once(second, path, "day/2")] == [True, False, True]
    assert sorted(r._id for r in scan_appended(spark, path).collect()) == ["01", "01", "01", "02"]
