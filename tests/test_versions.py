"""Standing tables: which version is in use, and which ones can go."""

import uuid

import pytest

from vireo.sources.versions import Versions, standing


def test_newest_complete_version_is_in_use(spark):
    table = standing(spark, f"numbers-{uuid.uuid4().hex}")
    assert table.newest() is None and table.read() is None and table.outdated(0) == []
    assert table.publish(spark.range(3)).count() == 3
    assert table.publish(table.read().where("id > 0")).count() == 2
    spark.range(9).write.parquet(f"{table.new()}/unfinished-part")
    assert table.read().count() == 2


def test_failed_model_is_not_used(spark, tmp_path):
    models = Versions(spark, str(tmp_path))
    with models.saving() as first:
        spark.range(1).write.parquet(f"{first}/data")
    with pytest.raises(ZeroDivisionError), models.saving() as second:
        spark.range(1).write.parquet(f"{second}/data")
        1 / 0
    assert models.newest().endswith(first.rsplit("/", 1)[1])


def test_replaced_versions_are_listed_after_a_while(spark, tmp_path):
    table = Versions(spark, str(tmp_path))
    for _ in range(3):
        table.publish(spark.range(1))
    names = sorted(p.name for p in tmp_path.iterdir())
    assert table.outdated(keep_days=1) == []
    assert [v.rsplit("/", 1)[1] for v in table.outdated(keep_days=0)] == names[:2]
