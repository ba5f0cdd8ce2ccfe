import pytest

from tripgraph import folders


def ranks(spark, rows):
    return spark.createDataFrame(rows, "cluster int, id long, rank double")


def test_folders_of_others_are_never_removed(spark, tmp_path):
    (tmp_path / "mine").mkdir()
    assert not folders.remove_own(spark, str(tmp_path / "mine")) and (tmp_path / "mine").exists()
