from __future__ import annotations

import pytest

from tillbook.folders import HadoopDirectory
from tillbook.session import get_shared_folder, spooled


def test_spool_materializes_rows_and_cleans_up_on_error(spark):
    with pytest.raises(InterruptedError), spooled(spark.range(3)) as df:
        assert sorted(row.id for row in df.collect()) == [0, 1, 2]
        shared_dir = HadoopDirectory(spark, get_shared_folder(spark))
        spool_name = df.inputFiles()[0].split("/")[-2]
        assert shared_dir.has(spool_name)
        raise InterruptedError
    assert not shared_dir.has(spool_name)
