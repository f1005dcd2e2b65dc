import gc
import os
import time

from creatorlens.llm.storage import stored


def _files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names}


def test_stored_tables_are_deleted_once_nothing_reads_them(spark):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = _files(folder)
    first = stored(spark.range(1000))
    made = _files(folder) - before
    own = spark.range(10).checkpoint()
    kept = _files(folder) - before - made
    reader = stored(first.filter("id < 500"))
    assert made and made <= _files(folder) and first.count() == 1000
    del first
    end = time.time() + 30
    while made & _files(folder) and time.time() < end:
        gc.collect()
        stored(spark.range(1))
        time.sleep(0.2)
    assert not made & _files(folder)
    assert kept <= _files(folder) and own.count() == 10 and reader.count() == 500
