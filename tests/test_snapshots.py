"""Published snapshots: new folder per version, incomplete ones ignored."""

import os
import tempfile

from ledgerlake.sources.snapshots import SnapshotStore


def test_publish_and_read_latest(spark):
    root = tempfile.mkdtemp(prefix="snapshots-")
    store = SnapshotStore(spark, root)
    assert store.read_latest() is None
    first = store.publish(spark.range(3))
    second = store.publish(spark.range(5))
    assert first != second and store.latest_path() == second
    assert store.read_latest().count() == 5
    # A stopped writer leaves a folder without the commit marker.
    os.makedirs(os.path.join(root, "v=00000003-deadbeef00aa"))
    assert store.latest_path() == second
    assert [v for v, _ in store.committed()] == [1, 2]


def test_batch_sink_reads_each_batch_once(spark):
    from pyspark.sql import types as T

    from ledgerlake.streaming.sinks import BatchSink
    root = tempfile.mkdtemp(prefix="sink-")
    sink = BatchSink(spark, root)
    sink.write(spark.createDataFrame([(1,), (2,)], "v long"), 0)
    sink.write(spark.createDataFrame([(3,)], "v long"), 1)
    sink.write(spark.createDataFrame([(3,)], "v long"), 1)  # a replayed batch
    # A stopped attempt leaves a folder without the commit marker.
    os.makedirs(os.path.join(root, "batch=000000000002", "attempt=feedface0000"))
    schema = T.StructType([T.StructField("v", T.LongType()), T.StructField("batch_id", T.LongType())])
    assert sorted(r.v for r in sink.read(schema).collect()) == [1, 2, 3]
    assert [b for b, _ in sink.committed()] == [0, 1]
    assert sorted(r.v for r in sink.read(schema, before=1).collect()) == [1, 2]
