import numpy as np
import pyarrow as pa
import pytest

from pressgauge.llm import parcels
from pressgauge.session import distribute_package

RECORD_DTYPE = np.dtype([("name", "S6"), ("key", "<i8")])


@pytest.mark.parametrize("buckets", [4, 5, 16, 50])
def test_routes_every_record_to_its_bucket_with_bounded_fan_out(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    distribute_package(spark)
    records = np.array([(b"n%d" % key, key) for key in range(-500, 500)], RECORD_DTYPE)
    router = parcels.ShuffleRouter(RECORD_DTYPE, buckets)
    batches = [records[:0], *np.split(records, 20)]
    sent_table = pa.Table.from_batches(
        router.send(batch, batch["key"], tag) for batch in batches for tag in (-1, 3)
    )
    assert len(sent_table) == 20 * 2 * 4

    routed_rows = router.deliver(
        spark.createDataFrame(sent_table.combine_chunks())
    ).collect()
    assert len(routed_rows) == (len(sent_table) if buckets == 4 else 2 * buckets)
    actual = [
        (row.bucket, row.tag, *record)
        for row in routed_rows
        for record in parcels.unpack(row.records, RECORD_DTYPE).tolist()
    ]
    expected = [
        (key % buckets, tag, name, key)
        for name, key in records.tolist()
        for tag in (-1, 3)
    ]
    assert sorted(actual) == sorted(expected)
