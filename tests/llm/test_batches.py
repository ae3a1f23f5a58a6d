import pyarrow as pa

from tillhouse.llm.batches import BATCH_BYTES, map_text_batches, rebatch_by_key


def test_map_text_batches_limits_batch_size(spark):
    def measure_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts = (
        spark.newSession()
        .range(0, 200, 1, 1)
        .selectExpr("repeat(string(id), 50000) AS text")
    )
    sizes = [
        row.size
        for row in map_text_batches(texts, measure_sizes, "size long").collect()
    ]
    assert max(sizes) < 2 * BATCH_BYTES < sum(sizes)


def test_rebatch_by_key_does_not_split_groups():
    keys = pa.record_batch({"key": [1, 2, 2, 2, 3]})
    batches = [keys[:2], keys[2:2], keys[2:3], keys[3:]]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(iter(batches), "key")
    ]
    assert rebatched == [[1], [2, 2, 2], [3]]
