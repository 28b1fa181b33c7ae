import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from cartera.llm.frames import TEXT_BATCH_SIZES, configure_text_batch_sizes
from tests.support import collect_values


def test_limits_arrow_batch_size_without_truncating_texts(spark):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    configure_text_batch_sizes(session)
    texts = session.range(200, numPartitions=1).select(
        repeat(lit("x"), 100_000).alias("text")
    )
    sizes = collect_values(texts.mapInArrow(measure_batch_sizes, "size LONG"), "size")
    assert sum(sizes) >= 200 * 100_000
    assert max(sizes) < 5 * 2**20


def test_preserves_explicitly_configured_batch_sizes(spark):
    session = spark.newSession()
    for conf_key in TEXT_BATCH_SIZES:
        session.conf.set(conf_key, "7777")
    configure_text_batch_sizes(session)
    assert {session.conf.get(conf_key) for conf_key in TEXT_BATCH_SIZES} == {"7777"}
