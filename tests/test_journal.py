"""Tests that journal key lookups read few files, regardless of the number of batches."""

from pyspark.sql.functions import input_file_name

from chartwork.session import session_settings
from chartwork.sources.journal import BUCKET_ROWS_SETTING, Journal
from tests.support import rows_of


def test_key_lookup_reads_few_small_files_after_many_batches(spark, output):
    def create_batch(batch_id):
        return spark.range(100, numPartitions=1).selectExpr(
            "id AS key", f"{batch_id} AS number"
        )

    journal = Journal(spark, output, create_batch(0).schema, "key")
    with session_settings(spark, {BUCKET_ROWS_SETTING: "150"}):
        for batch_id in [*range(61), 59, 60]:
            journal.append(create_batch(batch_id), batch_id)

    keys_df = spark.range(7, 8).toDF("key")
    for before in (0, 3, 48, 61):
        assert rows_of(journal.rows_of(keys_df, before)) == [
            (7, batch_id) for batch_id in range(before)
        ]
    # Expect seven files: three compacted runs of 16 batches, three of 4, and one uncompacted batch.
    scanned_df = journal.near(keys_df, before=61).withColumn("file", input_file_name())
    assert len(set(rows_of(scanned_df, "file"))) == 7
    assert scanned_df.count() < 61 * 100 / 5
    assert journal.rows_of(keys_df.limit(0), before=61).isEmpty()
