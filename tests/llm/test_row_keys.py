from pyspark.sql.functions import xxhash64

from creaseline.llm.row_keys import salt_hot_keys
from tests.llm.corpus import documents
from tests.support.compare import collect_rows


def test_salts_only_hot_keys_regardless_of_partitioning(spark, without_broadcasts):
    rows = [(1, "once"), *[(2, "twice")] * 2, *[(3, "often"), (None, None)] * 300]
    keyed_df = documents(spark, rows).withColumn("key", xxhash64("doc_id", "text"))
    salted_df = salt_hot_keys(keyed_df)
    assert collect_rows(salted_df.drop("key")) == collect_rows(keyed_df.drop("key"))
    assert collect_rows(salted_df.filter("doc_id < 3")) == collect_rows(
        keyed_df.filter("doc_id < 3")
    )
    assert len(collect_rows(salted_df, "key")) == 602
    assert collect_rows(salted_df) == collect_rows(
        salt_hot_keys(keyed_df.repartition(3))
    )
