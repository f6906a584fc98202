import os

import pytest
from pyspark.sql import functions as F

from strata.operators.changes import history_scd2
from strata.plans import jobs
from strata.session import read_table, run_dir
from strata.sources.dimension import Dimension
from tests.conftest import data_root
from tests.helpers import assert_same, spark_rows


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_dimension_equals_a_full_rebuild(spark, table):
    folder = os.path.join(data_root(), table)
    found, want = jobs.history_scd2(spark, folder), history_scd2(read_table(spark, folder, "silver_history"))
    assert found.columns == want.columns
    assert_same(spark_rows(found), spark_rows(want))


def test_batches_merged_one_by_one(spark):
    listings = {  # made up: id to name per batch
        "1": {"a": "A", "b": "B", "c": None}, "2": {"a": "A", "b": "B2", "d": "D"}, "3": {"a": "A", "b": "B2", "c": None}, "4": {"a": "A", "b": "B2", "c": None},
    }
    rows = [(i, n, t) for t, batch in listings.items() for i, n in batch.items()]
    fields = [F.lit(None).cast("string").alias(c) for c in ("brewery_type", "city", "state_province", "country", "phone", "website_url", "address_1")]
    history = spark.createDataFrame(rows, "id string, name string, execution_time string").select("*", *fields)
    dimension = Dimension(spark, run_dir(spark, "test"), buckets=4)
    for stamp in listings:
        before = dimension._commits()
        dimension.merge(history.where(F.col("execution_time") == stamp), stamp)
        assert_same(spark_rows(dimension.read()), spark_rows(history_scd2(history.where(F.col("execution_time") <= stamp))))
        after = dimension._commits()
        if stamp == "4":  # nothing changed, so all buckets keep their files
            assert {n: c["path"] for n, c in after.items() if n.startswith("bucket")} == {
                n: c["path"] for n, c in before.items() if n.startswith("bucket")}
    dimension.merge(history.where("execution_time = '4'"), "4")
    again = Dimension(spark, dimension.root)
    assert again._commits() == after and again.buckets == 4
    with pytest.raises(ValueError):
        dimension.merge(history.where("execution_time = '2'"), "2")
