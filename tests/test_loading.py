"""What a publish refuses, and the paths of files read from a folder."""

import os

import pytest
from pyspark.sql import functions as F

from thermolake.plans.warehouse import ReadingsWarehouse


def test_publish_refuses_missing_values(spark, scratch):
    wh = ReadingsWarehouse(spark, os.path.join(scratch, "required"))
    wh.create_table()
    good = spark.sql("SELECT 1L AS id, 'a' AS device_id, TIMESTAMP_NTZ '2025-01-01 00:00:00' AS noted_date, 20.0D AS temp, 'In' AS location")
    for column in ("device_id", "noted_date", "temp"):
        with pytest.raises(Exception, match=f"{column} is required"):
            wh.publish(good.withColumn(column, F.lit(None).cast(good.schema[column].dataType)))
    assert wh.rows().count() == 0
    wh.publish(good)
    assert wh.rows().count() == 1
