"""Readers and sinks: delivered CSV, validated CSV folders."""

import datetime as dt
import os

from pyspark.sql import functions as F

from clickprep.plans import jobs
from clickprep.schemas import USER_SCHEMA
from clickprep.session import new_run_dir
from clickprep.sources import raw

from .conftest import data_dir


def test_delivered_csv_with_quotes_and_reordered_columns(spark):
    folder = new_run_dir(spark, "csv_source")
    os.makedirs(folder)
    # Made-up delivery file: columns out of order, a quoted brand with a doubled quote.
    lines = [
        "price,event_time,event_type,product_id,brand,category_id,category_code,user_id,user_session",
        '12.50,2024-01-01 10:00:00 UTC,page_view,prod_1,"acme ""pro""",c1,a.b, 42 ,s1',
        "abc,2024-01-01T12:00:00+02:00,click,prod_2,NA,c2,,guest,s2",
        "0,junk,purchase,prod_3,b,c3,x.y,7, ",
    ]
    with open(os.path.join(folder, "delivery.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    parsed = raw.parse_raw_events(raw.read_events_csv(spark, folder)).orderBy("product_id").collect()
    assert parsed[0].brand == 'acme "pro"' and parsed[0].price == 12.5 and parsed[0].user_id == 42
    assert parsed[0].event_time == dt.datetime(2024, 1, 1, 10)
    assert parsed[1].brand is None and parsed[1].price is None and parsed[1].user_id is None
    assert parsed[1].event_time == dt.datetime(2024, 1, 1, 10) and parsed[1].category_code is None
    assert parsed[2].event_time is None and parsed[2].price == 0.0 and parsed[2].user_session == " "


def test_validated_csv_folders_read_back(spark):
    out = data_dir("sf0.001")
    run = new_run_dir(spark, "validated_csv_test")
    from clickprep.plans import pipelines

    users = jobs._latest_users(spark, out)
    pipelines.run_validation(jobs._lake_events(spark, out), users, jobs.AS_OF, run)
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{run}/users")
    assert back.count() == jobs.clean_users(spark, out).count()
    parsed = back.select(F.from_json("address", USER_SCHEMA["address"].dataType).alias("a"))
    assert parsed.filter(F.col("a").isNotNull()).count() == back.filter(F.col("address").isNotNull()).count()
    ev = spark.read.option("header", True).csv(f"{run}/events")
    assert ev.count() == jobs.clean_events(spark, out).count()
