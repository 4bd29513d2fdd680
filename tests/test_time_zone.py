"""Results do not depend on the session time zone: every day and hour is UTC."""

import pytest

from frames import data_dir, spark_rows
from tidelog import jobs

ZONE_SENSITIVE = [
    jobs.event_date_from_epoch,
    jobs.late_arrival_profile,
    jobs.reconcile_all_days,
    jobs.hourly_world_activity,
    jobs.feed_message_mix,
    jobs.log_lineage_columns,
    jobs.feed_health_table,
    jobs.feed_batch_calendar,
]


@pytest.mark.parametrize("job", ZONE_SENSITIVE, ids=lambda j: j.__name__)
def test_same_rows_in_any_session_zone(spark, job):
    folder = data_dir("sf0.001")
    in_utc = spark_rows(job(spark, folder))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        elsewhere = spark_rows(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == in_utc
