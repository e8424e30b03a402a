import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerscope.functions.hexcodec import data_word_address, topic_address
from ledgerscope.functions.sampling import md5_prefix_number
from ledgerscope.functions.timewin import window_bounds
from ledgerscope.plans.context import job_context
from ledgerscope.plans.settings import AS_OF_CONF, AS_OF_VARIABLE, NOW_CONF, RunSettings, run_settings
from ledgerscope.session import BATCH_CONF


def test_settings_from_session(spark, monkeypatch):
    spark.conf.set(AS_OF_CONF, "2024-01-30")
    spark.conf.set(NOW_CONF, "2024-01-31T06:00:00")
    try:
        s = run_settings(spark)
        assert s.as_of == dt.date(2024, 1, 30)
        assert s.now == dt.datetime(2024, 1, 31, 6, tzinfo=dt.timezone.utc)
    finally:
        spark.conf.unset(AS_OF_CONF)
        spark.conf.unset(NOW_CONF)
    assert run_settings(spark).as_of == dt.date.fromisoformat(os.environ[AS_OF_VARIABLE])
    monkeypatch.delenv(AS_OF_VARIABLE)
    assert abs(run_settings(spark).as_of - dt.datetime.now(dt.timezone.utc).date()) <= dt.timedelta(days=1)
    assert RunSettings.of("2024-01-30").now == dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)


def test_window_has_days_plus_one_dates():
    start, end = window_bounds(dt.date(2024, 1, 30), 7)
    assert (end - start).days == 8 and start.date() == dt.date(2024, 1, 23)


def test_md5_prefix_matches_python(spark):
    import hashlib
    key = "0x" + "ab" * 20
    got = spark.range(1).select(md5_prefix_number(F.lit(key)).alias("h")).first().h
    assert got == int(hashlib.md5(key.encode()).hexdigest()[:8], 16)


def test_word_decoding(spark):
    addr = "0x" + "12" * 20
    word = "0" * 24 + "12" * 20
    row = spark.createDataFrame([(["0x" + "0" * 64, "0x" + word.upper()], "0x" + "f" * 64 + word + word[:63])],
                                "topics array<string>, data string").select(
        topic_address("topics", 1).alias("t1"), topic_address("topics", 2).alias("t2"),
        data_word_address("data", 1).alias("w1"), data_word_address("data", 2).alias("w2"),
        data_word_address("data", -1).alias("wneg")).first()
    assert (row.t1, row.t2, row.w1, row.w2, row.wneg) == (addr, None, addr, None, None)


def test_workers_get_few_rows_at_a_time(spark, sf0001):
    session = spark.newSession()
    for before, after in (("10000", "2000"), ("0", "2000"), ("500", "500")):
        session.conf.set(BATCH_CONF, before)
        job_context(session, sf0001)
        assert session.conf.get(BATCH_CONF) == after
