from tallyfit.session import build_session, fresh_dir, shared_dir


def test_build_session_applies_sql_settings(spark):
    session = build_session()
    assert session.conf.get("spark.sql.adaptive.enabled") == "true"
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"


def test_fresh_dirs_are_new_and_under_the_shared_folder(spark):
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b
    assert a.startswith(shared_dir(spark) + "/tallyfit/job/")
