import tempfile

from crmpages.__main__ import job_names, main


def test_lists_jobs(capsys):
    main(["--list"])
    out = capsys.readouterr().out.split()
    assert "contact_activity_report" in out and out == job_names()


def test_runs_a_job_into_a_new_folder(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/labels"
    main(["activity_code_labels", sf001, "--out", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/crm_activities.parquet").dropDuplicates(
        ["activity_id"]).count()
