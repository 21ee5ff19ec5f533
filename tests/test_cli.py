"""The command line lists and runs jobs."""

from changeflow.__main__ import available_jobs, main


def test_list_names_the_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.split()
    assert "replicate_shipments" in out and "consumer_lag" in out and out == sorted(available_jobs())


def test_runs_a_job(spark, sf0001, capsys):
    assert main(["active_topics", sf0001]) == 0
    assert int(capsys.readouterr().out.strip().splitlines()[-1]) > 0
