from tripgraph.__main__ import job_names, main


def test_every_job_is_reachable_from_the_command_line():
    names = job_names()
    assert "zone_ranks_by_band" in names and "incremental_ingest" in names
    assert len(names) >= 60


def test_cli_runs_a_job(spark, sf0001, capsys):
    main(["vertex_range", sf0001, "--show", "3"])
    lines = [line.replace(" ", "") for line in capsys.readouterr().out.splitlines()]
    assert "|id|" in lines
    assert len([line for line in lines if line.startswith("|") and line != "|id|"]) == 3
