"""The command-line runner lists and runs jobs."""

from __future__ import annotations

from piiveil.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "masking_batch_dry_run" in names and "run_plan" not in names
    assert set(names) == set(available_jobs())
