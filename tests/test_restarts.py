"""Jobs that stop in the middle of a write, and are started again."""

import os

import pytest
from piiveil.streaming import jobs as streams


class Stopped(Exception):
    pass


def rows(df):
    return sorted(map(str, df.collect()))


def restart(monkeypatch):
    monkeypatch.undo()


def test_stream_restarts_between_the_commits_of_sink_and_stream(spark, sf001, tmp_path):
    out = tmp_path / "out"
    wanted = rows(streams.review_pii_stream_monitor(spark, sf001, out_dir=str(out)))
    for name in os.listdir(out / "checkpoint" / "commits"):
        os.remove(out / "checkpoint" / "commits" / name)
    assert rows(streams.review_pii_stream_monitor(spark, sf001, out_dir=str(out))) == wanted
