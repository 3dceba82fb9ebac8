"""Streams: a stop and restart neither loses nor repeats output, and results
equal the batch jobs over the same rows."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest

from piiveil.jobs import masking
from piiveil.streaming import jobs as streams

OTHER_TABLES = ["properties", "property_contacts", "guest_reviews", "payout_accounts",
                "login_events", "erasure_requests", "column_inventory", "review_answers",
                "masking_rules"]


def split_table(src_root, dst_root, name, parts, reverse=False):
    """Write ``name`` as ``parts`` files in stored order (oldest first)."""
    tbl = pq.read_table(f"{src_root}/{name}.parquet")
    folder = os.path.join(dst_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-tbl.num_rows // parts)
    chunks = [tbl.slice(i * step, step) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    paths = []
    base = time.time() - 1000
    for i, c in enumerate(chunks):
        p = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(c, p)
        os.utime(p, (base + i, base + i))
        paths.append(p)
    return paths


def make_root(tmp_path, sf001, streamed, parts=4, reverse=False):
    root = tmp_path / "db"
    root.mkdir()
    for t in OTHER_TABLES:
        if t != streamed:
            os.symlink(f"{sf001}/{t}.parquet", root / f"{t}.parquet")
    paths = split_table(sf001, str(root), streamed, parts, reverse)
    return str(root), paths


def hide_later(paths, keep):
    """Move the files after the first ``keep`` out of the table folder, as if
    they had not arrived yet."""
    hidden = []
    for p in paths[keep:]:
        away = os.path.join(os.path.dirname(os.path.dirname(p)), "not-yet-" + os.path.basename(p))
        os.rename(p, away)
        hidden.append((p, away))
    return hidden


def show(hidden):
    for p, away in hidden:
        os.rename(away, p)
        os.utime(p)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("job, batch", [
    (streams.login_after_erasure_stream_alerts, None),
    (streams.login_events_stream_redact, None),
])
def test_login_streams_restart(spark, sf001, tmp_path, job, batch):
    root, paths = make_root(tmp_path, sf001, "login_events")
    out = str(tmp_path / "out")
    hidden = hide_later(paths, 2)
    job(spark, root, out_dir=out, max_files=1)
    show(hidden)
    restarted = rows(job(spark, root, out_dir=out, max_files=1))
    once = rows(job(spark, root, out_dir=str(tmp_path / "once")))
    assert restarted == once
    if batch is not None:
        assert restarted == rows(batch(spark, sf001))


def test_alerts_equal_distinct_batch_pairs(spark, sf001, tmp_path):
    from piiveil.jobs import erasure
    got = rows(streams.login_after_erasure_stream_alerts(spark, sf001,
                                                         out_dir=str(tmp_path / "a")))
    want = rows(erasure.erasure_logins_after_request(spark, sf001).distinct())
    assert got == want


def test_review_monitor_restart_equals_batch(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from piiveil.functions.pii import EMAIL_PATTERN, PHONE_PATTERN
    from piiveil.sources.database import read_table
    root, paths = make_root(tmp_path, sf001, "guest_reviews", parts=3)
    out = str(tmp_path / "out")
    hidden = hide_later(paths, 1)
    streams.review_pii_stream_monitor(spark, root, out_dir=out, max_files=1)
    show(hidden)
    got = rows(streams.review_pii_stream_monitor(spark, root, out_dir=out, max_files=1))
    gr = read_table(spark, sf001, "guest_reviews")
    text = F.coalesce("review_text", F.lit(""))
    want = rows(gr.groupBy(F.to_date("submitted_at").alias("day"), "language").agg(
        F.count("*"), F.count_if(text.rlike(EMAIL_PATTERN)), F.count_if(text.rlike(PHONE_PATTERN))))
    assert got == want


@pytest.mark.parametrize("reverse", [False, True])
def test_contacts_mask_any_order_equals_plan(spark, sf001, tmp_path, reverse):
    root, paths = make_root(tmp_path, sf001, "erasure_requests", parts=4, reverse=reverse)
    out = str(tmp_path / "out")
    hidden = hide_later(paths, 2)
    streams.erasure_stream_contacts_mask(spark, root, out_dir=out, max_files=1)
    show(hidden)
    got = rows(streams.erasure_stream_contacts_mask(spark, root, out_dir=out, max_files=1))
    assert got == rows(masking.masking_plan_contacts(spark, sf001))
