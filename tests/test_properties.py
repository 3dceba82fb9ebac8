"""Properties of masking against a brute-force model, an independent
UPDATE ... FROM in DuckDB, and independence from partitioning."""

from __future__ import annotations

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from piiveil.plans.engine import dry_run_report, mask_update, rule_counts, stage
from piiveil.plans.rules import Join, Rule

rows_st = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 6)),        # key, NULLs and repeats
              st.one_of(st.none(), st.integers(-3, 3)),       # value
              st.one_of(st.none(), st.sampled_from(["a", "b", "A", "a "]))),
    min_size=0, max_size=25)


def brute_force(rows, threshold):
    staged_keys = {k for k, v, _ in rows if v is not None and v > threshold}
    n_staged = sum(1 for _, v, _ in rows if v is not None and v > threshold)
    n_null = sum(1 for k, v, _ in rows if v is not None and v > threshold and k is None)
    keys = {k for k in staged_keys if k is not None}
    out = [(k, v, "REDACTED" if k in keys else t) for k, v, t in rows]
    return out, n_staged, sum(1 for k, _, _ in rows if k in keys), n_null


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_st, threshold=st.integers(-3, 3), parts=st.integers(1, 5))
def test_mask_matches_brute_force(spark, rows, threshold, parts):
    df = spark.createDataFrame(rows, "k int, v int, t string").repartition(parts)
    rule = Rule("p", 1, "t", "x", "s", ("x.k", "x.v"), (f"x.v > {threshold}",),
                ("t = 'REDACTED'",), (("k", "k"),))
    tables = {"t": df}
    out = mask_update(df, stage(tables, rule), rule)
    want, n_staged, n_aff, n_null = brute_force(rows, threshold)
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(want, key=repr)
    assert out.schema == df.schema
    r = rule_counts(tables, rule).first()
    assert (r.n_staged, r.n_affected, r.n_null_key) == (n_staged, n_aff, n_null)
    dry = dry_run_report(spark, tables, [rule]).collect()
    assert len(dry) == (1 if n_staged else 0)


def test_matches_duckdb_update_from(spark):
    # Made-up contacts and requests for the test.
    contacts = [(1, "ann@example.com", "x"), (2, "bo@example.org", "y"), (2, "BO@example.org", "z"),
                (None, "cy@example.org", "w"), (5, None, "v")]
    requests = [("ANN@example.com ", "open"), ("bo@example.org", "open"),
                ("cy@example.org", "open"), ("dy@example.org", "done")]
    c = spark.createDataFrame(contacts, "id int, email string, note string")
    r = spark.createDataFrame(requests, "subject string, status string")
    rule = Rule("p", 1, "c", "c", "s", ("c.id",), ("r.status = 'open'",),
                ("email = NULL", "note = concat('masked ', tbl.note)"), (("id", "id"),),
                (Join("r", "r", ("lower(trim(c.email)) = lower(trim(r.subject))",)),))
    got = sorted(map(tuple, mask_update(c, stage({"c": c, "r": r}, rule), rule).collect()),
                 key=repr)
    con = duckdb.connect()
    con.execute("CREATE TABLE c (id INTEGER, email VARCHAR, note VARCHAR)")
    con.executemany("INSERT INTO c VALUES (?, ?, ?)", contacts)
    con.execute("CREATE TABLE r (subject VARCHAR, status VARCHAR)")
    con.executemany("INSERT INTO r VALUES (?, ?)", requests)
    con.execute("""CREATE TABLE stg AS SELECT c.id FROM c JOIN r
                   ON lower(trim(c.email)) = lower(trim(r.subject)) WHERE r.status = 'open'""")
    con.execute("""UPDATE c SET email = NULL, note = 'masked ' || c.note
                   FROM (SELECT DISTINCT id FROM stg) s WHERE c.id = s.id""")
    want = sorted(con.execute("SELECT * FROM c").fetchall(), key=repr)
    assert got == want
