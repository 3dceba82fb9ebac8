"""Tool calls of small made-up conversations."""

import json

from piiveil.llm.tool_calls import link_tool_calls

MESSAGES = ("conv_id long, turn long, text string, "
            "calls array<struct<id:string,name:string,arguments:string,after:string>>, result_of string, step int")
TOOLS = "name string, argument string, type string, required boolean"
SCHEMAS = [("find", "query", "string", True), ("find", "limit", "integer", False), ("find", "where", "object", False),
           ("now", None, None, None), ("rate", "value", "number", True)]


def link(spark, messages):
    table = spark.createDataFrame([(*m, 0) for m in messages], MESSAGES)
    return link_tool_calls(table, spark.createDataFrame(SCHEMAS, TOOLS)).collect()


def test_links_order_checks_and_json(spark):
    rows = link(spark, [
        (1, 0, "hello", None, None),
        (1, 1, "", [("a", "find", '{"query": "x", "where": {"z": 1, "b": [2, {"d": null, "c": "é"}]}}', None),
                    ("b", "now", "{}", None)], None),
        (1, 2, "found", None, "a"),
        (1, 3, "", [("c", "rate", '{"value": 1.5}', "a"), ("d", "rate", '{"value": "high", "more": 1}', "c")], None),
        (1, 4, "ten", None, "b"), (1, 5, "again", None, "b"), (1, 6, "lost", None, "zz"),
        (2, 0, "", [("a", "find", "[1]", None), ("a", "find", '{"limit": 2}', None), (None, "find", '{"query":"q"}', None)], None),
        (2, 1, "", [("x", "none", "{}", "y"), ("y", "now", "{}", "x"), ("w", "now", "{}", "gone")], None),
        (None, 0, "", [("a", "now", "{}", None)], None)])
    found = {}
    for r in rows:
        found.setdefault((r.conv_id, r.call_id), []).append(r)
    one = lambda *key: found[key][0]
    assert (one(1, "a").step, one(1, "b").step, one(1, "c").step, one(1, "d").step) == (0, 1, 2, 3)
    assert one(1, "a").result_turn == 2 and one(1, "a").errors == [] and one(1, "c").errors == []
    assert one(1, "a").json == ('{"arguments":{"query":"x","where":{"b":[2,{"c":"é","d":null}],"z":1}},'
                                '"id":"a","name":"find","result":"found"}')
    assert one(1, "d").errors == ["unknown more", "wrong type value"]
    assert sorted((r.result_turn, r.errors) for r in found[1, "b"]) == [(4, []), (5, ["repeated result"])]
    assert one(1, "zz").errors == ["answers no call"]
    assert sorted(r.errors for r in found[2, "a"]) == [["arguments are not a JSON object"], ["repeated call id", "missing query"]]
    assert one(2, None).errors == ["call without an id"]
    assert one(2, "x").errors == ["builds on itself", "unknown tool"] and one(2, "x").step is None
    assert one(2, "w").errors == ["builds on an unknown call"]
    assert all(json.loads(r.json) for r in rows) and len(rows) == 12


def test_long_rows_of_calls_are_ordered(spark):
    messages = [(7, t, "", [(f"c{t}", "now", "{}", f"c{t - 1}" if t else None)], None) for t in range(70)]
    assert {r.call_id: r.step for r in link(spark, messages)} == {f"c{t}": t for t in range(70)}


def test_empty_table(spark):
    assert link(spark, []) == []
