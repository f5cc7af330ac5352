"""Linking of tool calls in chats that are made up for the tests."""

from __future__ import annotations

import json

from pharmgraph.llm.tool_calls import link_tool_calls

MESSAGES = "conv_id long, turn int, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string, step int"
PARAMETERS = [("find", "q", "STRING", True), ("find", "n", "BIGINT", False), ("find", "share", "DOUBLE", False), ("find", "o", "OBJECT", False)]


def _linked(spark, messages):
    tools = spark.createDataFrame(PARAMETERS, "tool string, parameter string, type string, required boolean")
    rows = link_tool_calls(spark.createDataFrame(messages, MESSAGES), tools).collect()
    return {(r.conv_id, r.call_id): r for r in rows}, len(rows)


def _call(turn, *calls, conv=1):
    return (conv, turn, None, list(calls), None, 0)


def _result(turn, call, text="ok", conv=1):
    return (conv, turn, text, None, call, 0)


def test_calls_results_order_and_problems(spark):
    got, n = _linked(spark, [
        _call(1, ("c", "find", '{"q": "$b"}'), ("b", "find", '{"q":"$a", "n":2}'), ("a", "find", ' {"q":"é", "o":{"z":1,"b":[1, 2]}, "n":1}')),
        _result(2, "a", 'say "hi"'), _result(2, "b"), _result(3, "c"), _result(4, "a", "again"),
        _call(5, ("d", "find", '{"n":"x","extra":null,"share":1}'), ("e", "lost", "{}"), ("f", "find", '{"q":')),
        _call(6, ("g", "find", '{"q":"$h"}'), ("h", "find", '{"q":"$g"}'), ("i", "find", '{"q":"$nowhere"}'), (None, "find", "{}")),
        _result(7, "z"), _call(1, ("a", "find", "[1]"), conv=2), _call(1, ("k", None, None), conv=2),
        _call(9, ("a", "find", "{}")), (None, 1, None, [("a", "find", "{}")], None, 0),
    ])
    assert n == len(got) == 12
    assert {k[1]: r.step for k, r in got.items() if k[0] == 1} == {
        "a": 0, "b": 1, "c": 2, "d": 0, "e": 0, "f": 0, "g": None, "h": None, "i": 0, "z": None,
    }
    problems = {k: r.problems for k, r in got.items()}
    assert problems[1, "a"] == problems[1, "b"] == problems[1, "c"] == []
    assert problems[1, "d"] == ["missing: q", "no result", "unknown: extra", "wrong type: n"]
    assert problems[1, "e"] == ["no result", "unknown tool"]
    assert problems[1, "f"] == ["bad arguments", "no result"]
    assert problems[1, "g"] == ["circular", "no result"]
    assert problems[1, "z"] == ["no call"]
    assert problems[2, "a"] == ["bad arguments", "no result"]
    assert got[1, "a"].json == '{"arguments":{"n":1,"o":{"b":[1,2],"z":1},"q":"é"},"id":"a","name":"find","result":"say \\"hi\\""}'
    assert all(list(json.loads(r.json)) == sorted(json.loads(r.json)) for r in got.values())


def test_no_messages(spark):
    assert _linked(spark, [])[1] == 0
