"""Linking, ordering and checking tool calls; the conversations are made up for the test."""

import json

from trackweave.llm.tool_calls import format_tool_calls


def test_calls_are_linked_ordered_checked_and_canonical(spark):
    calls = [(1, "a", 1, "add", '{ "y" : 2, "x": {"b":1, "a":[1,2]} }'), (1, "b", 3, "add", '{"x": {"$result": "a"}, "y": 1}'),
             (1, "c", 5, "add", '{"x": {"$result": "b"}, "y": {"$result":"a"}}'), (1, "d", 7, "add", '{"x": {"$result": "e"}, "y": 1}'),
             (1, "e", 8, "add", '{"x": {"$result": "d"}, "y": 1}'), (2, "a", 1, "add", '{"y": "two", "z": 1}'), (2, "b", 2, "add", "[1"),
             (2, "f", 2, "add", None), (1, "a", 1, "add", '{ "y" : 2, "x": {"b":1, "a":[1,2]} }'), (None, "a", 1, "add", "{}")]
    results = [(1, i, 9, f"r{i}") for i in "abde"] + [(3, "a", 1, "lost"), (2, "a", 2, None)]
    parameters = spark.createDataFrame([("add", "x", "object", True), ("add", "y", "number", True)], "tool string, parameter string, type string, required boolean")
    frame = spark.createDataFrame(calls, "conv_id long, call_id string, turn long, tool string, arguments string")
    answers = spark.createDataFrame(results, "conv_id long, call_id string, turn long, text string")
    found = {(r.conv_id, r.call_id): r for r in format_tool_calls(frame, answers, parameters).collect()}
    assert {key: (r.status, r.level) for key, r in found.items()} == {
        (1, "a"): ("ok", 0), (1, "b"): ("ok", 1), (1, "c"): ("unanswered", 2), (1, "d"): ("blocked", None), (1, "e"): ("blocked", None),
        (2, "a"): ("invalid", 0), (2, "b"): ("invalid", 0), (2, "f"): ("invalid", 0), (3, "a"): ("orphan", None)}
    assert found[2, "a"].errors == ["missing parameter x", "unknown parameter z", "y is not of type number"]
    assert found[2, "b"].errors == found[2, "f"].errors == ["arguments are not a JSON object"]
    assert found[1, "a"].message == '{"arguments":{"x":{"a":[1,2],"b":1},"y":2},"id":"a","result":"ra","tool":"add"}'
    assert all(json.loads(r.message) for r in found.values())
    assert format_tool_calls(frame.where("false"), answers.where("false"), parameters).count() == 0
