"""Tool calls made up for the test: linked, circular, invalid, without result, without call."""

from leadscope.llm.tool_calls import canonical, link_calls, problems

SCHEMAS = {"search": {"type": "object", "required": ["query"], "additionalProperties": False, "properties": {"query": {"type": "string"}, "limit": {"type": "integer", "maximum": 9}}}}


def test_calls_are_linked_and_ordered(spark):
    result = lambda i: f'{{"query": {{"$result": "{i}"}}}}'
    calls = spark.createDataFrame([
        (1, 5, "a", "search", '{"limit": 3, "query": "é"}'), (1, 1, "b", "search", result("a")), (1, 2, "c", "search", result("b")), (1, 2, "c", "search", result("b")),
        (1, 3, "x", "search", result("y")), (1, 4, "y", "search", result("x")), (1, 6, "bad", "search", '{"limit": 10}'), (1, 7, "text", "search", "{"), (2, 1, "a", "other", "{}"),
        (3, 1, "a", "search", '{"query": ""}'), (None, 1, "a", "search", "{}"), (1, 1, None, None, None), (4, None, "a", None, None)],
        "conv_id long, turn int, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 8, i, f"of {i}") for i in ("a", "b", "c", "x", "y", "bad", "text")] + [(2, 2, "lost", None)], "conv_id long, turn int, call_id string, content string")
    found = {(r.conv_id, r.call_id): r for r in link_calls(calls, results, SCHEMAS).collect()}
    assert {k: (r.level, r.status) for k, r in found.items()} == {
        (1, "a"): (0, "linked"), (1, "b"): (1, "linked"), (1, "c"): (2, "linked"), (1, "x"): (None, "circular"), (1, "y"): (None, "circular"), (1, "bad"): (0, "invalid"),
        (1, "text"): (0, "invalid"), (2, "a"): (0, "invalid"), (2, "lost"): (None, "no_call"), (3, "a"): (0, "no_result"), (4, "a"): (0, "invalid")}
    assert found[1, "a"].message == '{"arguments":{"limit":3,"query":"é"},"id":"a","name":"search","result":"of a"}'
    assert link_calls(calls.limit(0), results.limit(0), SCHEMAS).count() == 0


def test_long_chains_are_ordered(spark):
    """50 calls that each need the one before, one that needs two of them, one that needs that one, and a circle with a tail."""
    needs = {"c0": []} | {f"c{i}": [f"c{i - 1}"] for i in range(1, 50)} | {"two": ["c9", "c49"], "after": ["two"], "both": ["after", "c0"], "x": ["z"], "y": ["x"], "z": ["y"], "tail": ["x"], "mixed": ["c1", "x"], "lost": ["none"]}
    calls = spark.createDataFrame([(1, i, name, "search", canonical({"query": [{"$result": x} for x in ids]})) for i, (name, ids) in enumerate(needs.items())], "conv_id long, turn int, call_id string, name string, arguments string")
    results = spark.createDataFrame([], "conv_id long, turn int, call_id string, content string")
    expected = {f"c{i}": i for i in range(50)} | {"two": 50, "after": 51, "both": 52} | dict.fromkeys(["x", "y", "z", "tail", "mixed", "lost"])
    assert {r.call_id: r.level for r in link_calls(calls, results, SCHEMAS).collect()} == expected


def test_schema_problems():
    assert list(problems({"limit": 10, "more": 1}, SCHEMAS["search"])) == ["$.query: missing", "$.limit: above 9", "$.more: unknown"]
    assert list(problems([1, "a", True], {"type": "array", "items": {"type": "integer"}})) == ["$[1]: not of type integer", "$[2]: not of type integer"]
    assert canonical({"b": 1, "a": [1.5, None]}) == '{"a":[1.5,null],"b":1}'
