"""Classifiers, vectors and tool calls."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest

from tests.llm.conftest import prose
from timecard.llm.near_vectors import near_vectors
from timecard.llm.quality import score_quality
from timecard.llm.tool_calls import canonical_json, conversation_levels, link_tool_calls, schema_errors
from timecard.llm.toxicity import Windows, gradients, initial_weights, score_toxicity, window_scores


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: a third holds invented abuse with changing endings, another third repeats its words."""
    texts = []
    for i in range(360):
        words = prose(i, 50).split()
        if i % 3 == 0:
            words[5 + i % 40] = f"grumbol{'abcdefgh'[i % 8]}"
        if i % 3 == 1:
            words = [w for w in words[:10] for _ in range(5)]
        texts.append((i, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    return docs, docs.selectExpr("doc_id", "int(doc_id % 3 = 0) toxic", "int(doc_id % 3 <> 1) quality")


@pytest.mark.parametrize("score, truth", [(score_toxicity, lambda i: i % 3 == 0), (score_quality, lambda i: i % 3 != 1)])
def test_classifiers_on_held_out_texts(labelled, odd_documents, score, truth):
    rows = [r for r in score(*labelled).collect() if r.held_out]
    assert len(rows) > 40
    assert np.mean([bool(r.predicted) == truth(r.doc_id) for r in rows]) > 0.9
    odd = score(odd_documents, labelled[1]).collect()
    assert len(odd) == 12 and all(0 <= r.score <= 1 for r in odd)
    assert score(odd_documents, labelled[1].limit(0)).count() == 12
    assert score(odd_documents.limit(0), labelled[1]).count() == 0


def test_network_gradients_equal_differences():
    weights = {k: v.astype(np.float64) for k, v in initial_weights(np.random.default_rng(1)).items()}
    windows, chosen, labels = Windows([prose(1, 20), prose(2, 5), ""]), np.arange(3), np.array([1, 0, 1])

    def loss(w):
        logits = window_scores(windows, w).astype(np.float64)
        return np.mean(np.log1p(np.exp(logits)) - labels * logits)

    slopes = gradients(windows, chosen, labels, weights)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        up, down = ({k: v.copy() for k, v in weights.items()} for _ in range(2))
        up[name][at] += 1e-2
        down[name][at] -= 1e-2
        assert slope[at] == pytest.approx((loss(up) - loss(down)) / 2e-2, rel=0.05, abs=1e-4), name


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    vectors = [(centres[i % 30] + rng.standard_normal(16) * 0.07 * (i % 4)).tolist() for i in range(900)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, vectors[0], [1.0, 2.0]]
    rows = list(enumerate(vectors + odd)) + [(None, vectors[1])]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([*vectors, vectors[0]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = np.array([found[i].n_links for i in [*range(900), 905]])
    assert (got <= links).all() and got.sum() >= 0.99 * links.sum()
    assert [found[i].n_links for i in (900, 901, 902, 903, 904, 906, None)] == [0] * 7
    assert found[905].component_id == found[0].component_id == 0 and found[None].kept


def test_tool_calls_are_linked_ordered_and_checked(spark):
    schemas = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer", "minimum": 0}}}}
    # made-up calls: c needs b, b needs a, d and e need each other
    calls = [(1, 3, "a", "add", '{"x": 1, "b": "é"}', []), (1, 1, "b", "add", '{"x": -1}', ["a"]),
             (1, 0, "c", "add", "{", ["b", "gone"]), (1, 5, "d", "add", "{}", ["e"]), (1, 6, "e", None, "{}", ["d"]),
             (None, 1, "a", "add", "{}", None), (2, 0, "a", "add", '{"x": true}', None)]
    results = [(1, 4, "a", "2"), (1, 9, "z", None), (1, 2, "b", None), (1, 2, None, "lost")]
    found = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), schemas).collect()
    own = {r.call_id: r for r in found if r.conv_id == 1}
    assert [k for k, _ in sorted(own.items(), key=lambda x: x[1].position)] == ["a", "b", "c", "d", "e", "z"]
    assert [own[k].level for k in "abcdez"] == [0, 1, 2, None, None, None]
    assert [own[k].status for k in "abcdez"] == ["answered", "answered", *["unanswered"] * 3, "orphan"]
    assert own["a"].message == '{"arguments":{"b":"é","x":1},"id":"a","name":"add","results":["2"]}'
    assert own["a"].errors == [] and own["b"].errors == ["$.x: out of range"] and own["c"].errors == ["$: not JSON"]
    assert own["e"].errors == ["unknown tool "] and len(found) == 7


def test_arguments_that_cannot_be_read_are_errors(spark):
    # made-up arguments: a number beyond all floats, half a character, brackets without end
    odd = {'{"x": 1e999}': "$: not JSON", '{"x": "\\ud800"}': "$: half of a surrogate pair",
           "[" * 200_000 + "]" * 200_000: "$: nested too deeply"}
    calls = [(1, n, str(n), "add", text, []) for n, text in enumerate(odd)]
    found = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>"),
        spark.createDataFrame([], "conv_id long, turn long, call_id string, content string"), {"add": {}}).collect()
    assert [r.errors for r in sorted(found, key=lambda r: r.turn)] == [[error] for error in odd.values()]
    assert [json.loads(r.message)["arguments"] for r in sorted(found, key=lambda r: r.turn)] == list(odd)


def test_levels_of_long_chains_and_random_needs():
    assert max(conversation_levels({str(n): {str(n - 1)} for n in range(50_000)}).values()) == 49_999
    rng = random.Random(5)
    needs = {str(n): {str(rng.randrange(40)) for _ in range(rng.randrange(3))} for n in range(30)}
    levels = conversation_levels(needs)
    for call, own in needs.items():
        known = own & needs.keys()
        assert levels.get(call) == (max((levels[k] + 1 for k in known), default=0) if known <= levels.keys() else None)


def test_canonical_json_and_schemas():
    value = json.loads('{"b": [1, {"z": null, "a": 1.5}], "a": "x"}')
    assert canonical_json(value) == '{"a":"x","b":[1,{"a":1.5,"z":null}]}'
    schema = {"type": "object", "additionalProperties": False, "properties": {"a": {"enum": ["y"]}, "b": {
        "type": "array", "items": {"type": "integer"}}}}
    assert schema_errors(value, schema) == ["$.a: not an allowed value", "$.b[1]: not of type integer"]
