import random

from crmpages.operators.components import component_roots


def roots(spark, links):
    return {r["node"]: r["root"] for r in component_roots(spark.createDataFrame(links, "a string, b string")).collect()}


def test_long_shuffled_chain_is_one_component(spark):
    names = [f"n{i:04}" for i in range(2000)]
    random.Random(3).shuffle(names)
    got = roots(spark, list(zip(names, names[1:])))
    assert len(got) == 2000 and set(got.values()) == {"n0000"}


def test_several_components_loops_and_repeats(spark):
    links = [("b", "a"), ("a", "b"), ("c", "c"), ("x", "y"), ("z", "y"), (None, "q"), ("e", "d"), ("d", "b")]
    assert roots(spark, links) == {"a": "a", "b": "a", "c": "c", "d": "a", "e": "a", "x": "x", "y": "x", "z": "x"}
    assert roots(spark, [(None, None)]) == {}
