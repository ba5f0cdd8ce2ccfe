import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession

from tripgraph.operators import pagerank as pagerank_module
from tripgraph.operators.pagerank import PageRankConvergenceError, VectorError, pagerank

# The small graph of the design notes: vertex 1 has a self-loop, 4 is isolated,
# 5 is undeclared and dangling.
EDGES = [(1, 1, 1), (1, 2, 3), (1, 3, 1), (2, 3, 2), (3, 1, 1), (3, 5, 4)]
EXPECTED = {
    "default": (15, [0.278653463, 0.155999360, 0.288598236, 0.077047419, 0.199701522]),
    "weighted": (15, [0.169380504, 0.180114117, 0.275622202, 0.093730022, 0.281153155]),
    "personalized": (13, [0.396170512, 0.112248362, 0.207658976, 0.097833618, 0.186088532]),
    "dangling": (37, [0.229332920, 0.260180200, 0.316131830, 0.030000000, 0.164355049]),
    "start": (17, [0.278653341, 0.155999007, 0.288598791, 0.077047264, 0.199701598]),
    "undirected": (23, [0.303429974, 0.212933042, 0.320531267, 0.036144578, 0.126961139]),
}


@pytest.fixture(scope="module")
def graph(spark):
    v = spark.createDataFrame([(i,) for i in [1, 2, 3, 4]], "id long")
    e = spark.createDataFrame(EDGES, "src long, dst long, weight long")
    return v, e


def vector(spark, values):
    return spark.createDataFrame([(i, float(x)) for i, x in zip([1, 2, 3, 4, 5], values)], "id long, value double")


def ranks_of(result):
    return [r["rank"] for r in sorted(result.ranks.collect(), key=lambda r: r["id"])]


@pytest.mark.parametrize("case", sorted(EXPECTED))
def test_worked_example_cases(spark, graph, case):
    v, e = graph
    options = {
        "default": {},
        "weighted": {"weight_col": "weight"},
        "personalized": {"personalization": vector(spark, [2, 0, 0, 1, 1])},
        "dangling": {"dangling": vector(spark, [0, 1, 0, 0, 0])},
        "start": {"start": vector(spark, [1, 0, 0, 0, 0])},
        "undirected": {"directed": False},
    }[case]
    result = pagerank(v, e, **options)
    steps, expected = EXPECTED[case]
    assert ranks_of(result) == pytest.approx(expected, abs=1e-9)
    assert result.convergence.first()["steps"] == steps
    assert sum(ranks_of(result)) == pytest.approx(1.0, abs=1e-12)


def test_one_step(spark, graph):
    result = pagerank(*graph, max_iter=1, on_failure="report")
    assert ranks_of(result) == pytest.approx([0.239666667, 0.154666667, 0.324666667, 0.098, 0.183], abs=1e-9)
    assert result.convergence.first()["converged"] is False


def test_errors(spark, graph):
    v, e = graph
    with pytest.raises(PageRankConvergenceError):
        pagerank(v, e, max_iter=2)
    partial = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, 1.0), (4, 1.0)], "id long, value double")
    with pytest.raises(VectorError, match=r"\b5\b"):
        pagerank(v, e, personalization=partial)
    single = spark.createDataFrame([(1, 1.0)], "id long, value double")
    many = spark.createDataFrame([("a", i) for i in range(1, 41)], "g string, id long")
    with pytest.raises(VectorError, match=r"39 missing: 2 in .*, \.\.\.") as caught:
        pagerank(many, e.selectExpr("'a' AS g", "src", "dst"), ["g"], personalization=single)
    assert sorted(caught.value.missing.collect()) == [("a", i) for i in range(2, 41)]
    with pytest.raises(VectorError, match="dangling"):
        pagerank(v, e, dangling=partial)
    with pytest.raises(VectorError, match="negative"):
        pagerank(v, e, start=vector(spark, [1, -1, 0, 0, 0]))
    with pytest.raises(VectorError, match="zero"):
        pagerank(v, e, personalization=vector(spark, [0, 0, 0, 0, 0]))


def test_empty_and_edgeless_graphs(spark):
    none_v = spark.createDataFrame([], "id long")
    none_e = spark.createDataFrame([], "src long, dst long")
    assert pagerank(none_v, none_e).ranks.count() == 0
    v = spark.createDataFrame([(i,) for i in range(1, 5)], "id long")
    got = ranks_of(pagerank(v, none_e))
    assert got == pytest.approx([0.25] * 4)


def test_grouped_run_equals_separate_runs(spark, graph):
    v, e = graph
    gv = v.selectExpr("'a' AS g", "id").unionByName(v.selectExpr("'b' AS g", "id"))
    ge = e.selectExpr("'a' AS g", "src", "dst", "weight").unionByName(
        e.where("src != 3").selectExpr("'b' AS g", "src", "dst", "weight")
    )
    grouped = {(r["g"], r["id"]): r["rank"] for r in pagerank(gv, ge, ["g"]).ranks.collect()}
    alone_a = {r["id"]: r["rank"] for r in pagerank(v, e).ranks.collect()}
    alone_b = {r["id"]: r["rank"] for r in pagerank(v, e.where("src != 3")).ranks.collect()}
    assert {k[1]: x for k, x in grouped.items() if k[0] == "a"} == pytest.approx(alone_a, abs=1e-15)
    assert {k[1]: x for k, x in grouped.items() if k[0] == "b"} == pytest.approx(alone_b, abs=1e-15)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=2, max_value=50))
def test_scaling_weights_changes_nothing(spark, graph, factor):
    v, e = graph
    base = ranks_of(pagerank(v, e, weight_col="weight"))
    scaled = ranks_of(pagerank(v, e.selectExpr("src", "dst", f"weight * {factor} AS weight"), weight_col="weight"))
    assert scaled == pytest.approx(base, abs=1e-12)


def test_settings_of_the_callers_session_stay(spark, graph, monkeypatch):
    names = ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name) for name in names}
    during = []
    cut = pagerank_module.cut_lineage
    monkeypatch.setattr(
        pagerank_module, "cut_lineage", lambda df: during.append({n: spark.conf.get(n) for n in names}) or cut(df)
    )
    result = pagerank(*graph)
    assert during and all(seen == before for seen in during)
    assert result.ranks.sparkSession is spark and SparkSession.getActiveSession().conf.get(names[0]) == before[names[0]]


def test_figures_of_many_graphs_are_grouped(spark, graph, monkeypatch):
    monkeypatch.setattr(pagerank_module, "MAX_OBSERVED_GRAPHS", 0)
    result = pagerank(*graph)
    steps, ranks = EXPECTED["default"]
    assert result.convergence.first()["steps"] == steps
    assert ranks_of(result) == pytest.approx(ranks, abs=1e-8)
