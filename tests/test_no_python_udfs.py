"""The warehouse jobs run only Spark's own expressions, without Python UDFs."""

import pathlib
import re

import dimforge


def test_no_python_udf_in_warehouse_jobs():
    root = pathlib.Path(dimforge.__file__).parent
    pattern = re.compile(r"\b(udf|pandas_udf|mapInPandas|applyInPandas|mapPartitions|\.rdd\b)")
    hits = [f"{p}:{i}" for part in ("functions", "operators", "plans", "sources", "streaming")
            for p in (root / part).rglob("*.py") for i, line in enumerate(p.read_text().splitlines(), 1)
            if pattern.search(line)]
    assert hits == []


def test_plans_have_no_python_evaluation(spark, data_root):
    from dimforge.plans import graph, players, web
    d = f"{data_root}/sf0.001"
    for df in (players.player_scoring_tiers(spark, d), web.user_activity_flags(spark, d),
               graph.player_player_edges(spark, d)):
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan
