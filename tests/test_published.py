"""Answers from published tables, JSON input, profiles and estimates."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from repograph.operators.contributions import user_directory
from repograph.plans import jobs, published, reports
from repograph.sources.archive import flatten_events
from tests.helpers import golden_pushes, rows_of, sends_tables_to_all


def test_answers_from_stored_tables_and_json_files(spark, tmp_path):
    events, raw, out = (str(tmp_path / name) for name in ("events", "raw", "out"))
    golden = golden_pushes(spark)
    golden.write.parquet(events)
    golden.selectExpr("cast(event_id as string) id", "type", "actor", "repo", "created_at").write.json(raw)
    edges = jobs.edge_file_job(spark, events, f"{out}/edge_file")
    from_json = jobs.edge_file_job(spark, raw, f"{out}/edge_file_json", file_format="json")
    assert rows_of(from_json, "src", "dst", "weight") == rows_of(edges, "src", "dst", "weight")
    assert edges.count() == 5
    jobs.collaboration_graph_job(spark, f"{out}/edge_file", out, user_directory(flatten_events(golden)))
    requests = spark.createDataFrame([("u1",), ("u6",), ("u7",), ("nobody",), (None,), ("u1",)], "login string")
    rosters = published.community_rosters(spark, out, requests)
    assert rows_of(rosters, "login", "members") == [("u1", "u1, u2, u3, u4"), ("u6", "u5, u6")]
    asked = requests.distinct().select(F.monotonically_increasing_id().alias("request_id"), "login")
    answers = {r.login: (r.user_id, r.outcome, r.component_id, r.members) for r in published.answer_requests(spark, out, asked).collect()}
    nobody = (None, "unknown", None, None)
    assert answers == {"u1": (1, "community", 1, 4), "u6": (6, "community", 5, 2), "u7": (7, "solo", None, None), "nobody": nobody, None: nobody}
    top = published.top_contributors(spark, out, 3).orderBy("position").collect()
    assert [(r.position, r.login) for r in top] == [(1, "u3"), (2, "u1"), (3, "u2")]


def test_followed_accounts_come_from_the_stored_table(spark, tmp_path):
    lines = lambda rows: spark.createDataFrame([("f", i, line) for i, line in enumerate(rows, 1)], "file_name string, line_no long, line string")
    follows, users = lines(["# follows", "1 3", "2 3", "3 1"]), lines(["id login type", "1 ann User", "3 cem User"])
    ranks = jobs.follower_rank_job(spark, follows, users, str(tmp_path))
    served = published.top_followed(spark, str(tmp_path), 2)
    assert [r.login for r in served.orderBy("position").collect()] == ["cem", "ann"]
    assert rows_of(served, "user_id", "rank") == rows_of(ranks.filter("login is not null"), "user_id", "rank")


def test_estimates_are_close_to_exact_answers(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    flat = flatten_events(spark.read.parquet(f"{folder}/archive_events.parquet"))
    pushers = {r[0]: r[1] for r in reports.contributions(spark, folder).groupBy("repo_name").agg(F.countDistinct("user_id")).collect()}
    guessed = {r[0]: r[1] for r in reports.approx_distinct_pushers(spark, folder).collect()}
    assert guessed == {name: pytest.approx(n, rel=0.05) for name, n in pushers.items()}
    actors = flat.filter("type is not null and user_id is not null").groupBy("type").agg(F.countDistinct("user_id"))
    guessed = {r[0]: r[1] for r in reports.approx_distinct_actors_per_type(spark, folder).collect()}
    assert guessed == {r[0]: pytest.approx(r[1], rel=0.05) for r in actors.collect()}
    degrees = sorted(r.degree for r in reports.collaboration_degrees(spark, folder).collect())
    places = defaultdict(list)
    for place, degree in enumerate(degrees, 1):
        places[degree].append(place)
    quantiles = sorted(tuple(r) for r in reports.approx_degree_quantiles(spark, folder).collect())
    assert [q for q, _ in quantiles] == [0.5, 0.9, 0.99, 0.999]
    for q, degree in quantiles:
        low, high = places[degree][0], places[degree][-1]
        assert low - 0.01 * len(degrees) <= q * len(degrees) <= high + 0.01 * len(degrees)


def test_stored_tables_stay_off_the_driver(spark, tmp_path):
    tables = {"user_directory": ([(1, "a"), (2, "b"), (3, "c")], "user_id long, login string"), "components": ([(1, 1), (2, 1)], "vertex_id long, component_id long")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}")
    answers = published.answer_requests(spark, str(tmp_path), spark.createDataFrame([(7, "b"), (8, "c"), (9, None)], "request_id long, login string"))
    assert not sends_tables_to_all(answers)
    assert rows_of(answers, "request_id", "outcome", "members") == [(7, "community", 2), (8, "solo", None), (9, "unknown", None)]
