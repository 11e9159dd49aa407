"""Inputs that are not what they seem.  All texts, ids and pages here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from leaguestat.functions import json as J
from leaguestat.functions.graph import connected_components
from leaguestat.operators import absence, ingest, participation, scoring
from leaguestat.plans import columns as column_jobs
from leaguestat.plans import participation as participation_jobs
from leaguestat.sources.tables import SCHEMAS

NOT_ONE_VALUE = ["[] x", "[1] [2]", "[1],[2]", "['1']", "[1,]", "", '[1],"end"] ["z"', None]


def test_only_one_whole_json_value_parses(spark):
    texts = spark.createDataFrame([(t,) for t in NOT_ONE_VALUE], "t string")
    assert texts.filter(J.whole_value(F.col("t")).isNotNull()).count() == 0
    good = spark.createDataFrame([("[]",), (' {"A": "1"} ',), ('["a", 1]',), ("7",)], "t string")
    assert good.filter(J.whole_value(F.col("t")).isNotNull()).count() == 4


def test_packet_numbers_keep_their_digits(spark):
    long = "12345678901234567890123456789012345678901234567"
    rows = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), f'[7, 1e3, {long}, " 8"]'),
                                  (2, dt.datetime(2025, 1, 1), '["1"] x')],
                                 "request_id long, requested_at timestamp, body string")
    items, rejects = participation.parse_packet_requests(rows)
    assert [r.packet for r in items.orderBy("request_pos").collect()] == ["7", "1000", long, " 8"]
    assert [r.request_id for r in rejects.collect()] == [2]


def test_game_ids_of_any_submission_id_are_new(spark):
    forms = spark.createDataFrame([(k, dt.date(2025, 1, 2)) for k in (-2, -1, 0, 1, 2)], "submission_id long, submitted_on date")
    entries = forms.select("*", F.lit(1).alias("team_id"), F.lit("A").alias("team_name"), F.lit(3).alias("team_score"))
    games, results = ingest.new_game_rows(forms, entries, 100)
    ids = [r.id for r in games.collect()]
    assert len(set(ids)) == 5 and min(ids) > 100
    assert {r.game_id for r in results.collect()} == set(ids)


@pytest.mark.parametrize("shuffled", [False, True])
def test_a_chain_of_a_thousand_is_one_component(spark, shuffled):
    names = list(range(1000))
    if shuffled:
        random.Random(1).shuffle(names)
    links = spark.createDataFrame(list(zip(names, names[1:])) + [(2000, 2001), (5, 5)], "src long, dst long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{n: 0 for n in names}, 2000: 2000, 2001: 2000}


def test_absence_features_do_not_see_held_out_answers(spark):
    def facts(last_score):
        rows = [(1, 1, "A", dt.date(2025, 1, 2), 5), (1, 2, "B", dt.date(2025, 1, 2), None),
                (2, 3, "C", dt.date(2025, 1, 9), last_score)]
        return spark.createDataFrame(rows, "game_id long, team_id long, team_name string, games_date date, team_score long")
    cut = dt.date(2025, 1, 9)
    rates = [absence.absence_features(facts(s), cut).filter(F.col("team_id") == 3).first().prior_rate for s in (None, 4)]
    assert rates[0] == rates[1]
    one_day = facts(4).filter(F.col("game_id") == 1)
    assert absence.absence_prediction(one_day).count() == 2


def test_a_place_far_down_the_ladder_costs_one_row(spark):
    scores = spark.createDataFrame([(1, 10), (2, 6), (4, 3), (2_000_000_000, 1)], "position int, score long")
    ladder = scoring.checked_ladder(scores)
    assert ladder.blocks.count() <= 4 * (scoring.TOP_LEVEL + 1)
    spans = [(0, 1), (0, 3), (1, 2), (2, 4), (4, 9), (0, 0), (3, 2_000_000_000), (0, 5_000_000_000)]
    rows = spark.createDataFrame(spans, "ahead long, last long")
    paid = {(r.ahead, r.last): r.paid for r in ladder.with_total(rows, F.col("ahead"), F.col("last"), "paid").collect()}
    pays = {1: 10, 2: 6, 4: 3, 2_000_000_000: 1}
    assert paid == {(a, b): sum(v for k, v in pays.items() if a < k <= b) for a, b in spans}


def write_tables(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_values_of_the_column_jobs(spark, scratch):
    folder = write_tables(
        spark, scratch, games=[(1, dt.date(2025, 3, 4))], players=[(1, "A", "5", None, "7,8"), (2, "B", "6", None, None)],
        history_responses=[("5", dt.datetime(2025, 1, 1), 200, '[{"idtournament":9},{"idtournament":7}]')],
        packet_requests=[(1, dt.datetime(2025, 1, 1), '["8"]')])
    assert [r.date_key for r in column_jobs.date_keys(spark, folder).collect()] == ["2025-03-04"]
    assert {r.id: r.tokens for r in column_jobs.split_histories(spark, folder).collect()} == {1: ["7", "8"], 2: None}
    assert [r.history_text for r in column_jobs.join_id_lists(spark, folder).collect()] == ["9,7"]
    link = participation_jobs.packet_match_links(spark, folder, "https://site").first()
    assert (link.packet_url, link.player_url) == ("https://site/b/tournament/8/", "https://site/b/player/5/")


def test_no_results_predict_no_absences(spark):
    facts = spark.createDataFrame([], "game_id long, team_id long, team_name string, games_date date, team_score long, game_type string")
    assert absence.absence_prediction(facts).count() == 0
