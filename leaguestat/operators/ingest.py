"""Result entry and registration of new teams and players.

A submitted result form is a JSON object from team name to score text.
Every form is validated whole before anything is written: a form with one
bad entry writes nothing.  Entries whose name breaks the form's character
rule are dropped silently, as the entry form does.  New ids continue the
existing ids in request order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguestat.functions import json as J
from leaguestat.functions.columns import (DEFAULT_GAME_TYPE, DIGITS_PATTERN, default_game_date, history_api_url,
                                          let, team_name_ok)
from leaguestat.functions.ordering import with_ordinal
from leaguestat.operators.quality import resolve_teams


def parse_submissions(submissions: DataFrame) -> DataFrame:
    """One row per form: whether the payload is a JSON object, and its entries.

    ``entries`` holds (team_name, score_text, is_string) per member, in
    payload order; a value that is not a string keeps its JSON text.  The
    payload is parsed here once; everything downstream reads these columns.
    """
    def entry(member):
        return let(J.json_type(member["value"]) == "STRING", lambda is_string: F.struct(
            member["key"].alias("team_name"),
            F.when(is_string, F.variant_get(member["value"], "$", "string")).otherwise(F.to_json(member["value"]))
            .alias("score_text"), F.coalesce(is_string, F.lit(False)).alias("is_string")))

    parsed = J.with_json(submissions, "payload", "entries", lambda v: F.transform(F.map_entries(J.entries(v)), entry))
    return parsed.select("submission_id", "submitted_on", F.col("entries").isNotNull().alias("is_object"), "entries")


def entry_rows(parsed: DataFrame) -> DataFrame:
    """One row per entry of every object payload, with its score read."""
    rows = parsed.filter("is_object").select("submission_id", "submitted_on", F.explode("entries").alias("_e"))
    text, is_string = F.col("_e.score_text"), F.col("_e.is_string")
    score = F.when(is_string & text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))
    valid = is_string & ((text == "") | score.isNotNull())
    return rows.select("submission_id", "submitted_on", F.col("_e.team_name").alias("team_name"),
                       text.alias("score_text"), score.alias("team_score"), valid.alias("valid"))


def submission_entries(submissions: DataFrame) -> DataFrame:
    """One row per member of every JSON-object payload, with its score text."""
    return entry_rows(parse_submissions(submissions))


def normalize_scores(submissions: DataFrame) -> DataFrame:
    """Score text of every entry: integer, null for absent, or flagged invalid."""
    return submission_entries(submissions).select("submission_id", "team_name", "score_text", "team_score", "valid")


def valid_team_names(submissions: DataFrame) -> DataFrame:
    """Flag entry names that pass the form's character rule."""
    return submission_entries(submissions).select("submission_id", "team_name",
                                                  team_name_ok("team_name").alias("name_ok"))


def judge_submissions(submissions: DataFrame, teams: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted forms, accepted entries, rejected forms) of a batch of forms."""
    return judge_forms(parse_submissions(submissions), teams)


def judge_forms(parsed: DataFrame, teams: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted forms, accepted entries, rejected forms) of parsed forms.

    Reasons, first that applies: 'bad_payload' (not a JSON object, or a
    value that is not a string), 'unknown_team' (a name passing the name
    rule matches no team exactly), 'bad_score' (score text neither '' nor
    ASCII digits).  Names resolve to the largest team id carrying them.
    The per-form verdict is a window over a form's own entries.
    """
    bad_payload = ~F.col("is_object") | F.exists("entries", lambda e: ~e["is_string"])
    forms = parsed.withColumn("_bad_payload", bad_payload)
    entries = entry_rows(forms.filter(~F.col("_bad_payload"))).filter(team_name_ok("team_name"))
    names = resolve_teams(teams).select(F.col("name").alias("team_name"), F.col("result_team_id").alias("team_id"))
    entries = entries.join(names, "team_name", "left")
    per_form = Window.partitionBy("submission_id")
    entries = (entries
               .withColumn("_unknown", F.max(F.col("team_id").isNull().cast("int")).over(per_form))
               .withColumn("_bad_score", F.max((~F.col("valid")).cast("int")).over(per_form)))
    entry_rejects = (entries.filter((F.col("_unknown") == 1) | (F.col("_bad_score") == 1))
                     .groupBy("submission_id", "submitted_on")
                     .agg(F.max("_unknown").alias("_unknown"))
                     .select("submission_id", "submitted_on",
                             F.when(F.col("_unknown") == 1, "unknown_team").otherwise("bad_score").alias("reason")))
    payload_rejects = forms.filter("_bad_payload").select("submission_id", "submitted_on",
                                                          F.lit("bad_payload").alias("reason"))
    rejects = payload_rejects.unionByName(entry_rejects)
    accepted_entries = entries.filter((F.col("_unknown") == 0) & (F.col("_bad_score") == 0)) \
        .select("submission_id", "submitted_on", "team_id", "team_name", "team_score")
    accepted_forms = (forms.filter(~F.col("_bad_payload")).select("submission_id", "submitted_on")
                      .join(entry_rejects.select("submission_id"), "submission_id", "left_anti"))
    return accepted_forms, accepted_entries, rejects


def new_game_rows(accepted_forms: DataFrame, accepted_entries: DataFrame, id_base: int,
                  game_type: str = DEFAULT_GAME_TYPE) -> tuple[DataFrame, DataFrame]:
    """(games rows, result rows) for accepted forms.

    A game id follows from ``id_base``, the largest id in use, and the form's
    submission_id, of any sign: it is new, shared by a form's rows, distinct
    between forms, and the same on every retry of the batch.  A form is dated
    the day before its submission.
    """
    sid = F.col("submission_id")
    game_id = F.lit(id_base) + F.when(sid >= 0, 2 * sid + 1).otherwise(-2 * sid)
    games = accepted_forms.select(game_id.alias("id"), default_game_date("submitted_on").alias("date"), "submission_id")
    results = accepted_entries.select(
        "submission_id", game_id.alias("game_id"),
        default_game_date("submitted_on").alias("game_date"), F.lit(game_type).alias("game_type"),
        "team_id", "team_name", "team_score")
    return games, results


def resent_forms(results: DataFrame) -> DataFrame:
    """Forms whose game an earlier form already stored, from the result rows of accepted forms.

    Two forms hold the same game if they name the same day and the same set of
    teams with the same scores, in whatever order.  A form's rows are few, so
    they are sorted into one key, whose digest is compared.
    """
    game = F.array_sort(F.collect_set(F.struct("team_id", "team_score")))
    forms = results.groupBy("submission_id", "game_date").agg(game.alias("_game")).select(
        "submission_id", "game_date", F.size("_game").cast("bigint").alias("n_teams"),
        F.sha2(F.to_json("_game"), 256).alias("_key"))
    first = forms.groupBy("game_date", "_key").agg(F.min("submission_id").alias("first_submission_id"))
    return forms.join(first, ["game_date", "_key"]).filter(F.col("submission_id") > F.col("first_submission_id")).select(
        "submission_id", "first_submission_id", "game_date", "n_teams")


def register_teams(requests: DataFrame, teams: DataFrame, id_base: int) -> tuple[DataFrame, DataFrame]:
    """(new teams, rejects): every non-null requested name, ids after ``id_base``."""
    accepted = requests.filter(F.col("team_name").isNotNull())
    numbered = with_ordinal(accepted, [F.asc("seq")], "_k")
    new = numbered.select("seq", (F.lit(id_base) + F.col("_k")).cast("bigint").alias("id"), F.col("team_name").alias("name"))
    rejects = requests.filter(F.col("team_name").isNull()).select("seq", "team_name", F.lit("null_name").alias("reason"))
    return new, rejects


def register_players(requests: DataFrame, teams: DataFrame, id_base: int) -> tuple[DataFrame, DataFrame]:
    """(new players, rejects) of player requests.

    Accepted when fio and player_id are present and team_name names a team
    exactly; the smallest such team id is used.  New players start with no
    history.  Rejects carry 'missing_field' or 'unknown_team'.
    """
    names = resolve_teams(teams).select(F.col("name").alias("team_name"), F.col("player_team_id").alias("team_id"))
    joined = requests.join(names, "team_name", "left")
    reason = (F.when(F.col("fio").isNull() | F.col("player_id").isNull(), "missing_field")
              .when(F.col("team_id").isNull(), "unknown_team"))
    joined = joined.withColumn("reason", reason)
    accepted = joined.filter(F.col("reason").isNull())
    numbered = with_ordinal(accepted, [F.asc("seq")], "_k")
    new = numbered.select("seq", (F.lit(id_base) + F.col("_k")).cast("bigint").alias("id"), "fio", "player_id", "team_id",
                          F.lit(None).cast("string").alias("tournaments"))
    rejects = joined.filter(F.col("reason").isNotNull()).select("seq", "fio", "player_id", "team_name", "reason")
    return new, rejects


def refresh_worklist(players: DataFrame, api_base: str) -> DataFrame:
    """Distinct rating ids to fetch, with the API path of each."""
    ids = players.select("player_id").distinct()
    return ids.select("player_id", history_api_url(api_base, "player_id").alias("url"))
