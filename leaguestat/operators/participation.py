"""Who played what: packet checks, histories, rosters.

A history is the comma-joined tournament ids stored on a player row.  All
matching is by exact whole token: '830' does not match '8309'.  Histories
are exploded to (player, token) rows and equi-joined with the requested
packets, so no join ever tests containment row by row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguestat.functions import json as J
from leaguestat.functions.columns import entity_url, history_tokens, split_history
from leaguestat.functions.ordering import with_ordinal
from leaguestat.session import shared_dir

HISTORY_CHARS = 4_000_000  # length of the histories that one task splits into tokens
LISTED_AT_ONCE = 500_000  # players in the packet lists that one task builds; a longer list comes alone
ANSWERED_AT_ONCE = 1_000_000  # players in all answers that one task gives, counted in each answer


def parse_packet_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(items, rejects) of packet-check request bodies.

    Items: one row per kept element of a JSON-array body, in request order:
    strings as they are (no trimming), numbers as their decimal text; '' and
    every other element type are skipped.  ``request_pos`` is the element's
    1-based position in the original array.  Bodies that are not JSON
    arrays are rejects with reason 'not_json_array'.
    """
    parsed = J.with_json(requests, "body", "_items", J.typed_elements)
    rejects = parsed.filter(F.col("_items").isNull()).select(
        "request_id", "requested_at", "body", F.lit("not_json_array").alias("reason"))
    # Read as text, a number keeps all its digits.
    written = F.from_json("body", "array<string>")
    items = parsed.filter(F.col("_items").isNotNull()).select(
        "request_id", F.posexplode(F.arrays_zip("_items", written.alias("written"))).alias("_pos", "_item"))
    kind, item = F.col("_item._items.t"), F.col("_item._items.v")
    number = kind.isin(*J.INTEGER_TYPES, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
    packet = (F.when(kind == "STRING", F.variant_get(item, "$", "string"))
              .when(number, F.regexp_replace("_item.written", r"\.0$", "")))
    items = items.select("request_id", (F.col("_pos") + 1).cast("int").alias("request_pos"), packet.alias("packet"))
    return items.filter(F.col("packet").isNotNull() & (F.col("packet") != "")), rejects


def deal_histories(players: DataFrame, *keys: str) -> DataFrame:
    """Players dealt by ``keys`` over so many tasks that each splits about HISTORY_CHARS of histories.

    A history grows many times when it is split, so tasks are counted by its
    text.  Grouping by the keys and more needs no further shuffle.
    """
    chars = players.agg(F.sum(F.length("tournaments"))).first()[0] or 0
    return players.repartition(1 + chars // HISTORY_CHARS, *keys)


def player_tokens(players: DataFrame, *cols: str) -> DataFrame:
    """One row per (player row, distinct history token)."""
    return players.select("id", *cols, F.explode(F.array_distinct(history_tokens("tournaments"))).alias("tournament"))


def packet_matches(packets: DataFrame, players: DataFrame, *extra: str) -> DataFrame:
    """(packet, id, player_id, fio) for every player whose history holds a packet.

    Each player row's tokens are de-duplicated before the explode, so every
    (packet, player) pair appears once without a shuffle for ``distinct``.
    """
    wanted = packets.select("packet").distinct()
    tokens = player_tokens(players, "player_id", "fio", *extra)
    return tokens.join(wanted, tokens["tournament"] == wanted["packet"]) \
        .select("packet", "id", "player_id", "fio", *extra)


def answer_items(items: DataFrame, matches: DataFrame, entry: Callable[[Column], Column] = lambda player: player,
                 by: tuple[str, ...] = ("packet",)) -> DataFrame:
    """``items`` with n_players and players: who played the packet, sorted by id, each as ``entry`` puts it.

    A packet's list is built and counted once and joined back to every item that
    asked for it.  The items of a packet whose answers would list more than
    ANSWERED_AT_ONCE players are dealt over several tasks, each with a list of its
    own, as writers hold many answers at a time.  A packet that nobody played has
    an empty list.
    """
    shared_dir(items.sparkSession)
    asked = items.groupBy(*by).agg(F.count(F.lit(1)).alias("_asked"))
    sizes = matches.groupBy(*by).agg(F.count(F.lit(1)).alias("_known")).join(asked, [*by]).withColumn(
        "_answered", F.col("_asked") * F.col("_known")).withColumn(
        "_parts", F.expr(f"1 + _answered div {ANSWERED_AT_ONCE}")).checkpoint(eager=True)
    listed, answered = sizes.agg(F.sum(F.col("_known") * F.col("_parts")), F.sum("_answered")).first()
    tasks = 1 + max((listed or 0) // LISTED_AT_ONCE, (answered or 0) // ANSWERED_AT_ONCE)
    several = F.broadcast(sizes.filter("_parts > 1").select(*by, "_parts"))
    parts = F.coalesce("_parts", F.lit(1))

    copied = matches.join(several, [*by], "left").select(
        *by, F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part"), F.struct("id", "player_id", "fio").alias("_player"))
    answers = copied.repartition(tasks, *by, "_part").groupBy(*by, "_part").agg(
        F.count(F.lit(1)).alias("n_players"), F.array_sort(F.collect_list("_player")).alias("_listed")) \
        .select(*by, "_part", "n_players", F.transform("_listed", entry).alias("players"))
    dealt = items.join(several, [*by], "left").withColumn("_part", F.pmod(F.xxhash64("request_id", "request_pos"), parts)) \
        .drop("_parts").repartition(tasks, *by, "_part")
    nobody = F.array().cast(answers.schema["players"].dataType)
    return dealt.join(answers, [*by, "_part"], "left").drop("_part").withColumns(
        {"n_players": F.coalesce("n_players", F.lit(0)), "players": F.coalesce("players", nobody)})


def packet_answers(items: DataFrame, matches: DataFrame, by: tuple[str, ...] = ("packet",)) -> DataFrame:
    """One answer per requested item, from the matches of its packet."""
    return answer_items(items, matches, by=by).select(
        "request_id", "request_pos", "packet", (F.col("n_players") > 0).alias("played"), "n_players", "players")


def packet_check(items: DataFrame, players: DataFrame) -> DataFrame:
    """One answer per requested item: who already played that packet."""
    return packet_answers(items, packet_matches(items, players))


def packet_answer_links(items: DataFrame, players: DataFrame, site: str) -> DataFrame:
    """Packet answers with page links; packets that nobody played keep an empty list.

    Ids go into the links exactly as they are.  A player's link is made once per
    packet, not for every item that asks for it.
    """
    def linked(player: Column) -> Column:
        return F.struct(player["fio"].alias("fio"), F.concat(F.lit(f"{site}/b/player/"), player["player_id"]).alias("url"))

    return answer_items(items, packet_matches(items, players), linked).select(
        "request_id", "request_pos", "packet", entity_url(site, "tournament", "packet").alias("tournament_url"), "players")


def packet_choice(candidates: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Tournaments to play next, those known to the fewest teams and then players first.

    A player knows a candidate from their own history or from its roster; both
    count once.  Teams count if some player of theirs knows it.  Candidates
    nobody played stay, with 0 and 0.
    """
    known_team = teams.select(F.col("id").alias("team_id"), F.col("id").alias("team"))
    people = players.join(known_team, "team_id", "left")
    listed = candidates.select("tournament_id", F.explode(F.array_distinct(F.split("player_id", ";", -1))).alias("player_id"))
    told = candidates.select("tournament_id", F.col("tournament_id").cast("string").alias("tournament"))
    played = (player_tokens(people, "team").join(told, "tournament").select("tournament_id", "id", "team")
              .unionByName(people.join(listed, "player_id").select("tournament_id", "id", "team")).distinct())
    per_team = played.groupBy("tournament_id", "team").agg(F.count(F.lit(1)).alias("_players"))
    counts = per_team.groupBy("tournament_id").agg(F.count("team").alias("n_teams"), F.sum("_players").alias("n_players"))
    rows = candidates.join(counts, "tournament_id", "left").select(
        "tournament_id", "date", "name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_teams", "n_players")])
    return with_ordinal(rows, [F.asc(c) for c in ("n_teams", "n_players", "tournament_id")], "place").select(
        "place", "tournament_id", "date", "name", "n_teams", "n_players")


def player_activity(players: DataFrame, held: DataFrame) -> DataFrame:
    """Tournaments per player and month; those without a known date count under no month."""
    first = held.filter(F.col("tournament_id").isNotNull()).groupBy("tournament_id").agg(
        F.min(F.struct("url", "row_pos", "date")).alias("_first"))
    months = first.select(F.col("tournament_id").cast("string").alias("tournament"),
                          F.trunc("_first.date", "month").alias("month"))
    return player_tokens(players).join(months, "tournament", "left").groupBy("id", "month").agg(
        F.count(F.lit(1)).alias("n_tournaments"))


def packet_team_conflicts(packets: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Per packet, the teams with at least one player who already played it.

    Players meet their team before their histories are split.  The requested
    packets go to every task: however many requests there are, they ask for
    tournaments, of which there are few.
    """
    t = teams.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))
    members = players.join(t, "team_id").select("id", "team_id", "team_name", "tournaments")
    wanted = packets.select(F.col("packet").alias("tournament")).distinct()
    return (player_tokens(deal_histories(members, "team_id"), "team_id", "team_name")
            .join(F.broadcast(wanted), "tournament").withColumnRenamed("tournament", "packet")
            .groupBy("packet", "team_id", "team_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_players")))


def player_histories(players: DataFrame, ids: DataFrame | list[str] | None = None) -> DataFrame:
    """Every player's history as an ordered list; optionally only chosen rating ids."""
    out = players
    if isinstance(ids, DataFrame):
        out = out.join(ids.select("player_id").distinct(), "player_id", "left_semi")
    elif ids is not None:
        out = out.filter(F.col("player_id").isin(list(ids)))
    return out.select("id", "player_id", "fio", "team_id", split_history("tournaments").alias("tournaments"))


def player_tournament_pairs(players: DataFrame) -> DataFrame:
    """Distinct (player row, token) with its first 1-based position and repeat count."""
    exploded = deal_histories(players.select("id", "player_id", "tournaments"), "id").select(
        "id", "player_id", F.posexplode(history_tokens("tournaments")).alias("_pos", "tournament"))
    return exploded.groupBy("id", "player_id", "tournament").agg(
        (F.min("_pos") + 1).cast("int").alias("first_pos"),
        F.count(F.lit(1)).cast("int").alias("occurrences"))


def player_tournament_counts(players: DataFrame) -> DataFrame:
    """Tokens and distinct tokens in each player's history (row-local, no shuffle)."""
    tokens = history_tokens("tournaments")
    return players.select("id", "player_id", F.size(tokens).cast("bigint").alias("n_tokens"),
                          F.size(F.array_distinct(tokens)).cast("bigint").alias("n_distinct"))


def tournament_players(players: DataFrame) -> DataFrame:
    """Per tournament token: distinct player rows and distinct rating ids."""
    tokens = player_tokens(players, "player_id")
    return tokens.groupBy("tournament").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_players"),
        F.count_distinct("player_id").cast("bigint").alias("n_rating_ids"))


def approx_tournament_reach(players: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct players per tournament token, from mergeable sketches.

    HLL sketches (lgConfigK 12, about 1.6% standard error) combine map-side,
    so a tournament held by a huge share of players costs one sketch per
    task.  Small counts stay in the sketch's exact list mode.
    """
    tokens = player_tokens(players)
    return tokens.groupBy("tournament").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double").alias("est_players"))


def roster(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Players with their team's name; no row for a missing or unknown team."""
    t = teams.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))
    return players.join(t, "team_id").select("id", "fio", "player_id", "team_id", "team_name")


def unassigned_players(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Players the roster leaves out, with 'no_team' or 'unknown_team'."""
    known = teams.select(F.col("id").alias("team_id"), F.lit(True).alias("_known"))
    joined = players.join(known, "team_id", "left")
    reason = F.when(F.col("team_id").isNull(), "no_team").when(F.col("_known").isNull(), "unknown_team")
    return joined.select("id", "player_id", "fio", "team_id", reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())


def roster_records(roster_rows: DataFrame, site: str) -> DataFrame:
    """Roster rows as JSON objects for the web table, with each player's page link."""
    link = entity_url(site, "player", "player_id")
    return roster_rows.select("id", J.record("fio", "player_id", "team_name", link.alias("player_url")).alias("record"))


def team_names(teams: DataFrame) -> DataFrame:
    """All teams for pick lists, namesakes kept."""
    return teams.select("id", "name")
