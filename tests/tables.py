"""Build small league tables for a test in a fresh folder."""

from __future__ import annotations

import datetime as dt
import tempfile

from leaguestat.sources.tables import SCHEMAS, table_path

SEED_LADDER = [(1, 10), (2, 7), (3, 5), (4, 3), (5, 2), (6, 1)]


def write_tables(spark, **tables) -> str:
    """Write each ``name=[rows]`` with its declared schema; return the folder."""
    folder = tempfile.mkdtemp(prefix="run-tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(table_path(folder, name))
    return folder


def league(spark, results, ladder=SEED_LADDER, teams=None, games=None, players=None, **more) -> str:
    """Tables from ``results`` = [(game_id, team_id, score)] of type 'ЧГК'.

    Teams default to 'Team <id>' and game g to 2024-03-07 + 7*(g-1) days.
    """
    team_ids = sorted({r[1] for r in results})
    game_ids = sorted({r[0] for r in results})
    teams = teams if teams is not None else [(t, f"Team {t}") for t in team_ids]
    games = games if games is not None else [(g, dt.date(2024, 3, 7) + dt.timedelta(days=7 * (g - 1))) for g in game_ids]
    rows = [(r[0], r[3] if len(r) > 3 else "ЧГК", r[1], r[2]) for r in results]
    return write_tables(spark, teams=teams, games=games, game_result=rows,
                        scores=[(p, s) for p, s in ladder], players=players or [], **more)
