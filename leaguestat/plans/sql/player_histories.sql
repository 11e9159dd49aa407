SELECT id, player_id, fio, team_id,
       CASE WHEN tournaments IS NULL THEN NULL
            WHEN tournaments = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(tournaments, ',') END AS tournaments
FROM players
