WITH gd AS ({game_dates})
SELECT 'team_name' AS field, 'Команда' AS title, 1 AS ordinal
UNION ALL SELECT '_sum_', 'Cумма', 2
UNION ALL SELECT '_sum_minus_2', 'Cум(-2)', 3
UNION ALL SELECT date_key, strftime(games_date, '%d.%m'), CAST(ordinal + 3 AS INTEGER) FROM gd
