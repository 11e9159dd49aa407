WITH idx AS ({parse_tournament_index})
SELECT url, row_pos, tournament_id, date, name, href FROM idx WHERE date IS NOT NULL AND date <= DATE '2025-06-30'
