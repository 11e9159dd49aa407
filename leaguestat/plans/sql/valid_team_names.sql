SELECT s.submission_id, e.key AS team_name, coalesce(regexp_full_match(e.key, '[a-zA-Zа-яА-ЯёЁ0-9 _\-,]+'), false) AS name_ok
FROM result_submissions s,
     json_each(CASE WHEN CASE WHEN json_valid(s.payload) THEN json_type(s.payload) END = 'OBJECT' THEN s.payload END) e
