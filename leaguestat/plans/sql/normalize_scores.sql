SELECT s.submission_id, e.key AS team_name,
       CASE WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$') ELSE CAST(e.value AS VARCHAR) END AS score_text,
       CASE WHEN e.type = 'VARCHAR' AND regexp_full_match(json_extract_string(e.value, '$'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(e.value, '$') AS BIGINT) END AS team_score,
       e.type = 'VARCHAR' AND (json_extract_string(e.value, '$') = ''
            OR (regexp_full_match(json_extract_string(e.value, '$'), '[0-9]+')
                AND TRY_CAST(json_extract_string(e.value, '$') AS BIGINT) IS NOT NULL)) AS valid
FROM result_submissions s,
     json_each(CASE WHEN CASE WHEN json_valid(s.payload) THEN json_type(s.payload) END = 'OBJECT' THEN s.payload END) e
