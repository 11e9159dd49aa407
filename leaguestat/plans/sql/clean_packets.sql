WITH req AS (
  SELECT request_id, body FROM packet_requests
  WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY'
),
items AS (
  SELECT request_id, i, json_extract(body, '$[' || (i - 1) || ']') AS item
  FROM (SELECT request_id, body, unnest(generate_series(1, json_array_length(body)::BIGINT)) AS i FROM req)
),
typed AS (
  SELECT request_id, CAST(i AS INTEGER) AS request_pos,
         CASE WHEN json_type(item) = 'VARCHAR' THEN json_extract_string(item, '$')
              WHEN json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(item AS VARCHAR) END AS packet
  FROM items
)
SELECT request_id, request_pos, packet FROM typed WHERE packet IS NOT NULL AND packet <> ''
