SELECT uuid, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos,
       lower(json_extract_string(unnest(arr), '$$.text')) AS note
FROM (
  SELECT uuid, json_extract(CAST(messages AS JSON), '$$[*]') AS arr
  FROM cms_question
  WHERE json_valid(messages) AND json_type(CAST(messages AS JSON)) = 'ARRAY'
) AS x
