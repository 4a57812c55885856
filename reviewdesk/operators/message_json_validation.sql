WITH p AS (
  SELECT uuid, messages, CASE WHEN json_valid(messages) THEN CAST(messages AS JSON) END AS j FROM cms_question)
SELECT uuid,
  CASE WHEN messages IS NULL THEN 'null' WHEN j IS NULL THEN 'invalid'
       WHEN json_type(j) = 'ARRAY' THEN 'array' WHEN json_type(j) = 'OBJECT' THEN 'object'
       WHEN json_type(j) = 'VARCHAR' THEN 'string' WHEN json_type(j) = 'BOOLEAN' THEN 'boolean'
       WHEN json_type(j) = 'NULL' THEN 'null_value' ELSE 'number' END AS kind,
  CASE WHEN json_type(j) = 'ARRAY' THEN CAST(json_array_length(j) AS INTEGER) END AS n_elements,
  CASE WHEN json_type(j) = 'ARRAY' THEN CAST(len(list_filter(json_extract(j, '$$[*]'), lambda e: json_type(e, '$$.text') = 'VARCHAR')) AS INTEGER) END AS n_text,
  CASE WHEN json_type(j) = 'ARRAY' THEN CAST(coalesce(list_sum(list_transform(list_filter(json_extract(j, '$$[*]'), lambda e: json_type(e, '$$.text') = 'VARCHAR'), lambda e: length(json_extract_string(e, '$$.text')))), 0) AS BIGINT) END AS text_chars
FROM p
