WITH sets AS (
  SELECT uuid, list_distinct(list_filter(regexp_split_to_array(lower(body_searchable), '[\s\p{Z}\x{85}\x{0B}]+'), lambda w: w <> '')) AS words
  FROM cms_question
), nonempty AS (SELECT uuid, words, len(words) AS n FROM sets WHERE len(words) > 0),
tokens AS (SELECT uuid, n, unnest(words) AS w FROM nonempty),
shared AS (
  SELECT a.uuid AS uuid_a, b.uuid AS uuid_b, a.n AS na, b.n AS nb, count(*) AS common
  FROM tokens AS a JOIN tokens AS b ON a.w = b.w AND a.uuid < b.uuid
  GROUP BY 1, 2, 3, 4)
SELECT uuid_a, uuid_b, common / (na + nb - common)::DOUBLE AS jaccard
FROM shared WHERE common / (na + nb - common)::DOUBLE >= 0.8
