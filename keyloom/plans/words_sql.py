"""Reference SQL (DuckDB) for the word jobs in ``keyloom.plans.words``.

DuckDB has no Java-style split, so tokens are the runs of ``[a-z0-9_]`` after
lower-casing, plus one empty token for every line that is empty or starts with a
separator before its first word character.
"""

LINE_TOKENS = r"""
WITH src AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM text_lines WHERE value IS NOT NULL
), low AS (
  SELECT "partition", "offset", lower(value) AS v FROM src
), lead_empty AS (
  SELECT "partition", "offset", v,
         (v = '' OR regexp_matches(v, '^[^a-z0-9_]+[a-z0-9_]')) AS has_empty
  FROM low
), words AS (
  SELECT "partition", "offset", has_empty, unnest(regexp_extract_all(v, '[a-z0-9_]+')) AS word,
         generate_subscripts(regexp_extract_all(v, '[a-z0-9_]+'), 1) AS i
  FROM lead_empty
)
SELECT "partition", "offset", CAST(i - 1 + CASE WHEN has_empty THEN 1 ELSE 0 END AS INTEGER) AS position, word
FROM words
UNION ALL
SELECT "partition", "offset", 0 AS position, '' AS word FROM lead_empty WHERE has_empty
"""

WORD_COUNT = f"""
WITH t AS ({LINE_TOKENS})
SELECT word, count(*) AS count FROM t GROUP BY word
"""

TOP_WORDS = f"""
WITH t AS ({LINE_TOKENS}), c AS (SELECT word, count(*) AS count FROM t GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 20
"""
