"""Reference SQL (DuckDB) for the colour jobs in ``keyloom.plans.colors``."""

COUNTED_VOTES = r"""
WITH src AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM color_votes WHERE value IS NOT NULL
), p AS (
  SELECT topic, "partition", "offset", "timestamp", value, string_split(value, ',') AS f FROM src
)
SELECT "partition", "offset", "timestamp", lower(f[1]) AS "user", lower(f[2]) AS color
FROM p
WHERE contains(value, ',') AND NOT regexp_full_match(value, '[^,]*,+')
  AND lower(f[2]) IN ('red', 'green', 'blue')
"""

COLOR_VOTE_PARSE = COUNTED_VOTES

_WITH_PREVIOUS = f"""
WITH v AS ({COUNTED_VOTES}), l AS (
  SELECT *, lag(color) OVER w AS prev, row_number() OVER w AS rn FROM v
  WINDOW w AS (PARTITION BY "user" ORDER BY "timestamp", "partition", "offset")
)
"""

FAVOURITE_COLOR_COUNT = f"""
WITH v AS ({COUNTED_VOTES}),
cur AS (SELECT "user", arg_max(color, ("timestamp", "partition", "offset")) AS color FROM v GROUP BY "user"),
colors AS (SELECT DISTINCT color FROM v)
SELECT colors.color, count(cur."user") AS count
FROM colors LEFT JOIN cur ON cur.color = colors.color GROUP BY colors.color
"""

STREAM_COUNT = f"""
WITH v AS ({COUNTED_VOTES}) SELECT color, count(*) AS votes FROM v GROUP BY color
"""

CHANGELOG_DELTAS = (
    _WITH_PREVIOUS
    + """
SELECT "partition", "offset", 1 AS delta, color FROM l
UNION ALL
SELECT "partition", "offset", -1 AS delta, prev AS color FROM l WHERE rn > 1
"""
)

USER_COLOR_HISTORY = (
    _WITH_PREVIOUS
    + """
SELECT "user", count(*) AS votes, count(*) FILTER (WHERE rn > 1 AND prev <> color) AS changes,
       arg_min(color, ("timestamp", "partition", "offset")) AS first_color,
       arg_max(color, ("timestamp", "partition", "offset")) AS current_color
FROM l GROUP BY "user"
"""
)

COLOR_COUNT_HISTORY = (
    _WITH_PREVIOUS
    + """
, d AS (
  SELECT "timestamp", "partition", "offset", color, CASE WHEN rn > 1 AND prev = color THEN 0 ELSE 1 END AS delta FROM l
  UNION ALL
  SELECT "timestamp", "partition", "offset", prev AS color, -1 AS delta FROM l WHERE rn > 1 AND prev <> color
)
SELECT "partition", "offset", color,
       CAST(sum(delta) OVER (PARTITION BY color ORDER BY "timestamp", "partition", "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
FROM d
"""
)

COLOR_VOTE_REJECTS = r"""
WITH src AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM color_votes)
SELECT "partition", "offset", key, value,
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'no_color_field' END AS reason
FROM src
WHERE value IS NULL OR regexp_full_match(value, '[^,]*,+')
"""
