"""Reference SQL (DuckDB) for the topic health and consumer reports in ``keyloom.plans.health``."""

_ALL = """
allrec AS (
  SELECT * FROM bank_transactions UNION ALL SELECT * FROM color_votes UNION ALL SELECT * FROM text_lines
  UNION ALL SELECT * FROM user_profiles UNION ALL SELECT * FROM user_purchases UNION ALL SELECT * FROM post_feed
),
pos AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM allrec)"""

TOPIC_PARTITION_STATS = f"""
WITH {_ALL},
copies AS (SELECT topic, "partition", count(*) - count(DISTINCT "offset") AS repeated_rows FROM allrec GROUP BY 1, 2)
SELECT p.topic, p."partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values,
       any_value(c.repeated_rows) AS repeated_rows
FROM pos p JOIN copies c ON c.topic = p.topic AND c."partition" = p."partition"
GROUP BY p.topic, p."partition"
"""

OFFSET_GAPS = f"""
WITH {_ALL},
l AS (SELECT topic, "partition", "offset", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM pos)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

LANDED_DUPLICATES = f"""
WITH {_ALL}
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT (key, value, "timestamp")) = 1 AS consistent
FROM allrec GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

LATE_RECORDS = f"""
WITH {_ALL},
l AS (
  SELECT topic, "partition", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM pos
)
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE "timestamp" < prev_max) AS late,
       coalesce(max(epoch_us(prev_max) - epoch_us("timestamp")) FILTER (WHERE "timestamp" < prev_max), 0) AS max_lateness_us
FROM l GROUP BY topic, "partition"
"""

KEY_SKEW_REPORT = """
WITH allrec AS (SELECT * FROM bank_transactions UNION ALL SELECT * FROM user_profiles UNION ALL SELECT * FROM user_purchases),
pos AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM allrec WHERE key IS NOT NULL),
k AS (SELECT topic, key, count(*) AS records FROM pos GROUP BY topic, key),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS rank,
             sum(records) OVER (PARTITION BY topic) AS total FROM k)
SELECT topic, CAST(rank AS INTEGER) AS rank, key, records, records / total AS share FROM r WHERE rank <= 3
"""

_COMMITS = """
c AS (SELECT DISTINCT * FROM consumer_commits),
latest AS (
  SELECT group_id, topic, "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset
  FROM c GROUP BY 1, 2, 3
),
allrec AS (
  SELECT * FROM bank_transactions UNION ALL SELECT * FROM color_votes UNION ALL SELECT * FROM text_lines
  UNION ALL SELECT * FROM post_feed
),
ranges AS (SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset FROM allrec GROUP BY 1, 2)"""

CONSUMER_LAG = f"""
WITH {_COMMITS}
SELECT l.group_id, l.topic, l."partition", l.committed_offset, r.last_offset + 1 AS end_offset,
       (SELECT count(DISTINCT a."offset") FROM allrec a
        WHERE a.topic = l.topic AND a."partition" = l."partition" AND a."offset" >= l.committed_offset) AS lag
FROM latest l LEFT JOIN ranges r ON r.topic = l.topic AND r."partition" = l."partition"
"""

RESUME_POSITIONS = f"""
WITH {_COMMITS},
g AS (SELECT DISTINCT group_id, topic FROM c)
SELECT g.group_id, g.topic, r."partition",
       CASE WHEN l.committed_offset IS NOT NULL THEN l.committed_offset
            WHEN g.group_id = 'post-indexer' THEN r.last_offset + 1 ELSE r.first_offset END AS start_offset,
       CASE WHEN l.committed_offset IS NOT NULL THEN 'commit'
            WHEN g.group_id = 'post-indexer' THEN 'latest' ELSE 'earliest' END AS source
FROM g JOIN ranges r ON r.topic = g.topic
LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = g.topic AND l."partition" = r."partition"
"""

STREAM_TAP = """
WITH p AS (
  SELECT "partition", "offset", count(*) AS n, max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS nv
  FROM post_feed GROUP BY topic, "partition", "offset"
)
SELECT "partition", count(*) AS records, sum(n) AS rows, min("offset") AS first_offset, max("offset") AS last_offset,
       sum(nv) AS null_values
FROM p GROUP BY "partition"
"""

TOPIC_READ = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM (SELECT * FROM text_lines UNION ALL SELECT * FROM color_votes)
"""
