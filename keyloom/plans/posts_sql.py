"""Reference SQL (DuckDB) for the post jobs in ``keyloom.plans.posts``."""

_PARSED = r"""
src AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM post_feed),
parsed AS (
  SELECT topic, "partition", "offset", "timestamp", value,
         CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
              THEN value::JSON END AS j
  FROM src
),
posts AS (
  SELECT *,
    CASE WHEN json_type(j, '$.id_str') = 'VARCHAR' THEN json_extract_string(j, '$.id_str') END AS id_str,
    CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN json_extract_string(j, '$.text') END AS text,
    CASE WHEN json_type(j, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.user.id') AS BIGINT) END AS user_id,
    CASE WHEN json_type(j, '$.user.followers_count') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.user.followers_count') AS BIGINT)
         WHEN json_type(j, '$.user.followers_count') IN ('DOUBLE', 'HUGEINT') THEN 0 END AS followers,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN j IS NULL THEN 'malformed_json'
         WHEN coalesce(json_type(j, '$.user'), '') <> 'OBJECT' THEN 'missing_user'
         WHEN json_type(j, '$.user.followers_count') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              OR json_type(j, '$.user.followers_count') IS NULL THEN 'bad_followers' END AS reason
  FROM parsed
)"""

POST_REJECTS = f"""
WITH {_PARSED}
SELECT "partition", "offset", value, reason FROM posts WHERE reason IS NOT NULL
"""

ASSIGN_DOC_IDS = f"""
WITH {_PARSED}
SELECT "partition", "offset", coalesce(id_str, topic || '_' || "partition" || '_' || "offset") AS doc_id,
       id_str IS NOT NULL AS from_field
FROM posts WHERE j IS NOT NULL
"""

EXTRACT_NESTED_INT = f"""
WITH {_PARSED}
SELECT "partition", "offset", followers FROM posts WHERE j IS NOT NULL
"""

FILTER_FOLLOWERS = f"""
WITH {_PARSED}
SELECT "partition", "offset", followers, value FROM posts WHERE reason IS NULL AND followers > 1000
"""

_WINNERS = """
kept AS (
  SELECT coalesce(id_str, topic || '_' || "partition" || '_' || "offset") AS doc_id, value, "timestamp", "partition", "offset"
  FROM posts WHERE reason IS NULL AND followers > 1000
),
winners AS (
  SELECT doc_id, arg_max(value, ("timestamp", "partition", "offset")) AS doc FROM kept GROUP BY doc_id
)"""

POST_INDEXING = f"""
WITH {_PARSED}, {_WINNERS}
SELECT doc_id, doc FROM winners
UNION ALL
SELECT doc_id, doc FROM post_index WHERE doc_id NOT IN (SELECT doc_id FROM winners)
"""

INDEX_LOAD_REPORT = f"""
WITH {_PARSED}, {_WINNERS},
ids AS (SELECT DISTINCT doc_id FROM kept)
SELECT count(*) AS read,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NULL AND followers <= 1000) AS below_threshold,
       count(*) FILTER (WHERE reason IS NULL AND followers > 1000) AS kept,
       (SELECT count(*) FROM ids) AS ids_written,
       (SELECT count(*) FROM ids WHERE doc_id NOT IN (SELECT doc_id FROM post_index)) AS ids_new,
       (SELECT count(*) FROM ids WHERE doc_id IN (SELECT doc_id FROM post_index)) AS ids_replaced
FROM posts
"""

INDEX_SEARCH = f"""
WITH idx AS ({POST_INDEXING}),
t AS (
  SELECT doc_id, CASE WHEN json_type(doc::JSON, '$.text') = 'VARCHAR' THEN json_extract_string(doc::JSON, '$.text') END AS text
  FROM idx WHERE json_valid(doc)
)
SELECT doc_id, text FROM t
WHERE list_contains(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]+'), 'harbor')
"""

DOC_UPSERT = f"""
WITH {_PARSED},
w AS (
  SELECT id_str AS doc_id, arg_max(value, ("timestamp", "partition", "offset")) AS doc
  FROM posts WHERE j IS NOT NULL AND id_str IS NOT NULL GROUP BY id_str
)
SELECT doc_id, doc, true AS written FROM w
UNION ALL
SELECT doc_id, doc, false AS written FROM post_index WHERE doc_id NOT IN (SELECT doc_id FROM w)
"""

DOC_APPEND = f"""
WITH {_PARSED}
SELECT topic || '_' || "partition" || '_' || "offset" AS doc_id, value AS doc FROM posts WHERE j IS NOT NULL
"""

REPEATED_POSTS = f"""
WITH {_PARSED}
SELECT id_str AS doc_id, count(*) AS positions, count(DISTINCT value) AS versions,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM posts WHERE j IS NOT NULL AND id_str IS NOT NULL GROUP BY id_str HAVING count(*) >= 2
"""

_TERMS = r"""
terms AS (
  SELECT filter_id, term, list_distinct(regexp_extract_all(lower(term), '[\p{L}\p{N}_]+')) AS toks
  FROM feed_filters WHERE kind = 'track' AND removed_at IS NULL
),
active AS (SELECT * FROM terms WHERE len(toks) > 0),
ptoks AS (
  SELECT "partition", "offset", user_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS toks
  FROM posts WHERE text IS NOT NULL
),
hits AS (
  SELECT p."partition", p."offset", p.user_id, a.filter_id
  FROM ptoks p, active a WHERE list_has_all(p.toks, a.toks)
)"""

TRACK_TERMS = f"""
WITH {_PARSED}, {_TERMS}
SELECT "partition", "offset", list_sort(list_distinct(list(filter_id))) AS filter_ids FROM hits GROUP BY "partition", "offset"
"""

TRACKED_TERM_HITS = f"""
WITH {_PARSED}, {_TERMS}
SELECT a.filter_id, a.term, count(h.filter_id) AS posts, count(DISTINCT h.user_id) AS authors
FROM active a LEFT JOIN hits h ON h.filter_id = a.filter_id GROUP BY a.filter_id, a.term
"""

FOLLOW_USERS = f"""
WITH {_PARSED}
SELECT "partition", "offset", user_id FROM posts
WHERE user_id IN (SELECT user_id FROM feed_filters WHERE kind = 'follow' AND removed_at IS NULL AND user_id IS NOT NULL)
"""

TEXT_SEARCH = rf"""
WITH {_PARSED},
m AS (
  SELECT "timestamp", "partition", "offset", text FROM posts
  WHERE text IS NOT NULL AND list_has_all(regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}_]+'), ['solar', 'kite'])
)
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS INTEGER) AS rank,
       "partition", "offset", text
FROM m ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC LIMIT 15
"""

POST_INDEXING_RESUME = POST_INDEXING.replace(
    "src AS (SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM post_feed)",
    """starts AS (
  SELECT "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS start_offset
  FROM consumer_commits WHERE group_id = 'post-indexer' AND topic = 'feed-posts' GROUP BY "partition"
),
src AS (
  SELECT DISTINCT ON (f.topic, f."partition", f."offset") f.*
  FROM post_feed f JOIN starts s ON s."partition" = f."partition"
  WHERE f.topic = 'feed-posts' AND f."offset" >= s.start_offset
)""",
)

JSON_TO_MAP = f"""
WITH {_PARSED}
SELECT "partition", "offset", e.key AS field,
       CASE WHEN json_type(e.value) = 'VARCHAR' THEN json_extract_string(e.value, '$')
            WHEN json_type(e.value) = 'NULL' THEN NULL ELSE CAST(e.value AS VARCHAR) END AS value
FROM posts, json_each(j) AS e WHERE j IS NOT NULL
"""

POST_FIELD_PROFILE = f"""
WITH {_PARSED},
top AS (SELECT e.key AS path, e.value AS v FROM posts, json_each(j) AS e WHERE j IS NOT NULL),
nested AS (
  SELECT t.path || '.' || e.key AS path, e.value AS v FROM top t, json_each(t.v) AS e WHERE json_type(t.v) = 'OBJECT'
),
allp AS (SELECT path, json_type(v) AS t FROM top UNION ALL SELECT path, json_type(v) FROM nested)
SELECT path, count(*) AS present,
       count(*) FILTER (WHERE t = 'VARCHAR') AS string_count,
       count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'HUGEINT')) AS integer_count,
       count(*) FILTER (WHERE t = 'DOUBLE') AS number_count,
       count(*) FILTER (WHERE t = 'BOOLEAN') AS boolean_count,
       count(*) FILTER (WHERE t = 'NULL') AS null_count,
       count(*) FILTER (WHERE t = 'OBJECT') AS object_count,
       count(*) FILTER (WHERE t = 'ARRAY') AS array_count
FROM allp GROUP BY path
"""

JSON_TO_TABLE = rf"""
WITH {_PARSED}
SELECT "partition", "offset",
  CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
  id_str, text,
  CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN json_extract_string(j, '$.lang') END AS lang,
  user_id,
  CASE WHEN json_type(j, '$.user.screen_name') = 'VARCHAR' THEN json_extract_string(j, '$.user.screen_name') END AS screen_name,
  followers,
  CASE WHEN json_type(j, '$.share_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.share_count') AS BIGINT) END AS share_count,
  CASE WHEN json_type(j, '$.entities.hashtags') = 'ARRAY' THEN
       list_transform(list_filter(CAST(json_extract(j, '$.entities.hashtags') AS JSON[]), lambda x: json_type(x) = 'VARCHAR'),
                      lambda x: json_extract_string(x, '$')) END AS hashtags,
  CASE WHEN json_type(j, '$.created_at') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(j, '$.created_at'), '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}Z')
       THEN CAST(try_strptime(json_extract_string(j, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMPTZ) END AS created_at
FROM posts WHERE j IS NOT NULL
"""

FEED_TO_INDEX = f"""
WITH {_PARSED}, {_TERMS},
landed AS (SELECT "partition", "offset" FROM hits UNION SELECT "partition", "offset" FROM ({FOLLOW_USERS})),
{_WINNERS.replace("FROM posts WHERE", 'FROM posts SEMI JOIN landed USING ("partition", "offset") WHERE')}
SELECT doc_id, doc FROM winners
UNION ALL
SELECT doc_id, doc FROM post_index WHERE doc_id NOT IN (SELECT doc_id FROM winners)
"""

INDEX_REPAIR = f"""
SELECT w.doc_id, CASE WHEN r.doc_id IS NULL THEN 'missing' ELSE 'outdated' END AS problem, w.doc
FROM ({POST_INDEXING}) w LEFT JOIN ({POST_INDEXING_RESUME}) r ON r.doc_id = w.doc_id
WHERE r.doc IS DISTINCT FROM w.doc
"""

RANKED_SEARCH = rf"""
WITH idx AS ({POST_INDEXING}), texts AS (
  SELECT doc_id, regexp_extract_all(lower(json_extract_string(doc::JSON, '$.text')), '[\p{{L}}\p{{N}}_]+') AS toks
  FROM idx WHERE json_valid(doc) AND json_type(doc::JSON, '$.text') = 'VARCHAR'
), docs AS (SELECT doc_id, toks, len(toks) AS length FROM texts WHERE len(toks) > 0),
totals AS (SELECT count(*) AS n, avg(length) AS mean FROM docs),
postings AS (SELECT token, doc_id, length, count(*) AS f FROM (SELECT doc_id, length, unnest(toks) AS token FROM docs) GROUP BY ALL),
asked AS (
  SELECT DISTINCT filter_id, unnest(regexp_extract_all(lower(term), '[\p{{L}}\p{{N}}_]+')) AS token
  FROM feed_filters WHERE kind = 'track' AND removed_at IS NULL
), held AS (SELECT token, count(*) AS held FROM postings GROUP BY token),
scored AS (
  SELECT filter_id, doc_id, round(sum(ln(1 + (n - held + 0.5) / (held + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
  FROM asked JOIN held USING (token) JOIN postings USING (token), totals GROUP BY filter_id, doc_id
)
SELECT filter_id, CAST(row_number() OVER (PARTITION BY filter_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scored QUALIFY rank <= 10
"""
