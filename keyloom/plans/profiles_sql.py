"""Reference SQL (DuckDB) for the profile and enrichment jobs in ``keyloom.plans.profiles``."""

_PROFILES = """
pro AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_profiles WHERE key IS NOT NULL),
pro_last AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) AS rn_last FROM pro
)"""

CHANGELOG_TABLE = f"""
WITH {_PROFILES}
SELECT key, value, "partition", "offset", "timestamp" FROM pro_last WHERE rn_last = 1 AND value IS NOT NULL
"""

LOOKUP_TABLE = f"""
WITH {_PROFILES}, cut AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM pro WHERE "timestamp" <= TIMESTAMPTZ '2026-03-05 12:00:00+00'
)
SELECT key, value, "timestamp" FROM cut WHERE rn = 1 AND value IS NOT NULL
"""

COMPACT_TOPIC = f"""
WITH {_PROFILES}
SELECT key, value, topic, "partition", "offset", "timestamp" FROM pro_last WHERE rn_last = 1
"""

PROFILE_VALIDITY = f"""
WITH {_PROFILES}, v AS (
  SELECT key, "partition", "offset", value, "timestamp",
         lead("timestamp") OVER (PARTITION BY key ORDER BY "timestamp", "partition", "offset") AS valid_to
  FROM pro
)
SELECT key AS "user", "partition", "offset", value, "timestamp" AS valid_from, valid_to FROM v WHERE value IS NOT NULL
"""

DELETED_USERS = f"""
WITH {_PROFILES}, c AS (SELECT key, count(value) AS versions FROM pro GROUP BY key)
SELECT l.key AS "user", l."timestamp" AS deleted_at, l."partition", l."offset", c.versions
FROM pro_last l JOIN c ON c.key = l.key WHERE l.rn_last = 1 AND l.value IS NULL
"""

TABLE_COUNT = f"""
WITH {_PROFILES}, t AS (
  SELECT *, lower(substr(list_filter(string_split(value, ','),
                                     lambda x: contains(x, '=') AND split_part(x, '=', 1) = 'tier')[1], 6)) AS tier
  FROM pro_last
), cur AS (SELECT key, tier FROM t WHERE rn_last = 1 AND value IS NOT NULL),
tiers AS (SELECT DISTINCT tier FROM t WHERE value IS NOT NULL)
SELECT tiers.tier, count(cur.key) AS users
FROM tiers LEFT JOIN cur ON cur.tier IS NOT DISTINCT FROM tiers.tier GROUP BY tiers.tier
"""

_PURCHASES = """
pur AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_purchases
        WHERE key IS NOT NULL AND value IS NOT NULL)"""

_RENDER = """CASE WHEN profile IS NULL THEN 'Purchase=' || purchase || ',UserInfo=null'
            ELSE 'Purchase=' || purchase || ',UserInfo=[' || profile || ']' END"""

LOOKUP_JOIN_LEFT = f"""
WITH {_PROFILES}, {_PURCHASES},
fin AS (SELECT key, value FROM pro_last WHERE rn_last = 1 AND value IS NOT NULL),
j AS (SELECT p."partition", p."offset", p.key AS "user", p.value AS purchase, f.value AS profile
      FROM pur p LEFT JOIN fin f ON f.key = p.key)
SELECT "partition", "offset", "user", purchase, profile, {_RENDER} AS value FROM j
"""

LOOKUP_JOIN_INNER = f"""
WITH l AS ({LOOKUP_JOIN_LEFT}) SELECT * FROM l WHERE profile IS NOT NULL
"""

PURCHASE_ENRICHMENT_LEFT = f"""
WITH {_PROFILES}, {_PURCHASES},
u AS (
  SELECT key, "timestamp", 0 AS side, "partition", "offset", value AS pval, NULL AS purchase, true AS is_profile FROM pro
  UNION ALL
  SELECT key, "timestamp", 1 AS side, "partition", "offset", NULL AS pval, value AS purchase, false AS is_profile FROM pur
), s AS (
  SELECT *, last_value(CASE WHEN is_profile THEN {{'v': pval}} END IGNORE NULLS) OVER (
           PARTITION BY key ORDER BY "timestamp", side, "partition", "offset"
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen
  FROM u
), j AS (
  SELECT "partition", "offset", key AS "user", purchase, seen.v AS profile FROM s WHERE NOT is_profile
)
SELECT "partition", "offset", "user", purchase, profile, {_RENDER} AS value FROM j
"""

PURCHASE_ENRICHMENT_INNER = f"""
WITH l AS ({PURCHASE_ENRICHMENT_LEFT}) SELECT * FROM l WHERE profile IS NOT NULL
"""

PURCHASES_PER_USER = f"""
WITH l AS ({PURCHASE_ENRICHMENT_LEFT})
SELECT "user", count(*) AS purchases, count(profile) AS with_profile,
       count(*) FILTER (WHERE profile IS NULL) AS without_profile
FROM l GROUP BY "user"
"""

ORPHAN_PURCHASES = """
WITH pur AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_purchases WHERE key IS NOT NULL)
SELECT "partition", "offset", key AS "user", value AS purchase, "timestamp" FROM pur
WHERE key NOT IN (SELECT key FROM user_profiles WHERE key IS NOT NULL)
"""

ENRICHMENT_DRIFT = f"""
WITH a AS ({PURCHASE_ENRICHMENT_LEFT}), f AS ({LOOKUP_JOIN_LEFT})
SELECT a."partition", a."offset", a."user", a.profile AS arrival_profile, f.profile AS final_profile
FROM a JOIN f ON a."partition" = f."partition" AND a."offset" = f."offset"
WHERE a.profile IS DISTINCT FROM f.profile
"""

TIER_REVENUE = f"""
WITH l AS ({PURCHASE_ENRICHMENT_LEFT}),
p AS (
  SELECT lower(substr(list_filter(string_split(profile, ','),
                      lambda x: contains(x, '=') AND split_part(x, '=', 1) = 'tier')[1], 6)) AS tier,
         TRY_CAST(substr(list_filter(string_split(purchase, ','),
                      lambda x: contains(x, '=') AND split_part(x, '=', 1) = 'qty')[1], 5) AS INTEGER) AS qty,
         TRY_CAST(substr(list_filter(string_split(purchase, ','),
                      lambda x: contains(x, '=') AND split_part(x, '=', 1) = 'price')[1], 7) AS DECIMAL(18,2)) AS price
  FROM l
)
SELECT tier, count(*) AS purchases,
       CAST(sum(qty) FILTER (WHERE qty IS NOT NULL AND price IS NOT NULL) AS BIGINT) AS units,
       CAST(sum(qty * price) FILTER (WHERE qty IS NOT NULL AND price IS NOT NULL) AS DECIMAL(38,2)) AS revenue
FROM p GROUP BY tier
"""
