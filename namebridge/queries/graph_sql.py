"""DuckDB reference SQL for the graph queries. Scores are computed pairwise, directly from their definitions."""

from namebridge.queries.inputs_sql import CANDIDATES_CTE, EDGES_CTE, SNAPSHOT_CTE
from namebridge.queries.pages_sql import MENTIONS_DICTIONARY

_PROPERTIES = "('P27', 'P39', 'P102', 'P108', 'P463')"

_SCORES_CTE = f"""{CANDIDATES_CTE}, {EDGES_CTE},
lists AS (SELECT qid, head, list(tail) AS tails, list(DISTINCT tail) AS tail_set FROM edges GROUP BY ALL),
page_names AS (SELECT page_key, entity_name, min(span_start) AS start FROM mentions GROUP BY ALL),
targets AS (
    SELECT DISTINCT page_key, entity_name FROM page_names JOIN options USING (entity_name) WHERE candidates > 1
),
taking_part AS (FROM page_names JOIN options USING (entity_name) JOIN lists USING (qid)),
rivals AS (FROM taking_part WHERE candidates > 1),
anchors AS (
    SELECT page_key, head, tails, row_number() OVER (PARTITION BY page_key ORDER BY min(start), head) AS n
    FROM taking_part WHERE candidates = 1 GROUP BY page_key, head, tails
),
by_targets AS (
    SELECT x.page_key, x.entity_name, x.qid, x.candidate_no, count(*) FILTER (list_contains(x.tails, y.head)) AS direct,
           coalesce(sum(2 * len(list_intersect(x.tail_set, y.tail_set)) / (len(x.tail_set) + len(y.tail_set))), 0)
               AS indirect,
           direct + indirect AS score
    FROM rivals x LEFT JOIN rivals y ON y.page_key = x.page_key AND y.entity_name <> x.entity_name
    GROUP BY x.page_key, x.entity_name, x.qid, x.candidate_no
),
by_references AS (
    SELECT page_key, entity_name, qid, candidate_no, count(*) AS refs, sum(overlap + bonus) AS score,
           sum(if(n = 1, 1, 2) * overlap + bonus) AS weighted_score
    FROM (SELECT x.*, n, len(list_filter(x.tails, lambda t: list_contains(r.tails, t))) / len(x.tails) AS overlap,
                 CASE WHEN x.head = r.head THEN 2
                      WHEN list_contains(x.tails, r.head) OR list_contains(r.tails, x.head) THEN 1 ELSE 0 END AS bonus
          FROM rivals x JOIN anchors r USING (page_key))
    GROUP BY ALL
)"""


def _best_candidate_sql(scores: str) -> str:
    return f"""
SELECT page_key, entity_name, coalesce(arg_min(qid, candidate_no), 'NIL') AS qid, arg_min(score, candidate_no) AS score
FROM targets
LEFT JOIN (FROM {scores} QUALIFY score >= max(score) OVER (PARTITION BY page_key, entity_name) - 1e-9)
USING (page_key, entity_name) GROUP BY page_key, entity_name"""


KG_HARVEST = f"""
WITH {SNAPSHOT_CTE},
dates AS (SELECT stmt_id, unnest(qualifiers, recursive := true) FROM source_claims)
FROM relation_rows WHERE reln_type IN {_PROPERTIES}
UNION ALL
SELECT DISTINCT c.qid, coalesce(item.label, c.qid), c.claim_value, coalesce(value.label, c.claim_value),
       coalesce(property.label, route.prop), c.prop, since.text, until.text
FROM source_claims c
JOIN source_claims route ON route.truthy AND route.qid = c.qid AND route.claim_value = c.claim_value
LEFT JOIN dates since ON since.stmt_id = c.stmt_id AND since.prop = 'P580'
LEFT JOIN dates until ON until.stmt_id = c.stmt_id AND until.prop = 'P582'
LEFT JOIN cards item ON item.qid = c.qid
LEFT JOIN cards value ON value.qid = c.claim_value
LEFT JOIN cards property ON property.qid = route.prop
WHERE c.prop IN {_PROPERTIES} AND c.qid IN (SELECT qid FROM kb_entities) AND c.qid IN (SELECT qid FROM classes)
  AND NOT EXISTS (FROM relation_rows held WHERE held.qid = c.qid AND held.reln_type = c.prop)"""

KG_EDGES_BUILD = "SELECT DISTINCT qid AS head, reln_type AS type, nullif(reln_id, '') AS tail FROM relation_rows"

KG_ADJACENCY = f"WITH {EDGES_CTE} SELECT head, list(tail ORDER BY tail) AS tails FROM edges GROUP BY head"

KG_COVERAGE = """
WITH held AS (
    SELECT DISTINCT qid, reln_type, reln_id,
           EXISTS (FROM source_claims c WHERE c.qid = r.qid AND prop = reln_type AND claim_value = reln_id) AS stated
    FROM relation_rows r WHERE reln_id IS NOT NULL
),
counted AS (
    SELECT reln_type, count(*) AS edges,
           count(DISTINCT qid) FILTER (qid IN (SELECT qid FROM kb_entities)) AS kb_heads,
           count(DISTINCT reln_id) FILTER (reln_id NOT IN (SELECT qid FROM kb_entities)) AS outside_tails,
           count(*) FILTER (NOT stated) AS stale_edges
    FROM held GROUP BY reln_type
)
SELECT reln_type, edges, kb_heads, kb_heads / (SELECT nullif(count(*), 0) FROM kb_entities) AS coverage,
       outside_tails, stale_edges
FROM counted"""

KG_EXPANSION_HOPS = """
WITH RECURSIVE steps AS (
    SELECT DISTINCT qid AS head, claim_value AS tail FROM source_claims
    WHERE truthy AND prop NOT IN ('P31', 'P279') AND regexp_full_match(claim_value, 'Q[0-9]+')
),
reached(qid, hops, referrers) USING KEY (qid) AS (
    SELECT qid, 0, 0::BIGINT FROM kb_entities
    UNION ALL
    SELECT tail, hops + 1, count(*) FROM reached JOIN steps ON head = qid
    WHERE tail NOT IN (SELECT qid FROM recurring.reached) GROUP BY tail, hops
)
FROM reached WHERE hops > 0"""

KG_COMPONENTS = f"""
WITH RECURSIVE {EDGES_CTE},
both_ways AS (SELECT head, tail FROM edges UNION SELECT tail, head FROM edges),
lowest(node, component) USING KEY (node) AS (
    SELECT DISTINCT head, head FROM both_ways
    UNION ALL
    SELECT tail, min(offer.component)
    FROM lowest offer JOIN both_ways ON head = offer.node JOIN recurring.lowest held ON held.node = tail
    WHERE offer.component < held.component GROUP BY tail
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM lowest"""

KG_ENTITY_RANK = f"""
WITH RECURSIVE {EDGES_CTE},
arcs AS (SELECT *, count(*) OVER (PARTITION BY head) AS ways FROM (SELECT DISTINCT head, tail FROM edges)),
nodes AS (SELECT *, count(*) OVER () AS n FROM (SELECT head AS node FROM arcs UNION SELECT tail FROM arcs)),
ranks AS (
    SELECT 0 AS step, node, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, node, n, 0.15 / n + 0.85 * (coalesce(inflow, 0)
           + (SELECT coalesce(sum(score), 0) FROM ranks WHERE node NOT IN (SELECT head FROM arcs)) / n)
    FROM ranks
    LEFT JOIN (SELECT tail, sum(score / ways) AS inflow FROM ranks JOIN arcs ON head = node GROUP BY tail)
    ON tail = node
    WHERE step < 20
)
SELECT node, score FROM ranks WHERE step = 20"""

HIERARCHY_MENTION_ROLLUP = """
WITH RECURSIVE parts AS (
    SELECT qid, reln_id FROM relation_rows
    WHERE reln_type IN ('P131', 'P749') AND regexp_full_match(qid, 'Q[0-9]+') AND regexp_full_match(reln_id, 'Q[0-9]+')
),
below AS (
    SELECT qid AS top, qid FROM (SELECT qid FROM parts UNION SELECT reln_id FROM parts)
    UNION
    SELECT top, parts.qid FROM below JOIN parts ON parts.reln_id = below.qid
)
SELECT top AS qid, count(DISTINCT b.qid) - 1 AS members, count(DISTINCT page_key) FILTER (b.qid = top) AS own_pages,
       count(DISTINCT page_key) AS total_pages
FROM below b LEFT JOIN mentions m ON m.qid = b.qid GROUP BY top"""

MENTION_ROLES = f"""
WITH {_SCORES_CTE}
SELECT page_key, entity_name,
       CASE WHEN count(qid) = 0 THEN 'unknown' WHEN count(qid) > 1 THEN 'target'
            WHEN count(head) = 1 THEN 'reference' ELSE 'isolated' END AS role,
       count(qid)::INT AS candidates, coalesce(list(qid ORDER BY candidate_no) FILTER (head IS NOT NULL), []) AS related
FROM page_names LEFT JOIN options USING (entity_name) LEFT JOIN lists USING (qid) GROUP BY page_key, entity_name"""

TARGET_OVERLAP_SCORES = (
    f"WITH {_SCORES_CTE} SELECT * EXCLUDE (candidate_no) FROM by_targets"
)
REFERENCE_OVERLAP_SCORES = (
    f"WITH {_SCORES_CTE} SELECT * EXCLUDE (candidate_no) FROM by_references"
)
DISAMBIGUATE_BY_TARGETS = f"WITH {_SCORES_CTE} {_best_candidate_sql('by_targets')}"
DISAMBIGUATE_BY_REFERENCES = (
    f"WITH {_SCORES_CTE} {_best_candidate_sql('by_references')}"
)
DISAMBIGUATE_BY_WEIGHTED_REFERENCES = f"""
WITH {_SCORES_CTE} {_best_candidate_sql("(SELECT * REPLACE (weighted_score AS score) FROM by_references)")}"""

DISAMBIGUATE_WITH_FALLBACK = f"""
WITH {_SCORES_CTE}
SELECT page_key, entity_name, qid, 'references' AS route, score
FROM ({_best_candidate_sql("by_references")}) SEMI JOIN anchors USING (page_key)
UNION ALL
SELECT page_key, entity_name, qid, 'targets', score FROM ({_best_candidate_sql("by_targets")}) ANTI JOIN anchors USING (page_key)"""

HARVEST_TO_GRAPH_LINKS = f"""
WITH harvested AS (FROM ({KG_HARVEST}) UNION ALL FROM relation_rows WHERE reln_type NOT IN {_PROPERTIES}),
mentions AS MATERIALIZED ({MENTIONS_DICTIONARY}),
choices AS (WITH relation_rows AS (FROM harvested) FROM ({DISAMBIGUATE_WITH_FALLBACK})),
{CANDIDATES_CTE}
SELECT page_key, span_start, span_end, entity_name, coalesce(c.qid, o.qid) AS qid, e.label,
       coalesce(route, 'unique') AS route, score
FROM mentions LEFT JOIN choices c USING (page_key, entity_name)
LEFT JOIN (SELECT entity_name, qid FROM options WHERE candidates = 1) o USING (entity_name)
LEFT JOIN kb_entities e ON e.qid = coalesce(c.qid, o.qid)"""

DISAMBIGUATION_AGREEMENT = f"""
WITH {_SCORES_CTE},
stored AS (SELECT page_key, entity_name, list(qid) FILTER (qid <> 'NIL') AS qids FROM mentions GROUP BY ALL)
SELECT entity_name, count(*) AS pages, count(*) FILTER (t.qid <> 'NIL' AND r.qid <> 'NIL') AS both_decided,
       count(*) FILTER (t.qid <> 'NIL' AND t.qid = r.qid) AS agreed,
       count(*) FILTER (list_contains(qids, t.qid)) AS targets_as_stored,
       count(*) FILTER (list_contains(qids, r.qid)) AS references_as_stored
FROM ({_best_candidate_sql("by_targets")}) t JOIN ({_best_candidate_sql("by_references")}) r USING (page_key, entity_name)
JOIN stored USING (page_key, entity_name) GROUP BY entity_name"""
