"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant is one complete query over views named after the input tables.
Tests run them in DuckDB and compare with the Spark jobs. They restate each
rule directly (windows, correlated picks, regex joins) rather than follow
the Spark plans, so a planning mistake on either side shows up as a
difference. Weighted means use integer tenths and integer division, rounded
half up, as the jobs do.
"""

from __future__ import annotations

# Run wall clock written into audit columns (equal to plans.model.DEFAULT_AS_OF).
AS_OF = "TIMESTAMP '2026-09-01 00:00:00'"

# Java's Unicode White_Space set, as an RE2 class.
WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

_BASE = r"""
snap AS (SELECT DISTINCT * FROM inquiry_snapshots),
seeded AS (
  SELECT d.intent AS category_id, lower(d.category) AS class_id, c.class_name,
         upper(substr(replace(d.intent, '_', ' '), 1, 1))
           || lower(substr(replace(d.intent, '_', ' '), 2)) AS category_name,
         true AS active
  FROM (SELECT intent, category,
               row_number() OVER (PARTITION BY intent ORDER BY row_seq DESC) AS rn
        FROM source_dialogs) d
  JOIN class_codes c ON c.code = d.category
  WHERE d.rn = 1),
cats AS (
  SELECT category_id, class_id, class_name, category_name, active FROM seeded
  UNION ALL
  SELECT category_id, class_id, class_name, category_name, true FROM promotion_rules r
  WHERE NOT EXISTS (SELECT 1 FROM seeded s WHERE s.category_id = r.category_id)),
tickets AS (
  SELECT inquiry_id, client_name, topic_text, agent_id, captured_at AS opened_at
  FROM (SELECT *, row_number() OVER (PARTITION BY inquiry_id
                                     ORDER BY captured_at DESC, snapshot_id DESC) AS rn
        FROM snap)
  WHERE rn = 1),
hints AS (
  SELECT inquiry_id, category_hint AS category_id
  FROM (SELECT s.*, row_number() OVER (PARTITION BY inquiry_id
                                       ORDER BY captured_at DESC, snapshot_id DESC) AS rn
        FROM snap s
        WHERE EXISTS (SELECT 1 FROM seeded c WHERE c.category_id = s.category_hint))
  WHERE rn = 1),
backlog AS (
  SELECT t.* FROM tickets t
  WHERE NOT EXISTS (SELECT 1 FROM hints h WHERE h.inquiry_id = t.inquiry_id)),
first_rule AS (
  SELECT b.inquiry_id, min(r.priority) AS matched_priority
  FROM backlog b LEFT JOIN promotion_rules r ON regexp_matches(b.topic_text, r.pattern)
  GROUP BY b.inquiry_id),
matched AS (
  SELECT f.inquiry_id, CAST(f.matched_priority AS INTEGER) AS matched_priority,
         r.category_id AS matched_category_id
  FROM first_rule f LEFT JOIN promotion_rules r ON r.priority = f.matched_priority),
labels AS (
  SELECT inquiry_id, category_id FROM hints
  UNION ALL
  SELECT inquiry_id, matched_category_id FROM matched WHERE matched_category_id IS NOT NULL),
classified AS (
  SELECT t.inquiry_id, t.client_name, t.topic_text, t.agent_id, t.opened_at, l.category_id,
         c.category_name, c.class_id, c.class_name
  FROM tickets t JOIN labels l USING (inquiry_id) JOIN cats c USING (category_id)),
assess AS (SELECT DISTINCT agent_id, category_id, accuracy_pct, autofail FROM qa_assessments),
cells AS (
  SELECT v.agent_id, v.category_id,
         CASE WHEN coalesce(a.autofail, false) THEN NULL ELSE a.accuracy_pct END AS accuracy_pct,
         v.n, coalesce(a.autofail, false) AS autofail
  FROM (SELECT agent_id, category_id, count(*) AS n FROM classified
        WHERE agent_id IS NOT NULL GROUP BY agent_id, category_id) v
  LEFT JOIN assess a ON a.agent_id = v.agent_id AND a.category_id = v.category_id),
gated AS (
  SELECT *, CASE WHEN n >= 15 AND NOT autofail THEN accuracy_pct END AS usable_score FROM cells),
class_rollup AS (
  SELECT agent_id, class_id, class_name, count(*) AS category_count,
         count(*) FILTER (WHERE autofail) AS autofail_count,
         sum(n) FILTER (WHERE usable_score IS NOT NULL) AS scored_n,
         CAST(CAST((2 * sum(CAST(usable_score * 10 AS BIGINT) * n)
                    + sum(n) FILTER (WHERE usable_score IS NOT NULL))
                   // (2 * sum(n) FILTER (WHERE usable_score IS NOT NULL)) AS DOUBLE) / 10
              AS DECIMAL(4,1)) AS class_score
  FROM gated JOIN cats USING (category_id)
  GROUP BY agent_id, class_id, class_name),
overall_rollup AS (
  SELECT agent_id,
         CAST(CAST((2 * sum(CAST(class_score * 10 AS BIGINT) * scored_n)
                    + sum(scored_n) FILTER (WHERE class_score IS NOT NULL))
                   // (2 * sum(scored_n) FILTER (WHERE class_score IS NOT NULL)) AS DOUBLE) / 10
              AS DECIMAL(4,1)) AS overall_score,
         CAST(sum(autofail_count) AS BIGINT) AS total_autofails,
         CAST(sum(scored_n) AS BIGINT) AS total_scored_n
  FROM class_rollup GROUP BY agent_id),
accuracy AS (
  SELECT g.agent_id, g.name, g.role, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS total_n,
         CAST(CAST((2 * sum(CAST(c.accuracy_pct * 10 AS BIGINT) * c.n)
                    + sum(c.n) FILTER (WHERE c.accuracy_pct IS NOT NULL))
                   // (2 * sum(c.n) FILTER (WHERE c.accuracy_pct IS NOT NULL)) AS DOUBLE) / 10
              AS DECIMAL(4,1)) AS accuracy,
         coalesce(bool_or(c.autofail), false) AS autofail,
         coalesce(list_sort(list(c.category_id) FILTER (WHERE c.autofail)), []) AS autofail_categories
  FROM support_agents g LEFT JOIN cells c ON c.agent_id = g.agent_id
  GROUP BY g.agent_id, g.name, g.role),
compliance AS (
  SELECT agent_id, category_id,
         CAST(CASE WHEN accuracy_pct IS NOT NULL THEN greatest(45.0, accuracy_pct - 8.0) END
              AS DECIMAL(4,1)) AS pct,
         CAST(n AS BIGINT) AS n, true AS is_derived
  FROM cells
  UNION ALL
  SELECT agent_id, NULL,
         CAST(CASE WHEN accuracy IS NOT NULL
                   THEN greatest(50, CAST(trunc(accuracy) AS BIGINT) - 8) END AS DECIMAL(4,1)),
         total_n, true
  FROM accuracy),
marks AS (SELECT DISTINCT agent_id, criterion, pct FROM criterion_marks),
weights AS (
  SELECT * FROM (VALUES ('accuracy', 35), ('instruction', 25), ('communication', 20),
                        ('speed', 10), ('dataQuality', 10)) w(criterion, weight)),
resolved AS (
  SELECT g.agent_id, k.category_id, w.criterion,
         CAST(CASE w.criterion
           WHEN 'accuracy' THEN CASE WHEN c.agent_id IS NOT NULL THEN c.accuracy_pct ELSE a.accuracy END
           WHEN 'instruction' THEN CASE WHEN ic.agent_id IS NOT NULL THEN ic.pct ELSE io.pct END
           ELSE m.pct END AS DECIMAL(4,1)) AS pct,
         CAST(CASE w.criterion
           WHEN 'accuracy' THEN CASE WHEN c.agent_id IS NOT NULL THEN c.n ELSE a.total_n END
           WHEN 'instruction' THEN CASE WHEN ic.agent_id IS NOT NULL THEN ic.n ELSE io.n END
           ELSE a.total_n END AS BIGINT) AS n,
         CASE w.criterion WHEN 'accuracy' THEN c.agent_id IS NULL
                          WHEN 'instruction' THEN ic.agent_id IS NULL ELSE false END AS is_inherited,
         CASE WHEN w.criterion = 'accuracy'
              THEN coalesce(CASE WHEN c.agent_id IS NOT NULL THEN c.autofail ELSE a.autofail END, false)
              ELSE false END AS autofail
  FROM support_agents g CROSS JOIN cats k CROSS JOIN weights w
  LEFT JOIN cells c ON c.agent_id = g.agent_id AND c.category_id = k.category_id
  LEFT JOIN accuracy a ON a.agent_id = g.agent_id
  LEFT JOIN compliance ic ON ic.agent_id = g.agent_id AND ic.category_id = k.category_id
  LEFT JOIN (SELECT * FROM compliance WHERE category_id IS NULL) io ON io.agent_id = g.agent_id
  LEFT JOIN marks m ON m.agent_id = g.agent_id AND m.criterion = w.criterion),
agent_cats AS (
  SELECT c.category_id, c.agent_id, g.name
  FROM cells c JOIN support_agents g ON g.agent_id = c.agent_id),
overall_criteria AS (
  SELECT a.agent_id, w.criterion, w.weight, a.total_n AS n,
         CASE w.criterion WHEN 'accuracy' THEN a.accuracy
                          WHEN 'instruction' THEN io.pct ELSE m.pct END AS pct
  FROM accuracy a CROSS JOIN weights w
  LEFT JOIN (SELECT * FROM compliance WHERE category_id IS NULL) io ON io.agent_id = a.agent_id
  LEFT JOIN marks m ON m.agent_id = a.agent_id AND m.criterion = w.criterion),
composite_overall AS (
  SELECT a.agent_id, a.autofail,
         CASE WHEN a.autofail THEN NULL ELSE s.score END AS score
  FROM accuracy a LEFT JOIN (
    SELECT agent_id,
           CAST((2 * sum(CAST(pct * 10 AS BIGINT) * weight) + 10 * sum(weight))
                // (20 * sum(weight)) AS INTEGER) AS score
    FROM overall_criteria WHERE pct IS NOT NULL AND n >= 15 GROUP BY agent_id) s
  ON s.agent_id = a.agent_id),
top_names AS (
  SELECT client_name, CAST(rank AS INTEGER) AS rank, category_name, tickets FROM (
    SELECT client_name, category_name, count(*) AS tickets,
           row_number() OVER (PARTITION BY client_name
                              ORDER BY count(*) DESC, category_name ASC) AS rank
    FROM classified GROUP BY client_name, category_name)
  WHERE rank <= 3),
profile AS (
  SELECT t.client_name, CAST(count(*) AS BIGINT) AS total_inquiries,
         coalesce((SELECT list(category_name ORDER BY rank) FROM top_names n
                   WHERE n.client_name = t.client_name), []) AS top_categories,
         max(t.opened_at) AS last_contact
  FROM tickets t GROUP BY t.client_name),
clean AS (
  SELECT * FROM source_dialogs
  WHERE NOT coalesce(regexp_matches(instruction,
          '(?i)(fuck|shit|damn|asshole|bitch|crap|bastard)|\bass\b'), false)
    AND NOT coalesce(regexp_matches(response,
          '(?i)(fuck|shit|damn|asshole|bitch|crap|bastard)|\bass\b'), false)),
"""


def _with(body: str) -> str:
    """The shared CTEs, then ``body``: either a SELECT or more CTEs and a SELECT."""
    body = body.strip()
    base = _BASE.rstrip()
    if body.upper().startswith("SELECT"):
        base = base.rstrip(",")
    return "WITH" + base + "\n" + body + "\n"


CLEANED_TEXT = (r"trim(regexp_replace(regexp_replace(replace(replace({col}, "
                r"'{{{{Order Number}}}}', 'ORD-48213'), '{{{{Invoice Number}}}}', 'INV-77042'), "
                r"'\{{\{{[^}}]+\}}\}}', '', 'g'), '" + WS.replace("{", "{{").replace("}", "}}")
                + r"', ' ', 'g'))")


SEED_TAXONOMY = _with("SELECT * FROM seeded")
CATEGORIES_PER_CLASS = _with(
    "SELECT class_name, count(*) AS category_count FROM seeded GROUP BY class_name")
HUMANIZE_LABELS = (
    "SELECT DISTINCT intent, upper(substr(replace(intent, '_', ' '), 1, 1)) "
    "|| lower(substr(replace(intent, '_', ' '), 2)) AS label FROM source_dialogs")
ROUTE_DRAFT_PROMPTS = _with(
    "SELECT category_id, 'draft_' || category_id AS prompt_key, true AS copilot_only FROM seeded")
CREATE_ARTICLE_SLOTS = _with(
    f"SELECT category_id, category_name AS title, '(pending content)' AS body, "
    f"{AS_OF} AS updated_at, 'seed' AS updated_by FROM seeded")
LOAD_CANONICAL_INQUIRIES = _with("SELECT * FROM tickets")
CLASSIFY_INQUIRIES_INCREMENTAL = _with(
    f"SELECT inquiry_id, category_id, {AS_OF} AS classified_at FROM hints")
UNCLASSIFIED_BACKLOG = _with("SELECT * FROM backlog")
CLOSED_SET_HINTS = _with(
    "SELECT snapshot_id, inquiry_id, category_hint, captured_at FROM snap s "
    "WHERE EXISTS (SELECT 1 FROM seeded c WHERE c.category_id = s.category_hint)")
CLASSIFIED_INQUIRIES = _with("SELECT * FROM classified")
MATCH_PROMOTION_RULES = _with("SELECT * FROM matched")
PROMOTE_BACKLOG_CATEGORIES = _with(
    f"SELECT inquiry_id, matched_category_id AS category_id, {AS_OF} AS classified_at "
    "FROM matched WHERE matched_category_id IS NOT NULL")
PROMOTION_SUMMARY = _with("""
SELECT r.category_id AS bucket, r.priority,
       (SELECT count(*) FROM matched m WHERE m.matched_category_id = r.category_id) AS tickets
FROM promotion_rules r
UNION ALL
SELECT 'still_uncategorized', NULL, count(*) FROM matched WHERE matched_category_id IS NULL""")
BACKLOG_DIGEST = _with("""
, rest AS (SELECT b.inquiry_id, b.topic_text FROM backlog b JOIN matched m USING (inquiry_id)
           WHERE m.matched_category_id IS NULL),
themed AS (
  SELECT r.inquiry_id, (SELECT t.theme FROM backlog_themes t
                        WHERE regexp_matches(r.topic_text, t.pattern)
                        ORDER BY t.priority LIMIT 1) AS theme
  FROM rest r)
SELECT t.theme, t.priority, (SELECT count(*) FROM themed h WHERE h.theme = t.theme) AS tickets
FROM backlog_themes t
UNION ALL SELECT 'other', NULL, count(*) FROM themed WHERE theme IS NULL
UNION ALL SELECT 'total', NULL, count(*) FROM rest""".replace("\n, rest", "rest", 1))
BACKLOG_AGING = _with("""
SELECT client_name, count(*) AS tickets,
       count(*) FILTER (WHERE age < INTERVAL 7 DAY) AS under_7_days,
       count(*) FILTER (WHERE age >= INTERVAL 7 DAY AND age < INTERVAL 30 DAY) AS days_7_to_30,
       count(*) FILTER (WHERE age >= INTERVAL 30 DAY AND age < INTERVAL 90 DAY) AS days_30_to_90,
       count(*) FILTER (WHERE age >= INTERVAL 90 DAY) AS over_90_days, min(opened_at) AS oldest_opened_at
FROM (SELECT b.*, %s - b.opened_at AS age FROM backlog b JOIN matched m USING (inquiry_id)
      WHERE m.matched_category_id IS NULL)
GROUP BY client_name""" % AS_OF)
AGENT_SCORE_TREND = _with("""
SELECT c.agent_id, c.category_id, c.month, c.n, coalesce(j.autofail, false) AS autofail,
       CASE WHEN c.n >= 15 AND NOT coalesce(j.autofail, false) THEN j.accuracy_pct END AS usable_score
FROM (SELECT t.agent_id, l.category_id, CAST(date_trunc('month', t.opened_at) AS DATE) AS month, count(*) AS n
      FROM tickets t JOIN labels l USING (inquiry_id) WHERE t.agent_id IS NOT NULL GROUP BY ALL) c
LEFT JOIN LATERAL (
  SELECT q.accuracy_pct, q.autofail FROM qa_assessment_log q
  WHERE q.agent_id = c.agent_id AND q.category_id = c.category_id AND q.assessed_at < c.month + INTERVAL 1 MONTH
  ORDER BY q.assessed_at DESC, q.assessment_id DESC LIMIT 1) j ON true""")
VOLUME_BY_CLASS = _with(
    "SELECT s.class_name, count(*) AS tickets FROM hints h JOIN seeded s USING (category_id) "
    "GROUP BY s.class_name")
CATEGORY_TRAFFIC = _with("""
SELECT c.category_id, c.class_id, c.class_name, c.category_name,
       (SELECT count(*) FROM labels l WHERE l.category_id = c.category_id) AS traffic
FROM cats c""")
SNAPSHOT_INFLATION = """
SELECT count(*) AS raw_rows, count(DISTINCT snapshot_id) AS snapshots,
       count(DISTINCT inquiry_id) AS tickets,
       CAST(count(DISTINCT snapshot_id) AS DOUBLE) / nullif(count(DISTINCT inquiry_id), 0) AS inflation
FROM inquiry_snapshots"""
SCORE_AGENTS = _with("SELECT * FROM cells")
GATE_AGENT_SCORES = _with("SELECT * FROM gated")
CLASS_SCORE_ROLLUP = _with("SELECT * FROM class_rollup")
OVERALL_SCORE_ROLLUP = _with("SELECT * FROM overall_rollup")
AGENT_ACCURACY_UNGATED = _with("SELECT * FROM accuracy")
AGENT_COVERAGE = _with(
    "SELECT agent_id, count(*) AS categories_covered, count(*) FILTER (WHERE autofail) AS autofails, "
    "sum(n) AS total_n FROM cells GROUP BY agent_id")
BAND_SCORE_CELLS = _with("""
SELECT agent_id, category_id, accuracy_pct,
       CASE WHEN accuracy_pct IS NULL THEN 'muted' WHEN accuracy_pct >= 80 THEN 'ok'
            WHEN accuracy_pct >= 55 THEN 'warn' ELSE 'bad' END AS band
FROM cells""")
DERIVE_INSTRUCTION_COMPLIANCE = _with("SELECT * FROM compliance")
AGENTS_FOR_CATEGORY = _with("SELECT * FROM agent_cats")
RESOLVE_AGENT_CRITERIA = _with(
    "SELECT agent_id, category_id, criterion, pct, n, is_inherited, "
    "pct IS NOT NULL AND coalesce(n >= 15, false) AS is_sufficient, autofail FROM resolved")
COMPOSITE_SCORE_OVERALL = _with("SELECT * FROM composite_overall")
COMPOSITE_SCORE_BY_CATEGORY = _with("""
SELECT p.category_id, p.agent_id, coalesce(c.autofail, false) AS autofail,
       CASE WHEN coalesce(c.autofail, false) THEN NULL ELSE s.score END AS score
FROM agent_cats p
LEFT JOIN cells c ON c.agent_id = p.agent_id AND c.category_id = p.category_id
LEFT JOIN (
  SELECT r.agent_id, r.category_id,
         CAST((2 * sum(CAST(r.pct * 10 AS BIGINT) * w.weight) + 10 * sum(w.weight))
              // (20 * sum(w.weight)) AS INTEGER) AS score
  FROM resolved r JOIN weights w USING (criterion)
  WHERE r.pct IS NOT NULL AND r.n >= 15
  GROUP BY r.agent_id, r.category_id) s
ON s.agent_id = p.agent_id AND s.category_id = p.category_id""")
INSTRUCTION_ALERTS = _with("""
SELECT category_id, count(*) AS agent_count, list_sort(list(agent_id)) AS agents
FROM cells WHERE n >= 15 AND accuracy_pct IS NOT NULL AND accuracy_pct < 60
GROUP BY category_id HAVING count(*) >= 2""")
AGENT_SCORECARD_SUMMARY = _with("""
SELECT g.agent_id, g.name, o.overall_score, o.total_scored_n, a.accuracy, a.total_n, a.autofail,
       c.score AS composite,
       CASE WHEN c.score IS NULL THEN 'muted' WHEN c.score >= 80 THEN 'ok'
            WHEN c.score >= 55 THEN 'warn' ELSE 'bad' END AS band
FROM support_agents g
LEFT JOIN overall_rollup o ON o.agent_id = g.agent_id
LEFT JOIN accuracy a ON a.agent_id = g.agent_id
LEFT JOIN composite_overall c ON c.agent_id = g.agent_id""")
AGENT_OVERALL_FROM_SNAPSHOTS = _with("""
, hint_cells AS (
  SELECT v.agent_id, v.category_id,
         CASE WHEN coalesce(a.autofail, false) THEN NULL ELSE a.accuracy_pct END AS accuracy_pct,
         v.n, coalesce(a.autofail, false) AS autofail
  FROM (SELECT t.agent_id, h.category_id, count(*) AS n
        FROM tickets t JOIN hints h USING (inquiry_id)
        WHERE t.agent_id IS NOT NULL GROUP BY t.agent_id, h.category_id) v
  LEFT JOIN assess a ON a.agent_id = v.agent_id AND a.category_id = v.category_id),
hint_classes AS (
  SELECT agent_id, class_id,
         sum(n) FILTER (WHERE u IS NOT NULL) AS scored_n,
         count(*) FILTER (WHERE autofail) AS autofail_count,
         CAST(CAST((2 * sum(CAST(u * 10 AS BIGINT) * n) + sum(n) FILTER (WHERE u IS NOT NULL))
                   // (2 * sum(n) FILTER (WHERE u IS NOT NULL)) AS DOUBLE) / 10
              AS DECIMAL(4,1)) AS class_score
  FROM (SELECT *, CASE WHEN n >= 15 AND NOT autofail THEN accuracy_pct END AS u FROM hint_cells)
  JOIN cats USING (category_id)
  GROUP BY agent_id, class_id)
SELECT agent_id,
       CAST(CAST((2 * sum(CAST(class_score * 10 AS BIGINT) * scored_n)
                  + sum(scored_n) FILTER (WHERE class_score IS NOT NULL))
                 // (2 * sum(scored_n) FILTER (WHERE class_score IS NOT NULL)) AS DOUBLE) / 10
            AS DECIMAL(4,1)) AS overall_score,
       CAST(sum(autofail_count) AS BIGINT) AS total_autofails,
       CAST(sum(scored_n) AS BIGINT) AS total_scored_n
FROM hint_classes GROUP BY agent_id""".replace("\n, hint_cells", "hint_cells", 1))
CLIENT_TOP_CATEGORIES = _with("SELECT * FROM top_names")
BUILD_CLIENT_PROFILES = _with("SELECT * FROM profile")
TOP_CLIENTS = _with("""
SELECT CAST(row_number() OVER (ORDER BY total_inquiries DESC, client_name) AS INTEGER) AS rank,
       client_name, total_inquiries, top_categories
FROM profile ORDER BY total_inquiries DESC, client_name LIMIT 5""")
RECENT_EXAMPLES_PER_CATEGORY = _with("""
SELECT category_id, CAST(rank AS INTEGER) AS rank, inquiry_id, client_name, topic_text, agent_id,
       opened_at, traffic
FROM (SELECT *, row_number() OVER (PARTITION BY category_id
                                   ORDER BY opened_at DESC, inquiry_id) AS rank,
             count(*) OVER (PARTITION BY category_id) AS traffic
      FROM classified)
WHERE rank <= 6""")
READ_SOURCE_DIALOGS = "SELECT row_seq, instruction, response, intent, category FROM source_dialogs"
FILTER_BLOCKED_DIALOGS = _with(
    "SELECT row_seq, instruction, response, intent, category FROM clean")
CLEAN_TEMPLATE_TEXT = ("SELECT row_seq, " + CLEANED_TEXT.format(col="response")
                       + " AS cleaned FROM source_dialogs")
FORMAT_TICKET_IDS = """
SELECT row_seq, seq_no, printf('INQ-%05d', seq_no) AS inquiry_id,
       printf('INQ-UNCAT-%04d', seq_no) AS backlog_id
FROM (SELECT row_seq, CAST(row_number() OVER (ORDER BY row_seq) AS BIGINT) AS seq_no
      FROM source_dialogs)"""
FILL_ARTICLE_BODIES = _with(f"""
SELECT d.intent AS category_id, s.category_name AS title,
       {CLEANED_TEXT.format(col="d.response")} AS body,
       {AS_OF} AS updated_at, 'fill_client_articles_text' AS updated_by
FROM (SELECT *, row_number() OVER (PARTITION BY intent ORDER BY row_seq) AS rn
      FROM clean WHERE response IS NOT NULL) d
JOIN seeded s ON s.category_id = d.intent
WHERE d.rn = 1""")
RESOLVE_SHARED_BLOCKS = """
WITH users AS (SELECT category_id, shared_block_id FROM kb_content WHERE shared_block_id IS NOT NULL),
latest AS (SELECT block_id, version, text FROM (
  SELECT *, row_number() OVER (PARTITION BY block_id ORDER BY version DESC) AS rn
  FROM shared_blocks) WHERE rn = 1)
SELECT u.category_id, u.shared_block_id, l.version AS block_version, l.text AS block_text,
       coalesce((SELECT list_sort(list(o.category_id)) FROM users o
                 WHERE o.shared_block_id = u.shared_block_id
                   AND o.category_id <> u.category_id), []) AS other_users
FROM users u LEFT JOIN latest l ON l.block_id = u.shared_block_id"""
SCAN_TEXT_LEAKS = r"""
WITH texts AS (
  SELECT 'kb_content' AS source, category_id AS ref, body AS text FROM kb_content
  UNION ALL
  SELECT DISTINCT 'kb_events', CAST(seq AS VARCHAR), text FROM kb_events WHERE text IS NOT NULL)
SELECT source, ref, coalesce(regexp_matches(text, '\{\{[^}]+\}\}|#[0-9]{3,}'), false) AS leak,
       coalesce(regexp_extract_all(text, '\{\{[^}]+\}\}|#[0-9]{3,}'), []) AS evidence
FROM texts"""
ANSWER_OVERLAP = r"""
WITH d AS (SELECT DISTINCT draft_id, inquiry_id, category_id, draft, reference_answer
           FROM reply_drafts),
w AS (SELECT *, list_distinct(regexp_extract_all(lower(draft), '[\p{L}\p{Nd}]+')) AS a,
             list_distinct(regexp_extract_all(lower(reference_answer), '[\p{L}\p{Nd}]+')) AS b
      FROM d)
SELECT draft_id, inquiry_id, category_id,
       CASE WHEN draft IS NULL OR reference_answer IS NULL THEN NULL
            WHEN len(list_distinct(list_concat(a, b))) = 0 THEN 100.0
            ELSE 100.0 * len(list_intersect(a, b)) / len(list_distinct(list_concat(a, b))) END
         AS match_pct
FROM w"""
FLAG_REPLY_DIVERGENCE = ("SELECT draft_id, match_pct, coalesce(match_pct < 80, false) AS diverges "
                         "FROM (" + ANSWER_OVERLAP + ")")
CONTENT_COVERAGE = _with(f"""
, arts AS (
  SELECT category_id, {CLEANED_TEXT.format(col="d.response")} AS body FROM (
    SELECT *, row_number() OVER (PARTITION BY intent ORDER BY row_seq) AS rn
    FROM clean WHERE response IS NOT NULL) d
  JOIN seeded s ON s.category_id = d.intent WHERE d.rn = 1),
all_arts AS (
  SELECT c.category_id, coalesce(a.body, CASE WHEN s.category_id IS NOT NULL
         THEN '(pending content)'
         ELSE '(pending content -- newly promoted, not yet written)' END) AS body
  FROM cats c LEFT JOIN arts a USING (category_id) LEFT JOIN seeded s USING (category_id))
SELECT (SELECT count(*) FROM cats) AS routed_categories,
       (SELECT count(*) FROM all_arts) AS article_slots,
       (SELECT count(*) FROM all_arts WHERE body NOT IN ('(pending content)',
          '(pending content -- newly promoted, not yet written)')) AS filled_articles,
       (SELECT count(*) FROM kb_content WHERE source_type = 'external') AS external_sources,
       (SELECT count(*) FROM kb_content WHERE source_type = 'internal') AS internal_sources
""".replace("\n, arts", "arts", 1))

_ARTICLES = f"""
filled AS (
  SELECT d.intent AS category_id, {CLEANED_TEXT.format(col="d.response")} AS body FROM (
    SELECT *, row_number() OVER (PARTITION BY intent ORDER BY row_seq) AS rn
    FROM clean WHERE response IS NOT NULL) d
  JOIN seeded s ON s.category_id = d.intent WHERE d.rn = 1),
articles AS (
  SELECT c.category_id, coalesce(f.body, CASE WHEN s.category_id IS NOT NULL
         THEN '(pending content)'
         ELSE '(pending content -- newly promoted, not yet written)' END) AS body
  FROM cats c LEFT JOIN filled f USING (category_id) LEFT JOIN seeded s USING (category_id)),
enriched AS (
  SELECT a.category_id, coalesce(k.body, a.body) AS text,
         coalesce(k.source_type, 'internal') AS source_type,
         CASE WHEN k.category_id IS NOT NULL
              THEN [{{'statement': k.legal_statement,
                      'verdict': CASE WHEN k.source_type = 'external' THEN 'confirmed'
                                      ELSE 'internal' END}}]
              ELSE [] END AS statements
  FROM articles a LEFT JOIN kb_content k USING (category_id)),
valid_events AS (
  SELECT * FROM (SELECT DISTINCT * FROM kb_events) e
  WHERE action IN ('save_draft', 'publish', 'discard_draft', 'restore',
                   'confirm_generalization', 'confirm_legal', 'toggle_reference')
    AND NOT (action IN ('save_draft', 'publish', 'restore') AND text IS NULL)
    AND EXISTS (SELECT 1 FROM articles a WHERE a.category_id = e.category_id)),
"""

ENRICH_ARTICLES = _with(_ARTICLES + """
SELECT category_id, text, source_type, statements, true AS generalization_confirmed,
       true AS reference_confirmed, 1 AS history_count
FROM enriched""")

ARTICLE_STATE = _with(_ARTICLES + """
last_pub AS (
  SELECT category_id, text AS pub FROM (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY seq DESC) AS rn
    FROM valid_events WHERE action IN ('publish', 'restore'))
  WHERE rn = 1),
last_draft AS (
  SELECT category_id, CASE WHEN action = 'save_draft' THEN text END AS draft FROM (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY seq DESC) AS rn
    FROM valid_events WHERE action IN ('save_draft', 'discard_draft', 'publish', 'restore'))
  WHERE rn = 1)
SELECT e.category_id, coalesce(p.pub, e.text) AS published_text, d.draft AS draft_text,
       coalesce(d.draft IS NOT NULL AND d.draft <> coalesce(p.pub, e.text), false) AS draft_pending,
       (SELECT count(*) FROM valid_events v WHERE v.category_id = e.category_id) AS events_applied
FROM enriched e LEFT JOIN last_pub p USING (category_id) LEFT JOIN last_draft d USING (category_id)""")

CHECK_WAREHOUSE_CONSTRAINTS = _with("""
SELECT 'inquiry_snapshots' AS table_name, 'primary_key' AS "check", 'snapshot_id' AS column_name,
       CAST(snapshot_id AS VARCHAR) AS bad_value, count(*) AS rows
FROM (SELECT DISTINCT * FROM inquiry_snapshots) GROUP BY snapshot_id HAVING count(*) >= 2
UNION ALL
SELECT 'qa_assessments', 'primary_key', 'agent_id|category_id', agent_id || '|' || category_id,
       count(*)
FROM (SELECT DISTINCT * FROM qa_assessments) GROUP BY agent_id, category_id HAVING count(*) >= 2
UNION ALL
SELECT 'inquiry_snapshots', 'not_null', 'inquiry_id', NULL, count(*) FROM inquiry_snapshots
WHERE inquiry_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'inquiry_snapshots', 'not_null', 'client_name', NULL, count(*) FROM inquiry_snapshots
WHERE client_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'inquiry_snapshots', 'not_null', 'topic_text', NULL, count(*) FROM inquiry_snapshots
WHERE topic_text IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'inquiry_snapshots', 'not_null', 'captured_at', NULL, count(*) FROM inquiry_snapshots
WHERE captured_at IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'qa_assessments', 'foreign_key', 'category_id', category_id, count(*) FROM qa_assessments q
WHERE category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cats c WHERE c.category_id = q.category_id)
GROUP BY category_id
UNION ALL
SELECT 'inquiry_snapshots', 'foreign_key', 'agent_id', agent_id, count(*) FROM inquiry_snapshots s
WHERE agent_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM support_agents g WHERE g.agent_id = s.agent_id)
GROUP BY agent_id
UNION ALL
SELECT 'criterion_marks', 'foreign_key', 'agent_id', agent_id, count(*) FROM criterion_marks m
WHERE agent_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM support_agents g WHERE g.agent_id = m.agent_id)
GROUP BY agent_id
UNION ALL
SELECT 'kb_events', 'foreign_key', 'category_id', category_id, count(*) FROM kb_events e
WHERE category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cats c WHERE c.category_id = e.category_id)
GROUP BY category_id""")

FLATTEN_CATALOG = _with("""
SELECT c.class_id, c.class_name, c.category_id, c.category_name,
       (SELECT count(*) FROM labels l WHERE l.category_id = c.category_id) AS traffic
FROM cats c""")

_REVIEW = _ARTICLES + r"""
state AS (
  SELECT e.category_id, coalesce(p.pub, e.text) AS published_text, d.draft AS draft_text,
         coalesce(d.draft IS NOT NULL AND d.draft <> coalesce(p.pub, e.text), false) AS draft_pending
  FROM enriched e
  LEFT JOIN (SELECT category_id, text AS pub FROM (
               SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY seq DESC) AS rn
               FROM valid_events WHERE action IN ('publish', 'restore')) WHERE rn = 1) p
    USING (category_id)
  LEFT JOIN (SELECT category_id, CASE WHEN action = 'save_draft' THEN text END AS draft FROM (
               SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY seq DESC) AS rn
               FROM valid_events
               WHERE action IN ('save_draft', 'discard_draft', 'publish', 'restore')) WHERE rn = 1) d
    USING (category_id)),
steps AS (
  SELECT v.category_id, v.seq, v.action, v.actor, v.ts, v.text,
         coalesce(lag(v.text) OVER (PARTITION BY v.category_id ORDER BY v.seq), e.text) AS prev
  FROM valid_events v JOIN enriched e USING (category_id)
  WHERE v.action IN ('publish', 'restore')),
entries AS (
  SELECT category_id, seq AS history_seq, action AS kind, actor, ts, prev AS text
  FROM steps WHERE action = 'restore' OR text <> prev),
history AS (
  SELECT category_id, history_seq,
         row_number() OVER (PARTITION BY category_id ORDER BY history_seq DESC) AS position,
         kind, actor, ts, text
  FROM entries
  UNION ALL
  SELECT e.category_id, 0,
         (SELECT count(*) FROM entries x WHERE x.category_id = e.category_id) + 1,
         'baseline', 'Knowledge base import', CAST(NULL AS TIMESTAMP), CAST(NULL AS VARCHAR)
  FROM enriched e),
gen AS (
  SELECT category_id, arg_max(flag, seq) AS g FROM (
    SELECT category_id, seq, false AS flag FROM steps WHERE action = 'publish' AND text <> prev
    UNION ALL
    SELECT category_id, seq, true FROM valid_events WHERE action = 'confirm_generalization')
  GROUP BY category_id),
resets AS (
  SELECT category_id, max(seq) AS reset_seq FROM steps
  WHERE action = 'publish' AND text <> prev GROUP BY category_id),
confirms AS (
  SELECT category_id, statement_idx AS pos, max(seq) AS cseq FROM valid_events
  WHERE action = 'confirm_legal' AND statement_idx IS NOT NULL GROUP BY category_id, statement_idx),
stmts AS (
  SELECT category_id, source_type, unnest(range(len(statements))) AS pos,
         unnest(statements) AS st
  FROM enriched),
verdict_lists AS (
  SELECT s.category_id,
         list(CASE WHEN c.cseq IS NOT NULL AND (r.reset_seq IS NULL OR s.source_type <> 'external'
                                                OR c.cseq > r.reset_seq) THEN 'confirmed'
                   WHEN r.reset_seq IS NOT NULL AND s.source_type = 'external' THEN 'unverified'
                   ELSE s.st.verdict END ORDER BY s.pos) AS verdicts
  FROM stmts s LEFT JOIN resets r USING (category_id)
  LEFT JOIN confirms c ON c.category_id = s.category_id AND c.pos = s.pos
  GROUP BY s.category_id),
review AS (
  SELECT e.category_id, coalesce(g.g, true) AS generalization_confirmed,
         coalesce(v.verdicts, CAST([] AS VARCHAR[])) AS verdicts,
         (SELECT count(*) FROM valid_events t
          WHERE t.category_id = e.category_id AND t.action = 'toggle_reference') % 2 = 0
           AS reference_confirmed
  FROM enriched e LEFT JOIN gen g USING (category_id) LEFT JOIN verdict_lists v USING (category_id)),
status AS (
  SELECT r.category_id,
         CASE WHEN len(r.verdicts) = 0 THEN 'unknown'
              WHEN list_contains(r.verdicts, 'disputed') THEN 'bad'
              WHEN list_contains(r.verdicts, 'unverified') THEN 'warning' ELSE 'ok' END AS law_status,
         CASE WHEN coalesce(regexp_matches(s.published_text, '\{\{[^}]+\}\}|#[0-9]{3,}'), false)
              THEN 'warn' WHEN r.generalization_confirmed THEN 'ok' ELSE 'unk' END
           AS generalized_status,
         CASE WHEN r.reference_confirmed THEN 'ok' ELSE 'unk' END AS reference_status
  FROM review r JOIN state s USING (category_id)),
"""

ARTICLE_HISTORY = _with(_REVIEW + "SELECT * FROM history")
REVIEW_STATE = _with(_REVIEW + "SELECT * FROM review")
REVIEW_STATUS = _with(_REVIEW + "SELECT * FROM status")
KB_REVIEW_DASHBOARD = _with(_REVIEW + """
SELECT a.category_id, c.class_name, c.category_name, s.published_text, s.draft_pending,
       (SELECT count(*) FROM history h WHERE h.category_id = a.category_id) AS versions,
       t.law_status, t.generalized_status, t.reference_status,
       (SELECT count(*) FROM labels l WHERE l.category_id = a.category_id) AS traffic
FROM articles a JOIN cats c USING (category_id)
LEFT JOIN state s USING (category_id) LEFT JOIN status t USING (category_id)""")
CATALOG_DOCUMENTS = _with("""
SELECT class_id, class_name,
       list({'category_id': category_id, 'category_name': category_name, 'traffic': traffic}
            ORDER BY category_name, category_id) AS categories
FROM (SELECT c.*, (SELECT count(*) FROM labels l WHERE l.category_id = c.category_id) AS traffic
      FROM cats c)
GROUP BY class_id, class_name""")

EXPORT_ARTICLES_CSV = _with(_ARTICLES + """
SELECT c.class_id, c.class_name, a.category_id, c.category_name, c.category_name AS title, a.body
FROM articles a JOIN cats c USING (category_id)""")
EXPORT_CLASSIFICATIONS_CSV = _with("SELECT inquiry_id, category_id FROM labels")
EXPORT_AGENT_SCORES_CSV = _with("SELECT agent_id, category_id, accuracy_pct, n, autofail FROM cells")
EXPORT_CLIENT_PROFILES_CSV = _with("SELECT * FROM profile")
EXPORT_EXAMPLE_TICKETS_CSV = _with(
    "SELECT inquiry_id, category_id, client_name, topic_text, agent_id, opened_at FROM classified")
READ_BACK_EXPORTS = _with("""
SELECT 'articles.csv' AS file_name, (SELECT count(*) FROM cats) AS records
UNION ALL SELECT 'classification.csv', (SELECT count(*) FROM labels)
UNION ALL SELECT 'agent_category_scores.csv', (SELECT count(*) FROM cells)
UNION ALL SELECT 'client_profile.csv', (SELECT count(*) FROM profile)
UNION ALL SELECT 'example_tickets.csv', (SELECT count(*) FROM classified)""")
EXPORT_DASHBOARD_FILES = READ_BACK_EXPORTS
INGEST_TICKET_SNAPSHOTS = """
SELECT DISTINCT * FROM inquiry_snapshots
WHERE snapshot_id IS NOT NULL AND inquiry_id IS NOT NULL AND client_name IS NOT NULL
  AND topic_text IS NOT NULL AND captured_at IS NOT NULL"""
STREAM_SNAPSHOT_STAGING = INGEST_TICKET_SNAPSHOTS
INGEST_UNCATEGORIZED_BACKLOG = _with("""
SELECT *, 'uncategorized' AS category_hint FROM tickets WHERE starts_with(inquiry_id, 'INQ-UNCAT-')""")
WAREHOUSE_REFRESH_RUN = _with("""
SELECT 'categories' AS table_name, (SELECT count(*) FROM cats) AS rows
UNION ALL SELECT 'category_prompt_map', (SELECT count(*) FROM cats)
UNION ALL SELECT 'raw_inquiry_snapshots', (SELECT count(DISTINCT snapshot_id) FROM inquiry_snapshots
                                           WHERE inquiry_id IS NOT NULL AND client_name IS NOT NULL
                                             AND topic_text IS NOT NULL AND captured_at IS NOT NULL)
UNION ALL SELECT 'inquiries', (SELECT count(*) FROM tickets)
UNION ALL SELECT 'classifications', (SELECT count(*) FROM labels)
UNION ALL SELECT 'articles', (SELECT count(*) FROM cats)
UNION ALL SELECT 'agent_category_scores', (SELECT count(*) FROM cells)
UNION ALL SELECT 'client_profile', (SELECT count(*) FROM profile)""")

TICKET_HISTORY = """
WITH moments AS (
  SELECT DISTINCT inquiry_id, captured_at, snapshot_id, client_name, agent_id, category_hint
  FROM inquiry_snapshots
  WHERE snapshot_id IS NOT NULL AND inquiry_id IS NOT NULL AND client_name IS NOT NULL
    AND topic_text IS NOT NULL AND captured_at IS NOT NULL
  QUALIFY dense_rank() OVER (PARTITION BY inquiry_id, captured_at ORDER BY snapshot_id DESC) = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR lag(client_name) OVER w IS DISTINCT FROM client_name
    OR lag(agent_id) OVER w IS DISTINCT FROM agent_id
    OR lag(category_hint) OVER w IS DISTINCT FROM category_hint AS starts
  FROM moments WINDOW w AS (PARTITION BY inquiry_id ORDER BY captured_at))
SELECT inquiry_id, captured_at, lead(captured_at) OVER (PARTITION BY inquiry_id ORDER BY captured_at),
  client_name, agent_id, category_hint
FROM marked WHERE starts
"""
SUGGEST_REFERENCE_ANSWERS = _with(r"""
asked AS (SELECT inquiry_id, category_id,
                 list_distinct(regexp_extract_all(lower(topic_text), '[\p{L}\p{Nd}]+')) AS a FROM classified),
known AS (SELECT row_seq, intent AS category_id, response,
                 list_distinct(regexp_extract_all(lower(instruction), '[\p{L}\p{Nd}]+')) AS b
          FROM clean WHERE response IS NOT NULL),
sets AS (SELECT DISTINCT category_id, a FROM asked WHERE len(a) > 0),
scored AS (SELECT s.category_id, s.a, k.row_seq, k.response,
                  100.0::DOUBLE * len(list_intersect(s.a, k.b))
                    / (len(s.a) + len(k.b) - len(list_intersect(s.a, k.b))) AS match_pct
           FROM sets s JOIN known k USING (category_id)),
best AS (SELECT * FROM scored WHERE match_pct >= 80
         QUALIFY row_number() OVER (PARTITION BY category_id, a ORDER BY match_pct DESC, row_seq) = 1)
SELECT q.inquiry_id, q.category_id, b.row_seq, b.match_pct, """ + CLEANED_TEXT.format(col="b.response") + """ AS reference_answer
FROM asked q JOIN best b ON b.category_id = q.category_id AND b.a = q.a""")
ARTICLE_VERSION_IMPACT = _with(_REVIEW + r"""
versions AS (
  SELECT category_id, seq AS version_seq, ts AS effective_from FROM steps WHERE text <> prev
  UNION ALL SELECT category_id, 0, CAST(NULL AS TIMESTAMP) FROM enriched),
judged AS (SELECT DISTINCT * FROM qa_assessment_log WHERE NOT autofail AND accuracy_pct IS NOT NULL),
flagged AS (""" + FLAG_REPLY_DIVERGENCE + r"""),
items AS (
  SELECT category_id, opened_at AS at, 'ticket' AS kind, CAST(NULL AS DECIMAL(4,1)) AS pct, NULL AS diverges FROM classified
  UNION ALL SELECT category_id, assessed_at, 'assessment', accuracy_pct, NULL FROM judged
  UNION ALL SELECT d.category_id, t.opened_at, 'draft', NULL, o.diverges
  FROM (SELECT DISTINCT draft_id, category_id, inquiry_id FROM reply_drafts) d
  JOIN tickets t USING (inquiry_id) JOIN flagged o USING (draft_id)),
dated AS (
  SELECT i.*, (SELECT max(v.version_seq) FROM versions v WHERE v.category_id = i.category_id
               AND (v.effective_from IS NULL OR v.effective_from <= i.at)) AS version_seq
  FROM items i)
SELECT v.category_id, v.version_seq, v.effective_from,
       count(*) FILTER (WHERE kind = 'ticket') AS tickets, count(*) FILTER (WHERE kind = 'assessment') AS assessments,
       CAST((2 * sum(CAST(pct * 10 AS BIGINT)) + count(pct)) // (2 * count(pct)) AS DECIMAL(20,0)) * 0.1 AS accuracy,
       count(*) FILTER (WHERE kind = 'draft') AS drafts, count(*) FILTER (WHERE diverges) AS diverging_drafts
FROM versions v LEFT JOIN dated d USING (category_id, version_seq) GROUP BY ALL""")
REPEAT_CONTACTS = _with("""
judged AS (SELECT c.*, EXISTS (
             SELECT 1 FROM classified d
             WHERE d.client_name = c.client_name AND d.category_id = c.category_id
               AND d.opened_at > c.opened_at AND d.opened_at <= c.opened_at + INTERVAL 7 DAY) AS came_back
           FROM classified c
           WHERE c.agent_id IS NOT NULL AND c.opened_at <= (SELECT max(opened_at) FROM classified) - INTERVAL 7 DAY),
counted AS (SELECT agent_id, category_id, count(*) AS tickets, count(*) FILTER (WHERE came_back) AS repeated
            FROM judged GROUP BY ALL)
SELECT *, CASE WHEN tickets >= 15
          THEN CAST(((2000 * (tickets - repeated) + tickets) // (2 * tickets)) / 10.0 AS DECIMAL(4,1)) END AS resolved_pct
FROM counted""")
DAILY_VOLUME_ALERTS = _with("""
span AS (SELECT min(CAST(opened_at AS DATE)) AS first, max(CAST(opened_at AS DATE)) AS last FROM classified),
days AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
daily AS (SELECT c.category_id, d.day, count(t.inquiry_id) AS tickets
          FROM (SELECT DISTINCT category_id FROM classified) c CROSS JOIN days d
          LEFT JOIN classified t ON t.category_id = c.category_id AND CAST(t.opened_at AS DATE) = d.day GROUP BY ALL),
sums AS (SELECT *, sum(tickets) OVER w AS s, sum(tickets * tickets) OVER w AS q FROM daily
         WINDOW w AS (PARTITION BY category_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT category_id, day, tickets, s / 28.0::DOUBLE AS usual,
       tickets >= 15 AND 28 * tickets > s AND (28 * tickets - s) * (28 * tickets - s) > 9 * (28 * q - s * s) AS is_spike
FROM sums WHERE day >= (SELECT first FROM span) + INTERVAL 28 DAY""")
CONFUSED_CATEGORIES = _with("""
carried AS (SELECT DISTINCT inquiry_id, category_hint AS label FROM snap
            WHERE category_hint IN (SELECT category_id FROM seeded)),
both_labels AS (SELECT a.inquiry_id, a.label AS category_a, b.label AS category_b
                FROM carried a JOIN carried b ON a.inquiry_id = b.inquiry_id AND a.label < b.label)
SELECT category_a, category_b, count(*) AS tickets,
       (SELECT count(DISTINCT inquiry_id) FROM carried WHERE label IN (category_a, category_b)) AS either,
       count(*) FILTER (WHERE h.category_id = category_a) AS labelled_a,
       count(*) FILTER (WHERE h.category_id = category_b) AS labelled_b
FROM both_labels JOIN hints h USING (inquiry_id) GROUP BY category_a, category_b""")
COMPARE_AGENTS_WITH_PEERS = _with("""
scored AS (SELECT agent_id, category_id, n, accuracy_pct AS score FROM cells
           WHERE n >= 15 AND NOT autofail AND accuracy_pct IS NOT NULL),
beside AS (SELECT a.agent_id, a.category_id, a.n, a.score, sum(b.score * b.n) AS points, sum(b.n) AS peers_n
           FROM scored a JOIN scored b ON a.category_id = b.category_id AND a.agent_id <> b.agent_id GROUP BY ALL)
SELECT agent_id, count(*) AS categories, sum(n) AS scored_n, sum(score * n)::DOUBLE / sum(n) AS score,
       sum(n * (points::DOUBLE / peers_n)) / sum(n) AS peer_score,
       count(*) FILTER (WHERE score * peers_n < points) AS below_peers
FROM beside GROUP BY agent_id""")
