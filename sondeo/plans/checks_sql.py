"""Reference SQL (DuckDB dialect) for per-poll views and quality checks."""

from sondeo.functions.stats import mean_half_even_sql
from sondeo.plans.preparation_sql import NUMBERED_CTE, PREPARED_CTE, TYPED_POLLS_CTE, chain_until

_PREP = chain_until(PREPARED_CTE)

GRID_CTE = """
race_choice AS (SELECT DISTINCT race, choice FROM prepared WHERE choice IS NOT NULL),
grid AS (
  SELECT p.race, p.poll_id, p.date, c.choice, v.pct AS raw_pct
  FROM (SELECT DISTINCT race, poll_id, end_date AS date FROM prepared) p
  JOIN race_choice c ON c.race = p.race
  LEFT JOIN prepared v ON v.race = p.race AND v.poll_id = p.poll_id AND v.choice = c.choice)"""

POLL_POINTS_SQL = _PREP + "," + GRID_CTE + """
SELECT g.race, g.poll_id, g.date, g.choice,
  CASE WHEN rc.zero_fill THEN coalesce(g.raw_pct, 0.0) ELSE g.raw_pct END AS pct,
  pc.color_hex AS color, 'general' AS quality
FROM grid g JOIN race_config rc ON rc.race = g.race
LEFT JOIN party_colors pc ON pc.party_name = g.choice"""

DISTINCT_POLLS_SQL = _PREP + """
SELECT race, poll_id, min(source_id) AS source_id, max(pollster) AS pollster,
  max(start_date) AS start_date, max(end_date) AS end_date,
  max(published_date) AS published_date, max(method) AS method, max(quality) AS quality,
  max(sample_size) AS sample_size, max(margin_of_error) AS margin_of_error,
  max(duration) AS duration, count(*) AS choices
FROM prepared GROUP BY race, poll_id"""

RACE_SUMMARY_SQL = _PREP + """
SELECT race, count(DISTINCT poll_id) AS polls, min(start_date) AS first_start,
  max(end_date) AS last_end
FROM prepared GROUP BY race"""

POLL_MARGINS_SQL = _PREP + """
SELECT race, poll_id, end_date, lead_pct, rival_pct, lead_pct - rival_pct AS margin
FROM (
  SELECT p.race, p.poll_id, max(p.end_date) AS end_date,
    CASE WHEN max(c.zero_fill::INT) = 1
         THEN coalesce(max(CASE WHEN p.choice = c.lead THEN p.pct END), 0.0)
         ELSE max(CASE WHEN p.choice = c.lead THEN p.pct END) END AS lead_pct,
    CASE WHEN max(c.zero_fill::INT) = 1
         THEN coalesce(max(CASE WHEN p.choice = c.rival THEN p.pct END), 0.0)
         ELSE max(CASE WHEN p.choice = c.rival THEN p.pct END) END AS rival_pct
  FROM prepared p JOIN race_config c ON c.race = p.race
  GROUP BY p.race, p.poll_id)"""

IMPUTED_SAMPLE_SIZE_SQL = _PREP + """
SELECT p.race, p.poll_id, p.choice, coalesce(p.sample_size, m.mean_n) AS sample_size,
  (p.sample_size IS NULL AND m.mean_n IS NOT NULL) AS imputed
FROM prepared p
LEFT JOIN (SELECT race, CAST(round_even(avg(sample_size), 0) AS INTEGER) AS mean_n
           FROM prepared GROUP BY race) m ON m.race = p.race"""

IMPUTED_SHARES_SQL = _PREP + "," + GRID_CTE + """
SELECT g.race, g.poll_id, g.choice,
  CASE WHEN coalesce(g.raw_pct, m.mean_pct) = 0 THEN 0.1
       ELSE coalesce(g.raw_pct, m.mean_pct) END AS pct,
  (g.raw_pct IS NULL AND m.mean_pct IS NOT NULL) AS imputed
FROM grid g
LEFT JOIN (SELECT race, choice, """ + mean_half_even_sql("raw_pct", 1) + """ AS mean_pct
           FROM grid GROUP BY race, choice) m ON m.race = g.race AND m.choice = g.choice"""

POLL_COUNT_SQL = _PREP + "\nSELECT race, count(DISTINCT poll_id) AS polls FROM prepared GROUP BY race"

CHOICE_COUNTS_SQL = _PREP + """
SELECT race, choice, rows,
  CAST(row_number() OVER (PARTITION BY race ORDER BY rows DESC, choice ASC NULLS LAST)
       AS INTEGER) AS rank
FROM (SELECT race, choice, count(*) AS rows FROM prepared GROUP BY race, choice)"""

POLL_TOTALS_SQL = _PREP + """
SELECT race, poll_id, source_id, pollster, total,
  (total IS NULL OR abs(total - 100) > 1e-6) AS bad
FROM (SELECT race, poll_id, min(source_id) AS source_id, max(pollster) AS pollster,
        CASE WHEN count(pct) = count(*) THEN sum(pct) END AS total
      FROM prepared GROUP BY race, poll_id)"""

_TYPED_COLUMNS = ["race", "source_id", "pollster", "sample_size", "margin_of_error", "method",
                  "published_date", "start_date", "end_date", "question", "matchup",
                  "published_label", "party", "party_pct", "candidate_pct", "candidate",
                  "quality", "captured_at"]

MISSINGNESS_SQL = "WITH " + TYPED_POLLS_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(*) - count({c}) AS nulls, count(*) AS rows, "
    f"(count(*) - count({c})) / count(*) AS rate FROM typed" for c in _TYPED_COLUMNS)

FUTURE_DATES_SQL = _PREP + """
SELECT DISTINCT race, published_date, start_date, end_date FROM prepared
WHERE published_date > DATE '2024-05-15' OR start_date > DATE '2024-05-15'
   OR end_date > DATE '2024-05-15'"""

LONGEST_FIELDWORK_SQL = _PREP + """
SELECT race, poll_id, pollster, start_date, end_date, duration,
  CAST(row_number() OVER (PARTITION BY race ORDER BY duration DESC, poll_id) AS INTEGER) AS rank
FROM (SELECT race, poll_id, max(pollster) AS pollster, max(start_date) AS start_date,
        max(end_date) AS end_date, max(duration) AS duration
      FROM prepared GROUP BY race, poll_id)"""

FIELDWORK_HISTOGRAM_SQL = _PREP + """
SELECT race, CAST(floor(duration / 1) * 1 AS INTEGER) AS bin, count(*) AS windows
FROM (SELECT DISTINCT race, published_date, start_date, end_date, duration FROM prepared)
GROUP BY race, bin"""

POLLS_BY_START_SQL = _PREP + """
SELECT race, start_date, polls,
  CAST(row_number() OVER (PARTITION BY race ORDER BY polls DESC, start_date) AS INTEGER) AS rank
FROM (SELECT race, start_date, count(DISTINCT poll_id) AS polls FROM prepared
      GROUP BY race, start_date)"""

METHOD_MIX_SQL = _PREP + """
SELECT m.race, m.method, m.quality, m.polls, q.quality_polls, m.polls / q.quality_polls AS share
FROM (SELECT race, method, quality, count(DISTINCT poll_id) AS polls FROM prepared
      GROUP BY race, method, quality) m
JOIN (SELECT race, quality, count(DISTINCT poll_id) AS quality_polls FROM prepared
      GROUP BY race, quality) q ON q.race = m.race AND q.quality = m.quality"""

DUPLICATE_PUBLICATIONS_SQL = chain_until(NUMBERED_CTE) + """
SELECT race, poll_id, count(DISTINCT published_date) AS dates,
  min(published_date) AS first_published, max(published_date) AS last_published,
  count(*) AS rows
FROM numbered GROUP BY race, poll_id HAVING count(DISTINCT published_date) >= 2"""

UNMAPPED_LABELS_SQL = _PREP + """
SELECT race, choice, count(*) AS rows, count(DISTINCT poll_id) AS polls
FROM prepared p
WHERE (choice IS NULL OR choice NOT IN ('Otro', 'Ns/Nc'))
  AND NOT EXISTS (SELECT 1 FROM race_rules r
                  WHERE r.race = p.race AND r.kind = 'required' AND r.pattern = p.choice)
GROUP BY race, choice"""

CONFIG_PROBLEMS_SQL = _PREP + """
SELECT DISTINCT * FROM (
  SELECT c.race, 'no_polls' AS kind, CAST(NULL AS VARCHAR) AS label FROM race_config c
  WHERE NOT EXISTS (SELECT 1 FROM selected s WHERE s.race = c.race)
  UNION ALL
  SELECT r.race, 'unseen_required', r.pattern FROM race_rules r
  WHERE r.kind = 'required'
    AND NOT EXISTS (SELECT 1 FROM merged m WHERE m.race = r.race AND m.choice = r.pattern)
  UNION ALL
  SELECT l.race, 'unseen_margin', l.label FROM (
    SELECT race, lead AS label FROM race_config UNION SELECT race, rival FROM race_config) l
  WHERE NOT EXISTS (SELECT 1 FROM prepared p WHERE p.race = l.race AND p.choice = l.label))"""

POLLSTER_ACTIVITY_SQL = "WITH " + TYPED_POLLS_CTE + """
SELECT pollster, CAST(date_trunc('month', start_date) AS DATE) AS month,
  count(DISTINCT source_id) AS studies, count(*) AS rows, count(DISTINCT race) AS races
FROM typed GROUP BY pollster, month"""

RACE_REPORT_HEADER_SQL = _PREP + """
SELECT race, DATE '2024-05-15' AS report_date, count(DISTINCT poll_id) AS polls,
  min(start_date) AS first_start, max(end_date) AS last_end
FROM prepared WHERE end_date <= DATE '2024-05-15' GROUP BY race"""

_MONTHS_SHORT = "['ene','feb','mar','abr','may','jun','jul','ago','sep','oct','nov','dic']"
_MONTHS_LONG = ("['enero','febrero','marzo','abril','mayo','junio','julio','agosto',"
                "'septiembre','octubre','noviembre','diciembre']")
_WEEKDAYS = "['domingo','lunes','martes','miércoles','jueves','viernes','sábado']"

REPORT_HEADER_TEXT_SQL = _PREP + f"""
SELECT race,
  'Análisis general: ' || CAST(count(DISTINCT poll_id) AS VARCHAR) || ' encuestas' AS polls_text,
  'Última encuesta:  ' || strftime(max(end_date), '%d') || ' de '
    || {_MONTHS_LONG}[month(max(end_date))] || ' ' || CAST(year(max(end_date)) AS VARCHAR)
    AS last_poll_text,
  upper({_WEEKDAYS}[dayofweek(DATE '2024-05-15') + 1] || ' '
    || strftime(DATE '2024-05-15', '%d') || ' de ' || {_MONTHS_LONG}[5] || ' de 2024')
    AS date_text
FROM prepared GROUP BY race"""

POLL_TABLE_SQL = _PREP + "," + GRID_CTE + f""",
points AS (
  SELECT g.race, g.poll_id, g.choice,
    CASE WHEN rc.zero_fill THEN coalesce(g.raw_pct, 0.0) ELSE g.raw_pct END AS pct
  FROM grid g JOIN race_config rc ON rc.race = g.race),
shares AS (
  SELECT race, poll_id, map_from_entries(list(struct_pack(k := choice, v :=
    CASE WHEN pct IS NOT NULL THEN printf('%.1f', CASE WHEN round_even(pct, 1) = 0 THEN 0.0
      ELSE round_even(pct, 1) END) || '%' END))) AS shares
  FROM points GROUP BY race, poll_id),
margins AS (
  SELECT p.race, p.poll_id,
    CASE WHEN max(c.zero_fill::INT) = 1
         THEN coalesce(max(CASE WHEN p.choice = c.lead THEN p.pct END), 0.0)
         ELSE max(CASE WHEN p.choice = c.lead THEN p.pct END) END
    - CASE WHEN max(c.zero_fill::INT) = 1
         THEN coalesce(max(CASE WHEN p.choice = c.rival THEN p.pct END), 0.0)
         ELSE max(CASE WHEN p.choice = c.rival THEN p.pct END) END AS margin
  FROM prepared p JOIN race_config c ON c.race = p.race GROUP BY p.race, p.poll_id),
polls AS (
  SELECT race, poll_id, max(pollster) AS pollster, max(end_date) AS end_date,
    max(sample_size) AS sample_size, max(margin_of_error) AS margin_of_error,
    max(method) AS method, max(quality) AS quality
  FROM prepared GROUP BY race, poll_id)
SELECT p.race, p.poll_id,
  CAST(row_number() OVER (PARTITION BY p.race ORDER BY p.end_date, p.poll_id) AS INTEGER)
    AS row_order,
  p.pollster, s.shares,
  CASE WHEN m.margin IS NOT NULL THEN printf('%.1f', CASE WHEN round_even(m.margin, 1) = 0
    THEN 0.0 ELSE round_even(m.margin, 1) END) END AS margin,
  strftime(p.end_date, '%d') || '-' || {_MONTHS_SHORT}[month(p.end_date)] || '-'
    || strftime(p.end_date, '%y') AS end_date,
  format('{{:,}}', p.sample_size) AS sample_size,
  CASE WHEN p.margin_of_error IS NOT NULL
       THEN printf('%.1f', round_even(p.margin_of_error, 1)) || '%' END AS error,
  p.method, p.quality
FROM polls p LEFT JOIN shares s ON s.race = p.race AND s.poll_id = p.poll_id
LEFT JOIN margins m ON m.race = p.race AND m.poll_id = p.poll_id"""
