"""Reference SQL (DuckDB dialect) for the model inputs, fieldwork weights and evidence.

The report date is 2024-05-15 and the horizon equals it, as in the jobs'
defaults.
"""

from sondeo.functions.stats import mean_half_even_sql
from sondeo.plans.preparation_sql import PREPARED_CTE, chain_until

INPUTS_CTE = """
usable AS (SELECT * FROM prepared WHERE end_date <= DATE '2024-05-15'),
calendar AS (
  SELECT race, t0, longest,
    CAST(greatest(datediff('day', t0, DATE '2024-05-15'),
                  greatest(datediff('day', t0, last_end) + 1, longest)) AS INTEGER) AS t_days
  FROM (SELECT race, min(start_date) AS t0, max(duration) AS longest, max(end_date) AS last_end
        FROM usable GROUP BY race)),
sizes AS (
  SELECT u.race, u.poll_id, max(coalesce(u.sample_size, m.mean_n)) AS sample_size
  FROM usable u
  LEFT JOIN (SELECT race, CAST(round_even(avg(sample_size), 0) AS INTEGER) AS mean_n
             FROM usable GROUP BY race) m ON m.race = u.race
  GROUP BY u.race, u.poll_id),
ugrid AS (
  SELECT p.race, p.poll_id, c.choice, v.pct AS raw_pct
  FROM (SELECT DISTINCT race, poll_id FROM usable) p
  JOIN (SELECT DISTINCT race, choice FROM usable WHERE choice IS NOT NULL) c ON c.race = p.race
  LEFT JOIN usable v ON v.race = p.race AND v.poll_id = p.poll_id AND v.choice = c.choice),
shares AS (
  SELECT g.race, g.poll_id, g.choice,
    CASE WHEN coalesce(g.raw_pct, m.mean_pct) = 0 THEN 0.1
         ELSE coalesce(g.raw_pct, m.mean_pct) END AS pct
  FROM ugrid g
  LEFT JOIN (SELECT race, choice, """ + mean_half_even_sql("raw_pct", 1) + """ AS mean_pct
             FROM ugrid GROUP BY race, choice) m ON m.race = g.race AND m.choice = g.choice),
inputs AS (
  SELECT s.race, s.poll_id, c.t0, c.t_days,
    CAST(greatest(datediff('day', c.t0, p.end_date) + 1, c.longest) AS INTEGER) AS end_day,
    p.duration, z.sample_size, s.choice, s.pct
  FROM shares s
  JOIN (SELECT race, poll_id, max(end_date) AS end_date, max(duration) AS duration
        FROM usable GROUP BY race, poll_id) p ON p.race = s.race AND p.poll_id = s.poll_id
  JOIN calendar c ON c.race = s.race
  LEFT JOIN sizes z ON z.race = s.race AND z.poll_id = s.poll_id)"""

MODEL_INPUTS_SQL = chain_until(PREPARED_CTE) + "," + INPUTS_CTE + "\nSELECT * FROM inputs"

FIELDWORK_WEIGHTS_SQL = chain_until(PREPARED_CTE) + "," + INPUTS_CTE + """
SELECT race, poll_id, CAST(day AS INTEGER) AS day, 1.0 / duration AS weight
FROM (SELECT DISTINCT race, poll_id, end_day, duration FROM inputs),
     LATERAL (SELECT unnest(range(end_day - duration + 1, end_day + 1)) AS day)"""

EVIDENCE_CTE = """
lifted AS (SELECT * REPLACE (CASE WHEN pct < 0 THEN 0.1 ELSE pct END AS pct) FROM inputs),
complete AS (
  SELECT race, poll_id, sum(pct) AS total FROM lifted GROUP BY race, poll_id
  HAVING count(pct) = count(*) AND count(sample_size) = count(*))"""

POLL_EVIDENCE_SQL = chain_until(PREPARED_CTE) + "," + INPUTS_CTE + "," + EVIDENCE_CTE + """
SELECT i.race, i.end_day, i.duration, i.sample_size, i.choice, count(*) AS polls,
  sum(ln(i.pct / c.total)) AS sum_log_share
FROM lifted i JOIN complete c ON c.race = i.race AND c.poll_id = i.poll_id
GROUP BY i.race, i.end_day, i.duration, i.sample_size, i.choice"""

# Rows left after each step; what a step loses is the difference to the step before.
POLL_AUDIT_SQL = chain_until(PREPARED_CTE) + "," + INPUTS_CTE + "," + EVIDENCE_CTE + """,
dated AS (SELECT * FROM complete_polls WHERE end_date >= start_date),
known AS (SELECT * FROM dated WHERE end_date <= DATE '2024-05-15'),
modelled AS (SELECT k.* FROM known k JOIN complete USING (race, poll_id)),
steps AS (
  SELECT race, source_id, 1 AS step FROM typed
  UNION ALL SELECT race, source_id, 2 FROM nonblank
  UNION ALL SELECT race, source_id, 3 FROM selected
  UNION ALL SELECT race, source_id, 4 FROM since
  UNION ALL SELECT race, source_id, 5 FROM kept
  UNION ALL SELECT race, source_id, 6 FROM complete_polls
  UNION ALL SELECT race, source_id, 7 FROM dated
  UNION ALL SELECT race, source_id, 8 FROM known
  UNION ALL SELECT race, source_id, 9 FROM modelled),
counts AS (
  SELECT race, source_id, fate, sum(CASE WHEN step = n THEN 1 WHEN step = n + 1 THEN -1 ELSE 0 END) AS "rows"
  FROM steps, (VALUES (1, 'blank'), (2, 'question'), (3, 'cutoff'), (4, 'blocked'), (5, 'contender'),
                      (6, 'dates'), (7, 'later'), (8, 'incomplete'), (9, 'used')) f(n, fate)
  GROUP BY race, source_id, fate)
SELECT * FROM counts WHERE "rows" > 0"""
