"""Reference SQL (DuckDB dialect) for the draw-table reports, over view ``share_draws``."""

SUMMARY_CTE = """
summary AS (
  SELECT race, day, choice, avg(theta) AS mean,
    quantile_cont(theta, 0.025) AS lo, quantile_cont(theta, 0.975) AS hi,
    count(*) AS draws
  FROM share_draws GROUP BY race, day, choice)"""

LEADERS_CTE = """
leaders AS (
  SELECT race, draw, day, choice, theta FROM (
    SELECT *, max(theta) OVER (PARTITION BY race, draw, day) AS top FROM share_draws)
  WHERE theta = top)"""

PROBS_CTE = """
probs AS (
  SELECT race, day, choice, wins, wins / sum(wins) OVER (PARTITION BY race, day) AS prob
  FROM (SELECT race, day, choice, count(*) AS wins FROM leaders GROUP BY race, day, choice))"""

COMPLETE_CTE = """
complete AS (
  SELECT g.race, g.day, g.choice, coalesce(p.wins, 0) AS wins, coalesce(p.prob, 0.0) AS prob,
    c.color_hex AS color
  FROM (SELECT d.race, d.day, c.choice
        FROM (SELECT DISTINCT race, day FROM share_draws) d
        JOIN (SELECT DISTINCT race, choice FROM share_draws) c ON c.race = d.race) g
  LEFT JOIN probs p ON p.race = g.race AND p.day = g.day AND p.choice = g.choice
  LEFT JOIN party_colors c ON c.party_name = g.choice)"""

SUMMARIZED_DRAWS_SQL = "WITH " + SUMMARY_CTE + "\nSELECT * FROM summary"
DRAW_LEADERS_SQL = "WITH " + LEADERS_CTE + "\nSELECT * FROM leaders"
WIN_PROBABILITY_SQL = "WITH " + LEADERS_CTE + "," + PROBS_CTE + "\nSELECT * FROM probs"
COMPLETE_CHOICES_SQL = ("WITH " + LEADERS_CTE + "," + PROBS_CTE + "," + COMPLETE_CTE
                        + "\nSELECT * FROM complete")
CONTENDERS_ONLY_SQL = ("WITH " + LEADERS_CTE + "," + PROBS_CTE + "," + COMPLETE_CTE
                       + "\nSELECT * FROM complete WHERE choice NOT IN ('Otro', 'Ns/Nc')")
LATEST_ESTIMATES_SQL = "WITH " + SUMMARY_CTE + """
SELECT s.* FROM summary s
JOIN (SELECT race, max(day) AS last FROM summary WHERE day <= 30 GROUP BY race) l
  ON l.race = s.race AND s.day = l.last"""
RANKED_CONTENDERS_SQL = ("WITH " + LEADERS_CTE + "," + PROBS_CTE + "," + COMPLETE_CTE + """
SELECT race, day, choice, prob,
  CAST(row_number() OVER (PARTITION BY race ORDER BY prob DESC, choice) AS INTEGER) AS rank
FROM complete WHERE day = (SELECT max(day) FROM complete c2 WHERE c2.race = complete.race)""")
WIN_PROBABILITY_AT_SQL = ("WITH " + LEADERS_CTE + "," + PROBS_CTE + "," + COMPLETE_CTE
                          + "\nSELECT race, choice, prob, day, color FROM complete WHERE day = 30")
RACE_LEADERBOARD_SQL = ("WITH " + SUMMARY_CTE + "," + LEADERS_CTE + "," + PROBS_CTE + ","
                        + COMPLETE_CTE + """
SELECT s.race, s.day, s.choice, s.mean, s.lo, s.hi, coalesce(c.prob, 0.0) AS prob, c.color,
  CAST(row_number() OVER (PARTITION BY s.race ORDER BY s.mean DESC, s.choice) AS INTEGER) AS rank
FROM summary s
LEFT JOIN complete c ON c.race = s.race AND c.day = s.day AND c.choice = s.choice
WHERE s.day = (SELECT max(day) FROM summary s2 WHERE s2.race = s.race)""")
TREND_SERIES_SQL = "WITH " + SUMMARY_CTE + """
SELECT race, day, choice, mean_pct, lo_pct, hi_pct, mean_round, lo_round, hi_round,
  CASE WHEN day = max(day) OVER (PARTITION BY race)
       THEN CAST(mean_round AS VARCHAR) || '% ' || choice END AS label
FROM (SELECT race, day, choice, 100 * mean AS mean_pct, 100 * lo AS lo_pct, 100 * hi AS hi_pct,
        CAST(round_even(100 * mean, 0) AS INTEGER) AS mean_round,
        CAST(round_even(100 * lo, 0) AS INTEGER) AS lo_round,
        CAST(round_even(100 * hi, 0) AS INTEGER) AS hi_round
      FROM summary WHERE day <= 30)"""
OUTLOOK_SERIES_SQL = "WITH " + SUMMARY_CTE + """
SELECT race, day, choice, choice AS name, mean, lo, hi,
  CASE WHEN day = 30
       THEN CAST(CAST(round_even(100 * mean, 0) AS BIGINT) AS VARCHAR) || ' %  ' || choice END
    AS label
FROM summary WHERE day >= 30"""
