"""Reference SQL (DuckDB dialect) for typing and preparing polls.

Each constant is a full query over the store's tables registered as views
under their own names; tests compare the Spark jobs with them. The CTE
fragments are shared so that every later query builds on the same steps.
"""

# Unicode white space class, as in the Spark helpers.
_WS = r"[\x{09}-\x{0D}\x{85}\pZ]"

TYPED_POLLS_CTE = rf"""
typed AS (
  SELECT race, source_id,
    regexp_replace(pollster, '^{_WS}+|{_WS}+$', '', 'g') AS pollster,
    CASE WHEN regexp_full_match(sample_size, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_extract(sample_size, '^[+-]?[0-9]+') AS INTEGER) END AS sample_size,
    CASE WHEN regexp_full_match(margin_of_error, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN CAST(round_even(TRY_CAST(margin_of_error AS DECIMAL(38,10)), 1) AS DOUBLE) END
         AS margin_of_error,
    translate(regexp_replace(
        upper(substr(regexp_replace(method, '^{_WS}+|{_WS}+$', '', 'g'), 1, 1))
        || lower(substr(regexp_replace(method, '^{_WS}+|{_WS}+$', '', 'g'), 2)),
        '[\x{{0300}}-\x{{036F}}]', '', 'g'),
      'ÁÀÂÄÃÅáàâäãåÉÈÊËéèêëÍÌÎÏíìîïÓÒÔÖÕóòôöõÚÙÛÜúùûüÑñÇçÝýÿ',
      'AAAAAAaaaaaaEEEEeeeeIIIIiiiiOOOOOoooooUUUUuuuuNnCcYyy') AS method,
    published_date, start_date, end_date, question, matchup, published_label, party,
    party_pct, candidate_pct,
    regexp_replace(candidate, '^{_WS}+|{_WS}+$', '', 'g') AS candidate,
    'general' AS quality, captured_at
  FROM poll_sheet)"""

TYPED_POLLS_SQL = "WITH " + TYPED_POLLS_CTE + "\nSELECT * FROM typed"

BLANKS_DROPPED_CTE = """
nonblank AS (SELECT * FROM typed WHERE source_id IS NOT NULL)"""

SELECTED_CTE = """
selected AS (
  SELECT t.race, t.source_id, t.pollster, t.sample_size, t.margin_of_error, t.method,
    t.published_date, t.start_date, t.end_date, t.matchup,
    CASE WHEN t.question = 'Intención de voto por partido' THEN t.party ELSE t.candidate END
      AS choice,
    CASE WHEN t.question = 'Intención de voto por partido' THEN t.party_pct
         ELSE t.candidate_pct END AS pct,
    t.quality
  FROM nonblank t JOIN race_config c ON t.race = c.race AND t.question = c.question)"""

CUTOFF_CTE = """
since AS (
  SELECT s.* FROM selected s JOIN race_config c ON s.race = c.race
  WHERE c.start_cutoff IS NULL
     OR (c.cutoff_inclusive AND s.start_date >= c.start_cutoff)
     OR (NOT c.cutoff_inclusive AND s.start_date > c.start_cutoff))"""

UNBLOCKED_CTE = """
unblocked AS (
  SELECT s.* FROM since s
  WHERE NOT EXISTS (
    SELECT 1 FROM race_exclusions e
    WHERE e.race = s.race
      AND ((e.field = 'source_id' AND e.value = s.source_id)
        OR (e.field = 'pollster' AND e.value = s.pollster)
        OR (e.field = 'choice' AND e.value = s.choice))))"""

NUMBERED_CTE = """
keyed AS (
  SELECT u.*, CASE WHEN c.key_with_source THEN u.source_id END AS key_source
  FROM unblocked u JOIN race_config c ON u.race = c.race),
poll_keys AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY race ORDER BY
      key_source ASC NULLS LAST, pollster ASC NULLS LAST, start_date ASC NULLS LAST,
      end_date ASC NULLS LAST, margin_of_error ASC NULLS LAST, sample_size ASC NULLS LAST,
      method ASC NULLS LAST, matchup ASC NULLS LAST) AS INTEGER) AS poll_id
  FROM (SELECT DISTINCT race, key_source, pollster, start_date, end_date, margin_of_error,
               sample_size, method, matchup FROM keyed)),
numbered AS (
  SELECT k.race, p.poll_id, k.source_id, k.pollster, k.sample_size, k.margin_of_error,
    k.method, k.published_date, k.start_date, k.end_date, k.matchup, k.choice, k.pct, k.quality
  FROM keyed k JOIN poll_keys p
    ON k.race = p.race
   AND k.key_source IS NOT DISTINCT FROM p.key_source
   AND k.pollster IS NOT DISTINCT FROM p.pollster
   AND k.start_date IS NOT DISTINCT FROM p.start_date
   AND k.end_date IS NOT DISTINCT FROM p.end_date
   AND k.margin_of_error IS NOT DISTINCT FROM p.margin_of_error
   AND k.sample_size IS NOT DISTINCT FROM p.sample_size
   AND k.method IS NOT DISTINCT FROM p.method
   AND k.matchup IS NOT DISTINCT FROM p.matchup)"""

KEPT_IDS_CTE = """
kept AS (
  SELECT n.* FROM numbered n
  WHERE NOT EXISTS (
    SELECT 1 FROM race_exclusions e
    WHERE e.race = n.race AND e.field = 'poll_id' AND TRY_CAST(e.value AS INTEGER) = n.poll_id))"""

CANONICAL_CTE = """
aliases AS (
  SELECT race, list(struct_pack(pattern := pattern, target := target) ORDER BY rule_no) AS rules
  FROM race_rules WHERE kind = 'alias_whole' GROUP BY race),
canonical AS (
  SELECT k.* REPLACE (
    list_reduce(coalesce(a.rules, []),
                lambda acc, r: CASE WHEN regexp_matches(acc, r.pattern) THEN r.target ELSE acc END,
                k.choice) AS choice)
  FROM kept k LEFT JOIN aliases a ON a.race = k.race)"""

COALITIONS_CTE = """
coalition_map AS (
  SELECT race, pattern, arg_min(target, rule_no) AS target
  FROM race_rules WHERE kind = 'coalition' GROUP BY race, pattern),
merged AS (
  SELECT c.* REPLACE (coalesce(m.target, c.choice) AS choice)
  FROM canonical c LEFT JOIN coalition_map m ON m.race = c.race AND m.pattern = c.choice)"""

REQUIRED_CTE = """
required AS (SELECT DISTINCT race, pattern FROM race_rules WHERE kind = 'required'),
required_n AS (SELECT race, count(*) AS n FROM required GROUP BY race),
required_hits AS (
  SELECT m.race, m.poll_id, count(DISTINCT m.choice) AS hits
  FROM merged m JOIN required r ON r.race = m.race AND r.pattern = m.choice
  GROUP BY m.race, m.poll_id),
complete_polls AS (
  SELECT m.* FROM merged m
  LEFT JOIN required_n q ON q.race = m.race
  LEFT JOIN required_hits h ON h.race = m.race AND h.poll_id = m.poll_id
  WHERE q.n IS NULL OR coalesce(h.hits, 0) >= q.n)"""

BUCKETED_CTE = """
bucket_map AS (
  SELECT race, pattern, CASE WHEN bool_or(kind = 'other') THEN 'Otro' ELSE 'Ns/Nc' END AS bucket
  FROM race_rules WHERE kind IN ('other', 'undecided') GROUP BY race, pattern),
bucketed AS (
  SELECT p.* REPLACE (coalesce(b.bucket, p.choice) AS choice)
  FROM complete_polls p LEFT JOIN bucket_map b ON b.race = p.race AND b.pattern = p.choice)"""

COLORED_CTE = """
colored AS (
  SELECT b.*, c.color_hex AS color
  FROM bucketed b LEFT JOIN party_colors c ON c.party_name = b.choice)"""

COLLAPSED_CTE = """
collapsed AS (
  SELECT race, poll_id, min(source_id) AS source_id, max(pollster) AS pollster,
    max(start_date) AS start_date, max(end_date) AS end_date,
    max(published_date) AS published_date, choice,
    CASE WHEN count(pct) = count(*) THEN sum(pct) END AS pct,
    max(method) AS method, max(quality) AS quality, max(sample_size) AS sample_size,
    max(margin_of_error) AS margin_of_error, max(color) AS color
  FROM colored GROUP BY race, poll_id, choice)"""

PREPARED_CTE = """
prepared AS (
  SELECT race, poll_id, source_id, pollster,
    CASE WHEN d = 0 THEN start_date - 1 ELSE start_date END AS start_date,
    end_date, published_date, choice, pct, method, quality, sample_size, margin_of_error,
    color, CAST(CASE WHEN d = 0 THEN 1 ELSE d END AS INTEGER) AS duration
  FROM (SELECT *, datediff('day', start_date, end_date) AS d FROM collapsed)
  WHERE (CASE WHEN d = 0 THEN 1 ELSE d END) > 0)"""

_CHAIN = [TYPED_POLLS_CTE, BLANKS_DROPPED_CTE, SELECTED_CTE, CUTOFF_CTE, UNBLOCKED_CTE,
          NUMBERED_CTE, KEPT_IDS_CTE, CANONICAL_CTE, COALITIONS_CTE, REQUIRED_CTE,
          BUCKETED_CTE, COLORED_CTE, COLLAPSED_CTE, PREPARED_CTE]


def chain_until(cte: str) -> str:
    """The WITH list of the preparation steps up to and including ``cte``."""
    upto = _CHAIN[:_CHAIN.index(cte) + 1]
    return "WITH " + ",".join(upto)


NONBLANK_ROWS_SQL = chain_until(BLANKS_DROPPED_CTE) + "\nSELECT * FROM nonblank"
SELECTED_QUESTION_SQL = chain_until(SELECTED_CTE) + "\nSELECT * FROM selected"
SINCE_CUTOFF_SQL = chain_until(CUTOFF_CTE) + "\nSELECT * FROM since"
UNBLOCKED_ROWS_SQL = chain_until(UNBLOCKED_CTE) + "\nSELECT * FROM unblocked"
NUMBERED_POLLS_SQL = chain_until(NUMBERED_CTE) + "\nSELECT * FROM numbered"
CORRECTED_LABELS_SQL = chain_until(KEPT_IDS_CTE) + """
SELECT * REPLACE (replace(regexp_replace(choice, ' {2,}', ' ', 'g'), '_', '-') AS choice) FROM kept"""
CANONICAL_LABELS_SQL = chain_until(CANONICAL_CTE) + "\nSELECT * FROM canonical"
MERGED_COALITIONS_SQL = chain_until(COALITIONS_CTE) + "\nSELECT * FROM merged"
COMPLETE_POLLS_SQL = chain_until(REQUIRED_CTE) + "\nSELECT * FROM complete_polls"
BUCKETED_CHOICES_SQL = chain_until(BUCKETED_CTE) + "\nSELECT * FROM bucketed"
COLORED_CHOICES_SQL = chain_until(COLORED_CTE) + "\nSELECT * FROM colored"
COLLAPSED_CHOICES_SQL = chain_until(COLLAPSED_CTE) + "\nSELECT * FROM collapsed"
PREPARED_POLLS_SQL = chain_until(PREPARED_CTE) + "\nSELECT * FROM prepared"

FILLED_POLLS_SQL = chain_until(TYPED_POLLS_CTE) + """,
studies AS (
  SELECT race, source_id,
    CASE WHEN count(DISTINCT pollster) = 1 THEN max(pollster) END AS pollster,
    CASE WHEN count(DISTINCT start_date) = 1 THEN max(start_date) END AS start_date,
    CASE WHEN count(DISTINCT end_date) = 1 THEN max(end_date) END AS end_date,
    CASE WHEN count(DISTINCT sample_size) = 1 THEN max(sample_size) END AS sample_size,
    CASE WHEN count(DISTINCT margin_of_error) = 1 THEN max(margin_of_error) END AS margin_of_error,
    CASE WHEN count(DISTINCT method) = 1 THEN max(method) END AS method
  FROM typed GROUP BY race, source_id)
SELECT t.* REPLACE (
  coalesce(t.pollster, s.pollster) AS pollster, coalesce(t.start_date, s.start_date) AS start_date,
  coalesce(t.end_date, s.end_date) AS end_date, coalesce(t.sample_size, s.sample_size) AS sample_size,
  coalesce(t.margin_of_error, s.margin_of_error) AS margin_of_error, coalesce(t.method, s.method) AS method)
FROM typed t LEFT JOIN studies s ON s.race = t.race AND s.source_id = t.source_id"""

# Distances are counted in bytes here, which agrees as long as plain forms are ASCII.
LABEL_FIXES_SQL = chain_until(COALITIONS_CTE) + r""",
known AS (
  SELECT race, pattern AS label FROM race_rules WHERE kind IN ('required', 'other', 'undecided')
  UNION SELECT race, unnest(['Otro', 'Ns/Nc']) FROM race_config),
listed AS (SELECT DISTINCT race, poll_id, choice FROM merged WHERE choice IS NOT NULL),
unknown AS (
  SELECT DISTINCT race, choice, trim(regexp_replace(lower(strip_accents(choice)), '\s+', ' ', 'g')) AS form
  FROM listed ANTI JOIN known ON known.race = listed.race AND known.label = listed.choice),
ranked AS (
  SELECT u.race, u.choice, u.form, k.label AS suggestion,
    levenshtein(u.form, trim(regexp_replace(lower(strip_accents(k.label)), '\s+', ' ', 'g'))) AS distance
  FROM unknown u JOIN known k ON k.race = u.race
  QUALIFY row_number() OVER (PARTITION BY u.race, u.choice ORDER BY distance, k.label) = 1),
lacking AS (
  SELECT l.race, l.poll_id, r.pattern
  FROM (SELECT DISTINCT race, poll_id FROM listed) l
  JOIN (SELECT DISTINCT race, pattern FROM race_rules WHERE kind = 'required') r ON r.race = l.race
  ANTI JOIN listed p ON p.race = l.race AND p.poll_id = l.poll_id AND p.choice = r.pattern),
one_short AS (SELECT race, poll_id, min(pattern) AS label FROM lacking GROUP BY race, poll_id HAVING count(*) = 1)
SELECT r.race, r.choice, r.suggestion, r.distance, count(*) AS polls,
  count(*) FILTER (WHERE o.label = r.suggestion) AS rescued
FROM ranked r JOIN listed l ON l.race = r.race AND l.choice = r.choice
LEFT JOIN one_short o ON o.race = l.race AND o.poll_id = l.poll_id
WHERE 3 * r.distance <= length(r.form)
GROUP BY ALL"""
