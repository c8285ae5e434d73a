"""Plain-SQL (DuckDB dialect) statements of the call rules, shared by the
independent checks that sit beside each job.

``CALL_OPERANDS_SQL`` parses every delivered call; ``CALL_VERDICTS_SQL``
extends it to the verdict of every distinct call.  Both end in open ``WITH``
lists, so a job's own statement appends a ``SELECT`` (or more common table
expressions after a comma).
"""

# Delivered calls with parsed operands in plain SQL (DuckDB dialect), the
# common first step of the independent checks.  DuckDB casts numeric
# text (exponent form included) to a decimal rounding half away from zero.
CALL_OPERANDS_SQL = r"""
WITH texts AS (
  SELECT *,
         lower(trim(op, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS operation,
         trim(a_raw, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS a_text,
         trim(b_raw, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS b_text
  FROM check_calls
),
wide AS (
  SELECT *,
         CASE WHEN regexp_full_match(a_text, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(a_text AS DECIMAL(38, 6)) END AS a_wide,
         CASE WHEN regexp_full_match(b_text, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(b_text AS DECIMAL(38, 6)) END AS b_wide
  FROM texts
),
operands AS (
  SELECT *,
         CASE WHEN abs(a_wide) < 1000000000000 THEN CAST(a_wide AS DECIMAL(18, 6)) END AS a,
         CASE WHEN abs(b_wide) < 1000000000000 THEN CAST(b_wide AS DECIMAL(19, 6)) END AS b
  FROM wide
),
statuses AS (
  SELECT *,
         CASE WHEN operation IS NULL OR operation NOT IN ('multiply', 'divide') THEN 'bad_operation'
              WHEN (a_raw IS NOT NULL AND a IS NULL) OR (b_raw IS NOT NULL AND b IS NULL) THEN 'bad_operand'
              WHEN a_raw IS NULL OR b_raw IS NULL THEN 'null_input'
              WHEN operation = 'divide' AND b = 0 THEN 'zero_divisor'
              ELSE 'ok' END AS status
  FROM operands
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY attempt DESC) AS delivery_rank
    FROM statuses
  ) WHERE delivery_rank = 1
)
"""


# Verdicts of every distinct call in plain SQL (DuckDB dialect), an independent
# check.  A quotient is rounded at 20 places and then to a whole number with
# integer arithmetic on the operands scaled by 10^6, so no double takes part.
CALL_VERDICTS_SQL = CALL_OPERANDS_SQL + """,
scaled AS (
  SELECT *,
         CAST(CAST(a AS DECIMAL(38, 6)) * 1000000 AS HUGEINT) AS a_units,
         CAST(CAST(b AS DECIMAL(38, 6)) * 1000000 AS HUGEINT) AS b_units,
         CAST('100000000000000000000' AS HUGEINT) AS e20
  FROM latest
),
quotients AS (
  SELECT *,
         (abs(a_units) * e20) // abs(b_units)
           + CASE WHEN 2 * ((abs(a_units) * e20) % abs(b_units)) >= abs(b_units) THEN 1 ELSE 0 END AS q20
  FROM scaled WHERE status = 'ok' AND operation = 'divide'
),
results AS (
  SELECT s.call_id,
         CASE WHEN s.status <> 'ok' THEN NULL
              WHEN s.operation = 'multiply' THEN CAST(round(s.a * s.b, 0) AS DECIMAL(38, 0))
              ELSE CAST(sign(s.a_units) * sign(s.b_units)
                        * (q.q20 // s.e20 + CASE WHEN 2 * (q.q20 % s.e20) >= s.e20 THEN 1 ELSE 0 END)
                        AS DECIMAL(38, 0)) END AS actual
  FROM scaled s LEFT JOIN quotients q ON s.call_id = q.call_id
),
instants AS (
  SELECT call_id, updated_at, max(expected) AS expected
  FROM expected_updates GROUP BY call_id, updated_at
),
corrections AS (
  SELECT call_id, expected FROM (
    SELECT call_id, expected,
           row_number() OVER (PARTITION BY call_id ORDER BY updated_at DESC) AS instant_rank
    FROM instants
  ) WHERE instant_rank = 1
),
judged AS (
  SELECT l.call_id, l.run_id, l.test_id, l.status, r.actual,
         CASE WHEN c.call_id IS NOT NULL THEN c.expected ELSE l.expected END AS expected
  FROM latest l
  JOIN results r ON l.call_id = r.call_id
  LEFT JOIN corrections c ON l.call_id = c.call_id
),
verdicts AS (
  SELECT call_id, run_id, test_id, status, actual, expected,
         CASE WHEN status IN ('bad_operation', 'bad_operand', 'zero_divisor') THEN 'errored'
              WHEN actual IS NOT DISTINCT FROM expected THEN 'passed'
              ELSE 'failed' END AS verdict
  FROM judged
)
"""
