"""DuckDB SQL stating what the jobs of ``vaultline.jobs`` return.

Each constant reads the tables as views under their own names (``txn_landing``,
``landing_files``, ``landing_lines``, ``quality_checks``) and is named for the job result it computes. The tests run them with DuckDB
and compare their rows with the Spark jobs', so the cleansing rules are written down twice, in
two engines: once as Spark column expressions and once as plain SQL.
"""

from __future__ import annotations

# Space separators trimmed from both ends of text: U+0020, U+00A0, U+1680, U+2000 to U+200A,
# U+202F, U+205F and U+3000.
_EDGE_SPACES = "\u0020\u00a0\u1680" + "".join(chr(cp) for cp in range(0x2000, 0x200B)) + "\u202f\u205f\u3000"
_SPACES = "'" + _EDGE_SPACES + "'"

BRONZE_ROWS_SQL = """
SELECT
  CAST("timestamp" AS BIGINT) AS "timestamp",
  NULLIF(sending_address, '') AS sending_address,
  NULLIF(receiving_address, '') AS receiving_address,
  NULLIF(amount, '') AS amount,
  NULLIF(transaction_type, '') AS transaction_type,
  NULLIF(location_region, '') AS location_region,
  NULLIF(ip_prefix, '') AS ip_prefix,
  CAST(login_frequency AS BIGINT) AS login_frequency,
  CAST(session_duration AS BIGINT) AS session_duration,
  NULLIF(purchase_pattern, '') AS purchase_pattern,
  NULLIF(age_group, '') AS age_group,
  NULLIF(risk_score, '') AS risk_score,
  NULLIF(anomaly, '') AS anomaly
FROM txn_landing
"""

# Rounding to two places on the double value; adding 0.0 turns a negative zero into zero.
_SILVER_COLUMNS = f"""
  make_timestamp("timestamp" * 1000000) AS "timestamp",
  trim(sending_address, {_SPACES}) AS sending_address,
  trim(receiving_address, {_SPACES}) AS receiving_address,
  coalesce(round(TRY_CAST(amount AS DOUBLE), 2) + 0.0, 0.0) AS amount,
  trim(upper(transaction_type), {_SPACES}) AS transaction_type,
  regexp_replace(trim(upper(location_region), {_SPACES}), '[0-9]', '', 'g') AS location_region,
  trim(ip_prefix, {_SPACES}) AS ip_prefix,
  login_frequency,
  session_duration,
  trim(upper(purchase_pattern), {_SPACES}) AS purchase_pattern,
  trim(upper(age_group), {_SPACES}) AS age_group,
  round(TRY_CAST(risk_score AS DOUBLE), 2) + 0.0 AS risk_score,
  trim(upper(anomaly), {_SPACES}) AS anomaly
"""

SILVER_ROWS_SQL = f"WITH bronze AS ({BRONZE_ROWS_SQL})\nSELECT {_SILVER_COLUMNS} FROM bronze"

_WITH_SILVER = f"WITH silver AS ({SILVER_ROWS_SQL})\n"
_WITH_BRONZE = f"WITH bronze AS ({BRONZE_ROWS_SQL})\n"
_ACCEPTED = "('PURCHASE', 'SALE', 'TRANSFER', 'PHISHING', 'SCAM')"

ROW_COUNT_SQL = _WITH_SILVER + "SELECT count(*) AS row_count FROM silver"

NULL_TIMESTAMP_COUNT_SQL = (
    _WITH_SILVER + 'SELECT count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamps FROM silver'
)

NULL_AMOUNT_SHARE_SQL = (
    _WITH_SILVER
    + """
SELECT null_amounts, CAST(null_amounts AS DOUBLE) / NULLIF(n, 0) AS null_fraction
FROM (
  SELECT CAST(sum(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_amounts, count(*) AS n
  FROM silver
)
"""
)

UNACCEPTED_TYPE_COUNT_SQL = (
    _WITH_SILVER
    + f"SELECT count(*) FILTER (WHERE transaction_type NOT IN {_ACCEPTED}) AS bad_types FROM silver"
)

OUT_OF_RANGE_COUNTS_SQL = (
    _WITH_SILVER
    + """
SELECT
  count(*) FILTER (WHERE amount < 0) AS negative_amounts,
  count(*) FILTER (WHERE risk_score < 0 OR risk_score > 100) AS risk_out_of_range
FROM silver
"""
)

MEAN_RISK_SQL = _WITH_SILVER + "SELECT round(avg(risk_score), 2) AS mean_risk FROM silver"

REGION_RISK_SQL = (
    _WITH_SILVER
    + """
SELECT location_region, avg(risk_score) AS mean_risk, count(*) AS row_count
FROM silver
GROUP BY location_region
"""
)

SALES_SQL = _WITH_SILVER + "SELECT * FROM silver WHERE transaction_type = 'SALE'"

_RANKED_REGIONS = """
SELECT
  CAST(row_number() OVER (ORDER BY avg_risk_score DESC NULLS LAST, location_region ASC) AS INTEGER) AS position,
  location_region,
  avg_risk_score,
  total_transactions
FROM (
  SELECT location_region, round(avg(risk_score), 2) AS avg_risk_score, count(*) AS total_transactions
  FROM silver
  WHERE location_region IS NOT NULL
  GROUP BY location_region
)
"""

REGIONS_BY_RISK_SQL = (
    _WITH_SILVER + f"SELECT position, location_region, avg_risk_score FROM ({_RANKED_REGIONS})"
)

RISK_BY_REGION_SQL = (
    _WITH_SILVER
    + f"""
SELECT
  position,
  CASE WHEN location_region = '' THEN 'UNKNOWN' ELSE location_region END AS location_region,
  avg_risk_score,
  total_transactions
FROM ({_RANKED_REGIONS})
"""
)


def _check_sql(metric: str, rule: str, source: str = "silver") -> str:
    """One row (metric, passed): ``metric`` aggregated, read as 0 when null, judged by ``rule`` over m."""
    return f"""
SELECT m AS metric, coalesce({rule}, false) AS passed
FROM (SELECT coalesce(CAST({metric} AS DOUBLE), 0.0) AS m FROM {source})
"""


CHECK_NOT_EMPTY_SQL = _WITH_SILVER + _check_sql("count(*)", "m > 0")
CHECK_NOT_NULL_SQL = _WITH_SILVER + _check_sql('count(*) FILTER (WHERE "timestamp" IS NULL)', "m = 0")
CHECK_NULL_FRACTION_SQL = _WITH_SILVER + _check_sql(
    "CAST(count(*) FILTER (WHERE amount IS NULL) AS DOUBLE) / NULLIF(count(*), 0)", "m * 100 < 1.0"
)
CHECK_ACCEPTED_VALUES_SQL = _WITH_SILVER + _check_sql(
    f"count(*) FILTER (WHERE transaction_type NOT IN {_ACCEPTED})", "m = 0"
)
CHECK_NON_NEGATIVE_SQL = _WITH_SILVER + _check_sql("count(*) FILTER (WHERE amount < 0)", "m = 0")
CHECK_RANGE_SQL = _WITH_SILVER + _check_sql(
    "count(*) FILTER (WHERE risk_score < 0 OR risk_score > 100)", "m = 0"
)
CHECK_MEAN_BETWEEN_SQL = _WITH_SILVER + _check_sql("round(avg(risk_score), 2)", "m >= 30 AND m <= 60")

# The seven default checks over bronze: amount and risk score parsed but neither rounded nor filled.
BRONZE_QUALITY_REPORT_SQL = (
    _WITH_BRONZE
    + f"""
, parsed AS (
  SELECT "timestamp", transaction_type,
         TRY_CAST(amount AS DOUBLE) AS amount, TRY_CAST(risk_score AS DOUBLE) AS risk_score
  FROM bronze
), metrics AS (
  SELECT
    CAST(count(*) AS DOUBLE) AS m1,
    CAST(count(*) FILTER (WHERE "timestamp" IS NULL) AS DOUBLE) AS m2,
    coalesce(CAST(count(*) FILTER (WHERE amount IS NULL) AS DOUBLE) / NULLIF(count(*), 0), 0.0) AS m3,
    CAST(count(*) FILTER (WHERE transaction_type NOT IN {_ACCEPTED}) AS DOUBLE) AS m4,
    CAST(count(*) FILTER (WHERE amount < 0) AS DOUBLE) AS m5,
    CAST(count(*) FILTER (WHERE risk_score < 0 OR risk_score > 100) AS DOUBLE) AS m6,
    coalesce(round(avg(risk_score), 2), 0.0) AS m7
  FROM parsed
)
SELECT CAST(position AS INTEGER) AS position, metric,
       CASE WHEN coalesce(ok, false) THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
  SELECT 1 AS position, m1 AS metric, m1 > 0 AS ok FROM metrics
  UNION ALL SELECT 2, m2, m2 = 0 FROM metrics
  UNION ALL SELECT 3, m3, m3 * 100 < 1.0 FROM metrics
  UNION ALL SELECT 4, m4, m4 = 0 FROM metrics
  UNION ALL SELECT 5, m5, m5 = 0 FROM metrics
  UNION ALL SELECT 6, m6, m6 = 0 FROM metrics
  UNION ALL SELECT 7, m7, m7 >= 30 AND m7 <= 60 FROM metrics
)
"""
)

# The failed default checks over silver, as (position, status).
GATE_FAILURES_SQL = (
    _WITH_SILVER
    + f"""
, metrics AS (
  SELECT
    CAST(count(*) AS DOUBLE) AS m1,
    CAST(count(*) FILTER (WHERE "timestamp" IS NULL) AS DOUBLE) AS m2,
    coalesce(CAST(count(*) FILTER (WHERE amount IS NULL) AS DOUBLE) / NULLIF(count(*), 0), 0.0) AS m3,
    CAST(count(*) FILTER (WHERE transaction_type NOT IN {_ACCEPTED}) AS DOUBLE) AS m4,
    CAST(count(*) FILTER (WHERE amount < 0) AS DOUBLE) AS m5,
    CAST(count(*) FILTER (WHERE risk_score < 0 OR risk_score > 100) AS DOUBLE) AS m6,
    coalesce(round(avg(risk_score), 2), 0.0) AS m7
  FROM silver
)
SELECT CAST(position AS INTEGER) AS position, 'FAIL' AS status
FROM (
  SELECT 1 AS position, m1 > 0 AS ok FROM metrics
  UNION ALL SELECT 2, m2 = 0 FROM metrics
  UNION ALL SELECT 3, m3 * 100 < 1.0 FROM metrics
  UNION ALL SELECT 4, m4 = 0 FROM metrics
  UNION ALL SELECT 5, m5 = 0 FROM metrics
  UNION ALL SELECT 6, m6 = 0 FROM metrics
  UNION ALL SELECT 7, m7 >= 30 AND m7 <= 60 FROM metrics
)
WHERE NOT coalesce(ok, false)
"""
)

CONTRACT_PROJECTION_SQL = """
SELECT "timestamp", sending_address, receiving_address, amount, transaction_type, location_region,
       ip_prefix, login_frequency, session_duration, purchase_pattern, age_group, risk_score, anomaly
FROM txn_landing
"""

EVENT_TIMES_SQL = (
    _WITH_BRONZE
    + 'SELECT "timestamp" AS epoch_seconds, make_timestamp("timestamp" * 1000000) AS event_time FROM bronze'
)

TRIMMED_ADDRESSES_SQL = (
    _WITH_BRONZE
    + f"""
SELECT trim(sending_address, {_SPACES}) AS sending_address,
       trim(receiving_address, {_SPACES}) AS receiving_address,
       trim(ip_prefix, {_SPACES}) AS ip_prefix
FROM bronze
"""
)

NORMALISED_CATEGORIES_SQL = (
    _WITH_BRONZE
    + f"""
SELECT trim(upper(transaction_type), {_SPACES}) AS transaction_type,
       trim(upper(location_region), {_SPACES}) AS location_region,
       trim(upper(purchase_pattern), {_SPACES}) AS purchase_pattern,
       trim(upper(age_group), {_SPACES}) AS age_group,
       trim(upper(anomaly), {_SPACES}) AS anomaly
FROM bronze
"""
)

CLEANSED_REGIONS_SQL = (
    _WITH_BRONZE
    + f"""
SELECT regexp_replace(trim(upper(location_region), {_SPACES}), '[0-9]', '', 'g') AS location_region
FROM bronze
"""
)

PARSED_RISK_SCORES_SQL = (
    _WITH_BRONZE
    + """
SELECT risk_score AS risk_score_raw, round(TRY_CAST(risk_score AS DOUBLE), 2) + 0.0 AS risk_score
FROM bronze
"""
)

FILLED_AMOUNTS_SQL = (
    _WITH_BRONZE
    + """
SELECT amount AS amount_raw, coalesce(round(TRY_CAST(amount AS DOUBLE), 2) + 0.0, 0.0) AS amount
FROM bronze
"""
)

IP_PREFIX_TEXT_SQL = _WITH_BRONZE + "SELECT CAST(ip_prefix AS VARCHAR) AS ip_prefix FROM bronze"

LABELLED_REGIONS_SQL = (
    _WITH_SILVER
    + """
SELECT CASE WHEN location_region = '' THEN 'UNKNOWN' ELSE location_region END AS region
FROM silver
WHERE location_region IS NOT NULL
"""
)

RAW_NULL_AMOUNTS_SQL = (
    _WITH_BRONZE
    + """
SELECT rows, null_amounts, metric, CASE WHEN metric * 100 < 1.0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
  SELECT rows, null_amounts, coalesce(CAST(null_amounts AS DOUBLE) / NULLIF(rows, 0), 0.0) AS metric
  FROM (
    SELECT count(*) AS rows, count(*) FILTER (WHERE TRY_CAST(amount AS DOUBLE) IS NULL) AS null_amounts
    FROM bronze
  )
)
"""
)

_LATEST_SALES = """
SELECT receiving_address, amount, "timestamp"
FROM (
  SELECT receiving_address, amount, "timestamp",
         row_number() OVER (PARTITION BY receiving_address
                            ORDER BY "timestamp" DESC NULLS LAST, amount DESC NULLS LAST) AS rn
  FROM silver
  WHERE transaction_type = 'SALE'
)
WHERE rn = 1
"""

LATEST_SALE_PER_RECEIVER_SQL = _WITH_SILVER + _LATEST_SALES

TOP_LATEST_SALES_SQL = (
    _WITH_SILVER
    + f"""
SELECT CAST(row_number() OVER (ORDER BY amount DESC, receiving_address ASC NULLS LAST) AS INTEGER) AS position,
       receiving_address, amount, "timestamp"
FROM ({_LATEST_SALES})
ORDER BY amount DESC, receiving_address ASC NULLS LAST
LIMIT 3
"""
)

SALE_RECENCY_SQL = (
    _WITH_SILVER
    + """
SELECT receiving_address, amount, "timestamp",
       CAST(row_number() OVER (PARTITION BY receiving_address
                               ORDER BY "timestamp" DESC NULLS LAST, amount DESC NULLS LAST) AS INTEGER) AS sale_rank
FROM silver
WHERE transaction_type = 'SALE'
"""
)

DEDUPLICATED_SILVER_SQL = f"""
WITH lines AS (
  SELECT "timestamp", NULLIF(sending_address, '') AS sending_address, NULLIF(receiving_address, '') AS receiving_address,
    NULLIF(amount, '') AS amount, NULLIF(transaction_type, '') AS transaction_type,
    NULLIF(location_region, '') AS location_region, NULLIF(ip_prefix, '') AS ip_prefix, login_frequency,
    session_duration, NULLIF(purchase_pattern, '') AS purchase_pattern, NULLIF(age_group, '') AS age_group,
    NULLIF(risk_score, '') AS risk_score, NULLIF(anomaly, '') AS anomaly, NULLIF(channel, '') AS channel, src_file
  FROM txn_landing
),
arrivals AS (SELECT file_name, min(arrived_at) AS arrived_at FROM landing_files GROUP BY file_name),
once AS (
  SELECT lines.* EXCLUDE (src_file), count(*) AS deliveries,
    first(src_file ORDER BY arrived_at NULLS LAST, src_file) AS first_file
  FROM lines LEFT JOIN arrivals ON src_file = file_name GROUP BY ALL
)
SELECT {_SILVER_COLUMNS}, deliveries, first_file FROM once
"""

LATE_ROWS_PER_FILE_SQL = """
SELECT src_file, CAST(min(arrived_at) AS DATE) AS arrival_day, count(*) AS row_count,
  CASE WHEN min(first_day) IS NOT NULL THEN count(*) FILTER (WHERE "timestamp" < first_day) END AS late_rows
FROM (SELECT *, epoch(try_strptime(nullif(regexp_extract(src_file, '^tx_([0-9]{8})_', 1), ''), '%Y%m%d')) AS first_day FROM txn_landing)
LEFT JOIN (SELECT file_name, min(arrived_at) AS arrived_at FROM landing_files GROUP BY file_name) ON src_file = file_name
GROUP BY src_file
"""

REPEATED_LINES_PER_FILE_SQL = """
WITH placed AS (
  SELECT file_name, line, row_number() OVER by_line AS place, lag(line) OVER by_line AS previous
  FROM landing_lines WINDOW by_line AS (PARTITION BY file_name ORDER BY line_no, line)
),
body AS (SELECT * FROM placed WHERE place > 1)
SELECT file_name, count(*) FILTER (WHERE place > 1) AS line_count,
  count(*) FILTER (WHERE place > 2 AND line = previous) AS repeated_lines,
  count(*) FILTER (WHERE place > 1 AND file_name LIKE '%\\_resend.csv' ESCAPE '\\'
    AND (regexp_replace(file_name, '_resend[.]csv$', '.csv'), line) IN (SELECT (file_name, line) FROM body)) AS resent_lines
FROM placed GROUP BY file_name
"""

# The order of adding changes the last digits of a total, so totals are rounded here.
WALLET_PROFILE_SQL = _WITH_SILVER + """,
sides AS (
  SELECT sending_address AS wallet, receiving_address AS other, 1 AS sent, 0 AS received, 1 AS judged, * FROM silver
  UNION ALL
  SELECT receiving_address, sending_address, 0, 1, CASE WHEN sending_address = receiving_address THEN 0 ELSE 1 END, * FROM silver
)
SELECT wallet, sum(sent)::BIGINT AS sent_count, round(sum(CASE WHEN sent = 1 THEN amount ELSE 0 END), 4) AS sent_amount,
  sum(received)::BIGINT AS received_count, round(sum(CASE WHEN received = 1 THEN amount ELSE 0 END), 4) AS received_amount,
  count(DISTINCT other) FILTER (WHERE other != '' AND other != wallet) AS counterparties,
  min("timestamp") AS first_seen, max("timestamp") AS last_seen,
  avg(risk_score) FILTER (WHERE judged = 1) AS mean_risk_score,
  count(*) FILTER (WHERE judged = 1 AND anomaly = 'HIGH_RISK') AS high_risk_count
FROM sides WHERE wallet != '' GROUP BY wallet
"""

# A wallet's past: every row with a smaller time. Null and empty addresses and null times match nothing.
SALE_HISTORY_SQL = (
    _WITH_SILVER
    + """, numbered AS (SELECT row_number() OVER () AS row_id, * FROM silver),
sales AS (SELECT * FROM numbered WHERE transaction_type = 'SALE'),
sent AS (
  SELECT s.row_id, count(*) AS n, sum(p.amount) AS amount, count(*) FILTER (WHERE p.anomaly = 'HIGH_RISK') AS high_risk, max(p."timestamp") AS last
  FROM sales s JOIN silver p ON p.sending_address = s.sending_address AND p."timestamp" < s."timestamp"
  WHERE s.sending_address != '' GROUP BY s.row_id
),
received AS (
  SELECT s.row_id, count(*) AS n, sum(p.amount) AS amount, count(*) FILTER (WHERE p.anomaly = 'HIGH_RISK') AS high_risk, max(p."timestamp") AS last
  FROM sales s JOIN silver p ON p.receiving_address = s.receiving_address AND p."timestamp" < s."timestamp"
  WHERE s.receiving_address != '' GROUP BY s.row_id
)
SELECT sales."timestamp", sending_address, receiving_address, sales.amount,
  coalesce(sent.n, 0) AS sender_count, coalesce(sent.amount, 0.0) AS sender_amount, coalesce(sent.high_risk, 0) AS sender_high_risk, sent.last AS sender_last,
  coalesce(received.n, 0) AS receiver_count, coalesce(received.amount, 0.0) AS receiver_amount,
  coalesce(received.high_risk, 0) AS receiver_high_risk, received.last AS receiver_last
FROM sales LEFT JOIN sent USING (row_id) LEFT JOIN received USING (row_id)
"""
)

WALLET_BURSTS_SQL = f"""
WITH once AS (SELECT DISTINCT * EXCLUDE (src_file) FROM (SELECT * EXCLUDE (channel), NULLIF(channel, '') AS channel FROM ({{lines}}))),
silver AS (SELECT {_SILVER_COLUMNS} FROM once),
sent AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY sending_address ORDER BY "timestamp") AS before
  FROM silver WHERE sending_address != '' AND "timestamp" IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR "timestamp" > before + INTERVAL 10 MINUTE)
    OVER (PARTITION BY sending_address ORDER BY "timestamp") AS burst
  FROM sent
)
SELECT sending_address AS wallet, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS transaction_count,
  sum(amount) AS total_amount, count(DISTINCT NULLIF(receiving_address, '')) AS receivers
FROM numbered GROUP BY sending_address, burst HAVING count(*) >= 3
""".format(lines=BRONZE_ROWS_SQL.replace("FROM txn_landing", ", channel, src_file FROM txn_landing"))

# Every series of payments, wallet by wallet, until the money is back where it began.
MONEY_LOOPS_SQL = (
    _WITH_SILVER.replace("WITH silver", "WITH RECURSIVE silver")
    + """, moves AS (
  SELECT DISTINCT sending_address AS payer, receiving_address AS payee, "timestamp" AS paid_at FROM silver
  WHERE sending_address != '' AND receiving_address != '' AND sending_address != receiving_address AND "timestamp" IS NOT NULL
),
series AS (
  SELECT [payer] AS wallets, payee AS holder, paid_at AS started_at, paid_at AS ended_at FROM moves
  UNION
  SELECT list_append(wallets, holder), payee, started_at, paid_at
  FROM series JOIN moves ON payer = holder AND paid_at > ended_at AND paid_at <= started_at + INTERVAL 7 DAY
  WHERE NOT list_contains(wallets, holder) AND len(wallets) < 5
)
SELECT wallets, min(ended_at) AS returned_at FROM series WHERE holder = wallets[1] AND len(wallets) BETWEEN 3 AND 5 GROUP BY wallets
"""
)

# The share of values at most x, for every value x that either side has.
DELIVERY_DRIFT_SQL = f"""
WITH bronze AS ({BRONZE_ROWS_SQL.replace("FROM txn_landing", ", src_file FROM txn_landing")}),
silver AS (SELECT {_SILVER_COLUMNS}, src_file FROM bronze),
files AS (
  SELECT src_file, row_number() OVER (ORDER BY arrived_at NULLS LAST, src_file) AS place
  FROM (SELECT DISTINCT src_file FROM silver) LEFT JOIN landing_files ON src_file = file_name
),
cells AS (
  SELECT src_file, 'amount' AS column_name, amount AS x FROM silver UNION ALL SELECT src_file, 'risk_score', risk_score FROM silver
  UNION ALL SELECT src_file, 'login_frequency', login_frequency FROM silver UNION ALL SELECT src_file, 'session_duration', session_duration FROM silver
),
pooled AS (
  SELECT f.src_file, f.place = g.place AS own, column_name, x
  FROM files f JOIN files g ON g.place <= f.place JOIN cells ON cells.src_file = g.src_file
),
steps AS (
  SELECT src_file, column_name, x, count(*) FILTER (WHERE own) AS own, count(*) FILTER (WHERE NOT own) AS earlier
  FROM pooled WHERE x IS NOT NULL GROUP BY ALL
),
shares AS (
  SELECT src_file, column_name, sum(own) OVER up / NULLIF(sum(own) OVER whole, 0) AS a, sum(earlier) OVER up / NULLIF(sum(earlier) OVER whole, 0) AS b
  FROM steps WINDOW up AS (PARTITION BY src_file, column_name ORDER BY x), whole AS (PARTITION BY src_file, column_name)
),
counts AS (
  SELECT src_file, column_name, count(x) FILTER (WHERE own) AS value_count, count(x) FILTER (WHERE NOT own) AS earlier_count FROM pooled GROUP BY ALL
)
SELECT counts.*, distance FROM counts LEFT JOIN (SELECT src_file, column_name, max(abs(a - b)) AS distance FROM shares GROUP BY ALL) USING (src_file, column_name)
"""
