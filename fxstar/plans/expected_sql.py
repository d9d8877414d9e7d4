"""Expected-result SQL for the table-level jobs, in DuckDB's dialect, over views named
like the landed tables (price_quotes, fx_quotes, product_extras, rate_payloads,
product_versions, price_facts).

Each constant states what one job returns with its default parameters, as an
independent check of the Spark plans. Timestamps are wall-clock (UTC
session). Doubles go to decimals through their shortest text form, which is
how Spark rounds them half away from zero.
"""

# Default run day: the first date on which all three feeds have rows; the
# run is stamped at midnight after it.
_RUN = """run AS (
  SELECT d AS run_date, CAST(d + INTERVAL 1 DAY AS TIMESTAMP) AS run_ts FROM (
    SELECT coalesce(
      (SELECT min(q.date) FROM (SELECT DISTINCT date FROM price_quotes WHERE date IS NOT NULL) q
        WHERE q.date IN (SELECT date FROM fx_quotes WHERE date IS NOT NULL)
          AND q.date IN (SELECT date FROM product_extras WHERE date IS NOT NULL)),
      (SELECT min(date) FROM price_quotes)) AS d))"""

# Cleaning: NaN to NULL, distinct rows, drop all-NULL rows, then fills.
_CLEAN = """p_dist AS (
  SELECT DISTINCT product_id, name, category,
         CASE WHEN isnan(price_usd) THEN NULL ELSE price_usd END AS price_usd, date, landed_at
  FROM price_quotes),
p_clean AS (
  SELECT coalesce(product_id, 'N/A') AS product_id, coalesce(name, 'N/A') AS name,
         coalesce(category, 'N/A') AS category, coalesce(price_usd, 0.0) AS price_usd,
         date, landed_at
  FROM p_dist
  WHERE NOT (product_id IS NULL AND name IS NULL AND category IS NULL AND price_usd IS NULL
             AND date IS NULL AND landed_at IS NULL)),
fx_dist AS (
  SELECT DISTINCT date, base_currency, quote_currency,
         CASE WHEN isnan(fx_rate) THEN NULL ELSE fx_rate END AS fx_rate, landed_at
  FROM fx_quotes),
fx_clean AS (
  SELECT date, coalesce(base_currency, 'N/A') AS base_currency,
         coalesce(quote_currency, 'N/A') AS quote_currency, coalesce(fx_rate, 0.0) AS fx_rate,
         landed_at
  FROM fx_dist
  WHERE NOT (date IS NULL AND base_currency IS NULL AND quote_currency IS NULL
             AND fx_rate IS NULL AND landed_at IS NULL)),
e_dist AS (
  SELECT DISTINCT product_id, rating, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         date
  FROM product_extras),
e_clean AS (
  SELECT coalesce(product_id, 'N/A') AS product_id, coalesce(rating, 'N/A') AS rating,
         coalesce(volume, 0.0) AS volume, date
  FROM e_dist
  WHERE NOT (product_id IS NULL AND rating IS NULL AND volume IS NULL AND date IS NULL))"""

# Local (ARS) rates with the fallback row when ARS is wholly absent.
_LOCAL_RATES = """lr AS (
  SELECT date, fx_rate FROM fx_clean WHERE quote_currency = 'ARS'
  UNION ALL
  SELECT run_date, 1.0 FROM run
  WHERE NOT EXISTS (SELECT 1 FROM fx_clean WHERE quote_currency = 'ARS'))"""


def _consolidated(extras_on_date: bool) -> str:
    extra_join = ("p.product_id = e.product_id AND p.date = e.date" if extras_on_date
                  else "p.product_id = e.product_id")
    return f"""cons AS (
  SELECT p.product_id, p.name, p.category, p.price_usd, lr.fx_rate,
         round_even(p.price_usd * lr.fx_rate * 100, 0) / 100 AS price_local,
         'ARS' AS local_currency, p.date, (SELECT run_ts FROM run) AS processed_at, p.landed_at,
         e.rating, e.volume, e.date AS date_extra, '1.0' AS pipeline_version
  FROM p_clean p LEFT JOIN lr ON p.date = lr.date
  LEFT JOIN e_clean e ON {extra_join})"""


_WITH_CONS = f"WITH {_RUN},\n{_CLEAN},\n{_LOCAL_RATES},\n{_consolidated(False)}\n"

CLEANED_PRICE_FEED_SQL = f"WITH {_CLEAN}\nSELECT * FROM p_clean"

CLEANING_COUNTS_SQL = """
WITH p AS (SELECT product_id, name, category,
                  CASE WHEN isnan(price_usd) THEN NULL ELSE price_usd END AS price_usd, date, landed_at
           FROM price_quotes),
f AS (SELECT date, base_currency, quote_currency,
             CASE WHEN isnan(fx_rate) THEN NULL ELSE fx_rate END AS fx_rate, landed_at FROM fx_quotes),
e AS (SELECT product_id, rating, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume, date
      FROM product_extras),
counts AS (
  SELECT 'products' AS source, (SELECT count(*) FROM p) AS rows_in,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM p)) AS distinct_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM p) WHERE product_id IS NULL AND name IS NULL
            AND category IS NULL AND price_usd IS NULL AND date IS NULL AND landed_at IS NULL) AS empty_removed
  UNION ALL
  SELECT 'fx', (SELECT count(*) FROM f), (SELECT count(*) FROM (SELECT DISTINCT * FROM f)),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM f) WHERE date IS NULL AND base_currency IS NULL
            AND quote_currency IS NULL AND fx_rate IS NULL AND landed_at IS NULL)
  UNION ALL
  SELECT 'extras', (SELECT count(*) FROM e), (SELECT count(*) FROM (SELECT DISTINCT * FROM e)),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM e) WHERE product_id IS NULL AND rating IS NULL
            AND volume IS NULL AND date IS NULL))
SELECT source, CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_in - distinct_rows AS BIGINT) AS duplicates_removed,
       CAST(empty_removed AS BIGINT) AS empty_removed,
       CAST(distinct_rows - empty_removed AS BIGINT) AS rows_out
FROM counts"""

SOURCE_COVERAGE_SQL = """
WITH c AS (
  SELECT 'products' AS source, count(*) AS n, count(DISTINCT date) AS d FROM price_quotes
  UNION ALL SELECT 'fx', count(*), count(DISTINCT date) FROM fx_quotes
  UNION ALL SELECT 'extras', count(*), count(DISTINCT date) FROM product_extras)
SELECT source, CAST(n AS BIGINT) AS rows, CAST(d AS BIGINT) AS dates,
       CAST(CASE WHEN d = 0 THEN 0 ELSE n // d END AS BIGINT) AS rows_per_date
FROM c"""

AVAILABLE_DATES_SQL = """
WITH d AS (
  SELECT 'products' AS source, list_sort(list(DISTINCT date) FILTER (WHERE date IS NOT NULL)) AS dates
  FROM price_quotes
  UNION ALL SELECT 'fx', list_sort(list(DISTINCT date) FILTER (WHERE date IS NOT NULL)) FROM fx_quotes
  UNION ALL SELECT 'extras', list_sort(list(DISTINCT date) FILTER (WHERE date IS NOT NULL))
  FROM product_extras)
SELECT source, dates[1] AS first_date, dates[-1] AS last_date,
       CAST(len(dates) AS BIGINT) AS n_dates, dates
FROM d"""

LOCAL_RATES_SQL = f"WITH {_RUN},\n{_CLEAN},\n{_LOCAL_RATES}\nSELECT date, fx_rate FROM lr"

LOCAL_RATE_COVERAGE_SQL = f"""
WITH {_CLEAN},
rows_per_date AS (SELECT date, count(*) AS product_rows FROM price_quotes
                  WHERE date IS NOT NULL GROUP BY date),
rates AS (SELECT date, count(*) AS local_rates FROM fx_clean WHERE quote_currency = 'ARS'
          GROUP BY date)
SELECT r.date, CAST(r.product_rows AS BIGINT) AS product_rows,
       CAST(coalesce(x.local_rates, 0) AS BIGINT) AS local_rates,
       CASE WHEN coalesce(x.local_rates, 0) = 0 THEN 'missing'
            WHEN x.local_rates = 1 THEN 'single' ELSE 'multiple' END AS status
FROM rows_per_date r LEFT JOIN rates x ON r.date = x.date"""

CONSOLIDATED_PRICES_SQL = _WITH_CONS + "SELECT * FROM cons"

CONSOLIDATED_BY_DATE_SQL = (f"WITH {_RUN},\n{_CLEAN},\n{_LOCAL_RATES},\n{_consolidated(True)}\n"
                            "SELECT * FROM cons")

_STATS = """SELECT '{c}' AS column_name, CAST(count(v) AS BIGINT) AS n, min(v) AS min, max(v) AS max,
       CASE WHEN count(v) > 0 THEN CAST(sum(CAST(CAST(v AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE)
            / count(v) END AS mean,
       CAST(median(v) AS DOUBLE) AS median
FROM (SELECT CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS v FROM cons)"""

PRICE_STATISTICS_SQL = (_WITH_CONS + _STATS.format(c="price_usd") + "\nUNION ALL\n"
                        + _STATS.format(c="price_local"))

CATEGORY_COUNTS_SQL = _WITH_CONS + """
SELECT category, CAST(count(*) AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS rank
FROM cons WHERE category IS NOT NULL GROUP BY category"""

_VIOLATION_RULES = [
    ("product_id_length", "length(product_id) > 50", "length(product_id)"),
    ("name_length", "length(name) > 200", "length(name)"),
    ("category_length", "length(category) > 100", "length(category)"),
    ("local_currency_length", "length(local_currency) > 10", "length(local_currency)"),
    ("rating_length", "length(rating) > 10", "length(rating)"),
    ("pipeline_version_length", "length(pipeline_version) > 10", "length(pipeline_version)"),
    ("price_usd_overflow", "abs(TRY_CAST(CAST(price_usd AS VARCHAR) AS DECIMAL(38,4))) >= 1e14", "NULL"),
    ("fx_rate_overflow", "abs(TRY_CAST(CAST(fx_rate AS VARCHAR) AS DECIMAL(38,6))) >= 1e12", "NULL"),
    ("price_local_overflow", "abs(TRY_CAST(CAST(price_local AS VARCHAR) AS DECIMAL(38,2))) >= 1e16", "NULL"),
    ("volume_overflow", "abs(TRY_CAST(CAST(volume AS VARCHAR) AS DECIMAL(38,2))) >= 1e16", "NULL"),
]

STAGING_VIOLATIONS_SQL = _WITH_CONS + "\nUNION ALL\n".join(
    f"SELECT product_id, date, '{rule}' AS rule, CAST({length} AS INTEGER) AS length "
    f"FROM cons WHERE {cond}" for rule, cond, length in _VIOLATION_RULES)

CURRENT_VERSIONS_SQL = "SELECT * FROM product_versions WHERE is_current = 1"

VERSIONS_VALID_BEFORE_FEED_SQL = """
WITH d AS (SELECT CAST(min(date) - INTERVAL 1 DAY AS DATE) AS as_of FROM price_quotes)
SELECT v.* FROM product_versions v, d
WHERE v.valid_from <= d.as_of AND (v.valid_to IS NULL OR d.as_of <= v.valid_to)"""

ORPHAN_FACTS_SQL = """
SELECT f.* FROM price_facts f
WHERE NOT EXISTS (SELECT 1 FROM product_versions v WHERE v.product_key = f.product_key)"""

FACT_DETAIL_SQL = """
SELECT f.sale_id, CAST(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') AS DATE) AS date,
       v.product_id, v.name, v.category, v.is_current, f.price_usd, f.fx_rate, f.price_local,
       f.local_currency, f.loaded_at
FROM price_facts f JOIN product_versions v ON f.product_key = v.product_key"""

RERUN_DUPLICATES_SQL = """
WITH firsts AS (
  SELECT product_key, date_key, price_usd, fx_rate, price_local, volume, local_currency, rating,
         pipeline_version, min(loaded_at) AS first_loaded
  FROM price_facts
  GROUP BY ALL)
SELECT f.date_key, f.loaded_at, CAST(count(*) AS BIGINT) AS facts,
       CAST(count(*) FILTER (WHERE f.loaded_at > x.first_loaded) AS BIGINT) AS repeated
FROM price_facts f JOIN firsts x
  ON f.product_key IS NOT DISTINCT FROM x.product_key AND f.date_key IS NOT DISTINCT FROM x.date_key
 AND f.price_usd IS NOT DISTINCT FROM x.price_usd AND f.fx_rate IS NOT DISTINCT FROM x.fx_rate
 AND f.price_local IS NOT DISTINCT FROM x.price_local AND f.volume IS NOT DISTINCT FROM x.volume
 AND f.local_currency IS NOT DISTINCT FROM x.local_currency AND f.rating IS NOT DISTINCT FROM x.rating
 AND f.pipeline_version IS NOT DISTINCT FROM x.pipeline_version
GROUP BY f.date_key, f.loaded_at"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'product_versions' AS table_name, 'multiple_current' AS rule, product_id AS key,
       CAST(count(*) AS BIGINT) AS n
FROM product_versions WHERE is_current = 1 GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'product_versions', 'duplicate_product_key', CAST(product_key AS VARCHAR), count(*)
FROM product_versions WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1
UNION ALL
SELECT 'price_facts', 'duplicate_sale_id', CAST(sale_id AS VARCHAR), count(*)
FROM price_facts WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1
UNION ALL
SELECT * FROM (
  SELECT 'product_versions' AS t, 'null_required' AS r, 'product_key' AS k,
         count(*) FILTER (WHERE product_key IS NULL) AS n FROM product_versions
  UNION ALL SELECT 'product_versions', 'null_required', 'product_id',
         count(*) FILTER (WHERE product_id IS NULL) FROM product_versions
  UNION ALL SELECT 'product_versions', 'null_required', 'valid_from',
         count(*) FILTER (WHERE valid_from IS NULL) FROM product_versions
  UNION ALL SELECT 'price_facts', 'null_required', 'sale_id',
         count(*) FILTER (WHERE sale_id IS NULL) FROM price_facts
  UNION ALL SELECT 'price_facts', 'null_required', 'product_key',
         count(*) FILTER (WHERE product_key IS NULL) FROM price_facts
  UNION ALL SELECT 'price_facts', 'null_required', 'date_key',
         count(*) FILTER (WHERE date_key IS NULL) FROM price_facts) WHERE n > 0"""

WAREHOUSE_AUDIT_SQL = f"""
WITH {_RUN}
SELECT 'SCD2 transformation completed' AS message,
       CAST((SELECT count(*) FROM product_versions WHERE is_current = 1) AS BIGINT) AS current_versions,
       CAST((SELECT count(*) FROM product_versions WHERE is_current = 0) AS BIGINT) AS historical_versions,
       CAST((SELECT count(*) FROM price_facts) AS BIGINT) AS total_facts,
       (SELECT run_ts FROM run) AS run_at"""

# One day's staged rows: the default day's feed rows consolidated and conformed,
# without the rows staging quarantines.
_DAY = """day_p AS (SELECT * FROM price_quotes WHERE date = (SELECT run_date FROM run)),
day_fx AS (SELECT * FROM fx_quotes WHERE date = (SELECT run_date FROM run)),
day_e AS (SELECT * FROM product_extras WHERE date = (SELECT run_date FROM run))"""


def _day_sql() -> str:
    clean = (_CLEAN.replace("FROM price_quotes)", "FROM day_p)")
                   .replace("FROM fx_quotes)", "FROM day_fx)")
                   .replace("FROM product_extras)", "FROM day_e)"))
    fits = " AND ".join(f"NOT coalesce({cond}, false)" for _, cond, _ in _VIOLATION_RULES)
    return f"""WITH {_RUN},
{_DAY},
{clean},
{_LOCAL_RATES},
{_consolidated(False)},
staged AS (
  SELECT product_id, name, TRY_CAST(CAST(price_usd AS VARCHAR) AS DECIMAL(18,4)) AS price_usd,
         TRY_CAST(CAST(fx_rate AS VARCHAR) AS DECIMAL(18,6)) AS fx_rate,
         TRY_CAST(CAST(price_local AS VARCHAR) AS DECIMAL(18,2)) AS price_local, local_currency,
         category, rating, TRY_CAST(CAST(volume AS VARCHAR) AS DECIMAL(18,2)) AS volume, date,
         processed_at, pipeline_version, landed_at, (SELECT run_ts FROM run) AS loaded_at
  FROM cons WHERE {fits}),
reps AS (
  SELECT product_id, name AS r_name, category AS r_category, price_usd AS r_price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
      ORDER BY landed_at DESC NULLS LAST, price_usd DESC NULLS LAST, name ASC NULLS LAST,
               category ASC NULLS LAST) AS rn
    FROM staged) WHERE rn = 1),
cur AS (SELECT * FROM product_versions WHERE is_current = 1),
cmp AS (
  SELECT c.*, r.r_name, r.r_category, r.r_price,
         coalesce(c.name <> r.r_name OR c.category <> r.r_category
                  OR abs(c.base_price - r.r_price) > 0.01, false) AS chg
  FROM cur c JOIN reps r ON c.product_id = r.product_id)
"""


CHANGED_VERSIONS_SQL = _day_sql() + """
SELECT product_key, product_id, name, category, base_price, valid_from,
       r_name AS new_name, r_category AS new_category, r_price AS new_price,
       coalesce(name <> r_name, false) AS name_changed,
       coalesce(category <> r_category, false) AS category_changed,
       coalesce(abs(base_price - r_price) > 0.01, false) AS price_changed
FROM cmp WHERE chg"""

VERSIONS_TO_OPEN_SQL = _day_sql() + """
SELECT r.product_id, r.r_name AS name, r.r_category AS category, r.r_price AS price_usd,
       CASE WHEN NOT EXISTS (SELECT 1 FROM cur c WHERE c.product_id = r.product_id)
            THEN 'new' ELSE 'changed' END AS reason
FROM reps r
WHERE NOT EXISTS (SELECT 1 FROM cmp WHERE cmp.product_id = r.product_id AND NOT cmp.chg)"""

_MERGED = """,
keys AS (SELECT coalesce(max(product_key), 0) AS max_key FROM product_versions),
opening AS (
  SELECT r.* FROM reps r
  WHERE NOT EXISTS (SELECT 1 FROM cmp WHERE cmp.product_id = r.product_id AND NOT cmp.chg)),
merged AS (
  SELECT * FROM product_versions WHERE is_current IS DISTINCT FROM 1
  UNION ALL
  SELECT product_key, product_id, name, category, base_price, valid_from,
         CASE WHEN chg THEN CAST((SELECT run_date FROM run) - INTERVAL 1 DAY AS DATE) ELSE valid_to END,
         CASE WHEN chg THEN CAST(0 AS SMALLINT) ELSE is_current END,
         created_at, CASE WHEN chg THEN (SELECT run_ts FROM run) ELSE updated_at END
  FROM (SELECT c.*, coalesce(x.chg, false) AS chg FROM cur c
        LEFT JOIN cmp x ON c.product_key = x.product_key AND c.product_id = x.product_id
                        AND c.valid_from = x.valid_from)
  UNION ALL
  SELECT (SELECT max_key FROM keys) + row_number() OVER (ORDER BY product_id, r_name, r_category, r_price),
         product_id, r_name, r_category, r_price, (SELECT run_date FROM run), CAST(NULL AS DATE),
         CAST(1 AS SMALLINT), (SELECT run_ts FROM run), (SELECT run_ts FROM run)
  FROM opening),
new_facts AS (
  SELECT (SELECT coalesce(max(sale_id), 0) FROM price_facts) + row_number() OVER (
           ORDER BY date_key NULLS FIRST, product_key NULLS FIRST, price_usd NULLS FIRST,
                    fx_rate NULLS FIRST, price_local NULLS FIRST, volume NULLS FIRST,
                    local_currency NULLS FIRST, rating NULLS FIRST, pipeline_version NULLS FIRST)
           AS sale_id, *
  FROM (SELECT m.product_key, CAST(strftime(s.date, '%Y%m%d') AS INTEGER) AS date_key, s.price_usd,
               s.fx_rate, s.price_local, s.volume, s.local_currency, s.rating,
               (SELECT run_ts FROM run) AS loaded_at, s.pipeline_version
        FROM staged s JOIN merged m ON s.product_id = m.product_id AND m.is_current = 1))
"""

MERGED_DIMENSION_SQL = _day_sql() + _MERGED + "SELECT * FROM merged"

DAY_FACTS_SQL = _day_sql() + _MERGED + """
SELECT sale_id, product_key, date_key, price_usd, fx_rate, price_local, volume, local_currency,
       rating, loaded_at, pipeline_version FROM new_facts"""

DAILY_AUDIT_SQL = _day_sql() + _MERGED + """
SELECT 'SCD2 transformation completed' AS message,
       CAST((SELECT count(*) FROM merged WHERE is_current = 1) AS BIGINT) AS current_versions,
       CAST((SELECT count(*) FROM merged WHERE is_current = 0) AS BIGINT) AS historical_versions,
       CAST((SELECT count(*) FROM price_facts) + (SELECT count(*) FROM new_facts) AS BIGINT)
         AS total_facts,
       (SELECT run_ts FROM run) AS run_at"""

DAILY_RUN_REPORT_SQL = _day_sql() + _MERGED + """
SELECT 'extract' AS stage, 'products_rows' AS metric, CAST(count(*) AS BIGINT) AS value FROM day_p
UNION ALL SELECT 'extract', 'fx_rows', count(*) FROM day_fx
UNION ALL SELECT 'extract', 'extras_rows', count(*) FROM day_e
UNION ALL SELECT 'transform', 'consolidated_rows', count(*) FROM cons
UNION ALL SELECT 'transform', 'consolidated_columns', 14
UNION ALL SELECT 'load', 'staged_rows', count(*) FROM staged
UNION ALL SELECT 'load', 'quarantined_rows', (SELECT count(*) FROM cons) - (SELECT count(*) FROM staged)
UNION ALL SELECT 'merge', 'versions_closed', count(*) FROM cmp WHERE chg
UNION ALL SELECT 'merge', 'versions_opened', count(*) FROM opening
UNION ALL SELECT 'facts', 'facts_loaded', count(*) FROM new_facts"""

_FITS = " AND ".join(f"NOT coalesce({cond}, false)" for _, cond, _ in _VIOLATION_RULES)

STAGED_ROWS_SQL = _WITH_CONS + f"""
SELECT product_id, name, TRY_CAST(CAST(price_usd AS VARCHAR) AS DECIMAL(18,4)) AS price_usd,
       TRY_CAST(CAST(fx_rate AS VARCHAR) AS DECIMAL(18,6)) AS fx_rate,
       TRY_CAST(CAST(price_local AS VARCHAR) AS DECIMAL(18,2)) AS price_local, local_currency,
       category, rating, TRY_CAST(CAST(volume AS VARCHAR) AS DECIMAL(18,2)) AS volume, date,
       processed_at, pipeline_version, landed_at, (SELECT run_ts FROM run) AS loaded_at
FROM cons WHERE {_FITS}"""

RAW_STAGING_COUNTS_SQL = """
WITH p AS (
  SELECT coalesce(length(product_id) > 50 OR length(name) > 200 OR length(category) > 100
           OR abs(TRY_CAST(CAST(CASE WHEN isnan(price_usd) THEN NULL ELSE price_usd END AS VARCHAR)
                           AS DECIMAL(38,4))) >= 1e14, false) AS bad FROM price_quotes),
f AS (
  SELECT coalesce(length(base_currency) > 10 OR length(quote_currency) > 10
           OR abs(TRY_CAST(CAST(CASE WHEN isnan(fx_rate) THEN NULL ELSE fx_rate END AS VARCHAR)
                           AS DECIMAL(38,6))) >= 1e12, false) AS bad FROM fx_quotes),
e AS (
  SELECT coalesce(length(product_id) > 50 OR length(rating) > 10
           OR abs(TRY_CAST(CAST(CASE WHEN isnan(volume) THEN NULL ELSE volume END AS VARCHAR)
                           AS DECIMAL(38,2))) >= 1e16, false) AS bad FROM product_extras)
SELECT 'staging_products' AS table_name, CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rows_rejected FROM p
UNION ALL SELECT 'staging_fx', count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM f
UNION ALL SELECT 'staging_extras', count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM e"""

# Responses: outcome first, then the entries of their rate objects in document order.
_TRIAGE = """triage AS (
  SELECT *, CASE
      WHEN status IS NULL AND coalesce(lower(error) LIKE '%timeout%', false) THEN 'timeout'
      WHEN status IS NULL THEN 'request_error'
      WHEN status >= 400 THEN 'http_error'
      WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
      ELSE 'ok' END AS outcome,
    CASE WHEN json_valid(body) THEN body END AS jbody
  FROM rate_payloads),
ok AS (SELECT * FROM triage WHERE outcome = 'ok')"""

_NUMERIC = r"""CASE WHEN k.type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                THEN TRY_CAST(k.value ->> '$' AS DOUBLE)
            WHEN k.type = 'VARCHAR'
                 AND regexp_full_match(k.value ->> '$', '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(k.value ->> '$') AS DOUBLE) END"""

PAYLOAD_TRIAGE_SQL = f"""
WITH {_TRIAGE}
SELECT payload_id, endpoint, fetched_at, status, outcome,
       CASE WHEN outcome = 'ok' THEN CAST(
         CASE WHEN json_type(jbody, '$.rates') = 'OBJECT' THEN len(json_keys(jbody, '$.rates'))
              WHEN json_type(jbody, '$.data.rates') = 'OBJECT' THEN len(json_keys(jbody, '$.data.rates'))
              ELSE 0 END AS INTEGER) END AS n_rates,
       coalesce(outcome = 'ok' AND (
         CASE WHEN json_type(jbody, '$.rates') = 'OBJECT' THEN len(json_keys(jbody, '$.rates'))
              WHEN json_type(jbody, '$.data.rates') = 'OBJECT' THEN len(json_keys(jbody, '$.data.rates'))
              ELSE 0 END) > 0, false) AS usable
FROM triage"""

_TOP_ENTRIES = f"""WITH {_TRIAGE},
entries AS (
  SELECT ok.fetched_at, k.key AS code, {_NUMERIC} AS v
  FROM ok, json_each(ok.jbody, '$.rates') k
  WHERE json_type(ok.jbody, '$.rates') = 'OBJECT')
"""

RATE_PRODUCTS_SQL = _TOP_ENTRIES + """
SELECT 'CURR_' || code AS product_id, 'Moneda ' || code AS name,
       CASE WHEN v > 0 THEN round_even((1.0 / v) * 10000, 0) / 10000 ELSE 0.0 END AS price_usd,
       'Forex' AS category, CAST(fetched_at AS DATE) AS date
FROM entries WHERE v IS NOT NULL"""

RATE_FX_SQL = _TOP_ENTRIES + """
SELECT CAST(fetched_at AS DATE) AS date, 'USD' AS base_currency, code AS quote_currency,
       round_even(v * 10000, 0) / 10000 AS fx_rate
FROM entries WHERE v IS NOT NULL"""

RATE_EXTRAS_SQL = f"""WITH {_TRIAGE},
entries AS (
  SELECT ok.payload_id, ok.body, ok.fetched_at, k.key AS code, k.id AS pos, {_NUMERIC} AS v
  FROM ok, json_each(ok.jbody, '$.data.rates') k
  WHERE json_type(ok.jbody, '$.data.rates') = 'OBJECT'),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY payload_id, body, fetched_at ORDER BY pos) AS n
  FROM entries)
SELECT 'CRYPTO_' || code AS product_id, CAST(NULL AS VARCHAR) AS rating,
       round_even(v * 1000000.0 * 100, 0) / 100 AS volume, CAST(fetched_at AS DATE) AS date
FROM ranked WHERE n <= 10 AND v IS NOT NULL"""

EXTRACTED_SOURCES_SQL = f"""WITH {_TRIAGE},
entries AS (
  SELECT ok.fetched_at, k.key AS code, {_NUMERIC} AS v
  FROM ok, json_each(ok.jbody, '$.rates') k
  WHERE json_type(ok.jbody, '$.rates') = 'OBJECT'),
nested AS (
  SELECT ok.payload_id, ok.body, ok.fetched_at, k.id AS pos, {_NUMERIC} AS v
  FROM ok, json_each(ok.jbody, '$.data.rates') k
  WHERE json_type(ok.jbody, '$.data.rates') = 'OBJECT'),
extras AS (
  SELECT fetched_at, v FROM (
    SELECT *, dense_rank() OVER (PARTITION BY payload_id, body, fetched_at ORDER BY pos) AS n
    FROM nested) WHERE n <= 10 AND v IS NOT NULL),
c AS (
  SELECT 'products' AS source, count(*) AS n, count(DISTINCT CAST(fetched_at AS DATE)) AS d
  FROM entries WHERE v IS NOT NULL
  UNION ALL SELECT 'fx', count(*), count(DISTINCT CAST(fetched_at AS DATE))
  FROM entries WHERE v IS NOT NULL
  UNION ALL SELECT 'extras', count(*), count(DISTINCT CAST(fetched_at AS DATE)) FROM extras)
SELECT source, CAST(n AS BIGINT) AS rows, CAST(d AS BIGINT) AS dates,
       CAST(CASE WHEN d = 0 THEN 0 ELSE n // d END AS BIGINT) AS rows_per_date
FROM c"""

_SUMMARY_STATS = """SELECT struct_pack(min := min(v), max := max(v),
         mean := CASE WHEN count(v) > 0 THEN CAST(sum(CAST(CAST(v AS VARCHAR) AS DECIMAL(38,18)))
                      AS DOUBLE) / count(v) END,
         median := CAST(median(v) AS DOUBLE))
  FROM (SELECT CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS v FROM cons)"""

CONSOLIDATED_SUMMARY_SQL = _WITH_CONS + f"""
SELECT CAST((SELECT count(*) FROM cons) AS BIGINT) AS n_rows, 14 AS n_columns,
       ['product_id', 'name', 'category', 'price_usd', 'fx_rate', 'price_local',
        'local_currency', 'date', 'processed_at', 'landed_at', 'rating', 'volume',
        'date_extra', 'pipeline_version'] AS column_names,
       (SELECT run_ts FROM run) AS processed_at,
       ({_SUMMARY_STATS.format(c="price_usd")}) AS price_usd,
       ({_SUMMARY_STATS.format(c="price_local")}) AS price_local,
       (SELECT map_from_entries(list(struct_pack(k := category, v := CAST(n AS BIGINT))))
        FROM (SELECT category, count(*) AS n FROM cons WHERE category IS NOT NULL
              GROUP BY category)) AS category_counts"""

# Every date's staging, as that date's daily run would stage it: the day's
# local rate (1.0 when the day has none) and the day's extras.
_HISTORY = f"""WITH RECURSIVE {_RUN},
{_CLEAN},
hist_rates AS (SELECT date, fx_rate FROM fx_clean WHERE quote_currency = 'ARS' AND date IS NOT NULL),
hist AS (
  SELECT p.product_id, p.name, p.category, p.price_usd, coalesce(r.fx_rate, 1.0) AS fx_rate,
         round_even(p.price_usd * coalesce(r.fx_rate, 1.0) * 100, 0) / 100 AS price_local,
         'ARS' AS local_currency, p.date, p.landed_at, e.rating, e.volume, '1.0' AS pipeline_version
  FROM p_clean p LEFT JOIN hist_rates r ON p.date = r.date
  LEFT JOIN e_clean e ON p.product_id = e.product_id AND p.date = e.date
  WHERE p.date IS NOT NULL),
staged_all AS (
  SELECT product_id, name, category, TRY_CAST(CAST(price_usd AS VARCHAR) AS DECIMAL(18,4)) AS price_usd,
         TRY_CAST(CAST(fx_rate AS VARCHAR) AS DECIMAL(18,6)) AS fx_rate,
         TRY_CAST(CAST(price_local AS VARCHAR) AS DECIMAL(18,2)) AS price_local, local_currency,
         rating, TRY_CAST(CAST(volume AS VARCHAR) AS DECIMAL(18,2)) AS volume, date, landed_at,
         pipeline_version
  FROM hist WHERE {_FITS}),
reps AS (
  SELECT product_id, date, name, category, price_usd AS price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, date
      ORDER BY landed_at DESC NULLS LAST, price_usd DESC NULLS LAST, name ASC NULLS LAST,
               category ASC NULLS LAST) AS rn
    FROM staged_all) WHERE rn = 1),
init AS (SELECT * FROM product_versions WHERE is_current = 1),
init_close AS (
  SELECT i.product_key, min(r.date) AS closed_on
  FROM init i JOIN reps r ON r.product_id = i.product_id
  WHERE coalesce(i.name <> r.name OR i.category <> r.category OR abs(i.base_price - r.price) > 0.01,
                 false)
  GROUP BY i.product_key),
init_state AS (
  SELECT i.product_id, count(*) AS n_init, count(c.closed_on) AS n_closed,
         max(c.closed_on) AS last_close
  FROM init i LEFT JOIN init_close c ON i.product_key = c.product_key GROUP BY i.product_id),
first_rep AS (SELECT product_id, min(date) AS first_date FROM reps GROUP BY product_id),
starts AS (
  SELECT r.product_id, r.date, r.name, r.category, r.price
  FROM reps r JOIN first_rep f ON r.product_id = f.product_id
  LEFT JOIN init_state s ON r.product_id = s.product_id
  WHERE (s.product_id IS NULL AND r.date = f.first_date)
     OR (s.n_init = s.n_closed AND r.date = s.last_close)),
chain(product_id, date, name, category, price) AS (
  SELECT * FROM starts
  UNION ALL
  SELECT c.product_id, r.date, r.name, r.category, r.price
  FROM chain c JOIN reps r ON r.product_id = c.product_id AND r.date > c.date
   AND coalesce(c.name <> r.name OR c.category <> r.category OR abs(c.price - r.price) > 0.01, false)
  QUALIFY row_number() OVER (PARTITION BY c.product_id, c.date ORDER BY r.date) = 1),
opened AS (
  SELECT product_id, name, category, price AS base_price, date AS valid_from,
         CAST(lead(date) OVER (PARTITION BY product_id ORDER BY date) - INTERVAL 1 DAY AS DATE)
           AS valid_to,
         CAST(CASE WHEN lead(date) OVER (PARTITION BY product_id ORDER BY date) IS NULL
                   THEN 1 ELSE 0 END AS SMALLINT) AS is_current
  FROM chain),
bf AS (
  SELECT * FROM product_versions WHERE is_current IS DISTINCT FROM 1
  UNION ALL
  SELECT i.product_key, i.product_id, i.name, i.category, i.base_price, i.valid_from,
         CASE WHEN c.closed_on IS NOT NULL THEN CAST(c.closed_on - INTERVAL 1 DAY AS DATE)
              ELSE i.valid_to END,
         CASE WHEN c.closed_on IS NOT NULL THEN CAST(0 AS SMALLINT) ELSE i.is_current END,
         i.created_at,
         CASE WHEN c.closed_on IS NOT NULL THEN (SELECT run_ts FROM run) ELSE i.updated_at END
  FROM init i LEFT JOIN init_close c ON i.product_key = c.product_key
  UNION ALL
  SELECT (SELECT coalesce(max(product_key), 0) FROM product_versions)
           + row_number() OVER (ORDER BY valid_from, product_id),
         product_id, name, category, base_price, valid_from, valid_to, is_current,
         (SELECT run_ts FROM run), (SELECT run_ts FROM run)
  FROM opened)
"""

BACKFILLED_DIMENSION_SQL = _HISTORY + "SELECT * FROM bf"

BACKFILLED_FACTS_SQL = _HISTORY + """
SELECT (SELECT coalesce(max(sale_id), 0) FROM price_facts) + row_number() OVER (
         ORDER BY date_key NULLS FIRST, product_key NULLS FIRST, price_usd NULLS FIRST,
                  fx_rate NULLS FIRST, price_local NULLS FIRST, volume NULLS FIRST,
                  local_currency NULLS FIRST, rating NULLS FIRST, pipeline_version NULLS FIRST)
         AS sale_id, product_key, date_key, price_usd, fx_rate, price_local, volume, local_currency,
       rating, (SELECT run_ts FROM run) AS loaded_at, pipeline_version
FROM (SELECT b.product_key, CAST(strftime(s.date, '%Y%m%d') AS INTEGER) AS date_key, s.*
      FROM staged_all s JOIN bf b ON s.product_id = b.product_id AND s.date >= b.valid_from
       AND (b.valid_to IS NULL OR s.date <= b.valid_to))"""

VERSIONS_OPENED_PER_DAY_SQL = _HISTORY + """,
new_rows AS (SELECT * FROM bf WHERE product_key NOT IN (SELECT product_key FROM product_versions)),
firsts AS (
  SELECT product_id, min(valid_from) AS valid_from FROM new_rows
  WHERE product_id NOT IN (SELECT product_id FROM product_versions) GROUP BY product_id)
SELECT n.valid_from, CAST(count(*) AS BIGINT) AS opened,
       CAST(coalesce(max(f.k), 0) AS BIGINT) AS new_products,
       CAST(count(*) - coalesce(max(f.k), 0) AS BIGINT) AS changed
FROM new_rows n LEFT JOIN (SELECT valid_from, count(*) AS k FROM firsts GROUP BY valid_from) f
  ON n.valid_from = f.valid_from
GROUP BY n.valid_from"""

PARSED_PAYLOADS_SQL = f"""
WITH base AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM rate_payloads),
located AS (
  SELECT DISTINCT payload_id, endpoint, url, status, error, body, fetched_at, jbody,
         CASE WHEN json_type(jbody, '$.rates') = 'OBJECT' THEN 'rates'
              WHEN json_type(jbody, '$.data.rates') = 'OBJECT' THEN 'data.rates' END AS rates_at
  FROM base),
entries AS (
  SELECT l.payload_id, l.body, l.fetched_at, k.key, {_NUMERIC} AS v
  FROM located l, json_each(l.jbody, CASE WHEN l.rates_at = 'rates' THEN '$.rates'
                                          ELSE '$.data.rates' END) k
  WHERE l.rates_at IS NOT NULL),
maps AS (
  SELECT l.payload_id, l.body, l.fetched_at, l.rates_at,
         CASE WHEN l.rates_at IS NOT NULL THEN
           map_from_entries(coalesce(list(struct_pack(k := e.key, v := e.v))
                                     FILTER (WHERE e.key IS NOT NULL), [])) END AS rates
  FROM located l LEFT JOIN entries e
    ON l.payload_id = e.payload_id AND l.body IS NOT DISTINCT FROM e.body
   AND l.fetched_at = e.fetched_at
  GROUP BY l.payload_id, l.body, l.fetched_at, l.rates_at)
SELECT b.payload_id, b.endpoint, b.url, b.status, b.error, b.fetched_at, m.rates_at, m.rates,
       CAST(CASE WHEN m.rates IS NOT NULL THEN cardinality(m.rates) END AS INTEGER) AS n_rates
FROM base b JOIN maps m ON b.payload_id = m.payload_id AND b.body IS NOT DISTINCT FROM m.body
 AND b.fetched_at = m.fetched_at"""

# The landed responses as feeds: per date and code, the rate fetched last.
_LATEST_RATES = f"""{_TRIAGE},
latest AS (
  SELECT CAST(fetched_at AS DATE) AS date, code, v, fetched_at FROM (
    SELECT ok.fetched_at, ok.payload_id, k.key AS code, k.id AS pos, {_NUMERIC} AS v
    FROM ok, json_each(ok.jbody, '$.rates') k WHERE json_type(ok.jbody, '$.rates') = 'OBJECT')
  WHERE v IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(fetched_at AS DATE), code
                             ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1),
api_fx AS (
  SELECT date, 'USD' AS base_currency, code AS quote_currency, round_even(v * 10000, 0) / 10000 AS fx_rate,
         fetched_at AS landed_at FROM latest)"""

# The backfill over those feeds, from an empty warehouse. Extras name other products, so none match.
BUILT_WAREHOUSE_SQL = _HISTORY.replace("WITH RECURSIVE ", f"""WITH RECURSIVE {_LATEST_RATES},
price_quotes AS (
  SELECT 'CURR_' || code AS product_id, 'Moneda ' || code AS name, 'Forex' AS category,
         CASE WHEN v > 0 THEN round_even((1.0 / v) * 10000, 0) / 10000 ELSE 0.0 END AS price_usd,
         date, fetched_at AS landed_at FROM latest),
fx_quotes AS (SELECT * FROM api_fx),
product_extras AS (SELECT * FROM memory.main.product_extras WHERE false),
product_versions AS (SELECT * FROM memory.main.product_versions WHERE false),
""", 1) + """
SELECT s.product_id, s.date, s.price_usd, s.fx_rate, s.price_local, s.local_currency, b.name, b.category,
       b.base_price, b.valid_from, b.valid_to, b.is_current
FROM staged_all s JOIN bf b ON s.product_id = b.product_id AND s.date >= b.valid_from
 AND (b.valid_to IS NULL OR s.date <= b.valid_to)"""

RECONCILED_RATES_SQL = f"""WITH {_LATEST_RATES},
feed AS (
  SELECT date, quote_currency, fx_rate FROM fx_quotes
  WHERE base_currency = 'USD' AND fx_rate IS NOT NULL AND NOT isnan(fx_rate)
  QUALIFY row_number() OVER (PARTITION BY date, quote_currency ORDER BY landed_at DESC, fx_rate DESC) = 1)
SELECT coalesce(a.date, f.date) AS date, coalesce(a.quote_currency, f.quote_currency) AS quote_currency,
       a.fx_rate AS api_rate, f.fx_rate AS feed_rate,
       CASE WHEN f.fx_rate <> 0 THEN a.fx_rate / f.fx_rate - 1 END AS deviation
FROM api_fx a FULL JOIN feed f ON a.date = f.date AND a.quote_currency = f.quote_currency"""

WAREHOUSE_REPAIRS_SQL = """
WITH flagged AS (
  SELECT *, coalesce(is_current, CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END) AS flag FROM product_versions),
ranked AS (
  SELECT *, row_number() OVER w AS place, first_value(valid_from) OVER w AS kept_from FROM flagged
  WINDOW w AS (PARTITION BY product_id, flag ORDER BY valid_from DESC, product_key DESC)),
first_loads AS (
  SELECT *, min(loaded_at) OVER (PARTITION BY product_key, date_key, price_usd, fx_rate, price_local, volume,
                                 local_currency, rating, pipeline_version) AS first_loaded FROM price_facts)
SELECT 'product_versions' AS table_name, product_key AS row_key,
       CASE WHEN flag = 1 AND place > 1 THEN 'closed' ELSE 'flag_set' END AS action,
       CASE WHEN flag = 1 AND place > 1 THEN CAST(kept_from - INTERVAL 1 DAY AS DATE) ELSE valid_to END AS valid_to,
       CAST(CASE WHEN flag = 1 AND place > 1 THEN 0 ELSE flag END AS SMALLINT) AS is_current
FROM ranked WHERE is_current IS NULL OR (flag = 1 AND place > 1)
UNION ALL
SELECT 'price_facts', sale_id, CASE WHEN loaded_at > first_loaded THEN 'reloaded' ELSE 'orphan' END, NULL, NULL
FROM first_loads
WHERE loaded_at > first_loaded OR product_key NOT IN (SELECT product_key FROM product_versions)"""

_ALL_FACTS = """,
tied AS (
  SELECT b.product_key, b.product_id, b.valid_from, b.category, CAST(strftime(s.date, '%Y%m%d') AS INTEGER) AS date_key, s.date
  FROM staged_all s JOIN bf b ON s.product_id = b.product_id AND s.date >= b.valid_from
   AND (b.valid_to IS NULL OR s.date <= b.valid_to)),
all_facts AS (SELECT product_key, date_key FROM price_facts UNION ALL SELECT product_key, date_key FROM tied)"""

ROLLED_BACK_WAREHOUSE_SQL = _HISTORY + _ALL_FACTS + """,
undone AS (SELECT *, coalesce(is_current = 0 AND valid_to >= DATE '2024-05-31', false) AS reopens
           FROM bf WHERE valid_from < DATE '2024-06-01')
SELECT product_id, name, category, base_price, valid_from, CASE WHEN NOT reopens THEN valid_to END AS valid_to,
       CAST(CASE WHEN reopens THEN 1 ELSE is_current END AS SMALLINT) AS is_current,
       CAST((SELECT count(*) FROM all_facts f WHERE f.product_key = u.product_key AND f.date_key < 20240601) AS BIGINT) AS facts
FROM undone u"""

RETIRED_VERSIONS_SQL = _HISTORY + """,
seen AS (SELECT product_id, max(date) AS last FROM p_clean WHERE date IS NOT NULL GROUP BY product_id),
feed AS (SELECT min(date) AS first, max(date) AS last FROM p_clean)
SELECT b.product_id, b.name, b.category, b.base_price, b.valid_from,
       coalesce(s.last, CAST(feed.first - INTERVAL 1 DAY AS DATE)) AS valid_to
FROM bf b CROSS JOIN feed LEFT JOIN seen s ON b.product_id = s.product_id
WHERE b.is_current = 1 AND feed.last IS NOT NULL AND coalesce(s.last <= feed.last - INTERVAL 7 DAY, true)"""

COMPACTED_DIMENSION_SQL = _HISTORY + _ALL_FACTS + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY valid_from, product_key) AS place,
         CASE WHEN name <> 'N/A' THEN lower(trim(regexp_replace(name, ' +', ' ', 'g'))) END AS n,
         CASE WHEN category <> 'N/A' THEN lower(trim(regexp_replace(category, ' +', ' ', 'g'))) END AS c,
         CASE WHEN base_price <> 0 THEN base_price END AS p
  FROM bf),
walk(product_id, place, grp, n, c, p, valid_to) AS (
  SELECT product_id, place, 1, n, c, p, valid_to FROM numbered WHERE place = 1
  UNION ALL
  SELECT product_id, place, CASE WHEN joins THEN grp ELSE grp + 1 END, CASE WHEN joins THEN coalesce(wn, n) ELSE n END,
         CASE WHEN joins THEN coalesce(wc, c) ELSE c END, CASE WHEN joins THEN coalesce(wp, p) ELSE p END, valid_to
  FROM (SELECT v.*, w.grp, w.n AS wn, w.c AS wc, w.p AS wp,
               coalesce(w.valid_to + 1 = v.valid_from AND coalesce(w.n = v.n, true) AND coalesce(w.c = v.c, true)
                        AND coalesce(abs(w.p - v.p) <= 0.01, true), false) AS joins
        FROM walk w JOIN numbered v ON v.product_id = w.product_id AND v.place = w.place + 1)),
counted AS (SELECT v.*, w.grp, (SELECT count(*) FROM all_facts f WHERE f.product_key = v.product_key) AS n_facts
            FROM numbered v JOIN walk w ON v.product_id = w.product_id AND v.place = w.place)
SELECT product_id, arg_min_null(name, CASE WHEN n IS NULL THEN 1000000 ELSE 0 END + place) AS name,
       arg_min_null(category, CASE WHEN c IS NULL THEN 1000000 ELSE 0 END + place) AS category,
       arg_min_null(base_price, CASE WHEN p IS NULL THEN 1000000 ELSE 0 END + place) AS base_price,
       min(valid_from) AS valid_from, arg_max_null(valid_to, place) AS valid_to, arg_max_null(is_current, place) AS is_current,
       CAST(count(*) AS BIGINT) AS versions, CAST(sum(n_facts) AS BIGINT) AS facts
FROM counted GROUP BY product_id, grp"""

CATEGORY_INDEX_SQL = _HISTORY + _ALL_FACTS + """,
placed AS (
  SELECT r.product_id, r.date, CAST(r.price AS DOUBLE) AS price, lower(trim(t.category)) AS category
  FROM reps r JOIN (SELECT product_id, date, category FROM tied QUALIFY row_number() OVER (
    PARTITION BY product_id, date ORDER BY valid_from DESC, product_key DESC) = 1) t ON r.product_id = t.product_id AND r.date = t.date
  WHERE r.price > 0 AND r.product_id <> 'N/A' AND t.category <> 'N/A'),
moved AS (SELECT *, ln(price / lag(price) OVER (PARTITION BY product_id, category ORDER BY date)) AS move FROM placed),
days AS (SELECT category, date, count(*) AS products, coalesce(avg(move), 0) AS move FROM moved GROUP BY category, date)
SELECT category, date, CAST(products AS BIGINT) AS products,
       100 * exp(sum(move) OVER (PARTITION BY category ORDER BY date)) AS price_index FROM days"""

SQL_BY_QUERY = {
    "warehouse_rollback": ROLLED_BACK_WAREHOUSE_SQL,
    "retire_delisted": RETIRED_VERSIONS_SQL,
    "dimension_compact": COMPACTED_DIMENSION_SQL,
    "category_index": CATEGORY_INDEX_SQL,
    "warehouse_repair": WAREHOUSE_REPAIRS_SQL,
    "warehouse_build": BUILT_WAREHOUSE_SQL,
    "rates_reconcile": RECONCILED_RATES_SQL,
    "clean_feed": CLEANED_PRICE_FEED_SQL,
    "cleaning_counts": CLEANING_COUNTS_SQL,
    "source_coverage": SOURCE_COVERAGE_SQL,
    "available_dates": AVAILABLE_DATES_SQL,
    "local_rates": LOCAL_RATES_SQL,
    "local_rate_coverage": LOCAL_RATE_COVERAGE_SQL,
    "consolidate": CONSOLIDATED_PRICES_SQL,
    "consolidate_by_date": CONSOLIDATED_BY_DATE_SQL,
    "price_stats": PRICE_STATISTICS_SQL,
    "category_counts": CATEGORY_COUNTS_SQL,
    "staging_violations": STAGING_VIOLATIONS_SQL,
    "current_products": CURRENT_VERSIONS_SQL,
    "versions_as_of": VERSIONS_VALID_BEFORE_FEED_SQL,
    "orphan_facts": ORPHAN_FACTS_SQL,
    "fact_detail": FACT_DETAIL_SQL,
    "rerun_duplicates": RERUN_DUPLICATES_SQL,
    "constraint_check": CONSTRAINT_VIOLATIONS_SQL,
    "warehouse_audit": WAREHOUSE_AUDIT_SQL,
    "changed_versions": CHANGED_VERSIONS_SQL,
    "versions_to_open": VERSIONS_TO_OPEN_SQL,
    "scd2_merge": MERGED_DIMENSION_SQL,
    "fact_load": DAY_FACTS_SQL,
    "daily_run": DAILY_AUDIT_SQL,
    "run_report": DAILY_RUN_REPORT_SQL,
    "staging_load": STAGED_ROWS_SQL,
    "raw_staging_load": RAW_STAGING_COUNTS_SQL,
    "payload_triage": PAYLOAD_TRIAGE_SQL,
    "products_from_rates": RATE_PRODUCTS_SQL,
    "fx_from_rates": RATE_FX_SQL,
    "extras_from_rates": RATE_EXTRAS_SQL,
    "extract_all": EXTRACTED_SOURCES_SQL,
    "transform": CONSOLIDATED_SUMMARY_SQL,
    "consolidate_stream": CONSOLIDATED_PRICES_SQL,
    "rates_stream": RATE_FX_SQL,
    "scd2_backfill": BACKFILLED_DIMENSION_SQL,
    "fact_backfill": BACKFILLED_FACTS_SQL,
    "versions_opened_per_day": VERSIONS_OPENED_PER_DAY_SQL,
    "payload_scan": PARSED_PAYLOADS_SQL,
}
