"""Reference SQL (DuckDB dialect) stating what the lake queries return.

These statements are independent restatements of the rules in ``rebuild``,
``curate``, ``analytics`` and ``rates``, written as plain SQL over the input
tables registered as views under their own names. The test-suite runs each one
in DuckDB and compares its rows with the Spark operators.
"""

# A month text parsed as curation does: 'yyyy-M' or 'yyyy-MM', month 1-12.
def month_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}') "
        f"AND TRY_CAST(split_part({x}, '-', 2) AS INT) BETWEEN 1 AND 12 "
        f"THEN make_date(TRY_CAST(split_part({x}, '-', 1) AS INT), "
        f"TRY_CAST(split_part({x}, '-', 2) AS INT), 1) END"
    )


# A day text parsed as curation does: trimmed 'yyyy-MM-dd' of a real day.
def day_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({x}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime(trim({x}), '%Y-%m-%d') AS DATE) END"
    )


def valid_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}) AND {x} > 0)"


def price_sql(x: str = "resale_price") -> str:
    return f"CASE WHEN {valid_sql(x)} THEN CAST({x} AS DOUBLE) END"


def psm_sql() -> str:
    return (
        f"CASE WHEN {valid_sql('resale_price')} AND {valid_sql('floor_area_sqm')} "
        "THEN CAST(resale_price AS DOUBLE) / CAST(floor_area_sqm AS DOUBLE) END"
    )


def lease_sql(x: str) -> str:
    t = f"lower(trim({x}))"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]+( +years?( +[0-9]+ +months?)?)?') "
        f"THEN CAST(TRY_CAST(regexp_extract({t}, '^([0-9]+)', 1) AS BIGINT) * 12 "
        f"+ coalesce(TRY_CAST(regexp_extract({t}, 'years? +([0-9]+) +month', 1) AS BIGINT), 0) AS INT) END"
    )


RAW_FILE_MANIFEST_SQL = """
SELECT file_id, dataset, path, batch, lo, hi, modified, committed,
       (name LIKE '%.json' AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')
        AND batch IS NOT NULL) AS is_data
FROM (
  SELECT *, CASE WHEN ok THEN folder END AS batch,
            CASE WHEN ok THEN split_part(folder, '_', 1) END AS lo,
            CASE WHEN ok THEN split_part(folder, '_', 2) END AS hi
  FROM (
    SELECT *, CASE
        WHEN dataset = 'resale' THEN
          regexp_full_match(folder, '[0-9]{4}-(0[1-9]|1[0-2])_[0-9]{4}-(0[1-9]|1[0-2])')
        WHEN dataset = 'rates' THEN
          regexp_full_match(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND try_strptime(split_part(folder, '_', 1), '%Y-%m-%d') IS NOT NULL
          AND try_strptime(split_part(folder, '_', 2), '%Y-%m-%d') IS NOT NULL
        ELSE false END AS ok
    FROM (SELECT *, regexp_extract(path, '([^/]+)/[^/]+$', 1) AS folder,
                    regexp_extract(path, '([^/]+)$', 1) AS name
          FROM raw_files)
  )
)
"""

CURATED_RESALE_COLUMNS_SQL = f"""
  {month_sql('r.month')} AS month, r.town, r.flat_type, r.block, r.street_name, r.storey_range,
  CAST(r.floor_area_sqm AS FLOAT) AS floor_area_sqm, r.flat_model,
  CAST(r.lease_commence_date AS INT) AS lease_commence_date, r.remaining_lease,
  CAST(r.resale_price AS FLOAT) AS resale_price,
  coalesce(t.maturity, 'Uncategorized') AS maturity, coalesce(t.region, 'Uncategorized') AS region
"""

CURATE_RESALE_SQL = f"""
SELECT {CURATED_RESALE_COLUMNS_SQL}
FROM resale_records r LEFT JOIN town_classes t ON t.town = r.town
"""

# Resale records of data files, curated, with batch and the batch that wins the month.
RESALE_CLASSIFIED_SQL = f"""
WITH files AS (SELECT * FROM ({RAW_FILE_MANIFEST_SQL}) WHERE dataset = 'resale' AND is_data),
batches AS (SELECT batch, lo, hi, max(modified) AS batch_time FROM files GROUP BY ALL),
bm AS (SELECT b.*, CAST(g AS DATE) AS month FROM batches b,
       generate_series(CAST(lo || '-01' AS DATE), CAST(hi || '-01' AS DATE), INTERVAL 1 MONTH) t(g)),
winners AS (SELECT month, batch AS winner FROM bm WHERE month < DATE '2027-01-01'
            QUALIFY row_number() OVER (PARTITION BY month ORDER BY batch_time DESC, hi DESC, lo DESC) = 1),
cur AS (SELECT r.file_id, f.batch, f.lo, f.hi, r.month AS raw_month, {CURATED_RESALE_COLUMNS_SQL}
        FROM resale_records r JOIN files f USING (file_id)
        LEFT JOIN town_classes t ON t.town = r.town)
SELECT c.*, CASE
    WHEN c.month IS NULL THEN 'null_month'
    WHEN c.month < CAST(c.lo || '-01' AS DATE) OR c.month > CAST(c.hi || '-01' AS DATE) THEN 'outside_range'
    WHEN c.month >= DATE '2027-01-01' THEN 'not_before_as_of'
    WHEN w.winner <> c.batch THEN 'superseded' END AS reason
FROM cur c LEFT JOIN winners w ON w.month = c.month
"""

RESALE_TABLE_COLUMNS = (
    "month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model, "
    "lease_commence_date, remaining_lease, resale_price, maturity, region"
)

RESALE_LAKE_REBUILD_SQL = (
    f"SELECT {RESALE_TABLE_COLUMNS} FROM ({RESALE_CLASSIFIED_SQL}) WHERE reason IS NULL"
)

RATE_FILES_SQL = f"SELECT * FROM ({RAW_FILE_MANIFEST_SQL}) WHERE dataset = 'rates' AND is_data"

COMPLETE_RATES_SQL = (
    "end_of_day IS NOT NULL AND " + " AND ".join(
        valid_sql(c).replace(f" AND {c} > 0", "")
        for c in ["sora", "sora_index", "comp_1m_sora", "comp_3m_sora", "comp_6m_sora"]
    )
)

CURATE_RATES_SQL = f"""
SELECT {day_sql('end_of_day')} AS end_of_day, CAST(sora AS FLOAT) AS sora,
       CAST(sora_index AS FLOAT) AS sora_index, CAST(comp_1m_sora AS FLOAT) AS comp_1m_sora,
       CAST(comp_3m_sora AS FLOAT) AS comp_3m_sora, CAST(comp_6m_sora AS FLOAT) AS comp_6m_sora
FROM (SELECT DISTINCT end_of_day, sora, sora_index, comp_1m_sora, comp_3m_sora, comp_6m_sora
      FROM rate_records WHERE {COMPLETE_RATES_SQL})
"""

RATES_LAKE_REBUILD_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {day_sql('end_of_day')} AS end_of_day, CAST(sora AS FLOAT) AS sora,
         CAST(sora_index AS FLOAT) AS sora_index, CAST(comp_1m_sora AS FLOAT) AS comp_1m_sora,
         CAST(comp_3m_sora AS FLOAT) AS comp_3m_sora, CAST(comp_6m_sora AS FLOAT) AS comp_6m_sora
  FROM rate_records WHERE {COMPLETE_RATES_SQL}
    AND file_id IN (SELECT file_id FROM ({RATE_FILES_SQL})))
WHERE end_of_day IS NOT NULL
"""

RATES_CURRENT_BY_DAY_SQL = f"""
SELECT day AS end_of_day, CAST(sora AS FLOAT) AS sora, CAST(sora_index AS FLOAT) AS sora_index,
       CAST(comp_1m_sora AS FLOAT) AS comp_1m_sora, CAST(comp_3m_sora AS FLOAT) AS comp_3m_sora,
       CAST(comp_6m_sora AS FLOAT) AS comp_6m_sora, file_id
FROM (SELECT r.*, f.modified, {day_sql('r.end_of_day')} AS day
      FROM rate_records r JOIN ({RATE_FILES_SQL}) f USING (file_id)
      WHERE {COMPLETE_RATES_SQL.replace('end_of_day', 'r.end_of_day')})
WHERE day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY day ORDER BY modified DESC,
        coalesce(preliminary <> '1', true) DESC, "timestamp" DESC NULLS LAST, file_id DESC) = 1
"""


def with_resale(body: str) -> str:
    return f"WITH resale AS ({RESALE_LAKE_REBUILD_SQL}) {body}"


def with_current(body: str) -> str:
    return f"WITH cur AS ({RATES_CURRENT_BY_DAY_SQL}) {body}"


PRICE_TREND_BODY = f"""
SELECT month, count(*) AS n_sales, count(p) AS n_priced, avg(p) AS mean_price, median(p) AS median_price
FROM (SELECT month, {price_sql()} AS p FROM resale) GROUP BY month
"""
PRICE_TREND_SQL = with_resale(PRICE_TREND_BODY)

PRICE_BREAKDOWN_SQL = with_resale(f"""
SELECT region, maturity, count(*) AS n_sales, avg(p) AS mean_price, median(p) AS median_price
FROM (SELECT region, maturity, {price_sql()} AS p FROM resale
      WHERE month BETWEEN DATE '2020-01-01' AND DATE '2024-12-01') GROUP BY ALL
""")

PRICE_PER_SQM_BY_TOWN_YEAR_SQL = with_resale(f"""
SELECT town, CAST(year(month) AS INT) AS year, count(*) AS n, median(psm) AS median_psm
FROM (SELECT town, month, {psm_sql()} AS psm FROM resale) WHERE psm IS NOT NULL GROUP BY ALL
""")

ROLLING_MEDIAN_PRICE_SQL = with_resale(f"""
, v AS (SELECT town, month, {price_sql()} AS p FROM resale WHERE town IS NOT NULL),
sm AS (SELECT DISTINCT town, month FROM resale WHERE town IS NOT NULL)
SELECT sm.town, sm.month, count(v.p) AS n_window, median(v.p) AS median_12m
FROM sm LEFT JOIN v ON v.town = sm.town AND v.p IS NOT NULL
  AND v.month >= sm.month - INTERVAL 11 MONTH AND v.month <= sm.month
GROUP BY ALL
""")

YOY_PRICE_CHANGE_SQL = with_resale(f"""
, g AS (SELECT town, flat_type, CAST(year(month) AS INT) AS year, median(p) AS median_price
       FROM (SELECT town, flat_type, month, {price_sql()} AS p FROM resale) WHERE p IS NOT NULL
       GROUP BY ALL)
SELECT a.town, a.flat_type, a.year, a.median_price, b.median_price AS prev_median,
       (a.median_price / b.median_price - 1) * 100 AS pct_change
FROM g a LEFT JOIN g b ON a.town IS NOT DISTINCT FROM b.town
  AND a.flat_type IS NOT DISTINCT FROM b.flat_type AND b.year = a.year - 1
""")

TOP_SALES_PER_MONTH_SQL = with_resale(f"""
SELECT month, CAST(rnk AS INT) AS rank, town, flat_type, block, street_name, floor_area_sqm, price
FROM (SELECT *, rank() OVER (PARTITION BY month ORDER BY price DESC) AS rnk
      FROM (SELECT month, town, flat_type, block, street_name, floor_area_sqm, {price_sql()} AS price
            FROM resale) WHERE price IS NOT NULL)
WHERE rnk <= 3
""")

FLAT_TYPE_MIX_SQL = with_resale("""
SELECT region, year, flat_type, n, n / sum(n) OVER (PARTITION BY region, year) AS share
FROM (SELECT region, CAST(year(month) AS INT) AS year, flat_type, count(*) AS n FROM resale GROUP BY ALL)
""")

STOREY_PREMIUM_SQL = with_resale(f"""
, r AS (SELECT town, storey_range, psm FROM (SELECT town, storey_range, month, {psm_sql()} AS psm FROM resale)
       WHERE psm IS NOT NULL AND month >= DATE '2000-01-01' AND town IS NOT NULL AND storey_range IS NOT NULL),
b AS (SELECT town, storey_range, count(*) AS n, median(psm) AS median_psm FROM r GROUP BY ALL),
t AS (SELECT town, median(psm) AS town_median_psm FROM r GROUP BY ALL)
SELECT b.town, b.storey_range, b.n, b.median_psm, t.town_median_psm,
       b.median_psm / t.town_median_psm AS ratio
FROM b JOIN t USING (town)
""")

LEASE_DECAY_CURVE_SQL = with_resale(f"""
SELECT CAST(lm // 12 AS INT) AS years_left, count(*) AS n, median(psm) AS median_psm
FROM (SELECT {lease_sql('remaining_lease')} AS lm, {psm_sql()} AS psm FROM resale
      WHERE month >= DATE '2015-01-01')
WHERE lm IS NOT NULL AND psm IS NOT NULL GROUP BY 1
""")

TOWN_RANK_BY_MONTH_SQL = with_resale(f"""
SELECT month, town, n, median_price,
       CAST(rank() OVER (PARTITION BY month ORDER BY median_price DESC) AS INT) AS rank
FROM (SELECT month, town, count(*) AS n, median(p) AS median_price
      FROM (SELECT month, town, {price_sql()} AS p FROM resale
            WHERE town IN (SELECT town FROM town_classes))
      WHERE p IS NOT NULL GROUP BY ALL)
""")

ADDRESS_SALES_HISTORY_BODY = f"""
SELECT town, block, street_name, count(*) AS n_sales, min(month) AS first_month,
       max(month) AS last_month, min(p) AS min_price, max(p) AS max_price
FROM (SELECT *, {price_sql()} AS p FROM resale)
WHERE town IS NOT NULL AND block IS NOT NULL AND street_name IS NOT NULL GROUP BY ALL
"""
ADDRESS_SALES_HISTORY_SQL = with_resale(ADDRESS_SALES_HISTORY_BODY)

BUSIEST_ADDRESSES_SQL = with_resale(f"""
, h AS ({ADDRESS_SALES_HISTORY_BODY})
SELECT town, block, street_name, n_sales, CAST(rnk AS INT) AS rank
FROM (SELECT *, rank() OVER (ORDER BY n_sales DESC) AS rnk FROM h) WHERE rnk <= 20
""")

PRICE_OUTLIERS_SQL = with_resale(f"""
, r AS (SELECT town, month, flat_type, block, street_name, resale_price, floor_area_sqm,
              year(month) AS y, {psm_sql()} AS psm FROM resale),
ref AS (SELECT town, y, median(psm) AS ref FROM r WHERE psm IS NOT NULL GROUP BY ALL)
SELECT r.town, r.month, r.flat_type, r.block, r.street_name, r.resale_price, r.floor_area_sqm,
       r.psm, ref.ref
FROM r JOIN ref ON r.town IS NOT DISTINCT FROM ref.town AND r.y = ref.y
WHERE r.psm IS NOT NULL AND (r.psm < ref.ref / 3 OR r.psm > ref.ref * 3)
""")

RATE_TREND_BODY = """
SELECT CAST(date_trunc('month', end_of_day) AS DATE) AS month, CAST(count(*) AS INT) AS n_days,
       avg(CAST(sora AS DOUBLE)) AS mean_sora, min(CAST(sora AS DOUBLE)) AS min_sora,
       max(CAST(sora AS DOUBLE)) AS max_sora,
       arg_max(CAST(comp_1m_sora AS DOUBLE), end_of_day) AS comp_1m,
       arg_max(CAST(comp_3m_sora AS DOUBLE), end_of_day) AS comp_3m,
       arg_max(CAST(comp_6m_sora AS DOUBLE), end_of_day) AS comp_6m
FROM cur GROUP BY 1
"""
RATE_TREND_SQL = with_current(RATE_TREND_BODY)

RATE_MOVES_SQL = with_current("""
SELECT end_of_day, prev_day, sora, prev_sora, sora - prev_sora AS change
FROM (SELECT end_of_day, lag(end_of_day) OVER w AS prev_day, CAST(sora AS DOUBLE) AS sora,
             lag(CAST(sora AS DOUBLE)) OVER w AS prev_sora FROM cur WINDOW w AS (ORDER BY end_of_day))
WHERE prev_day IS NOT NULL AND abs(sora - prev_sora) >= 0.25
""")

RATE_DAY_GAPS_SQL = with_current("""
, b AS (SELECT min(end_of_day) AS lo, max(end_of_day) AS hi FROM cur),
cal AS (SELECT CAST(g AS DATE) AS day FROM b, generate_series(b.lo + 1, b.hi - 1, INTERVAL 1 DAY) t(g)
        WHERE isodow(g) <= 5),
m AS (SELECT day, (day - DATE '1970-01-05') AS e FROM cal WHERE day NOT IN (SELECT end_of_day FROM cur)),
runs AS (SELECT day, (e // 7) * 5 + e % 7 - row_number() OVER (ORDER BY day) AS run FROM m)
SELECT day, CAST(count(*) OVER (PARTITION BY run) AS INT) AS gap_days FROM runs
""")

PRICE_VS_RATE_SQL = f"""
WITH resale AS ({RESALE_LAKE_REBUILD_SQL}), cur AS ({RATES_CURRENT_BY_DAY_SQL}),
t AS ({PRICE_TREND_BODY}), r AS ({RATE_TREND_BODY})
SELECT t.month, t.n_sales, t.median_price, r.mean_sora, r.comp_3m FROM t LEFT JOIN r USING (month)
"""

RATE_ASOF_JOIN_SQL = f"""
WITH resale AS ({RESALE_LAKE_REBUILD_SQL}), cur AS ({RATES_CURRENT_BY_DAY_SQL}),
m AS (SELECT DISTINCT month FROM resale)
SELECT m.month, x.end_of_day AS rate_day, CAST(x.sora AS DOUBLE) AS sora
FROM m LEFT JOIN LATERAL (SELECT end_of_day, sora FROM cur
                          WHERE end_of_day <= last_day(m.month)
                          ORDER BY end_of_day DESC LIMIT 1) x ON true
"""

PRICE_RATE_CORRELATION_SQL = f"""
WITH resale AS ({RESALE_LAKE_REBUILD_SQL}), cur AS ({RATES_CURRENT_BY_DAY_SQL}),
r AS ({RATE_TREND_BODY}),
p AS (SELECT region, month, median(p) AS median_price
      FROM (SELECT region, month, {price_sql()} AS p FROM resale) WHERE p IS NOT NULL GROUP BY ALL),
j AS (SELECT p.region, p.median_price, r.mean_sora FROM p JOIN r USING (month))
SELECT region, CAST(count(*) AS INT) AS n_months,
       CASE WHEN count(*) >= 3 AND stddev_samp(median_price) > 0 AND stddev_samp(mean_sora) > 0
            THEN corr(median_price, mean_sora) END AS pearson
FROM j GROUP BY region
"""


RESALE_FILES_SQL = f"SELECT * FROM ({RAW_FILE_MANIFEST_SQL}) WHERE dataset = 'resale' AND is_data"
RAW_COLS = ("month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model, "
            "lease_commence_date, remaining_lease, resale_price")

CLASSIFY_TOWNS_SQL = """
SELECT r.town, coalesce(t.maturity, 'Uncategorized') AS maturity,
       coalesce(t.region, 'Uncategorized') AS region, t.town IS NOT NULL AS listed, r.n_rows
FROM (SELECT town, count(*) AS n_rows FROM resale_records GROUP BY town) r
LEFT JOIN town_classes t ON t.town = r.town
"""

TOWN_NORMALIZATION_SQL = """
SELECT r.town, r.n_rows, r.normalized, t.town AS listed_town, r.normalized <> r.town AS changed
FROM (SELECT town, count(*) AS n_rows,
             regexp_replace(trim(regexp_replace(upper(town), '\\s+', ' ', 'g')), ' ?/ ?', '/', 'g') AS normalized
      FROM resale_records WHERE town IS NOT NULL GROUP BY town) r
LEFT JOIN town_classes t ON t.town = r.normalized
"""

PARSE_REMAINING_LEASE_SQL = f"""
SELECT remaining_lease, count(*) AS n_rows, {lease_sql('remaining_lease')} AS lease_months
FROM resale_records WHERE remaining_lease IS NOT NULL GROUP BY remaining_lease
"""

STOREY_SQL_LOW = ("CASE WHEN regexp_full_match(storey_range, '[0-9]+ (?i:TO) [0-9]+') "
                  "THEN TRY_CAST(split_part(storey_range, ' ', 1) AS INT) END")
STOREY_SQL_HIGH = ("CASE WHEN regexp_full_match(storey_range, '[0-9]+ (?i:TO) [0-9]+') "
                   "THEN TRY_CAST(split_part(storey_range, ' ', 3) AS INT) END")

STOREY_BOUNDS_SQL = f"""
SELECT storey_range, n_rows, low, high, high - low + 1 AS band
FROM (SELECT storey_range, count(*) AS n_rows, {STOREY_SQL_LOW} AS low, {STOREY_SQL_HIGH} AS high
      FROM resale_records WHERE storey_range IS NOT NULL GROUP BY storey_range)
"""

BATCH_RANGE_AUDIT_SQL = f"""
WITH f AS ({RESALE_FILES_SQL}),
b AS (SELECT batch, lo, hi, CAST(count(*) AS INT) AS n_files FROM f GROUP BY ALL),
r AS (SELECT f.batch, {month_sql('r.month')} AS m, f.lo, f.hi FROM resale_records r JOIN f USING (file_id)),
a AS (SELECT batch, count(*) AS n_rows, min(m) AS mn, max(m) AS mx,
             count(*) FILTER (WHERE m IS NULL) AS n_null_month,
             count(*) FILTER (WHERE m < CAST(lo || '-01' AS DATE) OR m > CAST(hi || '-01' AS DATE)) AS n_outside
      FROM r GROUP BY batch)
SELECT b.batch, b.lo, b.hi, b.n_files, coalesce(a.n_rows, 0) AS n_rows,
       strftime(a.mn, '%Y-%m') AS min_month, strftime(a.mx, '%Y-%m') AS max_month,
       coalesce(a.n_null_month, 0) AS n_null_month, coalesce(a.n_outside, 0) AS n_outside,
       coalesce(strftime(a.mn, '%Y-%m') = b.lo AND strftime(a.mx, '%Y-%m') = b.hi, false) AS matches
FROM b LEFT JOIN a USING (batch)
"""

MONTH_COVERAGE_SQL = f"""
WITH f AS ({RESALE_FILES_SQL}),
b AS (SELECT batch, lo, hi, max(modified) AS t, bool_and(committed) AS allc, bool_or(committed) AS anyc
      FROM f GROUP BY ALL),
bm AS (SELECT b.*, CAST(g AS DATE) AS m FROM b,
       generate_series(CAST(lo || '-01' AS DATE), CAST(hi || '-01' AS DATE), INTERVAL 1 MONTH) t(g))
SELECT strftime(m, '%Y-%m') AS month, CAST(count(*) OVER (PARTITION BY m) AS INT) AS n_batches,
       batch AS winning_batch, allc AS winning_committed,
       bool_or(anyc) OVER (PARTITION BY m) AS any_committed
FROM bm QUALIFY row_number() OVER (PARTITION BY m ORDER BY t DESC, hi DESC, lo DESC) = 1
"""

RAW_VS_LOADED_COUNTS_SQL = f"""
WITH c AS ({RESALE_CLASSIFIED_SQL}),
b AS (SELECT DISTINCT batch FROM ({RESALE_FILES_SQL})),
a AS (SELECT batch, count(*) AS raw_rows, count(*) FILTER (WHERE reason IS NULL) AS loaded,
             count(*) FILTER (WHERE reason = 'null_month') AS null_month,
             count(*) FILTER (WHERE reason = 'outside_range') AS outside_range,
             count(*) FILTER (WHERE reason = 'not_before_as_of') AS not_before_as_of,
             count(*) FILTER (WHERE reason = 'superseded') AS superseded
      FROM c GROUP BY batch)
SELECT b.batch, coalesce(raw_rows, 0) AS raw_rows, coalesce(loaded, 0) AS loaded,
       coalesce(null_month, 0) AS null_month, coalesce(outside_range, 0) AS outside_range,
       coalesce(not_before_as_of, 0) AS not_before_as_of, coalesce(superseded, 0) AS superseded
FROM b LEFT JOIN a USING (batch)
"""

DUPLICATE_SALES_IN_BATCH_SQL = f"""
SELECT f.batch, {', '.join('r.' + c.strip() for c in RAW_COLS.split(','))}, count(*) AS n_copies
FROM resale_records r JOIN ({RESALE_FILES_SQL}) f USING (file_id)
GROUP BY ALL HAVING count(*) >= 2
"""

CROSS_BATCH_DUPLICATES_SQL = f"""
SELECT {RAW_COLS}, CAST(count(*) AS INT) AS n_batches, list_sort(list(batch)) AS batches
FROM (SELECT DISTINCT f.batch, {', '.join('r.' + c.strip() for c in RAW_COLS.split(','))}
      FROM resale_records r JOIN ({RESALE_FILES_SQL}) f USING (file_id))
GROUP BY ALL HAVING count(*) >= 2
"""

RULES_SQL = f"""
  {month_sql('month')} IS NULL AS f_month,
  town IS NULL OR town NOT IN (SELECT town FROM town_classes) AS f_town,
  NOT coalesce({valid_sql('resale_price')}, false) AS f_price,
  NOT coalesce({valid_sql('floor_area_sqm')}, false) AS f_area,
  lease_commence_date IS NULL OR lease_commence_date < 1900 OR lease_commence_date > 2030 AS f_lease_year,
  {STOREY_SQL_LOW} IS NULL OR {STOREY_SQL_HIGH} IS NULL AS f_storey
"""

RESALE_QUALITY_REPORT_SQL = f"""
WITH f AS ({RESALE_FILES_SQL}),
r AS (SELECT f.batch, {RULES_SQL} FROM resale_records JOIN f USING (file_id)),
a AS (SELECT batch, count(*) AS n_rows, count(*) FILTER (WHERE f_month) AS bad_month,
             count(*) FILTER (WHERE f_town) AS bad_town, count(*) FILTER (WHERE f_price) AS bad_price,
             count(*) FILTER (WHERE f_area) AS bad_area,
             count(*) FILTER (WHERE f_lease_year) AS bad_lease_year,
             count(*) FILTER (WHERE f_storey) AS bad_storey,
             count(*) FILTER (WHERE NOT (f_month OR f_town OR f_price OR f_area OR f_lease_year OR f_storey)) AS n_clean
      FROM r GROUP BY batch)
SELECT b.batch, coalesce(n_rows, 0) AS n_rows, coalesce(bad_month, 0) AS bad_month,
       coalesce(bad_town, 0) AS bad_town, coalesce(bad_price, 0) AS bad_price,
       coalesce(bad_area, 0) AS bad_area, coalesce(bad_lease_year, 0) AS bad_lease_year,
       coalesce(bad_storey, 0) AS bad_storey, coalesce(n_clean, 0) AS n_clean
FROM (SELECT DISTINCT batch FROM f) b LEFT JOIN a USING (batch)
"""

RESALE_QUARANTINE_SQL = f"""
SELECT file_id, {RAW_COLS},
       CASE WHEN f_month THEN 'month' WHEN f_town THEN 'town' WHEN f_price THEN 'price'
            WHEN f_area THEN 'area' WHEN f_lease_year THEN 'lease_year' WHEN f_storey THEN 'storey' END AS reason
FROM (SELECT *, {RULES_SQL} FROM resale_records)
WHERE f_month OR f_town OR f_price OR f_area OR f_lease_year OR f_storey
"""

RATES_QUARANTINE_SQL = f"""
SELECT file_id, end_of_day, sora,
       CASE WHEN NOT coalesce({COMPLETE_RATES_SQL}, false) THEN 'incomplete'
            WHEN {day_sql('end_of_day')} IS NULL THEN 'bad_day' END AS reason
FROM rate_records
WHERE NOT coalesce({COMPLETE_RATES_SQL}, false) OR {day_sql('end_of_day')} IS NULL
"""

RATE_BATCH_OVERLAPS_SQL = f"""
WITH r AS (SELECT r.*, f.batch, {day_sql('r.end_of_day')} AS day
           FROM rate_records r JOIN ({RATE_FILES_SQL}) f USING (file_id))
SELECT day, CAST(count(DISTINCT batch) AS INT) AS n_batches, count(*) AS n_rows,
       CAST(count(DISTINCT CASE WHEN {COMPLETE_RATES_SQL}
            THEN (CAST(sora AS FLOAT), CAST(sora_index AS FLOAT), CAST(comp_1m_sora AS FLOAT),
                  CAST(comp_3m_sora AS FLOAT), CAST(comp_6m_sora AS FLOAT)) END) AS INT) AS n_values
FROM r WHERE day IS NOT NULL GROUP BY day HAVING count(DISTINCT batch) >= 2
"""

RATE_REVISIONS_SQL = f"""
WITH c AS (
  SELECT {day_sql('end_of_day')} AS end_of_day, CAST(sora AS FLOAT) AS sora
  FROM (SELECT DISTINCT end_of_day, sora, sora_index, comp_1m_sora, comp_3m_sora, comp_6m_sora
        FROM rate_records WHERE {COMPLETE_RATES_SQL}
          AND file_id IN (SELECT file_id FROM ({RATE_FILES_SQL}))))
SELECT end_of_day, CAST(count(DISTINCT sora) AS INT) AS n_values,
       min(CAST(sora AS DOUBLE)) AS min_sora, max(CAST(sora AS DOUBLE)) AS max_sora
FROM c WHERE end_of_day IS NOT NULL GROUP BY end_of_day HAVING count(DISTINCT sora) >= 2
"""

NEWEST_RAW_BATCH_SQL = f"""
SELECT dataset, batch, modified, committed FROM ({RAW_FILE_MANIFEST_SQL}) WHERE is_data
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY modified DESC, path DESC) = 1
"""

LOAD_WATERMARK_SQL = f"""
SELECT dataset, hi AS watermark, batch FROM ({RAW_FILE_MANIFEST_SQL})
WHERE is_data AND committed AND modified < TIMESTAMPTZ '2022-01-15 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY hi DESC, lo DESC) = 1
"""


# ---- captured feed pages -------------------------------------------------

PAGE_OK_SQL = ("(status = 200 AND CASE WHEN coalesce(json_valid(body), false) "
               "THEN json_type(body, '$.result.records') = 'ARRAY' ELSE false END)")
NOT_PROBE_SQL = "coalesce(json_extract_string(params, '$.sort'), '') <> 'month desc'"


def whole_sql(x: str) -> str:
    t = f"trim({x})"
    return (f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS BIGINT) "
            f"WHEN TRY_CAST({t} AS DOUBLE) = floor(TRY_CAST({t} AS DOUBLE)) "
            f"THEN CAST(TRY_CAST({t} AS DOUBLE) AS BIGINT) END")


def field_sql(rec: str, name: str) -> str:
    return f"json_extract_string({rec}, '$.\"{name}\"')"


FEED_RECORDS_SQL = """
WITH p AS (SELECT page_id, dataset, body FROM feed_pages
           WHERE coalesce(json_valid(body), false) AND json_type(body, '$.result.records') = 'ARRAY'),
e AS (SELECT page_id, dataset, body, unnest(range(CAST(json_array_length(body, '$.result.records') AS BIGINT))) AS i FROM p),
r AS (SELECT page_id, dataset, body, i, json_extract(body, '$.result.records[' || i || ']') AS rec FROM e)
SELECT page_id, dataset,
       """ + whole_sql("json_extract_string(body, '$.result.total')") + """ AS total,
       CAST(i AS INT) AS pos,
       MAP(json_keys(rec), list_transform(json_keys(rec), lambda k: json_extract_string(rec, '$."' || k || '"'))) AS record
FROM r
"""


def latest_pages_sql(dataset: str, drop_probes: bool) -> str:
    probe = f" AND {NOT_PROBE_SQL}" if drop_probes else ""
    return (f"SELECT * FROM feed_pages WHERE dataset = '{dataset}' AND {PAGE_OK_SQL}{probe} "
            "QUALIFY row_number() OVER (PARTITION BY params ORDER BY requested_at DESC, page_id DESC) = 1")


def records_sql(pages: str) -> str:
    return (f"SELECT page_id, params, unnest(CAST(json_extract(body, '$.result.records') AS JSON[])) AS rec "
            f"FROM ({pages})")


RESALE_FEED_COLUMNS_SQL = ", ".join(
    (f"TRY_CAST(trim({field_sql('rec', c)}) AS DOUBLE) AS {c}" if c in ("floor_area_sqm", "resale_price")
     else f"{whole_sql(field_sql('rec', c))} AS {c}" if c == "lease_commence_date"
     else f"{field_sql('rec', c)} AS {c}")
    for c in ["month", "town", "flat_type", "block", "street_name", "storey_range", "floor_area_sqm",
              "flat_model", "lease_commence_date", "remaining_lease", "resale_price"]
)

RESALE_FEED_EXTRACT_SQL = (f"SELECT {RESALE_FEED_COLUMNS_SQL} "
                           f"FROM ({records_sql(latest_pages_sql('resale', True))})")

_RATE_EXTRA = [
    "aggregate_volume", "calculation_method", "commercial_bills_3m", "highest_transaction",
    "interbank_12m", "interbank_1m", "interbank_1w", "interbank_2m", "interbank_3m", "interbank_6m",
    "interbank_overnight", "lowest_transaction", "on_rmb_facility_rate", "preliminary",
    "published_date", "sgs_repo_overnight_rate", "sor_average", "standing_facility_borrow",
    "standing_facility_deposit", "usd_sibor_3m", "timestamp",
]
_RATE_VALUES = ["sora", "sora_index", "comp_1m_sora", "comp_3m_sora", "comp_6m_sora"]

RATES_FEED_EXTRACT_SQL = (
    f"SELECT {field_sql('rec', 'end_of_day')} AS end_of_day, "
    + ", ".join(f"TRY_CAST(trim({field_sql('rec', c)}) AS DOUBLE) AS {c}" for c in _RATE_VALUES) + ", "
    + ", ".join(f"{field_sql('rec', c)} AS \"{c}\"" for c in _RATE_EXTRA)
    + f" FROM ({records_sql(latest_pages_sql('rates', False))})"
)

PAGE_PLAN_CHECK_SQL = f"""
WITH p AS (
  SELECT dataset,
         CASE dataset WHEN 'resale' THEN json_extract_string(params, '$.filters')
                      WHEN 'rates' THEN json_extract_string(params, '$."between[end_of_day]"') END AS request,
         coalesce(TRY_CAST(json_extract_string(params, '$.offset') AS BIGINT), 0) AS off,
         requested_at, page_id, coalesce({PAGE_OK_SQL}, false) AS ok,
         {whole_sql("json_extract_string(CASE WHEN coalesce(json_valid(body), false) THEN body END, '$.result.total')")} AS total,
         CASE WHEN coalesce({PAGE_OK_SQL}, false) THEN json_array_length(CASE WHEN coalesce({PAGE_OK_SQL}, false) THEN body END, '$.result.records') END AS n
  FROM feed_pages WHERE {NOT_PROBE_SQL}),
reqs AS (SELECT DISTINCT dataset, request FROM p),
t AS (SELECT dataset, request, total FROM p WHERE ok
      QUALIFY row_number() OVER (PARTITION BY dataset, request ORDER BY requested_at DESC, page_id DESC) = 1),
o AS (SELECT dataset, request, count(*) AS offs, sum(n) AS recs FROM (
        SELECT dataset, request, off, n FROM p WHERE ok
        QUALIFY row_number() OVER (PARTITION BY dataset, request, off ORDER BY requested_at DESC, page_id DESC) = 1)
      GROUP BY ALL)
SELECT r.dataset, r.request, t.total,
       CAST(CASE WHEN t.total = 0 THEN 1
                 ELSE ceil(t.total / CASE r.dataset WHEN 'resale' THEN 500 ELSE 100 END) END AS INT) AS pages_expected,
       CAST(coalesce(o.offs, 0) AS INT) AS offsets_received,
       CAST(coalesce(o.recs, 0) AS BIGINT) AS records_received,
       coalesce(o.recs, 0) = t.total AND coalesce(o.offs, 0) =
         CAST(CASE WHEN t.total = 0 THEN 1
                   ELSE ceil(t.total / CASE r.dataset WHEN 'resale' THEN 500 ELSE 100 END) END AS INT) AS complete
FROM reqs r LEFT JOIN t USING (dataset, request) LEFT JOIN o USING (dataset, request)
"""

FEED_PAGE_ERRORS_SQL = f"""
WITH p AS (SELECT dataset, params, requested_at, NOT coalesce({PAGE_OK_SQL}, false) AS failed FROM feed_pages)
SELECT dataset, params, CAST(count(*) AS INT) AS n_attempts,
       CAST(count(*) FILTER (WHERE failed) AS INT) AS n_failed,
       min(requested_at) FILTER (WHERE failed) AS first_failure,
       coalesce(max(requested_at) FILTER (WHERE NOT failed) > min(requested_at) FILTER (WHERE failed), false) AS recovered
FROM p GROUP BY ALL HAVING count(*) FILTER (WHERE failed) > 0
"""


def source_periods_sql(as_of: str | None) -> str:
    cut = f" AND requested_at < TIMESTAMPTZ '{as_of} 00:00:00+00'" if as_of else ""
    return f"""
SELECT dataset, CASE
    WHEN dataset = 'resale' AND regexp_full_match({field_sql('rec', 'month')}, '[0-9]{{4}}-(0[1-9]|1[0-2])')
      THEN {field_sql('rec', 'month')}
    WHEN dataset = 'rates' AND regexp_full_match({field_sql('rec', 'end_of_day')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND try_strptime({field_sql('rec', 'end_of_day')}, '%Y-%m-%d') IS NOT NULL
      THEN {field_sql('rec', 'end_of_day')} END AS p
FROM (SELECT dataset, unnest(CAST(json_extract(body, '$.result.records') AS JSON[])) AS rec
      FROM feed_pages WHERE {PAGE_OK_SQL}{cut})
"""


LATEST_SOURCE_PERIOD_SQL = f"""
SELECT dataset, max(p) AS latest FROM ({source_periods_sql('2022-01-15')}) WHERE p IS NOT NULL GROUP BY dataset
"""


def watermark_sql(dataset: str, as_of: str | None) -> str:
    cut = f" AND modified < TIMESTAMPTZ '{as_of} 00:00:00+00'" if as_of else ""
    return (f"SELECT hi AS watermark FROM ({RAW_FILE_MANIFEST_SQL}) "
            f"WHERE dataset = '{dataset}' AND is_data AND committed{cut} ORDER BY hi DESC LIMIT 1")


MONTHLY_FRESHNESS_SQL = f"""
WITH l AS (SELECT max(p) AS latest FROM ({source_periods_sql('2022-01-15')}) WHERE dataset = 'resale'),
w AS ({watermark_sql('resale', '2022-01-15')})
SELECT 'resale' AS dataset, l.latest, w.watermark,
       CAST(date_diff('month', CAST(w.watermark || '-01' AS DATE), CAST(l.latest || '-01' AS DATE)) AS INT) AS months_ahead,
       coalesce(date_diff('month', CAST(w.watermark || '-01' AS DATE), CAST(l.latest || '-01' AS DATE)) >= 1, true) AS has_new
FROM l LEFT JOIN w ON true
"""

DAILY_FRESHNESS_SQL = f"""
WITH l AS (SELECT max(p) AS latest FROM ({source_periods_sql(None)}) WHERE dataset = 'rates'),
w AS ({watermark_sql('rates', None)})
SELECT 'rates' AS dataset, l.latest, w.watermark,
       CAST(CAST(l.latest AS DATE) - CAST(w.watermark AS DATE) AS INT) AS days_ahead,
       coalesce(CAST(l.latest AS DATE) - CAST(w.watermark AS DATE) >= 1, true) AS has_new
FROM l LEFT JOIN w ON true
"""

PENDING_MONTHS_SQL = f"""
WITH f AS ({MONTHLY_FRESHNESS_SQL}),
e AS (SELECT min(p) AS earliest FROM ({source_periods_sql('2022-01-15')}) WHERE dataset = 'resale'),
b AS (SELECT CASE WHEN watermark IS NULL THEN CAST(e.earliest || '-01' AS DATE)
                  ELSE CAST(watermark || '-01' AS DATE) + INTERVAL 1 MONTH END AS first_m,
             least(CAST(latest || '-01' AS DATE), DATE '2021-12-01') AS last_m
      FROM f, e WHERE latest IS NOT NULL)
SELECT strftime(CAST(g AS DATE), '%Y-%m') AS month FROM b, generate_series(first_m, last_m, INTERVAL 1 MONTH) t(g)
"""

def resale_monthly_load_sql(as_of: str) -> str:
    return f"""
WITH src AS ({RESALE_FEED_EXTRACT_SQL}),
w AS ({watermark_sql('resale', as_of)}),
cur AS (SELECT {CURATED_RESALE_COLUMNS_SQL} FROM src r LEFT JOIN town_classes t ON t.town = r.town)
SELECT cur.* FROM cur LEFT JOIN w ON true
WHERE cur.month IS NOT NULL AND cur.month < date_trunc('month', DATE '{as_of}')
  AND (w.watermark IS NULL OR cur.month > CAST(w.watermark || '-01' AS DATE))
"""

def rates_daily_load_sql(as_of: str) -> str:
    return f"""
WITH src AS ({RATES_FEED_EXTRACT_SQL}),
d AS ({watermark_sql('rates', as_of)}),
t AS (SELECT DISTINCT {day_sql('end_of_day')} AS end_of_day, CAST(sora AS FLOAT) AS sora,
             CAST(sora_index AS FLOAT) AS sora_index, CAST(comp_1m_sora AS FLOAT) AS comp_1m_sora,
             CAST(comp_3m_sora AS FLOAT) AS comp_3m_sora, CAST(comp_6m_sora AS FLOAT) AS comp_6m_sora
      FROM rate_records WHERE {COMPLETE_RATES_SQL} AND file_id IN (
        SELECT file_id FROM ({RATE_FILES_SQL}) WHERE committed AND modified < TIMESTAMPTZ '{as_of} 00:00:00+00')),
c AS (SELECT DISTINCT {day_sql('end_of_day')} AS end_of_day, CAST(sora AS FLOAT) AS sora,
             CAST(sora_index AS FLOAT) AS sora_index, CAST(comp_1m_sora AS FLOAT) AS comp_1m_sora,
             CAST(comp_3m_sora AS FLOAT) AS comp_3m_sora, CAST(comp_6m_sora AS FLOAT) AS comp_6m_sora
      FROM (SELECT DISTINCT end_of_day, sora, sora_index, comp_1m_sora, comp_3m_sora, comp_6m_sora
            FROM src WHERE {COMPLETE_RATES_SQL})),
l AS (SELECT max({day_sql('end_of_day')}) AS latest FROM src)
SELECT c.* FROM c, l LEFT JOIN d ON true
WHERE c.end_of_day IS NOT NULL AND c.end_of_day <= l.latest
  AND (d.watermark IS NULL OR c.end_of_day >= CAST(d.watermark AS DATE))
  AND NOT EXISTS (SELECT 1 FROM t WHERE t.end_of_day = c.end_of_day AND t.sora = c.sora
                  AND t.sora_index = c.sora_index AND t.comp_1m_sora = c.comp_1m_sora
                  AND t.comp_3m_sora = c.comp_3m_sora AND t.comp_6m_sora = c.comp_6m_sora)
"""

RESALE_MONTHLY_LOAD_SQL = resale_monthly_load_sql("2022-02-01")
RATES_DAILY_LOAD_SQL = rates_daily_load_sql("2026-06-01")

LAKE_RUN_SQL = f"""
WITH r AS ({resale_monthly_load_sql('2022-02-01')}),
d AS ({rates_daily_load_sql('2022-02-01')}),
wr AS ({watermark_sql('resale', '2022-02-01')}),
wd AS ({watermark_sql('rates', '2022-02-01')}),
lr AS (SELECT max(month) AS m FROM ({RESALE_FEED_EXTRACT_SQL})
       WHERE regexp_full_match(month, '[0-9]{{4}}-(0[1-9]|1[0-2])')),
ld AS (SELECT max({day_sql('end_of_day')}) AS d FROM ({RATES_FEED_EXTRACT_SQL}))
SELECT 'resale' AS dataset, wr.watermark AS watermark_before,
       lr.m IS NOT NULL AND (wr.watermark IS NULL OR lr.m > wr.watermark) AS has_new,
       (SELECT count(*) FROM r) AS rows_loaded,
       coalesce((SELECT strftime(max(month), '%Y-%m') FROM r), wr.watermark) AS watermark_after
FROM lr LEFT JOIN wr ON true
UNION ALL
SELECT 'rates', wd.watermark,
       ld.d IS NOT NULL AND (wd.watermark IS NULL OR strftime(ld.d, '%Y-%m-%d') > wd.watermark),
       (SELECT count(*) FROM d),
       coalesce((SELECT strftime(max(end_of_day), '%Y-%m-%d') FROM d), wd.watermark)
FROM ld LEFT JOIN wd ON true
"""

ORDERED_RATES_EXTRACT_SQL = f"""
SELECT CAST(rn - 1 AS BIGINT) AS pos, end_of_day, sora, sora_index, comp_1m_sora, comp_3m_sora, comp_6m_sora
FROM (SELECT *, row_number() OVER (ORDER BY end_of_day ASC NULLS FIRST, sora ASC NULLS FIRST,
             sora_index ASC NULLS FIRST, comp_1m_sora ASC NULLS FIRST, comp_3m_sora ASC NULLS FIRST,
             comp_6m_sora ASC NULLS FIRST) AS rn
      FROM ({RATES_FEED_EXTRACT_SQL}))
WHERE rn > 200 AND rn <= 300
"""

RESALE_LOAD_RECOVERY_SQL = f"""
WITH files AS ({RESALE_FILES_SQL}),
b AS (SELECT batch, lo, hi, max(modified) AS t, bool_and(committed) AS allc FROM files GROUP BY ALL),
bm AS (SELECT b.*, CAST(g AS DATE) AS m FROM b,
       generate_series(CAST(lo || '-01' AS DATE), CAST(hi || '-01' AS DATE), INTERVAL 1 MONTH) t(g)),
pending AS (SELECT m FROM bm WHERE m < DATE '2027-01-01'
            QUALIFY row_number() OVER (PARTITION BY m ORDER BY t DESC, hi DESC, lo DESC) = 1 AND NOT allc)
SELECT * FROM ({RESALE_LAKE_REBUILD_SQL}) WHERE month IN (SELECT m FROM pending)
"""

CURATED_BATCH_WRITE_SQL = f"""
SELECT f.batch, {CURATED_RESALE_COLUMNS_SQL}
FROM resale_records r JOIN ({RESALE_FILES_SQL}) f USING (file_id)
LEFT JOIN town_classes t ON t.town = r.town
"""

RESALE_FEED_LAND_SQL = f"""
WITH r AS (SELECT json_extract_string(params, '$.filters') AS filters, {RESALE_FEED_COLUMNS_SQL}
           FROM ({records_sql(latest_pages_sql('resale', True))})),
g AS (SELECT filters, min(month) AS lo, max(month) AS hi FROM r GROUP BY filters)
SELECT g.lo || '_' || g.hi AS batch, {RAW_COLS} FROM r JOIN g USING (filters) WHERE g.lo IS NOT NULL
"""

FEED_LAKE_RECONCILIATION_SQL = f"""
WITH f AS (SELECT {month_sql('month')} AS month, count(*) AS n FROM ({RESALE_FEED_EXTRACT_SQL}) GROUP BY 1),
l AS (SELECT {month_sql('r.month')} AS month, count(*) AS n
      FROM resale_records r WHERE file_id IN (SELECT file_id FROM ({RESALE_FILES_SQL})) GROUP BY 1),
t AS (SELECT month, count(*) AS n FROM ({RESALE_LAKE_REBUILD_SQL}) GROUP BY 1),
m AS (SELECT month FROM f UNION SELECT month FROM l UNION SELECT month FROM t)
SELECT m.month, coalesce(f.n, 0) AS n_feed, coalesce(l.n, 0) AS n_landed,
       coalesce(t.n, 0) AS n_loaded, coalesce(f.n, 0) - coalesce(t.n, 0) AS feed_minus_loaded
FROM m LEFT JOIN f USING (month) LEFT JOIN l USING (month) LEFT JOIN t USING (month)
WHERE m.month IS NOT NULL
"""

RATE_DAY_LINEAGE_SQL = f"""
WITH c AS (SELECT r.*, f.modified, f.batch, {day_sql('r.end_of_day')} AS day
           FROM rate_records r JOIN ({RATE_FILES_SQL}) f USING (file_id)
           WHERE {COMPLETE_RATES_SQL.replace('end_of_day', 'r.end_of_day')})
SELECT day AS end_of_day,
       arg_max(file_id, (modified, coalesce(preliminary <> '1', true), coalesce("timestamp", ''), file_id)) AS file_id,
       arg_max(batch, (modified, coalesce(preliminary <> '1', true), coalesce("timestamp", ''), file_id)) AS batch,
       count(*) AS n_copies, CAST(count(DISTINCT batch) AS INT) AS n_batches,
       CAST(count(DISTINCT (CAST(sora AS FLOAT), CAST(sora_index AS FLOAT), CAST(comp_1m_sora AS FLOAT),
                            CAST(comp_3m_sora AS FLOAT), CAST(comp_6m_sora AS FLOAT))) AS INT) AS n_values
FROM c WHERE day IS NOT NULL GROUP BY day
"""

FLAT_VALUATION_SQL = with_resale("""
, s AS (
  SELECT regexp_replace(trim(regexp_replace(upper(town), '\\s+', ' ', 'g')), ' ?/ ?', '/', 'g') AS town, street_name, block,
         flat_type, floor_area_sqm::DOUBLE AS a, resale_price::DOUBLE / floor_area_sqm::DOUBLE AS r, year(month) = 2026 AS recent
  FROM resale WHERE resale_price > 0 AND NOT isnan(resale_price) AND floor_area_sqm > 0 AND NOT isnan(floor_area_sqm)
    AND town IS NOT NULL AND street_name IS NOT NULL AND block IS NOT NULL AND flat_type IS NOT NULL),
known AS (SELECT town, street_name, block, flat_type, median(a) AS area FROM s GROUP BY ALL),
b AS (SELECT town, street_name, block, flat_type, count(*) AS n, median(r) AS m FROM s WHERE recent GROUP BY ALL),
t AS (SELECT town, street_name, flat_type, count(*) AS n, median(r) AS m FROM s WHERE recent GROUP BY ALL),
w AS (SELECT town, flat_type, count(*) AS n, median(r) AS m FROM s WHERE recent GROUP BY ALL)
SELECT k.*, CASE WHEN b.n >= 3 THEN 'block' WHEN t.n >= 3 THEN 'street' WHEN w.n >= 3 THEN 'town' END AS basis,
       CASE WHEN b.n >= 3 THEN b.n WHEN t.n >= 3 THEN t.n WHEN w.n >= 3 THEN w.n END AS n_sales,
       area * CASE WHEN b.n >= 3 THEN b.m WHEN t.n >= 3 THEN t.m WHEN w.n >= 3 THEN w.m END AS value
FROM known k LEFT JOIN b USING (town, street_name, block, flat_type) LEFT JOIN t USING (town, street_name, flat_type)
LEFT JOIN w USING (town, flat_type)
""")

PRICE_CHANGE_DRIVERS_SQL = with_resale(f"""
, s AS (SELECT unnest([region, 'all']) AS area, year(month) AS y, town, flat_type, ln({price_sql()}) AS l FROM resale
        WHERE {price_sql()} IS NOT NULL),
t AS (SELECT area, y, count(*) AS n, avg(l) AS m FROM s GROUP BY ALL),
g AS (SELECT s.area, s.y, town, flat_type, count(*) / any_value(t.n) AS share, avg(l) AS m FROM s JOIN t USING (area, y) GROUP BY ALL),
e AS (SELECT a.area, a.y, sum((a.share + b.share) / 2 * (a.m - b.m)) AS effect FROM g a JOIN g b
      ON a.area = b.area AND a.y = b.y + 1 AND a.town IS NOT DISTINCT FROM b.town AND a.flat_type IS NOT DISTINCT FROM b.flat_type
      GROUP BY ALL)
SELECT t.area, CAST(t.y AS INT) AS year, t.n AS n_sales, t.m - p.m AS change, coalesce(effect, 0) AS price_effect,
       t.m - p.m - coalesce(effect, 0) AS mix_effect
FROM t JOIN t p ON t.area = p.area AND t.y = p.y + 1 LEFT JOIN e ON e.area = t.area AND e.y = t.y
""")

HOMES_WITHIN_BUDGET_SQL = f"""
WITH resale AS ({RESALE_LAKE_REBUILD_SQL}), cur AS ({RATES_CURRENT_BY_DAY_SQL}), r AS ({RATE_TREND_BODY}),
s AS (SELECT month, town, {price_sql()} AS p, CAST(floor_area_sqm AS DOUBLE) AS a FROM resale),
m AS (SELECT x.month, (SELECT max_by(comp_3m, r.month) FROM r WHERE r.month <= x.month AND comp_3m IS NOT NULL) AS rate
      FROM (SELECT DISTINCT month FROM s) x),
b AS (SELECT month, rate, budget, CASE WHEN rate = 0 THEN budget * 300.0::DOUBLE
             ELSE budget * (1 - pow(1 + rate / 1200, -300)) / (rate / 1200) END AS max_price
      FROM m, (SELECT CAST(unnest([1000, 2000, 3000, 4000]) AS INT) AS budget) WHERE rate IS NOT NULL)
SELECT month, town, budget, rate, max_price, count(*) AS n_sales, count(*) FILTER (WHERE p <= max_price) AS n_within,
       median(a) FILTER (WHERE p <= max_price AND a > 0 AND NOT isnan(a)) AS median_area
FROM s JOIN b USING (month) WHERE p IS NOT NULL GROUP BY ALL
"""

FEED_SCHEMA_DRIFT_SQL = f"""
WITH p AS (SELECT dataset, requested_at, body FROM feed_pages
           WHERE coalesce(json_valid(body), false) AND json_type(body, '$.result.records') = 'ARRAY'),
r AS (SELECT dataset, requested_at, unnest(CAST(json_extract(body, '$.result.records') AS JSON[])) AS rec FROM p),
o AS (SELECT * FROM r WHERE json_type(rec) = 'OBJECT'),
d AS (SELECT 'resale' AS dataset, unnest({[c.strip() for c in RAW_COLS.split(',')]}) AS field
      UNION ALL SELECT 'rates', unnest({['end_of_day', *_RATE_VALUES, *_RATE_EXTRA]})),
f AS (SELECT dataset, requested_at, rec, unnest(json_keys(rec)) AS field FROM o),
t AS (SELECT dataset, requested_at, field, json_type(rec, '$."' || field || '"') AS k FROM f
      UNION ALL SELECT o.dataset, requested_at, d.field, 'ABSENT' FROM o JOIN d USING (dataset) WHERE NOT list_contains(json_keys(rec), d.field))
SELECT dataset, field, CASE WHEN k IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'integer' WHEN k = 'DOUBLE' THEN 'decimal'
                            WHEN k = 'VARCHAR' THEN 'string' ELSE lower(k) END AS json_type,
       (dataset, field) IN (SELECT (dataset, field) FROM d) AS declared,
       count(*) AS n_records, min(requested_at) AS first_seen, max(requested_at) AS last_seen
FROM t GROUP BY ALL
"""

AUDITED_RESALE_LOAD_SQL = f"""
WITH c AS ({RESALE_CLASSIFIED_SQL}), f AS ({RESALE_FILES_SQL}),
q AS (SELECT f.batch, {RULES_SQL} FROM resale_records JOIN f USING (file_id)),
n AS (SELECT batch, count(*) AS n_records,
             count(*) FILTER (WHERE f_month OR f_town OR f_price OR f_area OR f_lease_year OR f_storey) AS n_bad FROM q GROUP BY batch),
a AS (SELECT b.*, coalesce(n_records, 0) AS n_records, coalesce(n_bad, 0) AS n_bad,
             coalesce(n_records > 0 AND 20 * n_bad <= n_records, false) AS published
      FROM (SELECT batch, lo, hi, max(modified) AS batch_time FROM f GROUP BY ALL) b LEFT JOIN n USING (batch)),
w AS (SELECT batch, CAST(g AS DATE) AS month FROM a,
             generate_series(CAST(lo || '-01' AS DATE), CAST(hi || '-01' AS DATE), INTERVAL 1 MONTH) t(g)
      WHERE published AND g < DATE '2027-01-01'
      QUALIFY row_number() OVER (PARTITION BY g ORDER BY batch_time DESC, hi DESC, lo DESC) = 1),
l AS (SELECT batch, count(*) AS n_live FROM c JOIN w USING (batch, month) GROUP BY batch)
SELECT batch, n_records, n_bad, published, coalesce(n_live, 0) AS n_live FROM a LEFT JOIN l USING (batch)
"""

RAW_LAKE_ARCHIVE_SQL = f"""
WITH m AS (SELECT * FROM ({RAW_FILE_MANIFEST_SQL}) WHERE is_data),
b AS (SELECT batch, lo, hi, max(modified) AS batch_time FROM m WHERE dataset = 'resale' GROUP BY ALL),
x AS (SELECT * FROM m WHERE modified <= TIMESTAMP '2027-01-10' - INTERVAL 30 DAY),
r AS (SELECT file_id, {month_sql('month')} AS mo FROM resale_records UNION ALL SELECT file_id, NULL FROM rate_records),
j AS (SELECT x.dataset, x.batch, x.file_id, r.file_id IS NOT NULL AS held, x.dataset = 'resale' AND coalesce(
             strftime(mo, '%Y-%m') BETWEEN x.lo AND x.hi AND EXISTS (
               FROM b n WHERE strftime(r.mo, '%Y-%m') BETWEEN n.lo AND n.hi AND (n.batch_time, n.hi, n.lo) > (o.batch_time, o.hi, o.lo)), false) AS replaced
      FROM x LEFT JOIN r USING (file_id) LEFT JOIN b o ON o.batch = x.batch)
SELECT dataset, batch, count(DISTINCT file_id) AS n_files, count(*) FILTER (WHERE held) AS n_records,
       count(*) FILTER (WHERE held AND NOT replaced) AS n_archived
FROM j GROUP BY ALL
"""
