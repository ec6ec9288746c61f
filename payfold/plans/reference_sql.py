"""Reference SQL (DuckDB dialect) for the jobs whose results can be stated in plain SQL.

Each constant is one self-contained statement over the input tables registered as views
under their table names. The test suite runs them in DuckDB on small tables and compares
the Spark jobs with them. The statements follow the rules as written (current uploads,
precedence, pay formulas), not the Spark plans, so a mistake has to be made twice to pass.
"""

from __future__ import annotations


def _current(table: str) -> str:
    return (f"(SELECT * FROM {table} t WHERE t.uploaded_at = "
            f"(SELECT max(u.uploaded_at) FROM {table} u WHERE u.period = t.period))")


_STRIP = r"regexp_replace({x}, '^[\s\x0b]+|[\s\x0b]+$', '', 'g')"
_NUM = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def _strip(x: str) -> str:
    return _STRIP.format(x=x)


def _decimal_text(x: str, p: int = 18, s: int = 4) -> str:
    t = _strip(x)
    return f"(CASE WHEN regexp_full_match({t}, {_NUM}) THEN try_cast({t} AS DECIMAL({p},{s})) END)"


def _strict_id(x: str) -> str:
    t = _strip(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]+(\\.0+)?') "
            f"THEN try_cast(regexp_extract({t}, '^([0-9]+)', 1) AS BIGINT) END)")


def _normalized_id(x: str) -> str:
    t = _strip(x)
    digits = f"regexp_replace({t}, '[^0-9]', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]+(\\.[0-9]+)?') THEN {_strict_id(x)} "
            f"WHEN {digits} <> '' THEN try_cast({digits} AS BIGINT) END)")


def _annual_fee(fee: str, freq: str) -> str:
    f = f"upper({_strip(freq)})"
    factor = (f"(CASE {f} WHEN 'ANNUAL' THEN 1 WHEN 'MONTHLY' THEN 12 WHEN 'WEEKLY' THEN 48 "
              f"WHEN 'DAILY' THEN 264 WHEN 'HOURLY' THEN 2112 END)")
    return f"try_cast({_decimal_text(fee)} * {factor} AS DECIMAL(18,4))"


RATES = f"""rates AS (
  SELECT currency, CAST(rate AS DECIMAL(19,10)) AS rate FROM (
    SELECT f[1] AS currency, f[3] AS target, {_decimal_text('f[6]', 19, 10)} AS rate,
           len(f) AS n, line_no
    FROM (SELECT line_no, string_split({_strip('line')}, chr(9)) AS f FROM fx_lines))
  WHERE n >= 6 AND target = 'USD' AND rate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY currency ORDER BY line_no DESC) = 1)"""

SALARY_SUMMARY = f"""{RATES},
ss AS (
  SELECT s.*, r.rate AS fx_rate,
         CASE WHEN s.ctc IS NOT NULL AND r.rate IS NOT NULL THEN s.ctc * r.rate END AS ctc_usd,
         coalesce(s.base_pay, 0) AS fixed,
         coalesce(s.base_pay, 0) + 12 * (coalesce(s.pf, 0) + coalesce(s.gratuity, 0)
           + coalesce(s.superannuation, 0)) + coalesce(s.variable_pay, 0)
           + coalesce(s.retention_bonus, 0) AS total,
         coalesce(s.bu_code, '') || ' / ' || coalesce(s.bu_name, '') AS label
  FROM {_current('salary_feed')} s LEFT JOIN rates r ON s.currency = r.currency)"""

def _population(salary_extra: str = "NULL", host_extra: str = "NULL",
                overseas_extra: str = "NULL", retainer_extra: str = "NULL") -> str:
    """Current rows of the four pay feeds stacked (``pop``) and the precedence winners
    (``win``); ``extra`` carries one more per-source expression."""
    return f"""pop AS (
  SELECT period, employee_id, 'Active' AS source, 1 AS rnk, row_seq, currency, ctc, country,
         {salary_extra} AS extra FROM {_current('salary_feed')}
  UNION ALL SELECT period, employee_id, 'HostCountry', 2, row_seq, currency, ctc, country,
         {host_extra} FROM {_current('host_feed')}
  UNION ALL SELECT period, employee_id, 'OverseasCompensation', 3, row_seq, currency, ctc,
         country, {overseas_extra} FROM {_current('overseas_feed')}
  UNION ALL SELECT period, {_normalized_id('raw_id')}, 'Retainers', 4, row_seq, currency,
         {_annual_fee('fee', 'fee_frequency')}, NULL, {retainer_extra}
    FROM {_current('retainer_feed')}),
win AS (
  SELECT * FROM pop
  QUALIFY row_number() OVER (PARTITION BY period, employee_id
                             ORDER BY rnk DESC, CASE WHEN rnk = 4 THEN -row_seq ELSE row_seq END DESC) = 1)"""


POPULATION = _population()

ROSTER_FIRST = f"""rf AS (
  SELECT * FROM {_current('roster')}
  QUALIFY row_number() OVER (PARTITION BY period, employee_id ORDER BY row_seq) = 1)"""

# Current rows of the four pay feeds per period and source.
POPULATION_ROW_COUNTS = f"""WITH {POPULATION}
SELECT period, source, count(*) AS rows FROM pop GROUP BY period, source"""

PRECEDENCE_WINNERS = f"""WITH {POPULATION}
SELECT period, employee_id, source, row_seq FROM win"""

HEADCOUNT_BY_SOURCE = f"""WITH {POPULATION}
SELECT period, source, count(*) AS employees, bool_or(employee_id IS NULL) AS null_id_group
FROM win GROUP BY period, source"""

MEAN_CTC_BY_SOURCE = f"""WITH {POPULATION}
SELECT period, source, avg(ctc)::DOUBLE AS avg_ctc FROM win GROUP BY period, source"""

POPULATION_OVERLAP = f"""WITH {POPULATION}
SELECT p.period, p.employee_id, list_sort(list(DISTINCT p.source)) AS sources,
       any_value(w.source) AS winner
FROM pop p JOIN win w ON p.period = w.period AND p.employee_id = w.employee_id
WHERE p.employee_id IS NOT NULL
GROUP BY p.period, p.employee_id HAVING count(DISTINCT p.source) >= 2"""

ROSTER_FIRST_ROWS = f"""WITH {ROSTER_FIRST} SELECT period, employee_id, row_seq FROM rf"""

RETAINER_FIRST_ROWS = f"""SELECT period, {_normalized_id('raw_id')} AS employee_id, row_seq
FROM {_current('retainer_feed')}
QUALIFY row_number() OVER (PARTITION BY period, {_normalized_id('raw_id')} ORDER BY row_seq) = 1"""

RETAINER_POPULATION = f"""SELECT period, {_normalized_id('raw_id')} AS employee_id, row_seq,
       currency, {_decimal_text('fee')} AS fee, {_annual_fee('fee', 'fee_frequency')} AS ctc
FROM {_current('retainer_feed')}
QUALIFY row_number() OVER (PARTITION BY period, {_normalized_id('raw_id')} ORDER BY row_seq) = 1"""

LATEST_INCREMENT = f"""SELECT period, employee_id, year, increment_strata
FROM {_current('increments')}
QUALIFY row_number() OVER (PARTITION BY period, employee_id
                           ORDER BY year DESC NULLS LAST, row_seq) = 1"""

SALARY_ROSTER_FILL = f"""WITH {ROSTER_FIRST}
SELECT s.row_seq, s.period, s.employee_id, r.work_site,
       coalesce(s.gender, r.gender) AS gender, coalesce(s.job_family, r.job_family) AS job_family,
       coalesce(s.company_code, r.company_code) AS company_code,
       coalesce(s.country, r.country) AS country, coalesce(s.grade, r.grade) AS grade,
       coalesce(s.bu_name, r.bu_name) AS bu_name, coalesce(s.bu_code, r.bu_code) AS bu_code,
       r.experience
FROM {_current('salary_feed')} s
LEFT JOIN rf r ON s.period = r.period AND s.employee_id IS NOT DISTINCT FROM r.employee_id"""

SALARY_USD = f"""WITH {SALARY_SUMMARY}
SELECT row_seq, currency, CASE WHEN ctc_usd IS NOT NULL THEN fx_rate END AS fx_rate, ctc_usd
FROM ss"""

PROMOTION_GRADE_FILL = f"""SELECT p.period, p.row_seq, s.row_seq AS salary_row_seq, p.employee_id,
       CASE WHEN p.promotion_grade IS NULL OR p.promotion_grade = '' THEN s.grade
            ELSE p.promotion_grade END AS promotion_grade
FROM {_current('promotions')} p
LEFT JOIN {_current('salary_feed')} s
  ON p.period = s.period AND p.employee_id IS NOT DISTINCT FROM s.employee_id"""

_SERIAL_DATE = "(DATE '1899-12-30' + CAST(floor(promotion_serial) AS INTEGER))"

EMPLOYEE_PROMOTIONS = f"""WITH {POPULATION}
SELECT w.period, w.employee_id, p.row_seq AS promotion_row_seq,
       {_SERIAL_DATE} AS promotion_date
FROM win w LEFT JOIN {_current('promotions')} p
  ON w.period = p.period AND w.employee_id IS NOT DISTINCT FROM p.employee_id"""

EMPLOYEE_INCREMENT = f"""WITH {POPULATION},
li AS ({LATEST_INCREMENT})
SELECT w.period, w.employee_id, li.increment_strata
FROM win w LEFT JOIN li
  ON w.period = li.period AND w.employee_id IS NOT DISTINCT FROM li.employee_id"""

ROSTER_LEVELS = f"""WITH {ROSTER_FIRST}
SELECT r.period, r.employee_id, r.grade, g.level
FROM rf r LEFT JOIN grade_levels g ON r.grade IS NOT DISTINCT FROM g.grade"""

GRADE_LEVEL_GAPS = f"""WITH {ROSTER_FIRST},
m AS (SELECT r.period, r.grade, count(*) AS employees,
             bool_or(EXISTS (SELECT 1 FROM grade_levels g WHERE g.grade = r.grade)) AS matched,
             bool_or(EXISTS (SELECT 1 FROM grade_levels g WHERE g.grade = r.grade
                                                          AND g.level IS NOT NULL)) AS leveled
      FROM rf r WHERE r.grade IS NOT NULL GROUP BY r.period, r.grade)
SELECT period, grade, employees, CASE WHEN matched THEN 'blank level' ELSE 'unmapped' END AS reason
FROM m WHERE NOT leveled"""

SALARY_SUMMARY_USD_KPIS = f"""WITH {SALARY_SUMMARY}
SELECT period, avg(ctc_usd)::DOUBLE AS avg_usd, min(ctc_usd)::DOUBLE AS min_usd,
       max(ctc_usd)::DOUBLE AS max_usd, coalesce(sum(ctc_usd), 0)::DOUBLE AS sum_usd
FROM ss GROUP BY period"""

SALARY_SUMMARY_USD_MEDIAN = f"""WITH {SALARY_SUMMARY}
SELECT period, median(ctc_usd::DOUBLE) AS median_usd FROM ss GROUP BY period"""

SALARY_SUMMARY_KPI_REPORT = f"""WITH {SALARY_SUMMARY}
SELECT period, count(*) AS rows, avg(ctc_usd)::DOUBLE AS avg_usd, min(ctc_usd)::DOUBLE AS min_usd,
       max(ctc_usd)::DOUBLE AS max_usd, coalesce(sum(ctc_usd), 0)::DOUBLE AS sum_usd,
       median(ctc_usd::DOUBLE) AS median_usd, sum(fixed)::DOUBLE AS sum_fixed,
       sum(total)::DOUBLE AS sum_total
FROM ss GROUP BY period"""

SALARY_COMPONENT_TOTALS = f"""WITH {SALARY_SUMMARY}
SELECT period, currency, count(*) AS rows, sum(fixed)::DECIMAL(38,4) AS sum_fixed,
       sum(total)::DECIMAL(38,4) AS sum_total
FROM ss GROUP BY period, currency"""

SALARY_MEAN_CTC_BY_COUNTRY = f"""WITH {SALARY_SUMMARY}
SELECT period, country, avg(ctc)::DOUBLE AS avg_ctc FROM ss WHERE country IS NOT NULL
GROUP BY period, country"""

SALARY_MEAN_USD_BY_CURRENCY = f"""WITH {SALARY_SUMMARY}
SELECT period, currency, avg(ctc_usd)::DOUBLE AS avg_usd FROM ss WHERE currency IS NOT NULL
GROUP BY period, currency"""

SALARY_USD_BY_BU_LABEL = f"""WITH {SALARY_SUMMARY}
SELECT period, label AS bu_label, count(*) AS rows, coalesce(sum(ctc_usd), 0)::DOUBLE AS sum_usd,
       avg(ctc_usd)::DOUBLE AS avg_usd
FROM ss GROUP BY period, label"""

SALARY_INDIA_UK_WOMEN = f"""WITH {SALARY_SUMMARY}
SELECT row_seq, period FROM ss
WHERE country IN ('IN', 'GB') AND gender IN ('F') AND currency IN ('INR', 'GBP')"""

SALARY_SENIOR_ENGINEERING = f"""WITH {SALARY_SUMMARY}
SELECT row_seq, period, ctc_usd FROM ss
WHERE job_family = 'Engineering' AND ctc_usd >= 100000 AND grade IS NOT NULL"""

SALARY_SORTED_POSITIONS = f"""WITH {SALARY_SUMMARY}
SELECT period, row_number() OVER (PARTITION BY period ORDER BY employee_id NULLS LAST, row_seq)
       AS position, row_seq, employee_id
FROM ss"""

SALARY_ROLLUP = f"""WITH {SALARY_SUMMARY}
SELECT period, CAST(3 - grouping(country) - grouping(company_code) - grouping(grade) AS INTEGER)
       AS level, country, company_code, grade, count(*) AS rows,
       sum(ctc)::DECIMAL(38,4) AS sum_ctc
FROM ss
GROUP BY GROUPING SETS ((period, country, company_code, grade), (period, country, company_code),
                        (period, country), (period))"""

SALARY_KPI_TREND = f"""WITH {SALARY_SUMMARY},
k AS (SELECT period, avg(ctc_usd)::DOUBLE AS avg_usd, coalesce(sum(ctc_usd), 0)::DOUBLE AS sum_usd
      FROM ss GROUP BY period)
SELECT k.period, k.avg_usd, k.sum_usd, p.avg_usd AS prev_avg_usd,
       CASE WHEN p.avg_usd <> 0 THEN 100.0 * (k.avg_usd - p.avg_usd) / p.avg_usd END AS change_pct
FROM k LEFT JOIN k p
  ON strftime(CAST(k.period || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') = p.period"""

SALARY_BU_LABELS = f"""SELECT row_seq, coalesce(bu_code, '') || ' / ' || coalesce(bu_name, '') AS bu_label
FROM {_current('salary_feed')}"""

SALARY_CTC_TEXT = f"""SELECT row_seq, format('{{:,}}', CAST(round_even(ctc, 0) AS HUGEINT)) AS ctc_text
FROM {_current('salary_feed')}"""

RETAINER_ANNUAL_FEES = f"""SELECT row_seq, upper({_strip('fee_frequency')}) AS frequency,
       {_annual_fee('fee', 'fee_frequency')} AS ctc
FROM retainer_feed"""

RETAINER_STRICT_IDS = f"SELECT row_seq, {_strict_id('raw_id')} AS employee_id FROM retainer_feed"

RETAINER_NORMALIZED_IDS = f"SELECT row_seq, {_normalized_id('raw_id')} AS employee_id FROM retainer_feed"

RETAINER_FEE_AMOUNTS = f"SELECT row_seq, {_decimal_text('fee')} AS fee_amount FROM retainer_feed"

SALARIED_COMPONENTS = """SELECT row_seq, coalesce(base_pay, 0)::DECIMAL(18,4) AS fixed_pay,
       (12 * (coalesce(pf, 0) + coalesce(gratuity, 0) + coalesce(superannuation, 0)))::DECIMAL(18,4)
         AS retirals,
       coalesce(variable_pay, 0)::DECIMAL(18,4) AS variable_pay,
       coalesce(retention_bonus, 0)::DECIMAL(18,4) AS retention_bonus,
       (coalesce(base_pay, 0) + 12 * (coalesce(pf, 0) + coalesce(gratuity, 0)
         + coalesce(superannuation, 0)) + coalesce(variable_pay, 0)
         + coalesce(retention_bonus, 0))::DECIMAL(18,4) AS total_pay
FROM salary_feed"""

HOST_COMPONENTS = """SELECT row_seq, (ctc - vc)::DECIMAL(18,4) AS fixed_pay,
       (ctc + vc)::DECIMAL(18,4) AS total_pay FROM host_feed"""

OVERSEAS_COMPONENTS = """SELECT row_seq, fixed_pay,
       (fixed_pay + variable_comp + retention_bonus + social_security)::DECIMAL(18,4) AS total_pay
FROM overseas_feed"""

PROMOTION_DATES = f"SELECT row_seq, {_SERIAL_DATE} AS promotion_date FROM promotions"

EXPERIENCE_BOUNDS = f"""SELECT period, 0 AS lo,
       coalesce(CAST(trunc(max(experience)) AS INTEGER), 0) AS hi
FROM {_current('roster')} GROUP BY period"""

ROSTER_IN_EXPERIENCE_RANGE = f"""WITH {ROSTER_FIRST},
b AS ({EXPERIENCE_BOUNDS})
SELECT r.period, r.row_seq, r.employee_id FROM rf r JOIN b ON r.period = b.period
WHERE coalesce(r.experience, 0) BETWEEN b.lo AND b.hi"""

ROSTER_FACET_VALUES = f"""WITH v AS (
  SELECT DISTINCT facet, value FROM (
    UNPIVOT (SELECT work_site, gender, job_family, company_code, country, grade, bu_code, bu_name
             FROM {_current('roster')})
    ON work_site, gender, job_family, company_code, country, grade, bu_code, bu_name
    INTO NAME facet VALUE value))
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER)
       AS position
FROM v"""

SALARY_CURRENT_PERIOD = f"""SELECT * FROM {_current('salary_feed')} WHERE period = '2025-06'"""

_PAY_IDS = f"""ids AS (
  SELECT 'salary_feed' AS feed, period, employee_id, row_seq, currency, ctc
    FROM {_current('salary_feed')}
  UNION ALL SELECT 'host_feed', period, employee_id, row_seq, currency, ctc
    FROM {_current('host_feed')}
  UNION ALL SELECT 'overseas_feed', period, employee_id, row_seq, currency, ctc
    FROM {_current('overseas_feed')}
  UNION ALL SELECT 'retainer_feed', period, {_normalized_id('raw_id')}, row_seq, currency,
    {_annual_fee('fee', 'fee_frequency')} FROM {_current('retainer_feed')})"""

DUPLICATE_EMPLOYEE_ROWS = f"""WITH {_PAY_IDS},
all5 AS (SELECT feed, period, employee_id, row_seq FROM ids
         UNION ALL SELECT 'roster', period, employee_id, row_seq FROM {_current('roster')})
SELECT feed, period, employee_id, count(*) AS rows, count(DISTINCT row_seq) AS distinct_rows
FROM all5 WHERE employee_id IS NOT NULL
GROUP BY feed, period, employee_id HAVING count(*) >= 2"""

FEED_QUALITY = f"""WITH {RATES}, {_PAY_IDS},
n AS (SELECT feed, period, employee_id, count(*) OVER (PARTITION BY feed, period, employee_id) AS k,
             ctc, currency FROM ids)
SELECT feed, period, count(*) AS rows, count_if(employee_id IS NULL) AS null_id,
       count_if(ctc IS NULL) AS null_ctc,
       count_if(currency IS NULL OR currency NOT IN (SELECT currency FROM rates)) AS no_rate,
       count_if(employee_id IS NOT NULL AND k > 1) AS duplicate_id
FROM n GROUP BY feed, period"""

ROSTER_COVERAGE_GAPS = f"""WITH {_PAY_IDS},
r AS (SELECT DISTINCT period, employee_id FROM {_current('roster')} WHERE employee_id IS NOT NULL)
SELECT i.feed, i.period, i.employee_id, count(*) AS rows
FROM ids i
WHERE i.feed <> 'retainer_feed' AND i.employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.period = i.period AND r.employee_id = i.employee_id)
GROUP BY i.feed, i.period, i.employee_id"""

MISSING_FX_CURRENCIES = f"""WITH {RATES}, {_PAY_IDS}
SELECT currency, count(*) AS rows, list_sort(list(DISTINCT feed)) AS feeds
FROM ids WHERE currency IS NOT NULL AND currency NOT IN (SELECT currency FROM rates)
GROUP BY currency"""

SALARY_QUARANTINE = f"""WITH {RATES}
SELECT row_seq, period,
  list_filter([CASE WHEN employee_id IS NULL THEN 'null_id' END,
               CASE WHEN ctc IS NULL THEN 'null_ctc' END,
               CASE WHEN currency IS NULL OR currency NOT IN (SELECT currency FROM rates)
                    THEN 'no_rate' END,
               CASE WHEN ctc < 0 OR base_pay < 0 OR pf < 0 OR gratuity < 0 OR superannuation < 0
                      OR variable_pay < 0 OR retention_bonus < 0 OR other_benefits < 0
                    THEN 'negative_amount' END], lambda x: x IS NOT NULL) AS reasons,
  len(list_filter([CASE WHEN employee_id IS NULL THEN 'null_id' END,
               CASE WHEN ctc IS NULL THEN 'null_ctc' END,
               CASE WHEN currency IS NULL OR currency NOT IN (SELECT currency FROM rates)
                    THEN 'no_rate' END,
               CASE WHEN ctc < 0 OR base_pay < 0 OR pf < 0 OR gratuity < 0 OR superannuation < 0
                      OR variable_pay < 0 OR retention_bonus < 0 OR other_benefits < 0
                    THEN 'negative_amount' END], lambda x: x IS NOT NULL)) > 0 AS quarantined
FROM {_current('salary_feed')}"""

_UPLOADS = """up AS (
  SELECT 'salary_feed' AS feed, period, uploaded_at, count(*) AS rows FROM salary_feed GROUP BY ALL
  UNION ALL SELECT 'roster', period, uploaded_at, count(*) FROM roster GROUP BY ALL
  UNION ALL SELECT 'host_feed', period, uploaded_at, count(*) FROM host_feed GROUP BY ALL
  UNION ALL SELECT 'overseas_feed', period, uploaded_at, count(*) FROM overseas_feed GROUP BY ALL
  UNION ALL SELECT 'retainer_feed', period, uploaded_at, count(*) FROM retainer_feed GROUP BY ALL
  UNION ALL SELECT 'promotions', period, uploaded_at, count(*) FROM promotions GROUP BY ALL
  UNION ALL SELECT 'increments', period, uploaded_at, count(*) FROM increments GROUP BY ALL)"""

LATE_UPLOADS = f"""WITH {_UPLOADS}
SELECT feed, period, uploaded_at, rows,
  CAST(floor(epoch_us(uploaded_at - (CAST(period || '-01' AS DATE) + INTERVAL 1 MONTH)::TIMESTAMP)
             / 86400000000.0) AS INTEGER) AS days_late,
  CAST(row_number() OVER (PARTITION BY feed, period ORDER BY uploaded_at) AS INTEGER) AS sequence
FROM up"""

PERIOD_READINESS = f"""WITH {_UPLOADS}
SELECT period, bool_or(feed = 'salary_feed') AS has_salary, bool_or(feed = 'roster') AS has_roster,
  bool_or(feed = 'host_feed') AS has_host, bool_or(feed = 'overseas_feed') AS has_overseas,
  bool_or(feed = 'retainer_feed') AS has_retainers, bool_or(feed = 'promotions') AS has_promotions,
  bool_or(feed = 'increments') AS has_increments,
  bool_or(feed = 'salary_feed') AND bool_or(feed = 'roster') AND bool_or(feed = 'host_feed')
    AND bool_or(feed = 'overseas_feed') AS ready,
  count(*) AS uploads
FROM up GROUP BY period"""

PERIODS_TO_REBUILD = f"""WITH {_UPLOADS}
SELECT period,
       list_sort(list(DISTINCT feed) FILTER (WHERE uploaded_at > TIMESTAMPTZ '2025-12-31 00:00:00+00'))
         AS changed_feeds,
       bool_or(feed = 'salary_feed') AND bool_or(feed = 'roster') AND bool_or(feed = 'host_feed')
         AND bool_or(feed = 'overseas_feed') AS ready
FROM up GROUP BY period
HAVING bool_or(uploaded_at > TIMESTAMPTZ '2025-12-31 00:00:00+00')"""

JOINERS_AND_LEAVERS = f"""WITH {POPULATION},
m AS (SELECT DISTINCT period, employee_id FROM win WHERE employee_id IS NOT NULL),
months AS (SELECT strftime(d, '%Y-%m') AS period FROM range(
    (SELECT CAST(min(period) || '-01' AS DATE) FROM pop) + INTERVAL 1 MONTH,
    (SELECT CAST(max(period) || '-01' AS DATE) FROM pop) + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)),
prev AS (SELECT strftime(CAST(period || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS period,
                employee_id FROM m)
SELECT period, employee_id, 'joined' AS change FROM m
WHERE period IN (SELECT period FROM months)
  AND NOT EXISTS (SELECT 1 FROM prev p WHERE p.period = m.period AND p.employee_id = m.employee_id)
UNION ALL
SELECT period, employee_id, 'left' FROM prev
WHERE period IN (SELECT period FROM months)
  AND NOT EXISTS (SELECT 1 FROM m WHERE m.period = prev.period AND m.employee_id = prev.employee_id)"""

SALARY_COST_MONTH_OVER_MONTH = f"""WITH l AS (
  SELECT period, employee_id, ctc FROM {_current('salary_feed')} WHERE employee_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY period, employee_id ORDER BY row_seq DESC) = 1)
SELECT a.period, a.employee_id, a.ctc, b.ctc AS prev_ctc, (a.ctc - b.ctc)::DECIMAL(19,4) AS change
FROM l a LEFT JOIN l b ON a.employee_id = b.employee_id
  AND b.period = strftime(CAST(a.period || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

SALARY_RESTATEMENTS = """WITH u AS (
  SELECT period, uploaded_at, row_number() OVER (PARTITION BY period ORDER BY uploaded_at DESC) AS k
  FROM (SELECT DISTINCT period, uploaded_at FROM salary_feed)),
e AS (SELECT s.period, u.k, s.employee_id, s.ctc FROM salary_feed s
      JOIN u ON s.period = u.period AND s.uploaded_at = u.uploaded_at
      WHERE u.k <= 2 AND s.employee_id IS NOT NULL
        AND s.period IN (SELECT period FROM u WHERE k = 2)
      QUALIFY row_number() OVER (PARTITION BY s.period, u.k, s.employee_id ORDER BY s.row_seq DESC) = 1),
n AS (SELECT * FROM e WHERE k = 1), o AS (SELECT * FROM e WHERE k = 2)
SELECT coalesce(n.period, o.period) AS period, coalesce(n.employee_id, o.employee_id) AS employee_id,
  CASE WHEN o.employee_id IS NULL THEN 'added' WHEN n.employee_id IS NULL THEN 'removed'
       ELSE 'changed' END AS change, o.ctc AS old_ctc, n.ctc AS new_ctc
FROM n FULL OUTER JOIN o ON n.period = o.period AND n.employee_id = o.employee_id
WHERE o.employee_id IS NULL OR n.employee_id IS NULL OR o.ctc IS DISTINCT FROM n.ctc"""

EMPLOYEE_CURRENT_ATTRIBUTES = f"""WITH {ROSTER_FIRST}
SELECT employee_id, period AS last_period, work_site, grade, bu_code, country, experience
FROM rf WHERE employee_id IS NOT NULL AND employee_id <> 9999999
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY period DESC) = 1"""

EMPLOYEE_ATTRIBUTE_HISTORY = f"""WITH {ROSTER_FIRST},
s AS (SELECT employee_id, period, grade, bu_code, country,
        date_diff('month', DATE '2000-01-01', CAST(period || '-01' AS DATE)) AS m
      FROM rf WHERE employee_id IS NOT NULL AND employee_id <> 9999999),
f AS (SELECT *, CASE WHEN lag(m) OVER w = m - 1
                      AND lag(grade) OVER w IS NOT DISTINCT FROM grade
                      AND lag(bu_code) OVER w IS NOT DISTINCT FROM bu_code
                      AND lag(country) OVER w IS NOT DISTINCT FROM country THEN 0 ELSE 1 END AS st
      FROM s WINDOW w AS (PARTITION BY employee_id ORDER BY m)),
g AS (SELECT *, sum(st) OVER (PARTITION BY employee_id ORDER BY m) AS v FROM f),
ver AS (SELECT employee_id, min(period) AS valid_from, max(period) AS valid_to,
               any_value(grade) AS grade, any_value(bu_code) AS bu_code, any_value(country) AS country
        FROM g GROUP BY employee_id, v)
SELECT *, valid_to = max(valid_to) OVER (PARTITION BY employee_id) AS is_current FROM ver"""

_SHEETS = """sr AS (SELECT DISTINCT ON (file_name, sheet_row) * FROM sheet_rows),
hr AS (SELECT file_name, CASE WHEN starts_with(file_name, 'HostCountry') THEN 1 ELSE 2 END AS h
       FROM (SELECT DISTINCT file_name FROM sr)),
heads AS (
  SELECT sr.file_name, CAST(i - 1 AS INTEGER) AS column_index,
         regexp_replace(sr.cells[i], '^[\\s\\x0b]+|[\\s\\x0b]+$', '', 'g') AS column_name
  FROM sr JOIN hr ON sr.file_name = hr.file_name AND sr.sheet_row = hr.h,
       range(1, len(sr.cells) + 1) t(i)
  WHERE sr.cells[i] IS NOT NULL
    AND regexp_replace(sr.cells[i], '^[\\s\\x0b]+|[\\s\\x0b]+$', '', 'g') <> ''),
cells AS (
  SELECT sr.file_name, sr.sheet_row, CAST(i - 1 AS INTEGER) AS column_index, sr.cells[i] AS value
  FROM sr JOIN hr ON sr.file_name = hr.file_name AND sr.sheet_row > hr.h,
       range(1, len(sr.cells) + 1) t(i)
  WHERE sr.cells[i] IS NOT NULL
    AND regexp_replace(sr.cells[i], '^[\\s\\x0b]+|[\\s\\x0b]+$', '', 'g')
        NOT IN ('', 'NA', 'N/A', 'NULL', 'None', 'nan'))"""

WORKBOOK_CELLS = f"""WITH {_SHEETS}
SELECT c.file_name, c.sheet_row, c.column_index, h.column_name, c.value
FROM cells c JOIN heads h ON c.file_name = h.file_name AND c.column_index = h.column_index"""

WORKBOOK_HEADER_CHECK = f"""WITH {_SHEETS},
f AS (SELECT DISTINCT file_name FROM sheet_rows),
n AS (SELECT f.file_name, split_part(f.file_name, '_', 1) AS kind,
             coalesce(list(h.column_name) FILTER (WHERE h.column_name IS NOT NULL), []) AS names
      FROM f LEFT JOIN heads h ON f.file_name = h.file_name GROUP BY f.file_name),
m AS (SELECT file_name, kind,
        list_sort(CASE WHEN kind = 'HostCountry' THEN
          list_filter(['PS Number', 'Name', 'Current Category', 'Company Code', 'Base BU',
                       'Business Unit', 'Country', 'Assignment CTC', 'Currency', 'VC'],
                      lambda x: NOT list_contains(names, x))
          WHEN kind = 'Retainers' AND NOT list_has_any(names, ['PS_Number', 'P. S. Number',
               'PS Number', 'P.S. Number', 'P. S. No', 'PS No']) THEN ['ID']
          ELSE [] END) AS missing_columns FROM n)
SELECT file_name, kind, missing_columns, len(missing_columns) = 0 AS accepted FROM m"""

_MONTHS = ("CASE lower(split_part(file_name, '_', 2)) " + " ".join(
    f"WHEN '{m}' THEN '{i:02d}'" for i, m in enumerate(
        ["january", "february", "march", "april", "may", "june", "july", "august",
         "september", "october", "november", "december"], 1)) + " END")
_PERIOD = (f"(CASE WHEN regexp_full_match(split_part(file_name, '_', 3), '[0-9]{{4}}') "
           f"AND {_MONTHS} IS NOT NULL THEN split_part(file_name, '_', 3) || '-' || {_MONTHS} END)")

WORKBOOK_PERIODS = f"SELECT DISTINCT file_name, {_PERIOD} AS period FROM sheet_rows"

RETAINER_WORKBOOK_ROWS = f"""WITH {_SHEETS},
idc AS (SELECT file_name, CASE
          WHEN list_contains(list(column_name), 'PS_Number') THEN 'PS_Number'
          WHEN list_contains(list(column_name), 'P. S. Number') THEN 'P. S. Number'
          WHEN list_contains(list(column_name), 'PS Number') THEN 'PS Number'
          WHEN list_contains(list(column_name), 'P.S. Number') THEN 'P.S. Number'
          WHEN list_contains(list(column_name), 'P. S. No') THEN 'P. S. No'
          WHEN list_contains(list(column_name), 'PS No') THEN 'PS No' END AS id_col
        FROM heads GROUP BY file_name),
named AS (SELECT c.file_name, c.sheet_row, c.column_index, h.column_name, c.value
          FROM cells c JOIN heads h ON c.file_name = h.file_name AND c.column_index = h.column_index
          WHERE starts_with(c.file_name, 'Retainers')),
r AS (SELECT n.file_name, n.sheet_row,
        arg_min(n.value, n.column_index) FILTER (WHERE n.column_name = i.id_col) AS raw_id,
        arg_min(n.value, n.column_index) FILTER (WHERE n.column_name = 'Currency') AS currency,
        arg_min(n.value, n.column_index) FILTER (WHERE n.column_name = 'Frequency Service Fee')
          AS fee_frequency,
        arg_min(n.value, n.column_index) FILTER (WHERE n.column_name = 'Service Fee') AS fee
      FROM named n LEFT JOIN idc i ON n.file_name = i.file_name GROUP BY n.file_name, n.sheet_row)
SELECT file_name, sheet_row, {_PERIOD} AS period, {_normalized_id('raw_id')} AS employee_id,
       currency, fee_frequency, {_decimal_text('fee')} AS fee_amount
FROM r"""

VARIABLE_PAY_BY_SOURCE = f"""WITH {_population("coalesce(variable_pay, 0)", "vc", "NULL", "NULL")}
SELECT period, employee_id, source, extra::DECIMAL(18,4) AS variable_pay FROM win"""

USD_RATES = f"""WITH {RATES} SELECT currency, rate FROM rates"""

_WINNER_PAY = _population(
    "{'fixed': coalesce(base_pay, 0), 'retirals': 12 * (coalesce(pf, 0) + coalesce(gratuity, 0)"
    " + coalesce(superannuation, 0)), 'variable': coalesce(variable_pay, 0),"
    " 'retention': coalesce(retention_bonus, 0), 'other': other_benefits,"
    " 'total': coalesce(base_pay, 0) + 12 * (coalesce(pf, 0) + coalesce(gratuity, 0)"
    " + coalesce(superannuation, 0)) + coalesce(variable_pay, 0) + coalesce(retention_bonus, 0)}",
    "{'fixed': ctc - vc, 'retirals': NULL, 'variable': vc, 'retention': NULL, 'other': NULL,"
    " 'total': ctc + vc}",
    "{'fixed': fixed_pay, 'retirals': NULL, 'variable': NULL, 'retention': retention_bonus,"
    " 'other': NULL, 'total': fixed_pay + variable_comp + retention_bonus + social_security}",
    "{'fixed': fixed_pay, 'retirals': retirals, 'variable': NULL, 'retention': retention_bonus,"
    " 'other': other_benefits, 'total': total_pay}")

CONSOLIDATED_PAY = f"""WITH {RATES}, {_WINNER_PAY}
SELECT w.period, w.employee_id, w.source, w.currency, w.ctc,
  w.extra.fixed::DECIMAL(18,4) AS fixed_pay, w.extra.retirals::DECIMAL(18,4) AS retirals,
  w.extra.variable::DECIMAL(18,4) AS variable_pay, w.extra.retention::DECIMAL(18,4) AS retention_bonus,
  w.extra.other::DECIMAL(18,4) AS other_benefits, w.extra.total::DECIMAL(18,4) AS total_pay,
  CASE WHEN w.ctc IS NOT NULL THEN r.rate END AS fx_rate,
  CASE WHEN w.ctc IS NOT NULL THEN w.ctc * r.rate END AS ctc_usd
FROM win w LEFT JOIN rates r ON w.currency = r.currency"""

_WINNER_ATTRS = _population(
    "{'gender': gender, 'job_family': job_family, 'company_code': company_code, 'grade': grade,"
    " 'bu_name': bu_name, 'bu_code': bu_code}",
    "{'gender': NULL, 'job_family': NULL, 'company_code': company_code, 'grade': NULL,"
    " 'bu_name': bu_name, 'bu_code': NULL}",
    "{'gender': NULL, 'job_family': NULL, 'company_code': company_code, 'grade': NULL,"
    " 'bu_name': bu_name, 'bu_code': bu_code}",
    "{'gender': NULL, 'job_family': NULL, 'company_code': NULL, 'grade': NULL,"
    " 'bu_name': NULL, 'bu_code': NULL}")

CONSOLIDATED_ATTRIBUTES = f"""WITH {_WINNER_ATTRS}, {ROSTER_FIRST},
a AS (SELECT w.period, w.employee_id, r.work_site,
        coalesce(w.extra.gender, r.gender) AS gender,
        coalesce(w.extra.job_family, r.job_family) AS job_family,
        coalesce(w.extra.company_code, r.company_code) AS company_code,
        coalesce(w.country, r.country) AS country, coalesce(w.extra.grade, r.grade) AS grade,
        coalesce(w.extra.bu_name, r.bu_name) AS bu_name,
        coalesce(w.extra.bu_code, r.bu_code) AS bu_code, r.experience
      FROM win w LEFT JOIN rf r
        ON w.period = r.period AND w.employee_id IS NOT DISTINCT FROM r.employee_id)
SELECT *, coalesce(bu_code, '') || ' / ' || coalesce(bu_name, '') AS bu_label FROM a"""

COUNTRY_BY_SOURCE = f"""WITH {POPULATION}, {ROSTER_FIRST},
c AS (SELECT w.period, coalesce(w.country, r.country) AS country, w.source
      FROM win w LEFT JOIN rf r
        ON w.period = r.period AND w.employee_id IS NOT DISTINCT FROM r.employee_id)
SELECT period, country, count_if(source = 'Active') AS active,
       count_if(source = 'HostCountry') AS host_country,
       count_if(source = 'OverseasCompensation') AS overseas_compensation,
       count_if(source = 'Retainers') AS retainers
FROM c GROUP BY period, country"""

EMPLOYEE_LATEST_PROMOTION = f"""WITH {POPULATION},
p AS (SELECT period, employee_id, row_seq, promotion_grade, {_SERIAL_DATE} AS promotion_date
      FROM {_current('promotions')}
      QUALIFY row_number() OVER (PARTITION BY period, employee_id
                                 ORDER BY promotion_date DESC NULLS LAST, row_seq) = 1),
s AS (SELECT period, employee_id, grade FROM {_current('salary_feed')}
      QUALIFY row_number() OVER (PARTITION BY period, employee_id ORDER BY row_seq DESC) = 1)
SELECT w.period, w.employee_id, p.row_seq AS promotion_row_seq, p.promotion_date,
       CASE WHEN p.row_seq IS NULL THEN NULL
            WHEN p.promotion_grade IS NULL OR p.promotion_grade = '' THEN s.grade
            ELSE p.promotion_grade END AS promotion_grade
FROM win w
LEFT JOIN p ON w.period = p.period AND w.employee_id IS NOT DISTINCT FROM p.employee_id
LEFT JOIN s ON w.period = s.period AND w.employee_id IS NOT DISTINCT FROM s.employee_id"""

SUMMARY_ROW_SET = f"""WITH {_WINNER_ATTRS}, {ROSTER_FIRST},
g AS (SELECT w.period, w.employee_id, coalesce(w.extra.grade, r.grade) AS grade
      FROM win w LEFT JOIN rf r
        ON w.period = r.period AND w.employee_id IS NOT DISTINCT FROM r.employee_id),
pr AS ({PROMOTION_GRADE_FILL}),
pd AS (SELECT row_seq, {_SERIAL_DATE} AS promotion_date FROM {_current('promotions')})
SELECT g.period, g.employee_id, pr.row_seq AS promotion_row_seq, pr.salary_row_seq,
       pr.promotion_grade, pd.promotion_date, lv.level
FROM g
LEFT JOIN pr ON g.period = pr.period AND g.employee_id IS NOT DISTINCT FROM pr.employee_id
LEFT JOIN pd ON pr.row_seq = pd.row_seq
LEFT JOIN grade_levels lv ON g.grade IS NOT DISTINCT FROM lv.grade"""

USD_COST_BY_SOURCE = f"""WITH {RATES}, {POPULATION}
SELECT w.period, w.source, count(*) AS employees,
       coalesce(sum(w.ctc * r.rate), 0)::DOUBLE AS sum_usd, avg(w.ctc * r.rate)::DOUBLE AS avg_usd
FROM win w LEFT JOIN rates r ON w.currency = r.currency
GROUP BY w.period, w.source"""

_SAME = "{a}.period = {b}.period AND {a}.employee_id IS NOT DISTINCT FROM {b}.employee_id"

_SUMMARY = f"""summary AS (
  SELECT p.period, p.source, p.employee_id, a.work_site, p.currency, p.fx_rate, p.ctc_usd, a.bu_label, a.grade,
         s.promotion_grade, s.promotion_date, i.increment_strata, s.level, a.gender, a.company_code, a.job_family,
         a.country, a.experience, p.variable_pay, p.retention_bonus, p.retirals, p.other_benefits, p.ctc,
         p.fixed_pay, p.total_pay
  FROM ({SUMMARY_ROW_SET}) s
  JOIN ({CONSOLIDATED_PAY}) p ON {_SAME.format(a='s', b='p')}
  JOIN ({CONSOLIDATED_ATTRIBUTES}) a ON {_SAME.format(a='s', b='a')}
  JOIN ({EMPLOYEE_INCREMENT}) i ON {_SAME.format(a='s', b='i')}
  WHERE s.period IN (SELECT period FROM ({PERIOD_READINESS}) WHERE ready))"""

READY_SUMMARY = f"WITH {_SUMMARY} SELECT * FROM summary"

_SERIES = "".join(f"""
UNION ALL SELECT period, '{figure}', {item}, avg({value})::DOUBLE FROM chosen
WHERE {item} IS NOT NULL GROUP BY period, {item}""" for figure, item, value in (
    ("avg_ctc_by_source", "source", "ctc"), ("avg_ctc_by_country", "country", "ctc"),
    ("avg_usd_by_currency", "currency", "ctc_usd")))

CHOSEN_EMPLOYEES_REPORT = f"""WITH {_SUMMARY},
chosen AS (SELECT * FROM summary WHERE source IN ('Active', 'HostCountry') AND gender = 'F'
             AND level IN ('L1', 'L2', 'L3') AND coalesce(experience, 0) BETWEEN 0 AND 15),
heads AS (SELECT period, avg(ctc_usd)::DOUBLE AS avg_usd, min(ctc_usd)::DOUBLE AS min_usd,
                 max(ctc_usd)::DOUBLE AS max_usd, median(ctc_usd::DOUBLE) AS median_usd,
                 coalesce(sum(ctc_usd), 0)::DOUBLE AS sum_usd, coalesce(sum(fixed_pay), 0)::DOUBLE AS sum_fixed,
                 coalesce(sum(total_pay), 0)::DOUBLE AS sum_total FROM chosen GROUP BY period)
SELECT period, figure, NULL::VARCHAR AS item, value
FROM heads UNPIVOT INCLUDE NULLS (value FOR figure IN (
  avg_usd, min_usd, max_usd, median_usd, sum_usd, sum_fixed, sum_total)){_SERIES}"""

_CELLS = "".join(f""",
       count(*) FILTER (WHERE source = '{source}' AND work_site = '{site}') AS {name}_{site.lower()}_rows,
       sum(ctc_usd) FILTER (WHERE source = '{source}' AND work_site = '{site}') AS {name}_{site.lower()}_usd"""
                 for name, source in (("active", "Active"), ("host_country", "HostCountry"),
                                      ("overseas_compensation", "OverseasCompensation"), ("retainers", "Retainers"))
                 for site in ("Onsite", "Offshore"))

COMPANY_COUNTRY_PIVOT = f"""WITH {_SUMMARY}
SELECT period, 2 - grouping(company_code) - grouping(country) AS level, company_code, country{_CELLS},
       count(*) AS all_rows, sum(ctc_usd) AS all_usd
FROM summary GROUP BY GROUPING SETS ((period, company_code, country), (period, company_code), (period))"""

_PAY_TABLES = (("salary_feed", "employee_id"), ("host_feed", "employee_id"), ("overseas_feed", "employee_id"),
               ("retainer_feed", _normalized_id("raw_id")))

IDS_BY_NAME = f"""WITH every AS ({' UNION ALL '.join(
    f"SELECT {_strip('name')} AS name, {i} AS id FROM {t}" for t, i in _PAY_TABLES)}),
known AS (SELECT name, count(DISTINCT id) AS n, min(id) AS id FROM every
          WHERE name <> '' AND id IS NOT NULL GROUP BY name),
lacking AS ({' UNION ALL '.join(
    f"SELECT '{t}' AS feed, row_seq, period, {_strip('name')} AS name FROM {_current(t)} WHERE {i} IS NULL"
    for t, i in _PAY_TABLES)})
SELECT l.feed, l.row_seq, l.period, coalesce(k.n, 0) AS candidates, CASE WHEN k.n = 1 THEN k.id END AS employee_id
FROM lacking l LEFT JOIN known k ON l.name = k.name"""

WOMEN_TO_MEN_PAY = f"""WITH e AS (
  SELECT p.period, a.country, a.grade, a.gender, p.ctc_usd::DOUBLE AS usd
  FROM ({CONSOLIDATED_PAY}) p JOIN ({CONSOLIDATED_ATTRIBUTES}) a ON {_SAME.format(a='p', b='a')}
  WHERE p.employee_id IS NOT NULL AND p.ctc_usd > 0 AND a.gender IN ('F', 'M')),
g AS (SELECT period, country, count_if(gender = 'F') AS w,
             avg(usd) FILTER (WHERE gender = 'F') / avg(usd) FILTER (WHERE gender = 'M') AS ratio
      FROM e WHERE grade IS NOT NULL GROUP BY period, country, grade),
l AS (SELECT period, country, sum(w * ratio) / sum(w) AS ratio FROM g WHERE ratio IS NOT NULL GROUP BY period, country)
SELECT e.period, e.country, count_if(gender = 'F') AS women, count_if(gender = 'M') AS men,
       avg(usd) FILTER (WHERE gender = 'F') / avg(usd) FILTER (WHERE gender = 'M') AS mean_ratio,
       median(usd) FILTER (WHERE gender = 'F') / median(usd) FILTER (WHERE gender = 'M') AS median_ratio,
       any_value(l.ratio) AS like_for_like_ratio
FROM e LEFT JOIN l ON e.period = l.period AND e.country IS NOT DISTINCT FROM l.country
GROUP BY e.period, e.country"""

PAY_ROW_FATES = f"""WITH {POPULATION},
up AS ({' UNION ALL '.join(f"SELECT period, '{s}' AS source FROM {t}" for s, t in (
    ('Active', 'salary_feed'), ('HostCountry', 'host_feed'), ('OverseasCompensation', 'overseas_feed'),
    ('Retainers', 'retainer_feed')))}),
f AS (SELECT p.period, p.source, p.source = w.source AND p.row_seq = w.row_seq AS kept, p.source = w.source AS same
      FROM pop p JOIN win w ON {_SAME.format(a='p', b='w')}),
c AS (SELECT period, source, count(*) AS n, count_if(same AND NOT kept) AS repeated,
             count_if(NOT same) AS outranked, count_if(kept) AS kept FROM f GROUP BY period, source)
SELECT u.period, u.source, u.n AS uploaded, u.n - coalesce(c.n, 0) AS replaced, coalesce(c.repeated, 0) AS repeated,
       coalesce(c.outranked, 0) AS outranked, coalesce(c.kept, 0) AS kept
FROM (SELECT period, source, count(*) AS n FROM up GROUP BY period, source) u
LEFT JOIN c ON u.period = c.period AND u.source = c.source"""
