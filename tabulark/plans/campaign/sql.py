"""DuckDB reference queries for the campaign jobs with exact results."""

_PARSED_AMOUNTS = ", ".join(
    rf"""
    CASE WHEN regexp_full_match({source}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(try_cast({source} AS DOUBLE)) THEN try_cast({source} AS DOUBLE) END AS {parsed}"""
    for source, parsed in (
        ("annual_income", "income_value"),
        ("balance", "balance_value"),
    )
)

_WITH_STATUS = rf"""
SELECT *, {_PARSED_AMOUNTS},
       CASE WHEN customer_number NOT IN (
                SELECT customer_number FROM campaign_customers WHERE COLUMNS(*) IS NOT NULL
            ) THEN 'missing'
            WHEN income_value IS NULL OR balance_value IS NULL THEN 'not_numeric'
            WHEN regexp_full_match(contact, '\pL+') AND regexp_full_match(poutcome, '\pL+')
                THEN 'clean'
            ELSE 'not_alphabetic' END AS status,
       CASE WHEN age > 100 THEN '(100,inf)'
            WHEN age > 10 THEN format('({{}}0,{{}}0]', (age - 1) // 10, (age + 9) // 10) END AS band
FROM campaign_customers"""

_RANGE_VALIDATED = f"""
SELECT * REPLACE (if(job = 'blue collar', 'blue-collar', job) AS job,
                  if(education = 'ter tiary', 'tertiary', education) AS education),
       list_filter([
           if(income_value >= 8000000, 'annual_income', NULL), if(campaign > 30, 'campaign', NULL),
           if(last_contact_day NOT BETWEEN 1 AND 400, 'last_contact_day', NULL),
           if(previous > 30, 'previous', NULL), if(count_txn <= 0, 'count_txn', NULL),
           if(duration <= 0, 'duration', NULL)
       ], lambda name: name IS NOT NULL) AS broken
FROM ({_WITH_STATUS}) WHERE status = 'clean'"""

CAMPAIGN_QUARANTINE = f"""
SELECT customer_number, status, income_value, balance_value FROM ({_WITH_STATUS})"""

CAMPAIGN_RANGE_RULES = f"""
SELECT customer_number, coalesce(broken[1], 'kept') AS outcome, len(broken)::INT AS n_broken, job,
       education
FROM ({_RANGE_VALIDATED})"""

_ONE_HOT_FLAGS = ", ".join(
    f"if({name} > min({name}) OVER (), '{name}_' || {name}, NULL)"
    for name in ("job", "marital", "education", "contact", "gender", "poutcome")
)

CAMPAIGN_MODEL_TABLE = f"""
SELECT customer_number, age, income_value AS annual_income, balance_value AS balance, duration,
       campaign, last_contact_day, previous, count_txn, (insurance = 'yes')::INT AS insurance_new,
       (housing = 'yes')::INT AS housing_new, (loan = 'yes')::INT AS loan_new,
       (term_deposit = 'yes')::INT AS label, concat_ws('|', {_ONE_HOT_FLAGS}) AS flags
FROM ({_RANGE_VALIDATED}) WHERE len(broken) = 0"""

CAMPAIGN_INSIGHTS = f"""
WITH customers AS ({_WITH_STATUS}), numeric_rows AS (
    SELECT *, housing = 'no' AND loan = 'no' AS debt_free
    FROM customers WHERE status IN ('clean', 'not_alphabetic')
), members AS (
    SELECT 'income' AS topic, if(coalesce(income_value, 0) = 0, 'no_income', NULL) AS segment,
           count(*) OVER () AS base, term_deposit, income_value FROM customers
    UNION ALL SELECT 'loan', if(debt_free, 'no_loan', 'with_loan'),
           count(*) OVER (), term_deposit, income_value FROM numeric_rows
    UNION ALL SELECT 'loan', if(NOT debt_free AND insurance = 'yes', 'with_loan_insured', NULL),
           count(*) OVER (), term_deposit, income_value FROM numeric_rows
    UNION ALL SELECT 'channel', contact,
           count(*) OVER (), term_deposit, income_value FROM numeric_rows
    UNION ALL SELECT 'age', band,
           count(*) OVER (), term_deposit, income_value FROM customers WHERE status = 'clean'
)
SELECT topic, segment, count(*) AS n_customers,
       count(*) FILTER (term_deposit = 'yes') AS n_deposits,
       100 * n_customers / base AS share_pct, 100 * n_deposits / n_customers AS deposit_pct,
       avg(income_value) AS mean_income
FROM members WHERE segment IS NOT NULL GROUP BY topic, segment, base"""

CAMPAIGN_CHANNEL_CROSSTAB = """
WITH known AS (
    SELECT contact, term_deposit, count(*) AS n FROM campaign_customers
    WHERE contact IS NOT NULL AND term_deposit IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT contact, unnest((SELECT list(DISTINCT term_deposit) FROM known)) AS term_deposit
    FROM (SELECT DISTINCT contact FROM known)
), cells AS (
    SELECT contact, term_deposit, coalesce(n, 0) AS n,
           sum(n) OVER (PARTITION BY term_deposit) AS in_column,
           sum(n) OVER (PARTITION BY contact) AS in_row
    FROM grid LEFT JOIN known USING (contact, term_deposit)
)
SELECT contact, term_deposit, n, 100 * n / in_column AS column_pct, 100 * n / in_row AS row_pct,
       printf('%.2f%%', round_even(10000 * n / in_column, 0) / 100) AS column_text
FROM cells"""

CAMPAIGN_AGE_BANDS = f"""
WITH banded AS (
    SELECT band, housing, income_value AS income,
           quantile_cont(income_value, [0.25, 0.5, 0.75]) OVER (PARTITION BY band) AS q,
           income BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS is_inside
    FROM ({_WITH_STATUS}) WHERE status = 'clean'
), bands AS (
    SELECT if(tens = 10, '(100,inf)', format('({{}}0,{{}}0]', tens, tens + 1)) AS band
    FROM range(1, 11) decades (tens)
)
SELECT band, count(income) AS n_customers, count(*) FILTER (housing = 'yes') AS n_home_loans,
       100 * n_home_loans / nullif(sum(n_home_loans) OVER (), 0) AS home_loan_pct,
       avg(income) AS mean_income, min(q[1]) AS q1, min(q[2]) AS median, min(q[3]) AS q3,
       min(income) FILTER (is_inside) AS low_whisker,
       max(income) FILTER (is_inside) AS high_whisker,
       count(*) FILTER (NOT is_inside) AS n_outliers
FROM bands LEFT JOIN banded USING (band) GROUP BY band"""

CAMPAIGN_LOAN_PROFILES = f"""
SELECT segment, job, count(*) AS n_customers, count(*) FILTER (term_deposit = 'yes') AS n_deposits,
       avg(income_value) AS mean_income, avg(balance_value) AS mean_balance,
       100 * n_customers / sum(n_customers) OVER (PARTITION BY segment) AS segment_pct
FROM (
    SELECT * REPLACE (if(job = 'blue collar', 'blue-collar', job) AS job),
           unnest(CASE WHEN housing = 'no' AND loan = 'no' THEN ['no_loan']
                       WHEN insurance = 'yes' THEN ['with_loan', 'with_loan_insured']
                       ELSE ['with_loan'] END) AS segment
    FROM ({_WITH_STATUS}) WHERE status IN ('clean', 'not_alphabetic')
) GROUP BY segment, job"""

CAMPAIGN_VALUE_COUNTS = """
SELECT column_name, value, count(*) AS n
FROM campaign_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    job, marital, education, contact, gender, poutcome, insurance, housing, loan, term_deposit))
GROUP BY ALL"""

CAMPAIGN_UNUSABLE_AMOUNTS = " UNION ALL ".join(
    f"""
    SELECT customer_number, '{source}' AS column_name, {source} AS value,
           CASE WHEN {parsed} = 0 THEN 'zero' WHEN {source} IS NULL THEN 'missing' ELSE 'text' END
               AS reason
    FROM ({_WITH_STATUS}) WHERE coalesce({parsed}, 0) = 0"""
    for source, parsed in (
        ("annual_income", "income_value"),
        ("balance", "balance_value"),
    )
)

CAMPAIGN_TAKE_UP_BY_VALUE = f"""
SELECT feature, value, count(*) AS n_customers,
       count(*) FILTER (term_deposit = 'yes') AS n_deposits,
       100 * n_deposits / n_customers AS deposit_pct
FROM ({_WITH_STATUS}) UNPIVOT (
    value FOR feature IN (age, duration, campaign, last_contact_day, previous, count_txn))
WHERE status = 'clean' GROUP BY feature, value"""
