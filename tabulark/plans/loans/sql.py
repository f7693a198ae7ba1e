"""DuckDB reference queries for the loan plans that have exact results."""

from itertools import combinations

_AMOUNT_COLUMNS = (
    "applicant_income",
    "coapplicant_income",
    "loan_amount",
    "loan_amount_term",
)
_NUMERIC_COLUMNS = (*_AMOUNT_COLUMNS, "credit_history")
_CATEGORICAL_COLUMNS = (
    "gender",
    "married",
    "education",
    "self_employed",
    "property_area",
)
_OUTCOME = "CASE loan_status WHEN 'Y' THEN 'approved' WHEN 'N' THEN 'refused' ELSE 'undecided' END"

_IMPUTED_COLUMNS = ", ".join(
    f"""coalesce({name}, (SELECT {name} FROM complete WHERE {name} IS NOT NULL
                          GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1)) AS {name}"""
    for name in ("self_employed", "credit_history")
)
_WITHIN_IQR_BOUNDS = " AND ".join(
    f"""{name} {op} (
        SELECT {bound}
        FROM (SELECT quantile_cont({name}, [0.25, 0.75]) AS q FROM loan_applications))"""
    for name in _AMOUNT_COLUMNS
    for op, bound in (
        (">=", "q[1] - 1.5 * (q[2] - q[1])"),
        ("<=", "q[2] + 1.5 * (q[2] - q[1])"),
    )
)
_ENCODED_COLUMNS = ", ".join(
    f"(dense_rank() OVER (ORDER BY {name}) - 1)::INT AS {name}"
    for name in _CATEGORICAL_COLUMNS
)
_STANDARDISED = ", ".join(
    f"""coalesce(({name} - avg({name}) FILTER (split = 'train') OVER ())
        / nullif(stddev_pop({name}) FILTER (split = 'train') OVER (), 0), 0) AS {name}"""
    for name in _AMOUNT_COLUMNS
)

LOAN_PREPROCESS = f"""
WITH complete AS (
    SELECT * FROM loan_applications
    WHERE gender IS NOT NULL AND married IS NOT NULL AND dependents IS NOT NULL
      AND loan_amount IS NOT NULL AND loan_amount_term IS NOT NULL
), trimmed AS (
    SELECT * REPLACE (
        {_IMPUTED_COLUMNS},
        CASE WHEN dependents = '3+' THEN 4
             WHEN regexp_full_match(dependents, '[0-9]') THEN try_cast(dependents AS INT)
        END AS dependents,
        CASE loan_status WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS loan_status)
    FROM complete WHERE {_WITHIN_IQR_BOUNDS}
)
SELECT * REPLACE ({_ENCODED_COLUMNS}) FROM trimmed WHERE COLUMNS(* EXCLUDE (loan_status)) IS NOT NULL"""

LOAN_SPLIT_SCALE = f"""
SELECT * REPLACE ({_STANDARDISED}) FROM (
    SELECT loan_id, if(md5('42:' || loan_id) < '33', 'test', 'train') AS split, * EXCLUDE (loan_id)
    FROM ({LOAN_PREPROCESS}) WHERE loan_status IS NOT NULL
)"""

LOAN_DESCRIBE_NUMERIC = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(x) AS n, count(*) - n AS n_null, avg(x) AS mean,
           stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max,
           CASE WHEN n >= 3 THEN if(min(x) = max(x), 0, skewness(x)) END AS skewness,
           CASE WHEN n >= 4 THEN if(min(x) = max(x), 0, kurtosis(x)) END AS kurtosis
    FROM (SELECT {name}::DOUBLE AS x FROM loan_applications)"""
    for name in _NUMERIC_COLUMNS
)

LOAN_DESCRIBE_CATEGORICAL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(x) AS n, count(*) - n AS n_null,
           count(DISTINCT x) AS n_distinct, first(x ORDER BY copies DESC, x) AS top_value,
           coalesce(max(copies), 0) AS top_count
    FROM (SELECT {name} AS x, count({name}) OVER (PARTITION BY {name}) AS copies
          FROM loan_applications)"""
    for name in ("loan_id", *_CATEGORICAL_COLUMNS, "dependents", "loan_status")
)

LOAN_VALUE_SHARES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} IS NULL AS is_missing,
           coalesce({name}::TEXT, '') AS value, count(*) AS n,
           100 * n / sum(n) OVER () AS pct_of_rows,
           100 * nullif(count({name}), 0) / sum(count({name})) OVER () AS pct_of_known
    FROM loan_applications GROUP BY {name}"""
    for name in (
        *_CATEGORICAL_COLUMNS,
        "dependents",
        "loan_status",
        "loan_amount_term",
        "credit_history",
    )
)

LOAN_ZSCORE_OUTLIERS = " UNION ALL ".join(f"""
    SELECT loan_id, '{name}' AS column_name, {name}::DOUBLE AS value,
           ({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0) AS z
    FROM loan_applications QUALIFY abs(z) >= 3""" for name in _NUMERIC_COLUMNS)

LOAN_INCOME_BINS = f"""
WITH span AS (
    SELECT min(applicant_income)::DOUBLE AS low, max(applicant_income) - low AS width,
           unnest(range(CASE WHEN width = 0 THEN 1 WHEN width > 0 THEN 5 END))::INT AS bin
    FROM loan_applications
), bins AS (
    SELECT bin, low + width * bin / 5 - if(bin = 0, width / 1000, 0) AS lo,
           low + width * (bin + 1) / 5 AS hi
    FROM span
)
SELECT bin, lo, hi, count(*) FILTER (outcome = 'approved') AS n_approved,
       count(*) FILTER (outcome = 'refused') AS n_refused,
       count(*) FILTER (outcome = 'undecided') AS n_undecided
FROM bins LEFT JOIN (SELECT applicant_income AS x, {_OUTCOME} AS outcome FROM loan_applications)
    ON (x > lo OR bin = 0) AND x <= hi
GROUP BY ALL"""

LOAN_DENSITY = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, point, x, if(avg(height) < 1e-15, 0, avg(height)) AS density
    FROM (
        SELECT point, low - 3 * h + (high - low + 6 * h) * point / 199 AS x,
               exp(-(((x - v) / h) ^ 2) / 2) / (h * sqrt(2 * pi())) AS height
        FROM (
            SELECT {name} AS v, min(v) OVER () AS low, max(v) OVER () AS high,
                   stddev_samp(v) OVER () * pow(count(v) OVER (), -0.2) AS h,
                   unnest(range(200))::INT AS point
            FROM loan_applications WHERE {name} IS NOT NULL
        ) WHERE low < high
    ) GROUP BY point, x""" for name in _NUMERIC_COLUMNS)

_BINNED = ", ".join(f"""CASE WHEN {name} IS NOT NULL THEN least(19, coalesce(floor(
            20 * ({name} - min({name}) OVER ())
            / nullif(max({name}) OVER () - min({name}) OVER (), 0)
        ), 0))::INT END AS {name}""" for name in _NUMERIC_COLUMNS)

LOAN_PAIR_DENSITY = f"""
WITH binned AS (SELECT {_BINNED}, {_OUTCOME} AS outcome FROM loan_applications)
""" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, {a} AS bin_a, {b} AS bin_b, outcome, count(*) AS n
    FROM binned WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL"""
    for a, b in combinations(_NUMERIC_COLUMNS, 2)
)

APPLY_USER_FUNCTIONS = r"""
SELECT loan_id, property_area, credit_history,
       try_cast(regexp_extract(dependents, '^\s*([0-9]{1,2})\+?\s*$', 1) AS INT) AS n_dependents,
       loan_amount * 1000 / nullif(loan_amount_term, 0)
           / nullif(greatest(coalesce(applicant_income, 0) + coalesce(coapplicant_income, 0), 0), 0)
           AS instalment_share
FROM loan_applications
QUALIFY sum(CASE loan_status WHEN 'Y' THEN 1 WHEN 'N' THEN -1 END)
    OVER (PARTITION BY property_area, credit_history) > 0"""

LOAN_OUTCOME_CROSSTABS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, {name}::TEXT AS level,
           count(*) FILTER (loan_status = 'Y') AS n_approved,
           count(*) FILTER (loan_status = 'N') AS n_refused,
           count(*) - n_approved - n_refused AS n_undecided,
           100 * n_approved / nullif(n_approved + n_refused, 0) AS approved_pct
    FROM loan_applications WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in (
        *_CATEGORICAL_COLUMNS,
        "dependents",
        "loan_amount_term",
        "credit_history",
    )
)

LOAN_BOX_STATS = " UNION ALL ".join(f"""
    SELECT outcome, '{name}' AS column_name, q[1] AS q1, q[2] AS median, q[3] AS q3,
           min(x) FILTER (is_inside) AS low_whisker, max(x) FILTER (is_inside) AS high_whisker,
           count(*) FILTER (NOT is_inside) AS n_outliers, count(*) AS n
    FROM (
        SELECT {_OUTCOME} AS outcome, {name}::DOUBLE AS x,
               quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY outcome) AS q,
               x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS is_inside
        FROM loan_applications WHERE {name} IS NOT NULL
    ) GROUP BY outcome, q""" for name in _AMOUNT_COLUMNS)
