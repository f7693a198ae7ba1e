"""DuckDB reference queries for the credit plans that have exact results."""

from itertools import pairwise, product

from tabulark.plans.credit.codes import CATEGORY_CODES

_NUMERIC_COLUMNS = (
    "duration",
    "credit_amount",
    "installment_commitment",
    "residence_since",
    "age",
    "num_dependents",
    "spend_debit_card",
    "bureau_score",
)

_IMPUTED = """
WITH complete AS (
    SELECT * FROM credit_customers
    WHERE duration IS NOT NULL AND credit_amount IS NOT NULL AND savings_status IS NOT NULL
      AND employment IS NOT NULL AND property_magnitude IS NOT NULL
), fills AS (
    SELECT *, avg(num_dependents) OVER () AS mean_dependents, (
        SELECT housing FROM complete WHERE housing IS NOT NULL
        GROUP BY housing ORDER BY count(*) DESC, housing LIMIT 1
    ) AS usual_housing
    FROM complete
)
SELECT * EXCLUDE (mean_dependents, usual_housing)
         REPLACE (coalesce(f.num_dependents, mean_dependents) AS num_dependents,
                  coalesce(f.housing, usual_housing) AS housing),
       f.num_dependents IS NULL AND mean_dependents IS NOT NULL AS dependents_filled,
       f.housing IS NULL AND usual_housing IS NOT NULL AS housing_filled
FROM fills f"""

_IS_OUTLIER = """
{name} NOT BETWEEN
    (SELECT q[1] - 1.5 * (q[2] - q[1]) FROM (
        SELECT quantile_cont({name}, [0.25, 0.75]) AS q FROM {rows} WHERE removed_by IS NULL))
    AND (SELECT q[2] + 1.5 * (q[2] - q[1]) FROM (
        SELECT quantile_cont({name}, [0.25, 0.75]) AS q FROM {rows} WHERE removed_by IS NULL))"""

_OUTLIER_TRIM_CTES = ", ".join(
    f"""after_{name} AS MATERIALIZED (
        SELECT * REPLACE (coalesce(
            removed_by, if({_IS_OUTLIER.format(name=name, rows=f"after_{prev_name}")}, '{name}', NULL)
        ) AS removed_by) FROM after_{prev_name})"""
    for prev_name, name in pairwise(_NUMERIC_COLUMNS)
)

_OUTLIERS_FLAGGED = f"""
WITH imputed AS (SELECT *, NULL::TEXT AS removed_by FROM ({_IMPUTED})), after_duration AS (
    SELECT * REPLACE (
        if({_IS_OUTLIER.format(name="duration", rows="imputed")}, NULL, duration) AS duration)
    FROM imputed
), {_OUTLIER_TRIM_CTES}
SELECT *, coalesce(removed_by, if(customer_id IN (
    SELECT customer_id FROM after_bureau_score WHERE COLUMNS(* EXCLUDE (removed_by)) IS NOT NULL
), 'kept', 'missing')) AS outcome
FROM after_bureau_score"""

_SCORED = """
SELECT credit_class, bureau_score, if(bureau_score >= 650, 'good', 'bad') AS predicted
FROM credit_customers WHERE credit_class IN ('good', 'bad') AND bureau_score IS NOT NULL"""

CREDIT_IMPUTE = f"""
SELECT customer_id, num_dependents, housing, dependents_filled, housing_filled FROM ({_IMPUTED})"""

CREDIT_OUTLIER_TRIM = (
    f"SELECT customer_id, duration, outcome FROM ({_OUTLIERS_FLAGGED})"
)

CREDIT_ENCODE = f"""
SELECT * FROM (
    SELECT customer_id,
           {", ".join(f"MAP {codes}[{name}] AS {name}" for name, codes in CATEGORY_CODES.items())}
    FROM ({_OUTLIERS_FLAGGED}) WHERE outcome = 'kept'
) WHERE COLUMNS(*) IS NOT NULL"""

CREDIT_CLASS_CROSSTABS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, {name}::TEXT AS level,
           count(*) FILTER (credit_class = 'good') AS n_good,
           count(*) FILTER (credit_class = 'bad') AS n_bad, 100 * n_bad / count(*) AS bad_pct
    FROM credit_customers WHERE credit_class IN ('good', 'bad') AND {name} IS NOT NULL
    GROUP BY {name}"""
    for name in (
        "installment_commitment",
        "residence_since",
        "num_dependents",
        *CATEGORY_CODES,
    )
    if name != "credit_class"
)

CREDIT_CORRELATION_MATRIX = """
WITH coded AS (
    SELECT * REPLACE (CASE credit_class WHEN 'good' THEN 1 WHEN 'bad' THEN 0 END AS credit_class)
    FROM credit_customers
)""" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
           if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM coded WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in product((*_NUMERIC_COLUMNS, "credit_class"), repeat=2)
)

CREDIT_SCORE_CURVES = f"""
WITH ranked AS (
    SELECT *, rank() OVER (ORDER BY bureau_score)
              + (count(*) OVER (PARTITION BY bureau_score) - 1) / 2 AS mid_rank,
           count(*) FILTER (credit_class = 'good') OVER () AS positives,
           count(*) FILTER (credit_class = 'bad') OVER () AS negatives,
           count(*) FILTER (credit_class = 'good') OVER (ORDER BY bureau_score DESC) AS tp,
           count(*) FILTER (credit_class = 'bad') OVER (ORDER BY bureau_score DESC) AS fp
    FROM ({_SCORED})
)
SELECT DISTINCT bureau_score AS threshold, tp, fp, tp / nullif(positives, 0) AS recall,
       fp / nullif(negatives, 0) AS false_positive_rate, tp / (tp + fp) AS precision,
       (sum(mid_rank) FILTER (credit_class = 'good') OVER () - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked"""

CREDIT_CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT scope, count(*) FILTER (credit_class = scope) AS support,
           count(*) FILTER (credit_class = scope AND predicted = scope) AS tp,
           count(*) FILTER (credit_class <> scope) AS fp, support - tp AS fn,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM (VALUES ('good'), ('bad')) scopes (scope)
    LEFT JOIN ({_SCORED}) ON scope IN (credit_class, predicted) GROUP BY scope
), averages AS (
    SELECT unnest(['micro', 'macro', 'weighted']) AS scope,
           {", ".join(f"sum({name})::BIGINT" for name in ("support", "tp", "fp", "fn"))},
           {", ".join(
               f'''coalesce(unnest([sum(tp) / nullif(sum(support), 0), avg({name}),
                                    sum({name} * support) / nullif(sum(support), 0)]), 0)'''
               for name in ("precision", "recall", "f1"))}
    FROM classes
)
SELECT * FROM classes UNION ALL SELECT * FROM averages"""

CREDIT_BOX_STATS = f"""
WITH cells AS (
    SELECT stage, unnest({list(_NUMERIC_COLUMNS)}) AS column_name, unnest([{", ".join(_NUMERIC_COLUMNS)}]) AS x
    FROM (SELECT 'raw' AS stage, * FROM credit_customers UNION ALL BY NAME
          SELECT 'trimmed' AS stage, * FROM ({_OUTLIERS_FLAGGED}) WHERE outcome = 'kept')
)
SELECT stage, column_name, q[1] AS q1, q[2] AS median, q[3] AS q3,
       min(x) FILTER (is_inside) AS low_whisker, max(x) FILTER (is_inside) AS high_whisker,
       count(*) FILTER (NOT is_inside) AS n_outliers, count(*) AS n
FROM (
    SELECT *, quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY stage, column_name) AS q,
           x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS is_inside
    FROM cells WHERE x IS NOT NULL
) GROUP BY ALL"""
