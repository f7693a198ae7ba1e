"""DuckDB reference queries for the sales plans with exact results."""

_PARSED_SALE_DATE = r"""
CASE WHEN regexp_full_match(sale_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
      AND sale_date NOT LIKE '%0000'
     THEN try_strptime(sale_date, '%d.%m.%Y')::DATE END"""

_VALID_SALES = """
SELECT * REPLACE (
    CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 11 THEN 10 WHEN 40 THEN 39 ELSE shop_id END
    AS shop_id)
FROM daily_sales
WHERE item_price > 0 AND item_price < 5000 AND item_cnt_day >= 0 AND item_cnt_day < 1000"""

_MONTHLY_AGGREGATES = """
sum(item_cnt_day) AS item_cnt_month, avg(item_cnt_day) AS mean_item_cnt,
avg(item_price) AS mean_item_price, sum(item_price * item_cnt_day) AS revenue_month"""

_MONTHLY_UNITS = """
SELECT date_block_num, shop_id, item_id, coalesce(sum(item_cnt_day), 0) AS units
FROM daily_sales GROUP BY ALL"""

SALES_CLEAN_DAILY = f"""
SELECT {_PARSED_SALE_DATE} AS sale_day, date_block_num, shop_id, item_id, item_category_id, item_price,
       item_cnt_day, item_price * item_cnt_day AS revenue
FROM ({_VALID_SALES}) LEFT JOIN product_master USING (item_id)
WHERE shop_id IN (SELECT shop_id FROM forecast_keys)
  AND item_id IN (SELECT item_id FROM forecast_keys)"""

SALES_MONTHLY_ROLLUP = f"""
SELECT date_block_num, shop_id, item_id, item_category_id, {_MONTHLY_AGGREGATES}
FROM ({SALES_CLEAN_DAILY}) GROUP BY ALL"""

STREAM_SALES_MONTHLY = f"""
SELECT date_block_num, shop_id, item_id, count(*) AS n_rows, {_MONTHLY_AGGREGATES}
FROM ({_VALID_SALES}) GROUP BY ALL"""

SALES_DENSE_PANEL = f"""
WITH pairs AS (
    SELECT unnest((SELECT list(DISTINCT shop_id) FROM forecast_keys)) AS shop_id, item_id
    FROM (SELECT DISTINCT item_id FROM forecast_keys)
), grid AS (
    SELECT unnest(range(34))::INT AS date_block_num, shop_id, item_id FROM pairs
    UNION ALL SELECT DISTINCT 34, shop_id, item_id FROM forecast_keys
), filled AS (
    SELECT date_block_num, shop_id, item_id, p.item_category_id,
           least(coalesce(item_cnt_month, 0), 20) AS item_cnt_month,
           coalesce(revenue_month, 0) AS revenue_month,
           coalesce(mean_item_cnt, 0) AS mean_item_cnt,
           coalesce(mean_item_price, 0) AS mean_item_price
    FROM grid
    LEFT JOIN (FROM ({SALES_MONTHLY_ROLLUP}) WHERE date_block_num < 34)
        USING (date_block_num, shop_id, item_id)
    LEFT JOIN product_master p USING (item_id)
)
SELECT * REPLACE (coalesce(f.item_category_id, 0) AS item_category_id),
       avg(item_cnt_month) OVER (PARTITION BY date_block_num, shop_id) AS date_block_shop_mean,
       avg(item_cnt_month) OVER (PARTITION BY date_block_num, item_id) AS date_block_item_mean,
       if(f.item_category_id IS NULL, 0,
          avg(item_cnt_month) OVER (PARTITION BY date_block_num, f.item_category_id))
           AS date_cat_mean
FROM filled f"""

_LAGS = {
    f"{measure}_lag_{lag}": f"lag({measure}, {lag}, 0) OVER history"
    for measure in (
        "item_cnt_month",
        "revenue_month",
        "mean_item_cnt",
        "mean_item_price",
        "date_block_shop_mean",
        "date_block_item_mean",
        "date_cat_mean",
    )
    for lag in (1, 2, 3)
}
_SCALED = ", ".join(
    f"""coalesce(({name} - (SELECT min({name}) FROM training))
        / (SELECT nullif(max({name}) - min({name}), 0) FROM training), 0) AS {name}"""
    for name in (
        "month",
        *_LAGS,
        "qmean_item_cnt",
        "qstd_item_cnt",
        "qmin_item_cnt",
        "qmax_item_cnt",
    )
)

SALES_FEATURE_TABLE = f"""
WITH lagged AS (
    SELECT *, {", ".join(f"{expr} AS {name}" for name, expr in _LAGS.items())}
    FROM ({SALES_DENSE_PANEL})
    WINDOW history AS (PARTITION BY shop_id, item_id ORDER BY date_block_num)
), unscaled AS MATERIALIZED (
    SELECT *, date_block_num % 12 AS month,
           [item_cnt_month_lag_1, item_cnt_month_lag_2, item_cnt_month_lag_3] AS quarter,
           list_avg(quarter) AS qmean_item_cnt, list_stddev_samp(quarter) AS qstd_item_cnt,
           list_min(quarter) AS qmin_item_cnt, list_max(quarter) AS qmax_item_cnt
    FROM lagged
), training AS (SELECT * FROM unscaled WHERE date_block_num BETWEEN 3 AND 32)
SELECT date_block_num, shop_id, item_id, item_category_id, item_cnt_month, {_SCALED}
FROM unscaled"""

SALES_UNIT_TOTALS = f"""
WITH members AS (
    SELECT unnest(['shop', 'month', 'category', 'all']) AS dimension,
           unnest([shop_id::TEXT, date_block_num::TEXT, coalesce(item_category_id::TEXT, 'none'),
                   'all']) AS member,
           item_id, item_cnt_day, {_PARSED_SALE_DATE} AS sale_day
    FROM daily_sales LEFT JOIN product_master USING (item_id)
)
SELECT dimension, member, count(*) AS n_rows, count(DISTINCT item_id) AS n_items,
       coalesce(sum(item_cnt_day), 0) AS units,
       min(sale_day) AS first_day, max(sale_day) AS last_day
FROM members GROUP BY ALL"""

SALES_TAIL_PERCENTILES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {percentile} AS percentile, count({name}) AS n,
           quantile_cont({name}, {percentile / 100}) AS value
    FROM daily_sales"""
    for name in ("item_price", "item_cnt_day")
    for percentile in range(90, 101)
)

SALES_DATE_ORDER = f"""
SELECT row_number() OVER (
           ORDER BY sale_day, date_block_num, shop_id, item_id, item_price, item_cnt_day
       ) - 1 AS row_no, *
FROM (SELECT {_PARSED_SALE_DATE} AS sale_day, * EXCLUDE (sale_date) FROM daily_sales)"""

SALES_SPARSE_LAGS = f"""
WITH monthly AS ({_MONTHLY_UNITS}), lagged AS (
    SELECT m.*, {", ".join(
        f"coalesce(max(e.units) FILTER (e.date_block_num = m.date_block_num - {lag}), 0) "
        f"AS lag_{lag}"
        for lag in (1, 2, 3))}
    FROM monthly m JOIN monthly e ON e.shop_id = m.shop_id AND e.item_id = m.item_id
        AND m.date_block_num - e.date_block_num BETWEEN 0 AND 3
    GROUP BY ALL
)
SELECT *, (lag_1 + lag_2 + lag_3) / 3 AS lag_mean,
       list_stddev_samp([lag_1, lag_2, lag_3]) AS lag_std,
       least(lag_1, lag_2, lag_3) AS lag_min, greatest(lag_1, lag_2, lag_3) AS lag_max
FROM lagged"""

SALES_ERROR_BY_KEY = f"""
WITH grid AS (
    SELECT shop_id, item_id, unnest(range(2, 34)) AS date_block_num
    FROM (SELECT DISTINCT shop_id, item_id FROM daily_sales)
), filled AS (
    SELECT *, least(greatest(coalesce(units, 0), 0), 20) AS actual
    FROM grid LEFT JOIN ({_MONTHLY_UNITS}) USING (date_block_num, shop_id, item_id)
), forecast AS (
    SELECT *, lag(actual) OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num) AS predicted
    FROM filled
)
SELECT shop_id, item_id, avg((actual - predicted) ^ 2) AS mse, sqrt(mse) AS rmse,
       max_by(actual, date_block_num) AS val_actual,
       max_by(predicted, date_block_num) AS val_predicted,
       abs(val_actual - val_predicted) AS val_error
FROM forecast GROUP BY shop_id, item_id"""
