"""DuckDB reference queries for the rating plans with exact results."""

_PRODUCTS = """
SELECT product_id, count(rating) AS n_ratings, avg(rating) AS mean_rating
FROM product_ratings GROUP BY product_id"""

POPULAR_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY n_ratings DESC, product_id)::INT AS rank, *
FROM ({_PRODUCTS}) WHERE n_ratings > 0 QUALIFY rank <= 20"""

MOST_ACTIVE_USERS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS rank, user_id,
       count(*) AS n_ratings, count(DISTINCT product_id) AS n_products
FROM product_ratings WHERE rating IS NOT NULL GROUP BY user_id QUALIFY rank <= 5"""

PRODUCT_RATING_STATS = f"""
SELECT *, n_ratings = max(n_ratings) OVER () AS most_rated,
       n_ratings = min(n_ratings) OVER () AS least_rated,
       coalesce(round(mean_rating, 9) = max(round(mean_rating, 9)) OVER (), false) AS best_rated
FROM ({_PRODUCTS})"""

PRODUCT_RATING_HISTOGRAM = f"""
WITH span AS (
    SELECT if(max(mean_rating) - min(mean_rating) <= 1e-9, 0.5, 0) AS margin,
           min(mean_rating) - margin AS low, max(mean_rating) + margin - low AS width,
           unnest(range(25))::INT AS bin
    FROM ({_PRODUCTS})
), bins AS (
    SELECT bin, low + width * bin / 25 AS lo, low + width * (bin + 1) / 25 AS hi
    FROM span WHERE low IS NOT NULL
)
SELECT bin, lo, hi, count(mean_rating) AS n_products
FROM bins LEFT JOIN ({_PRODUCTS})
    ON mean_rating >= lo - 1e-9 AND (mean_rating < hi - 1e-9 OR bin = 24)
GROUP BY ALL"""

STREAM_PRODUCT_RATINGS = """
SELECT product_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       max(rated_at) AS last_rated_at, count(*) >= 50 AS eligible
FROM product_ratings WHERE rating IS NOT NULL GROUP BY product_id"""

RATING_MATRIX = f"""
SELECT product_id, user_id, avg(rating) AS rating, count(*) AS n_ratings,
       if(md5('42:' || user_id || ':' || product_id) < '33', 'test', 'train') AS split
FROM product_ratings
WHERE rating IS NOT NULL
  AND product_id IN (SELECT product_id FROM ({_PRODUCTS}) WHERE n_ratings >= 50)
GROUP BY product_id, user_id"""

_BASELINES = f"""
matrix AS MATERIALIZED ({RATING_MATRIX}),
training AS MATERIALIZED (SELECT *, avg(rating) OVER () AS mu FROM matrix WHERE split = 'train'),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM training),
""" + ", ".join(
    f"""
    products_{sweep} AS MATERIALIZED (
        SELECT product_id, count(*) AS n, sum(rating - mu - u.bias) / (10 + count(*)) AS bias
        FROM training JOIN users_{sweep - 1} u USING (user_id) GROUP BY product_id
    ), users_{sweep} AS MATERIALIZED (
        SELECT user_id, count(*) AS n, sum(rating - mu - p.bias) / (15 + count(*)) AS bias
        FROM training JOIN products_{sweep} p USING (product_id) GROUP BY user_id
    )""" for sweep in range(1, 11)
)

_SIMILARITIES = f"""
{_BASELINES}, residuals AS MATERIALIZED (
    SELECT user_id, product_id, rating - mu - u.bias - p.bias AS e
    FROM training JOIN users_10 u USING (user_id) JOIN products_10 p USING (product_id)
), similarities AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_common,
           coalesce(sum(a.e * b.e) / nullif(sqrt(sum(a.e * a.e) * sum(b.e * b.e)), 0), 0)
               * (n_common - 1) / (n_common + 99) AS similarity
    FROM residuals a JOIN residuals b ON a.user_id = b.user_id AND a.product_id < b.product_id
    GROUP BY product_a, product_b HAVING n_common >= 2
)"""

RATING_BASELINES = f"""
WITH {_BASELINES}
SELECT *, (SELECT min(mu) FROM training) AS global_mean FROM (
    SELECT 'user' AS kind, user_id AS id, n, bias FROM users_10
    UNION ALL SELECT 'product', * FROM products_10
)"""

PRODUCT_SIMILARITY = f"WITH {_SIMILARITIES} SELECT * FROM similarities"

_PREDICTIONS = f"""
WITH {_SIMILARITIES}, means AS (
    SELECT product_id, avg(rating) AS mean FROM training GROUP BY product_id
), neighbours AS (
    SELECT asked.user_id, asked.product_id, similarity, rated.rating - mean AS deviation
    FROM matrix asked
    JOIN training rated ON rated.user_id = asked.user_id AND asked.split = 'test'
    JOIN means ON means.product_id = rated.product_id
    JOIN similarities ON product_a = least(asked.product_id, rated.product_id)
        AND product_b = greatest(asked.product_id, rated.product_id) AND similarity > 0
    QUALIFY row_number() OVER (
        PARTITION BY asked.user_id, asked.product_id
        ORDER BY round(similarity, 9) DESC, rated.product_id) <= 5
), shifts AS (
    SELECT user_id, product_id, sum(similarity * deviation) / sum(similarity) AS shift,
           count(*) AS k
    FROM neighbours GROUP BY ALL
)
SELECT user_id, product_id, rating AS actual,
       least(5, greatest(1, if(n IS NULL OR mean IS NULL, (SELECT min(mu) FROM training),
                               mean + coalesce(shift, 0)))) AS predicted,
       coalesce(k, 0)::INT AS n_neighbours
FROM matrix LEFT JOIN users_10 USING (user_id) LEFT JOIN means USING (product_id)
LEFT JOIN shifts USING (user_id, product_id)
WHERE split = 'test' AND EXISTS (FROM training)"""

RATING_KNN_PREDICTIONS = f"""
SELECT *, sqrt(avg((predicted - actual) ^ 2) OVER ()) AS rmse FROM ({_PREDICTIONS})"""

RATINGS_OVERVIEW = """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT product_id) AS n_products, avg(rating) AS mean_rating,
       100 * count(DISTINCT (user_id, product_id)) / nullif(n_users * n_products, 0) AS filled_pct
FROM product_ratings WHERE rating IS NOT NULL"""
