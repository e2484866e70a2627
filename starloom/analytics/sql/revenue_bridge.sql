WITH monthly AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS month, upper(rtrim(sls_prd_key, ' ')) AS product,
        coalesce(sum(sls_quantity), 0) AS units, coalesce(sum(sls_sales), 0) AS amount
    FROM silver_sales
    WHERE sls_order_dt IS NOT NULL
    GROUP BY ALL
), year_before AS (
    SELECT * REPLACE ((month + INTERVAL 1 YEAR)::DATE AS month) FROM monthly
), paired AS (
    SELECT coalesce(n.month, b.month) AS order_month,
        coalesce(n.units, 0) AS q1, coalesce(n.amount, 0) AS r1,
        coalesce(b.units, 0) AS q0, coalesce(b.amount, 0) AS r0,
        n.product IS NOT NULL AND n.units > 0 AS is_sold, b.product IS NOT NULL AND b.units > 0 AS was_sold
    FROM monthly AS n
    FULL JOIN year_before AS b ON n.month = b.month AND n.product IS NOT DISTINCT FROM b.product
), summed AS (
    SELECT order_month, sum(r0) AS previous_revenue, sum(r1) AS revenue,
        sum(if(is_sold AND was_sold, sign(r0) * ((2 * abs(q1 * r0) + q0) // nullif(2 * q0, 0)), 0)) AS at_old_prices,
        sum(if(is_sold AND was_sold, r1, 0)) AS steady_r1, sum(if(is_sold AND was_sold, r0, 0)) AS steady_r0,
        sum(if(is_sold AND was_sold, q1, 0)) AS steady_q1, sum(if(is_sold AND was_sold, q0, NULL)) AS steady_q0,
        sum(if(is_sold AND NOT was_sold, r1 - r0, 0)) AS gained, sum(if(was_sold AND NOT is_sold, r1 - r0, 0)) AS lost,
        sum(if(is_sold OR was_sold, 0, r1 - r0)) AS other
    FROM paired
    WHERE order_month IN (SELECT month FROM monthly) AND order_month IN (SELECT month FROM year_before)
    GROUP BY order_month
)
SELECT order_month, previous_revenue::BIGINT AS previous_revenue, revenue::BIGINT AS revenue,
    (steady_r1 - at_old_prices)::BIGINT AS price_effect, (at_old_average - steady_r0)::BIGINT AS volume_effect,
    (at_old_prices - at_old_average)::BIGINT AS mix_effect, gained::BIGINT AS gained_effect,
    lost::BIGINT AS lost_effect, other::BIGINT AS other_effect
FROM (
    SELECT *,
        coalesce(sign(steady_r0) * ((2 * abs(steady_r0 * steady_q1) + steady_q0) // (2 * steady_q0)), 0)
            AS at_old_average
    FROM summed
)
