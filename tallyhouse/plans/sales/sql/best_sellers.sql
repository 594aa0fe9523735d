-- The ten most ordered variations of every month and channel.
WITH totals AS (
    SELECT
        strftime(order_purchased_on, '%Y-%m') AS year_month,
        order_referrer_grouping AS channel,
        item_variation_id,
        sum(item_quantity_4er)::BIGINT AS units
    FROM dm_fact_sales_b2c
    WHERE order_purchased_on IS NOT NULL AND item_variation_id IS NOT NULL
        AND item_quantity_4er IS NOT NULL
    GROUP BY ALL
)
SELECT
    year_month,
    channel,
    row_number() OVER (month_list ORDER BY units DESC, item_variation_id)::INT AS list_position,
    item_variation_id,
    units,
    rank() OVER (month_list ORDER BY units DESC)::INT AS units_rank
FROM totals
WINDOW month_list AS (PARTITION BY year_month, channel)
QUALIFY list_position <= 10
