-- The report's sales rows.
-- uses: snapshot_lines
WITH terms AS (
    SELECT
        *,
        shipping_probability AS p,
        item_quantity_4er AS q,
        customer_surrogate_key AS buyer,
        p * item_revenue_gross AS gross,
        p * item_revenue_net AS net,
        NOT is_existing_customer AS new_anywhere,
        NOT is_existing_customer_channel AS new_here
    FROM snapshot_lines
), totals AS (
    SELECT
        dims,
        round(avg(daily_total_quantity)) AS avg_available_qty,
        100 * nullif(avg(daily_total_quantity), 0) / nullif(sum(p * q), 0) AS weeks_of_inventory,
        avg(list_price) AS amazon_price,
        avg(list_price_d2c) AS d2c_price,
        sum(gross) AS gross_revenue,
        sum(net) AS net_revenue,
        sum((1 - p) * item_revenue_net) AS cancelled_net_revenue,
        sum(gross - net) AS vat,
        sum(p * q) AS items_sold,
        sum(if(q = 0, 1.04, (1 - p) * q)) AS cancelled_items_sold,
        count(DISTINCT order_id) AS orders_plenty_quantity,
        count(DISTINCT order_external_id) AS orders_external_quantity,
        sum(if(new_anywhere, gross, 0)) AS global_nc_gross_revenue,
        sum(if(new_here, gross, 0)) AS channel_nc_gross_revenue,
        sum(if(new_anywhere, net, 0)) AS global_nc_net_revenue,
        sum(if(new_here, net, 0)) AS channel_nc_net_revenue,
        count(DISTINCT buyer) FILTER (new_anywhere) AS global_nc,
        count(DISTINCT buyer) FILTER (new_here) AS channel_nc,
        count(DISTINCT buyer) AS customers_quantity,
        sum(p * q * unit_cost) AS product_cost,
        sum(p * fulfillment_cost) AS fulfillment_cost,
        sum(p * referrer_fee) AS sales_fee_cost
    FROM terms
    GROUP BY dims
)
SELECT dims.*, * EXCLUDE (dims) FROM totals
