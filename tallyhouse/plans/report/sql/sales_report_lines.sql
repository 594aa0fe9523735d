-- Reported sales lines with their dimensions, stock and prices.
-- uses: snapshot_lines
SELECT
    order_id, item_variation_id, order_purchased_on, dims.*,
    item_quantity_4er, shipping_probability, item_revenue_net,
    daily_total_quantity, list_price, list_price_d2c
FROM snapshot_lines
