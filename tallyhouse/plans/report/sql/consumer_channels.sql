-- The channels of the sales feed that make up the consumer business, with their side of it.
SELECT unnest(channels) AS channel, business
FROM (VALUES
    ('D2C', ['Webshop Country1', 'Webshop Country2']),
    ('Marketplace', [
        'Amazon', 'Amazon DE', 'Amazon ES', 'Amazon IT', 'Amazon FR', 'Amazon NL', 'Amazon SE',
        'Amazon PL', 'Pan-EU', 'Marketplace Partner'
    ])
) AS sides(business, channels)
