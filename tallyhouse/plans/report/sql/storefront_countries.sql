-- Amazon storefronts with the company's own country codes.
FROM (VALUES
    ('Amazon Germany', 'DE'),
    ('Amazon FBA Germany', 'DE'),
    ('Amazon FBA Italy', 'IT'),
    ('Amazon FBA Spain', 'ES'),
    ('Amazon FBA France', 'FR'),
    ('Amazon FBA Netherlands', 'NL'),
    ('Amazon FBA Sweden', 'SW'),
    ('Amazon FBA Poland', 'PO')
) AS storefronts(storefront, country)
