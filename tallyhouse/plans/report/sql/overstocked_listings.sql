-- The listings that each brand is selling down.
SELECT brand AS overstocked_brand, unnest(listings) AS overstocked_asin
FROM (VALUES
    ('Brand A', ['B0XYZ12345', 'SKU1234567', 'B01ABC9999', 'SKU9876543']),
    ('Brand B', ['B0QRS67890', 'B07XYZ8888', 'B08ABC7777', 'B077DEF6666'])
) AS lists(brand, listings)
