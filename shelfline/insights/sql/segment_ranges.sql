-- The price segments with their lowest price, for an as-of join.
SELECT * FROM (VALUES
    ('Budget (0-500)', -1e10),
    ('Mid-Range (500-2000)', 500),
    ('Premium (2000-5000)', 2000),
    ('Luxury (5000+)', 5000)
) AS segments (price_segment, lowest_price)
