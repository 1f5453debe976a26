SELECT * FROM (VALUES
    ('0-30', 1, 30), ('30-60', 31, 60), ('60-90', 61, 90), ('90-180', 91, 180), ('180+', 181, 1e9)
) AS ranges(day_range, youngest, oldest)
