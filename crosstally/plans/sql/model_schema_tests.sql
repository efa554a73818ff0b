WITH comparison AS {datasets_comparison},
overview AS {datasets_comparison_overview},
listed AS (SELECT iso_alpha3_code FROM country_dim WHERE iso_alpha3_code IS NOT NULL)
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'datasets_comparison', 'country_code', 'not_null', count(*), count(*) - count(country_code) FROM comparison
    UNION ALL
    SELECT 'datasets_comparison', 'year', 'not_null', count(*), count(*) - count(year) FROM comparison
    UNION ALL
    SELECT 'datasets_comparison_overview', 'country_code', 'not_null', count(*), count(*) - count(country_code)
    FROM overview
    UNION ALL
    SELECT 'datasets_comparison', 'country_code', 'relationships', count(*),
        count(*) FILTER (country_code NOT IN (FROM listed))
    FROM comparison
    UNION ALL
    SELECT 'datasets_comparison_overview', 'country_code', 'relationships', count(*),
        count(*) FILTER (country_code NOT IN (FROM listed))
    FROM overview
) AS tests (model, column_name, test, rows_checked, failures)
