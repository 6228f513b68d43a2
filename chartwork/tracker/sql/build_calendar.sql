WITH days AS (
    SELECT unnest(generate_series(
        make_date(least(2020, min(year(changed_at))), 1, 1),
        make_date(greatest(2035, max(year(changed_at))), 12, 31),
        INTERVAL 1 DAY
    ))::DATE AS d
    FROM fact_status_change
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date,
       (dayofweek(d) + 1)::SMALLINT AS day_of_week, dayname(d) AS day_name,
       day(d)::SMALLINT AS day_of_month, dayofyear(d)::SMALLINT AS day_of_year,
       (count(*) FILTER (dayofweek(d) = 0 OR dayofyear(d) = 1)
            OVER (PARTITION BY year(d) ORDER BY d))::SMALLINT AS week_of_year,
       month(d)::SMALLINT AS month_number, monthname(d) AS month_name,
       quarter(d)::SMALLINT AS quarter, year(d)::SMALLINT AS year, isodow(d) >= 6 AS is_weekend,
       strftime(d, '%m-%d') IN ('01-01', '05-01', '12-25') AS is_holiday,
       (year(d) + (month(d) >= 7)::INT)::SMALLINT AS fiscal_year,
       ([3, 4, 1, 2][quarter(d)])::SMALLINT AS fiscal_quarter
FROM days
