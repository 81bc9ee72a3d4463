-- One row per day between the first and last order date.
WITH d AS (
  SELECT CAST(unnest(generate_series(b.min_order_date, b.max_order_date, INTERVAL 1 DAY)) AS DATE) AS calendar_date
  FROM @include(order_date_bounds) AS b WHERE b.min_order_date IS NOT NULL)
SELECT calendar_date,
       CAST(year(calendar_date) AS INT) AS year, CAST(month(calendar_date) AS INT) AS month,
       CAST(day(calendar_date) AS INT) AS day, CAST(dayofweek(calendar_date) + 1 AS INT) AS day_of_week,
       CAST(quarter(calendar_date) AS INT) AS quarter, CAST(strftime(calendar_date, '%U') AS INT) AS week,
       CAST(dayofyear(calendar_date) AS INT) AS day_of_year,
       CAST(date_trunc('month', calendar_date) AS DATE) AS first_day_of_month,
       CAST(date_trunc('quarter', calendar_date) AS DATE) AS first_day_of_quarter,
       CAST(date_trunc('year', calendar_date) AS DATE) AS first_day_of_year,
       CAST(date_trunc('week', calendar_date) + INTERVAL 6 DAY AS DATE) AS week_ending_on
FROM d
