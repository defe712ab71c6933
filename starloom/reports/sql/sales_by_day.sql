WITH days AS (
    SELECT unnest(list_append(generate_series(DATE '2012-01-01', DATE '2030-12-31', INTERVAL 1 DAY), NULL))::DATE AS day
), sold AS (
    SELECT calendar_day(invoice_date) AS sold_on, count(DISTINCT invoice_id) AS invoices,
           sum(quantity)::BIGINT AS quantity_sold, sum(net) AS sales_excluding_tax, sum(line_profit) AS profit
    FROM sold_lines
    GROUP BY 1
)
SELECT date_key_of(day) AS date_key, day AS full_date, year(day)::INTEGER AS year, quarter(day)::INTEGER AS quarter,
       month(day)::INTEGER AS month, coalesce(monthname(day), 'Unknown') AS month_name, month_of(day) AS year_month,
       dayofmonth(day)::INTEGER AS day_of_month, dayofweek(day)::INTEGER AS day_of_week,
       coalesce(dayname(day), 'Unknown') AS day_name, isodow(day) > 5 AS is_weekend,
       year(day + INTERVAL 2 MONTH)::INTEGER AS fiscal_year, fiscal_year_of(day) AS fiscal_year_label,
       quarter(day + INTERVAL 2 MONTH)::INTEGER AS fiscal_quarter,
       month(day + INTERVAL 2 MONTH)::INTEGER AS fiscal_month_number,
       coalesce(invoices, 0) AS invoices, quantity_sold, sales_excluding_tax, profit,
       sum(sales_excluding_tax) OVER (PARTITION BY fiscal_year ORDER BY day) AS fiscal_year_to_date_sales
FROM days LEFT JOIN sold ON sold_on IS NOT DISTINCT FROM day
