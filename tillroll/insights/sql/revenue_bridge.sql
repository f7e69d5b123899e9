-- Each category's change from one month with sales to the next, split by cause.
-- uses: sales
WITH months AS (
    SELECT category, year_month, sum(quantity) AS units, sum(cents) AS cents,
           sum((100 * round(quantity * price::VARCHAR::DECIMAL(38, 10), 2))::BIGINT) AS list_cents,
           row_number() OVER (PARTITION BY category ORDER BY year_month) AS place
    FROM sales GROUP BY category, year_month
),
steps AS (
    SELECT later.category, later.year_month, earlier.cents AS at_start, later.cents AS at_end,
           round(later.units::DOUBLE * earlier.cents / earlier.units) AS at_new_volume,
           if(earlier.list_cents = 0, later.list_cents,
              round(later.list_cents::DOUBLE * earlier.cents / earlier.list_cents)) AS at_new_mix
    FROM months AS later
    JOIN months AS earlier
      ON earlier.category IS NOT DISTINCT FROM later.category AND earlier.place = later.place - 1
)
SELECT category, year_month, at_start / 100 AS prev_revenue,
       (at_new_volume - at_start) / 100 AS volume_effect,
       (at_new_mix - at_new_volume) / 100 AS mix_effect,
       (at_end - at_new_mix) / 100 AS discount_effect, at_end / 100 AS monthly_revenue
FROM steps
