-- The valid live orders whose product was not listed when they were sent, with its next listing.
-- uses: valid_live_orders, product_versions
SELECT order_id, product_id, sent_at, released_at, price,
       (100 * round(quantity * price::VARCHAR::DECIMAL(38, 10)
                    * (1 - discount::VARCHAR::DECIMAL(11, 10)), 2))::BIGINT / 100 AS revenue
FROM (
    SELECT sent.*, min(later.valid_from) AS released_at,
           arg_min(later.price, later.valid_from) AS price
    FROM valid_live_orders AS sent
    LEFT JOIN product_versions AS later
      ON later.product_id = sent.product_id AND later.valid_from > sent_at
    WHERE NOT EXISTS (
        FROM product_versions AS listed
        WHERE listed.product_id = sent.product_id
          AND coalesce(listed.valid_from <= sent_at, true)
          AND coalesce(sent_at < listed.valid_to, true)
    )
    GROUP BY ALL
)
