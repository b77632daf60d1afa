SELECT * EXCLUDE (cents),
       (sign(markdown) * ((2 * (abs(markdown) * 100000000)::HUGEINT + abs(cents)) // (2 * cents)))::DECIMAL(31,
             0) * 0.000001
           AS markdown_share
FROM (
    SELECT orderitem_id, quantity * l.unit_price::DECIMAL(28, 2) AS line_amount,
           p.unit_price::DECIMAL(38, 2) - l.unit_price AS markdown,
           nullif(p.unit_price::DECIMAL(28, 2) * 100, 0)::HUGEINT AS cents
    FROM orderitems l LEFT JOIN products p USING (product_id)
)
