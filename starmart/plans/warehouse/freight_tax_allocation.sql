-- uses: sales_lines
WITH weighted AS (
    SELECT *, (CASE WHEN line_total > 0 THEN line_total ELSE 0 END * 1000000)::HUGEINT AS own,
           if(sum(own) OVER same_order > 0, own, 1) AS weight
    FROM sales_lines
    WINDOW same_order AS (PARTITION BY sales_order_id)
), shares AS (
    SELECT *, sum(weight) OVER (PARTITION BY sales_order_id) AS total,
           round(((freight * 100000)::HUGEINT * weight // total)::DECIMAL(30,0) * 0.00001, 4) AS f,
           round(((tax_amt * 100000)::HUGEINT * weight // total)::DECIMAL(30,0) * 0.00001, 4) AS t
    FROM weighted
)
SELECT sales_order_id, sales_order_detail_id, product_id,
       if(row_number() OVER last_first = 1, freight - coalesce(sum(f) OVER others, 0), f)
           ::DECIMAL(19,4) AS allocated_freight,
       if(row_number() OVER last_first = 1, tax_amt - coalesce(sum(t) OVER others, 0), t)
           ::DECIMAL(19,4) AS allocated_tax
FROM shares
WINDOW last_first AS (PARTITION BY sales_order_id ORDER BY sales_order_detail_id DESC),
       others AS (last_first ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
