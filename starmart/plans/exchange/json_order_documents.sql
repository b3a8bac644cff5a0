SELECT sales_order_id, order_date, customer_id, comment,
       struct_pack(sub_total, tax_amt, freight) AS charges,
       coalesce((
           SELECT list(struct_pack(sales_order_detail_id, product_id, order_qty, line_total)
                       ORDER BY sales_order_detail_id)
           FROM raw_order_detail AS d
           WHERE d.sales_order_id = h.sales_order_id
       ), []) AS order_lines
FROM raw_order_header AS h
