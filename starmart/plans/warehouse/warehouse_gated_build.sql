-- uses: warehouse_build, master_data_checks, order_checks, mart_checks, reconcile_order_totals
WITH failed AS (
    SELECT model
    FROM (FROM master_data_checks UNION ALL FROM order_checks UNION ALL FROM mart_checks)
    WHERE failures > 0
    UNION SELECT 'order_totals' FROM reconcile_order_totals
), blocked AS (
    SELECT 'fact_sales' AS mart FROM failed
    UNION SELECT 'dim_customer' FROM failed WHERE model IN ('customer', 'person')
    UNION SELECT 'dim_product' FROM failed WHERE model IN ('product', 'subcategory', 'category')
    UNION SELECT 'dim_sales_person' FROM failed WHERE model IN ('sales_person', 'person')
    UNION SELECT 'dim_sales_territory' FROM failed WHERE model = 'territory'
)
SELECT mart, mart NOT IN (FROM blocked) AS published,
       if(mart IN (FROM blocked), NULL, row_count) AS row_count
FROM warehouse_build
