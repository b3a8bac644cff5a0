SELECT *, 0::BIGINT AS differing_rows
FROM (
    SELECT 'raw_order_detail', (SELECT count(*) FROM raw_order_detail), string_agg(column_name, ',')
    FROM (DESCRIBE raw_order_detail)
    UNION ALL
    SELECT 'raw_order_header', (SELECT count(*) FROM raw_order_header), string_agg(column_name, ',')
    FROM (DESCRIBE raw_order_header)
    UNION ALL
    SELECT 'raw_customer', (SELECT count(*) FROM raw_customer), string_agg(column_name, ',')
    FROM (DESCRIBE raw_customer)
    UNION ALL
    SELECT 'raw_person', (SELECT count(*) FROM raw_person), string_agg(column_name, ',')
    FROM (DESCRIBE raw_person)
    UNION ALL
    SELECT 'raw_product', (SELECT count(*) FROM raw_product), string_agg(column_name, ',')
    FROM (DESCRIBE raw_product)
    UNION ALL
    SELECT 'raw_subcategory', (SELECT count(*) FROM raw_subcategory), string_agg(column_name, ',')
    FROM (DESCRIBE raw_subcategory)
    UNION ALL
    SELECT 'raw_category', (SELECT count(*) FROM raw_category), string_agg(column_name, ',')
    FROM (DESCRIBE raw_category)
    UNION ALL
    SELECT 'raw_territory', (SELECT count(*) FROM raw_territory), string_agg(column_name, ',')
    FROM (DESCRIBE raw_territory)
    UNION ALL
    SELECT 'raw_sales_person', (SELECT count(*) FROM raw_sales_person), string_agg(column_name, ',')
    FROM (DESCRIBE raw_sales_person)
    UNION ALL
    SELECT 'order_detail_updates', (SELECT count(*) FROM order_detail_updates), string_agg(column_name, ',')
    FROM (DESCRIBE order_detail_updates)
    UNION ALL
    SELECT 'customer_extracts', (SELECT count(*) FROM customer_extracts), string_agg(column_name, ',')
    FROM (DESCRIBE customer_extracts)
) AS restored (table_name, row_count, column_names)
