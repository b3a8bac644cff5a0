SELECT table_name, row_count, len(nulls)::INTEGER AS column_count,
       list_sum(nulls)::BIGINT AS null_values, newest_modified
FROM (
    SELECT 'raw_order_detail', count(*), [UNPACK(count(*) - count(COLUMNS(*)))], max(modified_date)
    FROM raw_order_detail
    UNION ALL
    SELECT 'raw_order_header', count(*), [UNPACK(count(*) - count(COLUMNS(*)))], max(modified_date)
    FROM raw_order_header
    UNION ALL
    SELECT 'raw_customer', count(*), [UNPACK(count(*) - count(COLUMNS(*)))], max(modified_date)
    FROM (SELECT * EXCLUDE (rowguid) FROM raw_customer)
    UNION ALL
    SELECT 'raw_person', count(*), [UNPACK(count(*) - count(COLUMNS(*)))], max(modified_date)
    FROM (SELECT * EXCLUDE (parent_id, demographics) FROM raw_person)
    UNION ALL
    SELECT 'raw_product', count(*), [UNPACK(count(*) - count(COLUMNS(*)))], max(modified_date)
    FROM raw_product
    UNION ALL
    SELECT 'raw_subcategory', count(*), [UNPACK(count(*) - count(COLUMNS(*)))], max(modified_date)
    FROM raw_subcategory
    UNION ALL
    SELECT 'raw_category', count(*), [UNPACK(count(*) - count(COLUMNS(*)))], max(modified_date)
    FROM raw_category
    UNION ALL
    SELECT 'raw_territory', count(*), [UNPACK(count(*) - count(COLUMNS(*)))], max(modified_date)
    FROM raw_territory
    UNION ALL
    SELECT 'raw_sales_person', count(*), [UNPACK(count(*) - count(COLUMNS(*)))], max(modified_date)
    FROM raw_sales_person
) AS measured (table_name, row_count, nulls, newest_modified)
