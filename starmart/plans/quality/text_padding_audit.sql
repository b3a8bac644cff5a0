WITH cells AS (
    SELECT 'raw_person' AS table_name, column_name, value
    FROM (FROM raw_person UNION ALL BY NAME SELECT NULL AS title)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        person_type, title, first_name, middle_name, last_name, suffix, demographics))
    UNION ALL
    SELECT 'raw_product', column_name, value
    FROM (FROM raw_product UNION ALL BY NAME SELECT NULL AS name)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        name, product_number, color, size, size_unit_measure_code, weight_unit_measure_code, product_line, class, style))
    UNION ALL
    SELECT 'raw_order_header', column_name, value
    FROM (FROM raw_order_header UNION ALL BY NAME SELECT NULL AS comment)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        sales_order_number, purchase_order_number, account_number, credit_card_approval_code, comment))
)
SELECT table_name, column_name, count(value) AS value_count, count(*) FILTER (value LIKE ' %') AS leading_count,
       count(*) FILTER (value LIKE '% ') AS trailing_count, count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) AS distinct_values, count(DISTINCT ltrim(value, ' ')) AS distinct_left_trimmed,
       count(DISTINCT rtrim(value, ' ')) AS distinct_right_trimmed, count(DISTINCT trim(value, ' ')) AS distinct_trimmed
FROM cells
GROUP BY ALL
