SELECT sales_order_id, purchase_order_number, try_cast(round(numeral) AS INTEGER) AS as_integer,
       try_cast(round(numeral, 2) AS DECIMAL(10,2)) AS as_decimal,
       if(regexp_full_match(bare, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND bare > '0001',
          try_cast(bare AS DATE), NULL) AS as_date
FROM (
    SELECT *, trim(purchase_order_number, ' ') AS bare,
           if(regexp_full_match(bare, '[+-]?[0-9]+(\.[0-9]+)?'),
              try_cast(regexp_extract(bare, '^[+-]?[0-9]+(\.[0-9]{1,3})?') AS DECIMAL(30,3)),
              NULL) AS numeral
    FROM raw_order_header
    WHERE purchase_order_number IS NOT NULL
)
