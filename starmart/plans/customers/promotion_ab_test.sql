WITH subjects AS (
    SELECT email_promotion AS arm, sign(count(sales_order_id)) AS converted, coalesce(sum(total_due), 0) AS spent
    FROM raw_customer
    JOIN raw_person ON business_entity_id = person_id
    LEFT JOIN raw_order_header USING (customer_id)
    WHERE email_promotion IS NOT NULL
    GROUP BY customer_id, email_promotion
), arms AS (
    SELECT arm, metric, count(*) AS subjects, avg(value) AS mean_value, var_samp(value::DOUBLE) AS variance
    FROM (SELECT arm, 'conversion' AS metric, converted AS value FROM subjects
          UNION ALL SELECT arm, 'revenue', spent FROM subjects)
    GROUP BY ALL
)
SELECT a.arm, a.metric, a.subjects, a.mean_value, a.mean_value - c.mean_value AS difference,
       sqrt(a.variance / a.subjects + c.variance / c.subjects) AS std_error,
       difference - 1.96 * std_error AS ci_low, difference + 1.96 * std_error AS ci_high
FROM arms AS a
LEFT JOIN arms AS c ON c.arm = 0 AND a.arm <> 0 AND a.metric = c.metric
