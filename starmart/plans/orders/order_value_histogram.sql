SELECT bin::INTEGER AS bin, (100 * bin - 100)::INTEGER AS bin_start, (100 * bin)::INTEGER AS bin_end,
       count(total_due) AS order_count
FROM generate_series(1, 50) AS bins (bin)
LEFT JOIN raw_order_header ON total_due >= 100 * bin - 100 AND total_due < 100 * bin
GROUP BY bin
