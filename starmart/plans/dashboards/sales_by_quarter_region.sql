-- uses: described_sales_lines
SELECT if(year(order_date) BETWEEN 2010 AND 2030, quarter(order_date), NULL)::INTEGER AS quarter,
       sum(line_total) FILTER (region_group = 'North America') AS north_america,
       sum(line_total) FILTER (region_group = 'Europe') AS europe,
       sum(line_total) FILTER (region_group = 'Pacific') AS pacific,
       sum(line_total) FILTER ((region_group IN ('North America', 'Europe', 'Pacific')) IS NOT TRUE)
           AS other_regions
FROM described_sales_lines
GROUP BY ALL
