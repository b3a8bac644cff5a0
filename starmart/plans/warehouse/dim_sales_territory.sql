SELECT md5(territory_id::VARCHAR) AS territory_key, territory_id, name AS territory_name,
       country_region_code, group_name AS region_group
FROM raw_territory
