SELECT row_number() OVER (ORDER BY c.city_id) AS city_key, c.city_id, read_text(c.city_name) AS city_name,
       read_text(s.state_province_code) AS state_province_code, read_text(s.lookup_name) AS state_province_name,
       read_text(s.sales_territory) AS sales_territory, read_text(n.lookup_name) AS country_name,
       read_text(n.formal_name) AS formal_name, read_text(n.continent) AS continent,
       read_text(n.region) AS region, read_text(n.subregion) AS subregion,
       read_measurement(c.latitude) AS latitude, read_measurement(c.longitude) AS longitude,
       read_integer(c.latest_recorded_population) AS latest_recorded_population
FROM cities c
LEFT JOIN lookups s ON s.list_name = 'state_province' AND s.lookup_id = c.state_province_id
LEFT JOIN lookups n ON n.list_name = 'country' AND n.lookup_id = s.country_id
UNION ALL BY NAME
SELECT -1 AS city_key, 'N/A' AS state_province_code, 'Unknown' AS city_name, 'Unknown' AS state_province_name,
       'Unknown' AS sales_territory, 'Unknown' AS country_name, 'Unknown' AS formal_name, 'Unknown' AS continent,
       'Unknown' AS region, 'Unknown' AS subregion
