SELECT drop_id, line_no,
       read_id(field[1]) AS vehicle_temperature_id, read_text(field[2]) AS vehicle_registration,
       read_integer(field[3]) AS chiller_sensor_number, read_moment(field[4]) AS recorded_when,
       read_measurement(field[5]) AS temperature, read_text(field[6]) AS full_sensor_data
FROM file_records
WHERE folder = 'base' AND table_name = 'vehicle_temperatures'
