SELECT driver_id, driver_ref, car_number, code, forename, delivered_at AS ingestion_timestamp
FROM current_drivers
