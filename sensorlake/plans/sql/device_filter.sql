-- Stored readings of registered devices.
SELECT r.* FROM sensor_readings r WHERE r.device IN (SELECT device FROM device_registry)
