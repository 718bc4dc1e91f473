-- Registered readings with their label.
SELECT r.*, g.label FROM sensor_readings r JOIN device_registry g ON r.device = g.device
