-- Stored readings at or before the anchor's latest event time.
SELECT * FROM sensor_readings WHERE ts <= (SELECT max(ts) FROM sensor_readings WHERE device = '02:5e:a1:3c:07:d4')
