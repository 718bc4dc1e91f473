-- Latest event time of the anchor device.
SELECT max(ts) AS cutoff FROM sensor_readings WHERE device = '02:5e:a1:3c:07:d4'
