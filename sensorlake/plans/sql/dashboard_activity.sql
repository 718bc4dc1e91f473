-- Rows and share of the anchor-cut snapshot per device text.
SELECT device, count(*) AS n_readings, count(*) / sum(count(*)) OVER () AS share FROM sensor_readings WHERE ts <= (SELECT max(ts) FROM sensor_readings WHERE device = '02:5e:a1:3c:07:d4') GROUP BY device
