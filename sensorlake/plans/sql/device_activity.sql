-- Rows and share per device text over the whole store.
SELECT device, count(*) AS n_readings, count(*) / sum(count(*)) OVER () AS share FROM sensor_readings GROUP BY device
