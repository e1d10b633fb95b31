SELECT interested, count(*) AS n FROM counted GROUP BY interested
