WITH observed AS (
    SELECT category AS metric, top_article, log10_value AS v FROM log_metrics
    WHERE top_article IS NOT NULL AND value > 0
),
grid AS (
    SELECT metric, CAST(i AS INTEGER) AS grid_index, low + (high - low) * i / 511 AS x
    FROM (SELECT metric, min(v) AS low, max(v) AS high, unnest(range(512)) AS i FROM observed GROUP BY metric)
),
widths AS (
    SELECT metric, top_article, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
        0.9 * CASE WHEN iqr = 0 THEN stddev_samp(v) ELSE least(stddev_samp(v), iqr / 1.34) END
            * pow(count(*), -0.2) AS bandwidth
    FROM observed
    GROUP BY metric, top_article
    HAVING count(DISTINCT v) > 1
)
SELECT * REPLACE (CASE WHEN density < 1e-300 THEN 0 ELSE density END AS density)
FROM (
    SELECT metric, top_article, grid_index, x, bandwidth,
        avg(exp(-pow((x - v) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM observed JOIN widths USING (metric, top_article) JOIN grid USING (metric)
    GROUP BY ALL
)
