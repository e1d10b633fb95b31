WITH weeks AS (
    SELECT CAST(date_trunc('week', published_at) AS DATE) AS week_start, ngram, count(*) AS n
    FROM engaged_pairs
    WHERE ngram IS NOT NULL AND published_at IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, coalesce(earlier.n, 0) AS n_previous, this.n - n_previous AS rise
FROM weeks this LEFT JOIN weeks earlier ON earlier.ngram = this.ngram AND earlier.week_start = this.week_start - 7
QUALIFY rise > 0 AND rank() OVER (PARTITION BY this.week_start ORDER BY rise DESC) <= 20
