SELECT min(diff) AS min_diff, max(diff) AS max_diff FROM scores
