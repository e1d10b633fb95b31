SELECT * FROM best_counts
