SELECT * FROM cohort_means
