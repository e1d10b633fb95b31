SELECT * FROM source_means
