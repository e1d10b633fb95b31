SELECT *, average_reaction_count + average_comment_count + average_share_count AS total_average FROM source_means
