SELECT source_name, n, reactions AS average_reaction_count, average_comment_count, average_share_count,
    reactions + average_comment_count + average_share_count AS total_average
FROM source_means JOIN (
    SELECT source_name, coalesce(sum(engagement_reaction_count), 0) / count(*) AS reactions FROM clean GROUP BY ALL
) USING (source_name)
