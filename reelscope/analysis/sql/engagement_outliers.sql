SELECT video_id, variable, x AS observed, upper_fence
FROM ${variable_values}
JOIN (SELECT variable, q3 + 3 * (q3 - q1) AS upper_fence FROM ${describe_core_variables})
    USING (variable)
WHERE variable NOT IN ('avg_sentiment', 'tag_num') AND x > upper_fence
