WITH cells AS MATERIALIZED (SELECT * FROM ${variable_values})
SELECT one.variable AS variable_a, other.variable AS variable_b, covar_samp(a.x, b.x) AS covariance,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS pearson_r
FROM ${core_variables} one
JOIN ${core_variables} other ON one.variable < other.variable
LEFT JOIN cells a ON a.variable = one.variable
LEFT JOIN cells b ON b.variable = other.variable AND b.video_id = a.video_id
GROUP BY ALL
