WITH ranks AS (
    SELECT variable,
           rank() OVER (PARTITION BY variable ORDER BY x)
               + (count(*) OVER (PARTITION BY variable, x) - 1) / 2 AS a,
           rank() OVER (PARTITION BY variable ORDER BY label)
               + (count(*) OVER (PARTITION BY variable, label) - 1) / 2 AS b
    FROM ${variable_values}
)
SELECT variable AS feature, count(a) AS n,
       if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS spearman_r
FROM ${core_variables} LEFT JOIN ranks USING (variable)
WHERE variable <> 'views'
GROUP BY variable
