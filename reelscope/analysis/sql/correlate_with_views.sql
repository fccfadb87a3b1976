SELECT *, row_number() OVER (ORDER BY round(abs(pearson_r), 12) DESC NULLS LAST, feature)::INT
              AS strength_rank
FROM (SELECT variable AS feature, count(x) AS n,
             if(min(x) < max(x) AND min(label) < max(label), corr(x, label), NULL) AS pearson_r
      FROM (SELECT unnest(['likes', 'comments_count', 'avg_sentiment', 'time_period_enc',
                           'tag_num']) AS variable)
      LEFT JOIN ${variable_values} USING (variable)
      GROUP BY variable)
