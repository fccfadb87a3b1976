SELECT *, unnest(tags) AS tag FROM ${clean_features}
