SELECT *, if(label IS NULL, 'null_value', 'too_long') AS violation
FROM ({{plans/gold_build}})
WHERE dataset != 'dau'
  AND (label IS NULL OR length(label) > if(dataset = 'region_engagement', 10, 20))
