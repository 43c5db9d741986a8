-- Fragment: the metrics of `silver` that the warehouse's tables accept.
SELECT * FROM ({{plans/stacked_metrics}})
WHERE dataset = 'dau' OR length(label) <= if(dataset = 'region_engagement', 10, 20)
