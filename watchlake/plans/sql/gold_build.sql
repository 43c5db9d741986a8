WITH silver AS (FROM activity_history)
{{plans/stacked_metrics}}
