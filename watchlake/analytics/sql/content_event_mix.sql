SELECT content_id,
       count(*) FILTER (event_type = 'play') AS plays,
       count(*) FILTER (event_type = 'pause') AS pauses,
       count(*) FILTER (event_type = 'stop') AS stops,
       count(*) FILTER (event_type = 'skip') AS skips,
       count(*) FILTER (event_type = 'like') AS likes,
       count(*) FILTER (event_type = 'share') AS shares,
       count(*) FILTER (event_type = 'comment') AS comments,
       count(*) - plays - pauses - stops - skips - likes - shares - comments AS other_events,
       skips / nullif(plays, 0) AS skip_rate,
       (likes + shares + comments) / nullif(plays, 0) AS reaction_rate
FROM activity_history
WHERE content_id IS NOT NULL
GROUP BY content_id
