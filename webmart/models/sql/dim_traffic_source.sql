-- with: keyed_events
SELECT DISTINCT traffic_source_key, source, medium, campaign, channel_group FROM keyed_events
