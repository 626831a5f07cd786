WITH calls_before AS (FROM stored_tool_calls), batch AS {{parts/sightings}}
FROM {{parts/merged_calls}}
