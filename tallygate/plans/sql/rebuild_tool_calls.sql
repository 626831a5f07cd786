WITH calls_before AS (FROM stored_tool_calls WHERE false), batch AS {{parts/sightings}}
FROM {{parts/merged_calls}}
