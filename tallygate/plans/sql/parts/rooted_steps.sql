-- Every step that can be reached from a root, with its path from there.
WITH RECURSIVE steps AS {{parts/flow_steps}},
walk AS (
    SELECT *, [step_id] AS path, latency AS path_ms, parent IS NOT NULL AS orphaned FROM steps s
    WHERE NOT EXISTS (SELECT 1 FROM steps p
                      WHERE p.tenant_id = s.tenant_id AND p.flow_id = s.flow_id AND p.step_id = s.parent)
    UNION ALL
    SELECT s.*, list_append(w.path, s.step_id), w.path_ms + s.latency, w.orphaned
    FROM walk w JOIN steps s ON s.tenant_id = w.tenant_id AND s.flow_id = w.flow_id AND s.parent = w.step_id
)
FROM walk
