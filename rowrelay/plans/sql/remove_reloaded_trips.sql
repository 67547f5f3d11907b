SELECT id, min(id) OVER same AS kept_id, count(*) OVER same AS copies
FROM (SELECT id, struct_pack(*COLUMNS(* EXCLUDE (id, created_at))) AS ride FROM source_trips)
WINDOW same AS (PARTITION BY ride)
QUALIFY id > kept_id
