WITH kept AS (
    SELECT * FROM (SELECT id, COLUMNS('^(income|kidhome|teenhome|mnt_.*|num_.*)$') FROM (${prepared_customers}))
    WHERE COLUMNS(*) IS NOT NULL
), scores AS (
    SELECT id, (COLUMNS(* EXCLUDE id) - avg(COLUMNS(* EXCLUDE id)) OVER ())
                   / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE id)) OVER (), 0), 1)
    FROM kept
)
SELECT id, if(abs(COLUMNS(* EXCLUDE id)) <= 1e-9, 0, COLUMNS(* EXCLUDE id)) FROM scores
