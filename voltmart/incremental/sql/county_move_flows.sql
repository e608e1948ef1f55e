-- uses: address_history
SELECT
    old.state AS from_state, old.county AS from_county, new.state AS to_state, new.county AS to_county,
    count(*) AS moves, count(DISTINCT new.dol_vehicle_id) AS vehicles
FROM address_history old
JOIN address_history new ON new.dol_vehicle_id = old.dol_vehicle_id AND new.valid_from = old.valid_to
WHERE old.county <> '' AND new.county <> '' AND old.state <> '' AND new.state <> ''
    AND (old.county <> new.county OR old.state <> new.state)
GROUP BY ALL
