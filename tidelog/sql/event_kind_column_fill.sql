-- Per event kind and event column: rows of the kind and rows where the column is set.
SELECT event_name, 'achievement_id' AS "column", count(*) AS rows, count("achievement_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'amount' AS "column", count(*) AS rows, count("amount") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'attacker_character_id' AS "column", count(*) AS rows, count("attacker_character_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'attacker_fire_mode_id' AS "column", count(*) AS rows, count("attacker_fire_mode_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'attacker_loadout_id' AS "column", count(*) AS rows, count("attacker_loadout_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'attacker_vehicle_id' AS "column", count(*) AS rows, count("attacker_vehicle_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'attacker_weapon_id' AS "column", count(*) AS rows, count("attacker_weapon_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'battle_rank' AS "column", count(*) AS rows, count("battle_rank") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'character_id' AS "column", count(*) AS rows, count("character_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'character_loadout_id' AS "column", count(*) AS rows, count("character_loadout_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'context' AS "column", count(*) AS rows, count("context") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'duration_held' AS "column", count(*) AS rows, count("duration_held") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'event_name' AS "column", count(*) AS rows, count("event_name") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'experience_bonus' AS "column", count(*) AS rows, count("experience_bonus") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'experience_id' AS "column", count(*) AS rows, count("experience_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'facility_id' AS "column", count(*) AS rows, count("facility_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'faction_id' AS "column", count(*) AS rows, count("faction_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'faction_nc' AS "column", count(*) AS rows, count("faction_nc") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'faction_tr' AS "column", count(*) AS rows, count("faction_tr") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'faction_vs' AS "column", count(*) AS rows, count("faction_vs") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'instance_id' AS "column", count(*) AS rows, count("instance_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'is_headshot' AS "column", count(*) AS rows, count("is_headshot") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'item_count' AS "column", count(*) AS rows, count("item_count") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'item_id' AS "column", count(*) AS rows, count("item_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'loadout_id' AS "column", count(*) AS rows, count("loadout_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'metagame_event_id' AS "column", count(*) AS rows, count("metagame_event_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'metagame_event_state' AS "column", count(*) AS rows, count("metagame_event_state") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'metagame_event_state_name' AS "column", count(*) AS rows, count("metagame_event_state_name") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'nc_population' AS "column", count(*) AS rows, count("nc_population") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'new_faction_id' AS "column", count(*) AS rows, count("new_faction_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'old_faction_id' AS "column", count(*) AS rows, count("old_faction_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'other_id' AS "column", count(*) AS rows, count("other_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'outfit_id' AS "column", count(*) AS rows, count("outfit_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'previous_faction' AS "column", count(*) AS rows, count("previous_faction") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'skill_id' AS "column", count(*) AS rows, count("skill_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'timestamp' AS "column", count(*) AS rows, count("timestamp") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'tr_population' AS "column", count(*) AS rows, count("tr_population") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'triggering_faction' AS "column", count(*) AS rows, count("triggering_faction") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'vehicle_id' AS "column", count(*) AS rows, count("vehicle_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'vs_population' AS "column", count(*) AS rows, count("vs_population") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'world_id' AS "column", count(*) AS rows, count("world_id") AS filled FROM event_log GROUP BY event_name
UNION ALL
SELECT event_name, 'zone_id' AS "column", count(*) AS rows, count("zone_id") AS filled FROM event_log GROUP BY event_name
